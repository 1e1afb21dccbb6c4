"""Item revenue per purchase day, kept up to date as item rows stream in.

The item stream is deduplicated on whole rows (state kept in the checkpoint,
so a row repeated in a later batch still counts once), joined to the static
cleaned orders (a stream-static join: the orders side is re-read per batch)
and aggregated per day in complete mode.  Late rows for old days update
those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import clean
from starloom.sources.schemas import ORDER_ITEMS
from starloom.sources.store import TableStore

STREAMS = "streams"


def revenue_by_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``day, items, revenue, freight`` from (streaming or static) items and static raw orders."""
    o = clean.consistent_orders(orders).select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    i = items.select(*clean.ITEM_COLUMNS).dropDuplicates()
    return i.join(o, "order_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )


def streaming_revenue(spark: SparkSession, items_dir: str, orders: DataFrame, store: TableStore, checkpoint: str, job: str = "revenue_by_day", files_per_batch: int = 1) -> DataFrame:
    """Run the revenue stream over every landed item file and return the day table."""
    stream = spark.readStream.schema(ORDER_ITEMS).option("maxFilesPerTrigger", files_per_batch).parquet(items_dir)
    agg = revenue_by_day(stream, orders)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, STREAMS, job, version_key=f"{batch_id:012d}")

    q = agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    return store.read(STREAMS, job)

"""Jobs over the stream of weekly order extracts (``extract_at`` + the eight order columns).

Extracts may arrive in any order; results are defined by ``extract_at``, not
by arrival.  Each micro-batch appends its accepted rows to a feed log (a
table of its own, one folder per batch) and rebuilds the affected part of its
result from the log, so an extract that arrives after a later one is still
placed by its time.  Rows with a NULL order id are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import normalized_status
from starloom.operators.sizing import broadcast_if_small
from starloom.plans import order_history
from starloom.plans.order_history import latest_rows
from starloom.sources.schemas import ORDER_COLUMNS, ORDER_STATUS_FEED
from starloom.sources.store import TableStore, list_dir

FEED_COLUMNS = ("extract_at", *ORDER_COLUMNS)
STREAMS = "streams"


def read_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of extract files as a stream (Parquet, schema pinned)."""
    reader = spark.readStream.schema(ORDER_STATUS_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _log_batch(store: TableStore, job: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Quarantine NULL keys and append the batch's distinct rows to the job's feed log.

    Returns the batch's accepted rows.  Writes are keyed by batch id, so a
    replay of the batch reuses them.
    """
    rows = batch.select(*FEED_COLUMNS)
    bad = rows.where(F.col("order_id").isNull())
    good = rows.where(F.col("order_id").isNotNull()).distinct()
    store.replace(bad, STREAMS, f"{job}_quarantine_{_batch_key(batch_id)}", version_key="q")
    store.replace(good, STREAMS, f"{job}_log_{_batch_key(batch_id)}", version_key="log")
    return good


def _logged(store: TableStore, prefix: str, spark: SparkSession, schema) -> DataFrame:
    """All per-batch tables whose names start with ``prefix`` (one folder per batch)."""
    base = f"{store.root}/{STREAMS}"
    names = [n for n in list_dir(spark, base) if n.startswith(prefix)]
    paths = [p for p in (store.current_path(STREAMS, n) for n in names) if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _log(store: TableStore, job: str, spark: SparkSession) -> DataFrame:
    """All logged rows of a job so far."""
    return _logged(store, f"{job}_log_", spark, ORDER_STATUS_FEED)


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``handler`` over the stream with a checkpoint; with ``available_now``
    process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# -- status history ---------------------------------------------------------------------


def history_handler(spark: SparkSession, store: TableStore, job: str = "order_status_history"):
    """foreachBatch handler maintaining the type-2 order status history."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = _log_batch(store, job, batch, batch_id)
        touched = good.select("order_id").distinct()
        log = _log(store, job, spark).join(touched, "order_id", "left_semi")
        rebuilt, _ = order_history.full_history(log)
        if store.exists(STREAMS, job):
            old = store.read(STREAMS, job).join(touched, "order_id", "left_anti")
            rebuilt = old.unionByName(rebuilt.select(*old.columns))
        store.replace(rebuilt.select(*order_history.HISTORY_COLUMNS), STREAMS, job, version_key=_batch_key(batch_id))

    return handle


# -- latest state upsert -------------------------------------------------------------------


def upsert_handler(store: TableStore, job: str = "latest_order_state"):
    """foreachBatch handler merging each batch into the current-state table by order id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEED_COLUMNS).where(F.col("order_id").isNotNull()).distinct()
        best = latest_rows(rows)
        if store.exists(STREAMS, job):
            current = store.read(STREAMS, job).select(*FEED_COLUMNS)
            touched = best.select("order_id")
            # only the orders in this batch are ranked again; the rest carry over as they are
            kept = current.join(touched, "order_id", "left_anti").select(*FEED_COLUMNS)
            merged = latest_rows(current.join(touched, "order_id", "left_semi").select(*FEED_COLUMNS).unionByName(best))
            best = kept.unionByName(merged.select(*FEED_COLUMNS))
        store.replace(best, STREAMS, job, version_key=_batch_key(batch_id))

    return handle


# -- late delivery alerts ------------------------------------------------------------------

INACTIVE_STATUSES = ("canceled", "unavailable")


def late_rows(rows: DataFrame) -> DataFrame:
    """Rows showing an order late: delivered after its estimate, or undelivered past it while active."""
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = (delivered & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))) | (
        ~delivered
        & (F.col("extract_at") > F.col("order_estimated_delivery_date"))
        & ~F.coalesce(normalized_status("order_status").isin(*INACTIVE_STATUSES), F.lit(False))
    )
    return rows.where(late).select("order_id", "extract_at", delivered.alias("delivered"))


def first_late(rows: DataFrame) -> DataFrame:
    """Per order: the earliest late row (delivered rows first on a tie)."""
    best = F.min(F.struct(F.col("extract_at"), (~F.col("delivered")).alias("undelivered")))
    return rows.groupBy("order_id").agg(best.alias("b")).select(
        "order_id", F.col("b.extract_at").alias("first_late_at"), (~F.col("b.undelivered")).alias("delivered")
    )


def alerts_handler(store: TableStore, job: str = "late_delivery_alerts"):
    """foreachBatch handler: keep one alert per order and log each new alert once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEED_COLUMNS).where(F.col("order_id").isNotNull()).distinct()
        new = first_late(late_rows(rows))
        if store.exists(STREAMS, job):
            current = store.read(STREAMS, job)
            emitted = new.join(current.select("order_id"), "order_id", "left_anti")
            merged = first_late(
                current.select("order_id", F.col("first_late_at").alias("extract_at"), "delivered").unionByName(
                    new.select("order_id", F.col("first_late_at").alias("extract_at"), "delivered")
                )
            )
        else:
            emitted, merged = new, new
        store.replace(emitted, STREAMS, f"{job}_emitted_{_batch_key(batch_id)}", version_key="e")
        store.replace(merged, STREAMS, job, version_key=_batch_key(batch_id))

    return handle


# -- weekly status counts ------------------------------------------------------------------


def status_counts_as_of(rows: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Per extract time t and status: orders whose latest row at or before t has that status.

    Each order's rows become intervals ``[extract_at, next extract_at)`` of one
    status; intervals are first counted per (start, end, status), which leaves
    a handful of rows per pair of extract times, and only those are matched
    with the extract times they cover.
    """
    per_time = rows.groupBy("order_id", "extract_at").agg(
        F.min(F.struct(F.col("order_status").isNull().alias("n"), F.col("order_status").alias("s"))).alias("b")
    ).select("order_id", "extract_at", F.col("b.s").alias("order_status"))
    w = Window.partitionBy("order_id").orderBy("extract_at")
    spans = per_time.withColumn("until", F.lead("extract_at").over(w)).groupBy("extract_at", "until", "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    all_times = times if times is not None else rows.select("extract_at")
    times = broadcast_if_small(all_times.select(F.col("extract_at").alias("t")).distinct())
    covered = spans.join(times, (F.col("t") >= F.col("extract_at")) & (F.col("until").isNull() | (F.col("t") < F.col("until"))))
    return covered.groupBy(F.col("t").alias("extract_at"), "order_status").agg(F.sum("orders").cast("bigint").alias("orders"))


def status_counts_handler(spark: SparkSession, store: TableStore, job: str = "weekly_status_counts"):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _log_batch(store, job, batch, batch_id)
        # every extract time counts, also one whose rows all lacked an order id
        store.replace(batch.select("extract_at").distinct(), STREAMS, f"{job}_times_{_batch_key(batch_id)}", version_key="t")
        times = _logged(store, f"{job}_times_", spark, "extract_at timestamp_ntz")
        store.replace(status_counts_as_of(_log(store, job, spark), times), STREAMS, job, version_key=_batch_key(batch_id))

    return handle


def run_feed_job(spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str, job: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed extract with one of the feed jobs and return its table."""
    handlers = {
        "order_status_history": lambda: history_handler(spark, store),
        "latest_order_state": lambda: upsert_handler(store),
        "late_delivery_alerts": lambda: alerts_handler(store),
        "weekly_status_counts": lambda: status_counts_handler(spark, store),
    }
    run_stream(read_feed(spark, feed_dir, max_files_per_trigger), handlers[job](), checkpoint)
    return store.read(STREAMS, job)


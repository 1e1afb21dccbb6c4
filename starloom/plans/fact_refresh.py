"""Keeping the stored item fact up to date from weekly order extracts.

The fact and its items are stored in buckets by order id.  An extract rebuilds
the fact rows of its orders, and only the buckets of orders whose rows really
differ are written again.  A narrow table beside the fact holds the newest
extract that each order was seen in, so an extract that is applied twice, or
after a later one, never puts older values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import marts, staging
from starloom.plans.order_history import KEY, RUN, latest_rows
from starloom.sources.buckets import BUCKETS, BucketedTable
from starloom.sources.store import TableStore
from starloom.workspace import written


class ItemFact:
    """The item fact as a stored table that weekly extracts bring up to date."""

    def __init__(self, store: TableStore, namespace: str = "marts", buckets: int = BUCKETS):
        self.items = BucketedTable(store, namespace, "current_items", KEY, buckets)
        self.fact = BucketedTable(store, namespace, "current_item_fact", KEY, buckets)
        self.seen = BucketedTable(store, namespace, "current_order_extracts", KEY, buckets)

    def build(self, items: DataFrame, orders: DataFrame) -> None:
        """Store the fact as built from the raw tables."""
        staged = staging.stg_order_items(items)
        self.items.replace(staged)
        self.seen.replace(orders.sparkSession.createDataFrame([], f"{KEY} string, {RUN} timestamp_ntz"))
        self.fact.replace(marts.fct_order_items(staged, staging.stg_orders(orders)))

    def apply(self, extract: DataFrame) -> list[int]:
        """Apply one extract (``extract_at`` and the order columns); returns the buckets written.

        An order takes the row that ``latest_rows`` picks.  Rows without an
        order id are skipped.
        """
        orders = latest_rows(extract.where(F.col(KEY).isNotNull()).distinct())
        near = self.fact.touched(orders)
        seen = self.seen.read(near).select(KEY, F.col(RUN).alias("__seen")).hint("merge")
        orders = orders.join(seen, KEY, "left").where(F.col("__seen").isNull() | (F.col("__seen") <= F.col(RUN))).drop("__seen")
        orders = written(orders, "item_fact_refresh")

        items = self.items.read(near).join(orders.select(KEY).hint("merge"), KEY, "left_semi")
        rebuilt = marts.fct_order_items(items, staging.stg_orders(orders).hint("merge"))
        stored = self.fact.read(near)
        # Orders whose rows, taken together, are not the stored ones.
        sums = lambda rows, sign: rows.select(KEY, F.lit(sign).alias("n"), (F.xxhash64(*stored.columns).cast("decimal(20,0)") * sign).alias("h"))
        both = sums(rebuilt, 1).unionByName(sums(stored.join(orders.select(KEY).hint("merge"), KEY, "left_semi"), -1))
        changed = both.groupBy(KEY).agg(F.sum("n").alias("n"), F.sum("h").alias("h")).where("n != 0 OR h != 0").select(KEY)
        changed = written(changed, "item_fact_refresh")
        buckets = self.fact.update(changed, rebuilt.join(changed.hint("merge"), KEY, "left_semi"))
        self.seen.update(orders, orders.select(KEY, RUN), near)
        return buckets

    def read(self) -> DataFrame:
        return self.fact.read()


# DuckDB SQL stating the fact after all weekly extracts, over the raw tables, used by the tests.
ITEM_FACT_REFRESH_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM order_status_feed WHERE order_id IS NOT NULL),
l AS (SELECT * EXCLUDE (extract_at) FROM f
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_at DESC, order_status NULLS LAST, order_delivered_customer_date NULLS LAST,
                                 customer_id NULLS LAST, order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
                                 order_delivered_carrier_date NULLS LAST, order_estimated_delivery_date NULLS LAST) = 1),
updated AS (SELECT * FROM l UNION ALL BY NAME SELECT * EXCLUDE (_loaded_at) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM l))
{marts.FCT_ORDER_ITEMS_SQL.replace("shop_orders", "updated")}
"""

"""The whole star in one call: staging views, marts, the status history, then the checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import history as h
from starloom.plans import checks, order_history
from starloom.plans.star import Star
from starloom.sources.raw import RawTables
from starloom.sources.schemas import ORDER_COLUMNS
from starloom.sources.store import TableStore, publish_view

MARTS = "marts"
SNAPSHOTS = "snapshots"
AUDIT = "audit"


@dataclass
class StarBuild:
    counts: DataFrame  # relation, row_count
    checks: DataFrame  # the quality suite over the written tables


#: Tables written at the same time.
WRITERS = 4
CHECKED = ("stg_orders", "fct_order_items", "fct_payments", "dim_customers", "dim_products", "dim_sellers")


def write_marts(star: Star, store: TableStore) -> dict[str, DataFrame]:
    """Publish the staging views and write the marts, several at a time; all relations by name."""
    relations = {name: publish_view(getattr(star, name), name) for name in Star.STAGING}
    marts = {name: getattr(star, name) for name in Star.MARTS}
    with ThreadPoolExecutor(WRITERS) as writers:
        list(writers.map(lambda x: store.replace(marts[x], MARTS, x), marts))
    return relations | {name: store.read(MARTS, name) for name in marts}


def row_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per relation: ``relation, row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count") for name, df in relations.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts


def build_star(spark: SparkSession, raw: RawTables, store: TableStore, at: datetime | str) -> StarBuild:
    """Build staging (views), the seven marts (tables) and a first status history at ``at``.

    The history is a table of its own, ``first_order_status``; the accumulated
    ``order_status_history`` is never touched.  The quality suite runs after
    every write, over the written tables, and is stored too; a failing
    assertion does not undo the writes.
    """
    relations = write_marts(Star(raw), store)
    source, rejected = h.prepare_source(raw.table("shop_orders"), "order_id", ORDER_COLUMNS)
    store.replace(rejected, SNAPSHOTS, "first_order_status_rejected_keys")
    store.replace(h.scd2_init(source, "order_id", at).select(*order_history.HISTORY_COLUMNS), SNAPSHOTS, "first_order_status")
    relations["order_status_history"] = store.read(SNAPSHOTS, "first_order_status")
    store.replace(row_counts(relations), AUDIT, "star_row_counts")
    store.replace(checks.quality_suite({n: relations[n] for n in CHECKED}), AUDIT, "quality_suite")
    return StarBuild(store.read(AUDIT, "star_row_counts"), store.read(AUDIT, "quality_suite"))


def _build_star_sql() -> str:
    from starloom.plans import marts, staging

    relations = {
        "stg_orders": staging.STG_ORDERS_SQL,
        "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
        "stg_order_payments": staging.STG_ORDER_PAYMENTS_SQL,
        "stg_order_reviews": staging.STG_ORDER_REVIEWS_SQL,
        "stg_customers": staging.STG_CUSTOMERS_SQL,
        "stg_sellers": staging.STG_SELLERS_SQL,
        "stg_products": staging.STG_PRODUCTS_SQL,
        "stg_category_translation": staging.STG_CATEGORY_TRANSLATION_SQL,
        "stg_geolocation": staging.STG_GEOLOCATION_SQL,
        "fct_order_items": marts.FCT_ORDER_ITEMS_SQL,
        "fct_payments": marts.FCT_PAYMENTS_SQL,
        "dim_customers": marts.DIM_CUSTOMERS_SQL,
        "dim_sellers": marts.DIM_SELLERS_SQL,
        "dim_products": marts.DIM_PRODUCTS_SQL,
        "dim_date": marts.DIM_DATE_SQL,
        "dim_geolocation": marts.DIM_GEOLOCATION_SQL,
        # one open version per order id that is not NULL and has no two different rows
        "order_status_history": """
            WITH d AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                              order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
                       FROM shop_orders WHERE order_id IS NOT NULL)
            SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1""",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS relation, count(*)::BIGINT AS row_count FROM ({sql})" for name, sql in relations.items()
    )


# DuckDB SQL stating the row counts of build_star over the raw tables, used by the tests.
BUILD_STAR_SQL = _build_star_sql()

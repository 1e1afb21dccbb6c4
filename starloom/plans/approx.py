"""Approximate reports: sketches where exact answers would cost a shuffle of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import sketches
from starloom.plans import clean
from starloom.plans.reports import _order_facts


def approx_distinct_buyers_by_state(customers: DataFrame) -> DataFrame:
    """Estimated distinct persons per customer state (HyperLogLog++, 1% standard error)."""
    return customers.groupBy("customer_state").agg(sketches.approx_distinct("customer_unique_id", 0.01).cast("bigint").alias("buyers_approx"))


def approx_top_city_per_prefix(geolocation: DataFrame) -> DataFrame:
    """The most frequent city per prefix over distinct geolocation rows.

    Counted per (prefix, city) and then reduced per prefix, so a prefix with
    very many rows is spread over tasks; the choice is exact, which is within
    the tolerance of an approximate top-1.
    """
    geo = clean.distinct_rows(
        geolocation,
        ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"],
    )
    return sketches.top_value(geo, "geolocation_zip_code_prefix", "geolocation_city", "city").withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_code_prefix"
    )


def approx_delivery_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact order count and approximate delivery-day quartiles, p90 and p99 per customer state."""
    c = clean.customers_by_state(customers).select("customer_id", "customer_state")
    o = _order_facts(orders).select("customer_id", "delivery_days").where(F.col("delivery_days").isNotNull())
    o = o.join(c, "customer_id", "left")
    q = sketches.approx_quantiles("delivery_days", [0.25, 0.5, 0.75, 0.9, 0.99], 10_000)
    g = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select(
        "customer_state",
        "orders",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90", "p99"])],
    )


def approx_heavy_hitter_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all item rows, with their counts."""
    hh = sketches.heavy_hitters(items, "product_id", min_share)
    return hh.select("product_id", F.col("n").alias("items_approx"))

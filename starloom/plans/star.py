"""The star built from the raw layer, as lazy DataFrames.

``Star`` wires staging into facts and dimensions for one raw layer.  Nothing
is computed until an action; each relation is a plan over pruned Parquet
scans, and Catalyst inlines the staging projections into the marts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from starloom.plans import marts, staging
from starloom.sources.raw import RawTables


class Star:
    def __init__(self, raw: RawTables):
        self.raw = raw

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.table("shop_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.table("order_items"))

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.table("order_payments"))

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw.table("order_reviews"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.table("customers"))

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.table("sellers"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.table("products"))

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw.table("product_category_translation"))

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.table("geolocation"))

    # marts
    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items, self.stg_orders)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return marts.fct_payments(self.stg_order_payments, self.stg_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.stg_orders)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return marts.dim_geolocation(self.stg_geolocation)

    STAGING = (
        "stg_orders",
        "stg_order_items",
        "stg_order_payments",
        "stg_order_reviews",
        "stg_customers",
        "stg_sellers",
        "stg_products",
        "stg_category_translation",
        "stg_geolocation",
    )
    MARTS = (
        "fct_order_items",
        "fct_payments",
        "dim_customers",
        "dim_sellers",
        "dim_products",
        "dim_date",
        "dim_geolocation",
    )

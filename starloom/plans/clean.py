"""Cleaned inputs for reporting.

The raw extracts carry exact repeated rows and a few order ids with two
conflicting rows.  Reports read them through these functions:

* orders: distinct rows, an order id with two different rows dropped, status
  trimmed and lower-cased;
* items, payments, reviews: distinct rows;
* customers and sellers: one row per id, the one with the smallest state (or
  prefix) when an id has several;
* English category per product: the smaller English name when a category has
  two, the original name when it has none, ``'unknown'`` for a NULL category.

Each is a single aggregation keyed by the entity id, so it costs one shuffle
with map-side partial aggregation and no skew from repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import normalized_status
from starloom.operators.sizing import broadcast_if_small
from starloom.sources.schemas import ORDER_COLUMNS

UNKNOWN_CATEGORY = "unknown"


def consistent_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders, dropping any order id that has two different rows; status as stored.

    One grouped aggregate: the least and the greatest whole row per id agree
    exactly when all of the id's rows are copies of one another.
    """
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    grouped = orders.groupBy("order_id").agg(
        F.min(F.struct(*rest)).alias("lo"), F.max(F.struct(*rest)).alias("hi")
    )
    return grouped.where(F.col("lo").eqNullSafe(F.col("hi"))).select("order_id", "lo.*")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Consistent orders with status trimmed and lower-cased."""
    return consistent_orders(orders).withColumn("order_status", normalized_status("order_status"))


def distinct_rows(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Exact repeated rows counted once (the load stamp excluded)."""
    return df.select(*cols).distinct()


ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def clean_items(items: DataFrame) -> DataFrame:
    return distinct_rows(items, ITEM_COLUMNS)


def clean_payments(payments: DataFrame) -> DataFrame:
    return distinct_rows(payments, PAYMENT_COLUMNS)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    return distinct_rows(reviews, REVIEW_COLUMNS)


def one_per_key(df: DataFrame, key: str, first: str, rest: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``first`` (NULL last), then the smallest rest."""
    best = F.min(F.struct(F.col(first).isNull().alias("__null"), F.col(first).alias(first), *[F.col(c) for c in rest]))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("__b")).select(key, f"__b.{first}", *[f"__b.{c}" for c in rest])


def customers_by_state(customers: DataFrame) -> DataFrame:
    """One row per customer id, the one with the smallest state."""
    return one_per_key(customers, "customer_id", "customer_state", ["customer_unique_id", "customer_zip_code_prefix", "customer_city"])


def customers_by_prefix(customers: DataFrame) -> DataFrame:
    """One row per customer id, the one with the smallest postal-code prefix."""
    return one_per_key(customers, "customer_id", "customer_zip_code_prefix", ["customer_unique_id", "customer_state", "customer_city"])


def sellers_by_state(sellers: DataFrame) -> DataFrame:
    return one_per_key(sellers, "seller_id", "seller_state", ["seller_zip_code_prefix", "seller_city"])


def sellers_by_prefix(sellers: DataFrame) -> DataFrame:
    return one_per_key(sellers, "seller_id", "seller_zip_code_prefix", ["seller_state", "seller_city"])


def english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id, category``: English name (the smaller of two), else original, else ``'unknown'``.

    The translation is reduced to one name per category and broadcast after a
    size check; products keep one row each.
    """
    names = (
        translation.withColumnsRenamed({"string_field_0": "product_category_name", "string_field_1": "product_category_name_english"})
        .where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("english"))
    )
    prods = products.select("product_id", "product_category_name").where(F.col("product_id").isNotNull()).distinct()
    joined = prods.join(broadcast_if_small(names), "product_category_name", "left")
    per_product = joined.groupBy("product_id").agg(
        F.min(F.coalesce("english", "product_category_name", F.lit(UNKNOWN_CATEGORY))).alias("category")
    )
    return per_product


def item_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Items with the English category of their product, ``'unknown'`` for a NULL or unknown product."""
    return items.join(categories, "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY))
    )

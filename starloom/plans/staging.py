"""Staging: one relation per raw table, cleaned by name and derived columns only.

Staging never filters or deduplicates rows (``stg_geolocation`` is the one
``DISTINCT``) and drops the ``_loaded_at`` load stamp.  Each function maps a
raw DataFrame to a staged one; publishing them as views stores no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import calendar_days, flag, strictly_later
from starloom.sources.schemas import ORDER_COLUMNS


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``delivery_days`` and ``is_late_delivery``.

    ``delivery_days`` is calendar days from purchase to delivery (NULL if
    undelivered, may be negative).  ``is_late_delivery`` compares the full
    delivery timestamp with the estimate and is false if either is NULL.
    """
    return orders.select(
        *ORDER_COLUMNS,
        calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        strictly_later("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late_delivery"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Items with ``total_item_value = price + freight_value`` (unrounded, NULL if either is NULL)."""
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    return payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with ``is_negative_review`` (score at most 2; false for a NULL score)."""
    return reviews.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        flag(F.col("review_score") <= 2).alias("is_negative_review"),
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stg_products(products: DataFrame) -> DataFrame:
    """Products, with the two misspelt ``*_lenght`` source columns renamed to ``*_length``."""
    return products.select(
        "product_id",
        "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_category_translation(translation: DataFrame) -> DataFrame:
    """Name the positional columns left by failed header detection; a no-op on real names."""
    named = translation.withColumnsRenamed(
        {"string_field_0": "product_category_name", "string_field_1": "product_category_name_english"}
    )
    return named.select("product_category_name", "product_category_name_english")


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """Distinct rows over prefix, latitude, longitude, city and state (NULLs equal, text exact)."""
    return geolocation.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"
    ).distinct()


# DuckDB SQL stating the same results over the raw tables, used by the tests.

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::BIGINT AS delivery_days,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late_delivery
FROM shop_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       price + freight_value AS total_item_value
FROM order_items
"""

STG_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments
"""

STG_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, coalesce(review_score <= 2, false) AS is_negative_review
FROM order_reviews
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers
"""

STG_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM products
"""

STG_CATEGORY_TRANSLATION_SQL = """
SELECT string_field_0 AS product_category_name, string_field_1 AS product_category_name_english
FROM product_category_translation
"""

STG_GEOLOCATION_SQL = """
SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation
"""

"""The star schema: two facts and five dimensions built from staging.

Facts keep their grain: payments are joined to orders directly, never through
items, so a payment is not repeated once per item.  The joins are single-key
left outer equi-joins on large relations (sort-merge or shuffle-hash, chosen
by AQE at run time); only the category translation, a lookup of fixed size,
is broadcast, and only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.aggregates import most_frequent
from starloom.operators.calendar import calendar_attributes, date_spine
from starloom.operators.geo import centroid
from starloom.operators.sizing import broadcast_if_small


def fct_order_items(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Item grain: each item with its order's customer, purchase date, status and delivery metrics.

    Items without an order keep NULL order columns; orders without items are absent.
    """
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("order_date"),
        "order_status",
        "delivery_days",
        "is_late_delivery",
    )
    joined = stg_items.join(orders, "order_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_date",
        "order_status",
        "delivery_days",
        "is_late_delivery",
        "price",
        "freight_value",
        "total_item_value",
    )


def fct_payments(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Payment grain: each payment with its order's purchase date; orphans keep NULL."""
    orders = stg_orders.select("order_id", F.to_date("order_purchase_timestamp").alias("order_date"))
    joined = stg_payments.join(orders, "order_id", "left")
    return joined.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "order_date", "payment_value"
    )


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per staged customer row; not collapsed by person."""
    return stg_customers


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    return stg_sellers


def dim_products(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Products with their English category, falling back to the original name.

    A category translated twice gives two rows for its products.
    """
    translation = broadcast_if_small(stg_translation.where(F.col("product_category_name").isNotNull()))
    joined = stg_products.join(translation, "product_category_name", "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias("product_category_name_english"),
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Calendar over the purchase date range."""
    return calendar_attributes(date_spine(stg_orders, "order_purchase_timestamp"))


def geo_centroid(stg_geolocation: DataFrame) -> DataFrame:
    return centroid(stg_geolocation, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_code_prefix"
    )


def most_frequent_city(stg_geolocation: DataFrame) -> DataFrame:
    """Most frequent city per prefix over the distinct geolocation rows."""
    renamed = stg_geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")
    return most_frequent(renamed, "zip_code_prefix", "geolocation_city", "city")


def dim_geolocation(stg_geolocation: DataFrame) -> DataFrame:
    """One row per prefix: centroid, most frequent city and most frequent state.

    City and state are chosen independently.  The three aggregations all end
    partitioned by prefix, so their null-safe joins on it need no further
    shuffle.
    """
    g = stg_geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")
    cent = centroid(g, "zip_code_prefix", "geolocation_lat", "geolocation_lng")
    city = most_frequent(g, "zip_code_prefix", "geolocation_city", "city").withColumnRenamed("zip_code_prefix", "__z1")
    state = most_frequent(g, "zip_code_prefix", "geolocation_state", "state").withColumnRenamed("zip_code_prefix", "__z2")
    j = cent.join(city, cent["zip_code_prefix"].eqNullSafe(city["__z1"])).join(state, cent["zip_code_prefix"].eqNullSafe(state["__z2"]))
    return j.select("zip_code_prefix", "latitude", "longitude", "city", "state")


# DuckDB SQL stating the same results over the raw tables, used by the tests.

FCT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       o.order_purchase_timestamp::DATE AS order_date, o.order_status,
       date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE)::BIGINT AS delivery_days,
       CASE WHEN o.order_id IS NULL THEN NULL
            ELSE coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) END AS is_late_delivery,
       i.price, i.freight_value, i.price + i.freight_value AS total_item_value
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
"""

FCT_PAYMENTS_SQL = """
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments,
       o.order_purchase_timestamp::DATE AS order_date, p.payment_value
FROM order_payments p LEFT JOIN shop_orders o ON p.order_id = o.order_id
"""

DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers
"""

DIM_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
"""

DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(t.string_field_1, p.product_category_name) AS product_category_name_english,
       p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN product_category_translation t ON p.product_category_name = t.string_field_0
"""

DATE_SPINE_SQL = """
SELECT d::DATE AS date_day
FROM (SELECT min(order_purchase_timestamp::DATE) AS lo, max(order_purchase_timestamp::DATE) AS hi FROM shop_orders) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
"""

DIM_DATE_SQL = """
SELECT date_day, year(date_day)::BIGINT AS year, month(date_day)::BIGINT AS month, day(date_day)::BIGINT AS day,
       quarter(date_day)::BIGINT AS quarter, (dayofweek(date_day) + 1)::BIGINT AS day_of_week,
       strftime(date_day, '%B') AS month_name, strftime(date_day, '%A') AS day_name,
       dayofweek(date_day) IN (0, 6) AS is_weekend
FROM (""" + DATE_SPINE_SQL + """)
"""

GEO_CENTROID_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude
FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation)
GROUP BY 1
"""

_TOP_PER_PREFIX = """
ranked_{c} AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_{c} AS v,
         row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                            ORDER BY count(*) DESC, geolocation_{c} IS NULL, geolocation_{c}) AS rn
  FROM g GROUP BY geolocation_zip_code_prefix, geolocation_{c})
"""

MOST_FREQUENT_VALUE_SQL = (
    """
WITH g AS (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation),
"""
    + _TOP_PER_PREFIX.format(c="city")
    + """
SELECT z AS zip_code_prefix, v AS city FROM ranked_city WHERE rn = 1
"""
)

DIM_GEOLOCATION_SQL = (
    """
WITH g AS (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation),
"""
    + _TOP_PER_PREFIX.format(c="city")
    + ","
    + _TOP_PER_PREFIX.format(c="state")
    + """,
cent AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude FROM g GROUP BY 1)
SELECT cent.z AS zip_code_prefix, latitude, longitude, c.v AS city, s.v AS state
FROM cent
JOIN ranked_city c ON c.z IS NOT DISTINCT FROM cent.z AND c.rn = 1
JOIN ranked_state s ON s.z IS NOT DISTINCT FROM cent.z AND s.rn = 1
"""
)

"""Pinned schemas of the raw marketplace extracts.

Pinning a schema saves the inference scan and stops one bad value from turning
a numeric column into strings.  Every column is nullable; times are zone-less
(``TimestampNTZType``) UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _L),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _L),
    ("payment_type", _S),
    ("payment_installments", _L),
    ("payment_value", _D),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _L),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _L),
    ("customer_city", _S),
    ("customer_state", _S),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _L),
    ("seller_city", _S),
    ("seller_state", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _L),
    ("product_description_lenght", _L),
    ("product_photos_qty", _L),
    ("product_weight_g", _L),
    ("product_length_cm", _L),
    ("product_height_cm", _L),
    ("product_width_cm", _L),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", _L),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

# Header detection failed when this file was first loaded, so its columns are positional.
CATEGORY_TRANSLATION = _struct(("string_field_0", _S), ("string_field_1", _S))

ORDER_STATUS_FEED = T.StructType([T.StructField("extract_at", _TS, True), *ORDERS.fields])

# Raw table name -> schema of its columns before the load stamp is added.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
    "product_category_translation": CATEGORY_TRANSLATION,
}

LOADED_AT = "_loaded_at"

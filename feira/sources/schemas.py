"""Declared schemas of the nine raw feeds and the five warehouse tables.

Feeds are always read with these schemas, never inferred. Column names keep the
source spelling (``lenght``), since users of the feeds know them by those names.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(11, 8)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", COORD),
        ("geolocation_lng", COORD), ("geolocation_city", S), ("geolocation_state", S)),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "raw_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "raw_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "raw_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

FEEDS: tuple[str, ...] = tuple(FEED_SCHEMAS)

# Key columns of the five keyed feeds; the other four feeds have no key.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_geo": _schema(
        ("zip_code_prefix", I), ("state", S), ("lat", COORD), ("lng", COORD)),
    "dim_customer": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S)),
    "dim_product": _schema(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", I)),
    "dim_seller": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S)),
    "fact_sales": _schema(
        ("order_id", S), ("order_item_id", I), ("customer_id", S), ("product_id", S),
        ("seller_id", S), ("price", MONEY), ("freight_value", MONEY), ("purchase_date", TS)),
}

WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_geo": ("zip_code_prefix",),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "fact_sales": ("order_id", "order_item_id"),
}

WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)

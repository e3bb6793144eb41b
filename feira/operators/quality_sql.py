"""The data-quality checks stated as DuckDB SQL over the raw feeds, as an independent check."""

from __future__ import annotations

from feira.operators.warehouse_sql import with_warehouse

DQ_RANGE_CHECKS_SQL = """
SELECT 'raw_geolocation' AS feed, 'geolocation_zip_code_prefix' AS "column",
  count(*) FILTER (WHERE NOT (geolocation_zip_code_prefix BETWEEN 0 AND 99999)) AS violations FROM raw_geolocation
UNION ALL SELECT 'raw_customers', 'customer_zip_code_prefix',
  count(*) FILTER (WHERE NOT (customer_zip_code_prefix BETWEEN 0 AND 99999)) FROM raw_customers
UNION ALL SELECT 'raw_sellers', 'seller_zip_code_prefix',
  count(*) FILTER (WHERE NOT (seller_zip_code_prefix BETWEEN 0 AND 99999)) FROM raw_sellers
UNION ALL SELECT 'raw_geolocation', 'geolocation_lat',
  count(*) FILTER (WHERE NOT (geolocation_lat BETWEEN -90 AND 90)) FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation', 'geolocation_lng',
  count(*) FILTER (WHERE NOT (geolocation_lng BETWEEN -180 AND 180)) FROM raw_geolocation
UNION ALL SELECT 'raw_products', 'product_weight_g',
  count(*) FILTER (WHERE NOT (product_weight_g > 0)) FROM raw_products
UNION ALL SELECT 'raw_order_items', 'price', count(*) FILTER (WHERE NOT (price >= 0)) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'freight_value',
  count(*) FILTER (WHERE NOT (freight_value >= 0)) FROM raw_order_items
"""

DQ_NOT_NULL_SQL = """
SELECT 'raw_geolocation' AS feed, 'geolocation_zip_code_prefix' AS "column",
  count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS violations FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation', 'geolocation_state',
  count(*) FILTER (WHERE geolocation_state IS NULL) FROM raw_geolocation
UNION ALL SELECT 'raw_customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_customers
UNION ALL SELECT 'raw_customers', 'customer_unique_id',
  count(*) FILTER (WHERE customer_unique_id IS NULL) FROM raw_customers
UNION ALL SELECT 'raw_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL SELECT 'raw_order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'order_item_id',
  count(*) FILTER (WHERE order_item_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'price', count(*) FILTER (WHERE price IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM raw_products
UNION ALL SELECT 'raw_sellers', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM raw_sellers
"""

DQ_UNIQUE_KEYS_SQL = """
SELECT 'raw_customers' AS feed, customer_id AS key_value, count(*) AS n FROM raw_customers
  WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_orders', order_id, count(*) FROM raw_orders
  WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_order_items', order_id || '#' || CAST(order_item_id AS VARCHAR), count(*)
  FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_products', product_id, count(*) FROM raw_products
  WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'raw_sellers', seller_id, count(*) FROM raw_sellers
  WHERE seller_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

DQ_ORPHANS_SQL = """
SELECT 'raw_customers' AS feed, 'customer_zip_code_prefix' AS "column", count(*) AS violations
  FROM raw_customers WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN
  (SELECT geolocation_zip_code_prefix FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
UNION ALL SELECT 'raw_sellers', 'seller_zip_code_prefix', count(*) FROM raw_sellers
  WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN
  (SELECT geolocation_zip_code_prefix FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
UNION ALL SELECT 'raw_orders', 'customer_id', count(*) FROM raw_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN
  (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'raw_order_items', 'order_id', count(*) FROM raw_order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'raw_order_items', 'product_id', count(*) FROM raw_order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN
  (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'raw_order_items', 'seller_id', count(*) FROM raw_order_items
  WHERE seller_id IS NOT NULL AND seller_id NOT IN
  (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)
"""

_FEEDS = ("raw_order_items", "raw_orders", "raw_customers", "raw_products", "raw_sellers",
          "raw_geolocation", "raw_payments", "raw_reviews", "raw_translation")
_KEYS = {"raw_customers": "customer_id", "raw_orders": "order_id",
         "raw_order_items": "order_id, order_item_id", "raw_products": "product_id",
         "raw_sellers": "seller_id"}

FEED_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS feed, count(*) AS rows_in, "
    + (f"(SELECT count(*) FROM (SELECT DISTINCT {_KEYS[f]} FROM {f}))" if f in _KEYS else "count(*)")
    + f" AS rows_staged FROM {f}" for f in _FEEDS)

QUARANTINE_REPORT_SQL = with_warehouse("""
, pos_c AS (SELECT *, row_number() OVER () AS pos_ FROM raw_customers),
first_c AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos_) = 1 AS first_ FROM pos_c),
q_c AS (SELECT 'raw_customers' AS feed, CASE WHEN NOT first_ THEN 'repeated_key'
    WHEN customer_unique_id IS NULL THEN 'null_unique_id'
    WHEN customer_zip_code_prefix IS NULL OR customer_zip_code_prefix NOT IN (SELECT zip_code_prefix FROM dim_geo)
    THEN 'unknown_zip' END AS reason FROM first_c),
pos_s AS (SELECT *, row_number() OVER () AS pos_ FROM raw_sellers),
first_s AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY pos_) = 1 AS first_ FROM pos_s),
q_s AS (SELECT 'raw_sellers' AS feed, CASE WHEN NOT first_ THEN 'repeated_key'
    WHEN seller_zip_code_prefix IS NULL OR seller_zip_code_prefix NOT IN (SELECT zip_code_prefix FROM dim_geo)
    THEN 'unknown_zip' END AS reason FROM first_s),
pos_p AS (SELECT *, row_number() OVER () AS pos_ FROM raw_products),
first_p AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pos_) = 1 AS first_ FROM pos_p),
q_p AS (SELECT 'raw_products' AS feed, CASE WHEN NOT first_ THEN 'repeated_key'
    WHEN product_weight_g <= 0 THEN 'weight_not_positive' END AS reason FROM first_p),
pos_o AS (SELECT *, row_number() OVER () AS pos_ FROM raw_orders),
first_o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos_) = 1 AS first_ FROM pos_o),
q_o AS (SELECT 'raw_orders' AS feed, CASE WHEN NOT first_ THEN 'repeated_key' END AS reason FROM first_o),
pos_i AS (SELECT *, row_number() OVER () AS pos_ FROM raw_order_items),
first_i AS (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY pos_) = 1 AS first_
    FROM pos_i),
q_i AS (SELECT 'raw_order_items' AS feed, CASE WHEN NOT first_ THEN 'repeated_key'
    WHEN o.order_id IS NULL THEN 'unknown_order'
    WHEN o.customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer'
    WHEN i.product_id NOT IN (SELECT product_id FROM dim_product_clean) THEN 'unknown_product'
    WHEN i.seller_id NOT IN (SELECT seller_id FROM dim_seller) THEN 'unknown_seller' END AS reason
    FROM first_i i LEFT JOIN s_orders o USING (order_id))
SELECT feed, reason, count(*) AS filas FROM (
  SELECT * FROM q_c UNION ALL SELECT * FROM q_s UNION ALL SELECT * FROM q_p
  UNION ALL SELECT * FROM q_o UNION ALL SELECT * FROM q_i) WHERE reason IS NOT NULL GROUP BY 1, 2
""")

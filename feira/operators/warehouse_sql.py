"""The warehouse build stated as DuckDB SQL over the raw feeds, as an independent check.

Each constant is one complete query over tables named like the feeds
(``raw_orders``, ``raw_order_items``…). Tests run them in DuckDB and compare the
result with the Spark job of the same name. Rounded divisions are done in
integer arithmetic so both engines round half away from zero from the exact value.
"""

from __future__ import annotations

from decimal import Decimal


def half_up(units: str, den: str, places: int) -> str:
    """SQL for ``units / den`` rounded half away from zero, ``units`` already scaled by 10^places.

    ``units`` and ``den`` must be integral; NULL when ``den`` is 0.
    """
    q = (f"CAST(sign({units}) * ((2 * abs({units}) + ({den})) // (2 * ({den}))) AS DECIMAL(38,0))")
    unit = f"CAST('{Decimal(1).scaleb(-places):f}' AS DECIMAL({places + 1},{places}))"
    value = f"({q} * {unit})" if places else q
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({value} AS DECIMAL(20,{places})) END)"


def cents(expr: str) -> str:
    """An exact 2-place money expression as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def _first(feed: str, key: str, name: str) -> str:
    return (f"{name} AS MATERIALIZED (SELECT * EXCLUDE (pos_) FROM "
            f"(SELECT *, row_number() OVER () AS pos_ FROM {feed}) "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY pos_) = 1)")


# Staging, dimensions and fact as DuckDB common table expressions.
WAREHOUSE_CTES = ",\n".join([
    _first("raw_order_items", "order_id, order_item_id", "s_items"),
    _first("raw_orders", "order_id", "s_orders"),
    _first("raw_customers", "customer_id", "s_customers"),
    _first("raw_products", "product_id", "s_products"),
    _first("raw_sellers", "seller_id", "s_sellers"),
    """g_groups AS (SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS state,
        count(*) AS n, sum(geolocation_lat) AS slat, sum(geolocation_lng) AS slng
        FROM raw_geolocation GROUP BY 1, 2)""",
    f"""g_means AS (SELECT zip_code_prefix, state, n,
        {half_up("CAST(slat * 100000000 AS HUGEINT)", "n", 8)} AS lat,
        {half_up("CAST(slng * 100000000 AS HUGEINT)", "n", 8)} AS lng FROM g_groups)""",
    """dim_geo AS (SELECT zip_code_prefix, state, CAST(lat AS DECIMAL(11,8)) AS lat,
        CAST(lng AS DECIMAL(11,8)) AS lng FROM g_means
        WHERE zip_code_prefix BETWEEN 0 AND 99999 AND state IS NOT NULL
          AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
        QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, state) = 1)""",
    """dim_product_clean AS (SELECT product_id,
        coalesce(product_category_name, 'General') AS product_category_name, product_weight_g
        FROM s_products WHERE product_weight_g IS NULL OR product_weight_g > 0)""",
    """tr_lookup AS (SELECT product_category_name, min(product_category_name_english) AS english
        FROM raw_translation WHERE product_category_name_english IS NOT NULL GROUP BY 1)""",
    """translate_categories AS (SELECT p.product_id,
        coalesce(t.english, p.product_category_name) AS product_category_name, p.product_weight_g
        FROM dim_product_clean p LEFT JOIN tr_lookup t USING (product_category_name))""",
    """dim_product AS (SELECT product_id, CASE WHEN product_category_name NOT IN
        (SELECT product_category_name_english FROM raw_translation) THEN 'General'
        ELSE product_category_name END AS product_category_name, product_weight_g
        FROM translate_categories)""",
    """dim_customer AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
        customer_city FROM s_customers WHERE customer_unique_id IS NOT NULL
        AND customer_zip_code_prefix IN (SELECT zip_code_prefix FROM dim_geo))""",
    """dim_seller AS (SELECT seller_id, seller_zip_code_prefix, seller_city FROM s_sellers
        WHERE seller_zip_code_prefix IN (SELECT zip_code_prefix FROM dim_geo))""",
    """fact_sales AS MATERIALIZED (SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id,
        i.seller_id, i.price, i.freight_value, o.order_purchase_timestamp AS purchase_date
        FROM s_items i JOIN s_orders o USING (order_id)
        WHERE o.customer_id IN (SELECT customer_id FROM dim_customer)
          AND i.product_id IN (SELECT product_id FROM dim_product_clean)
          AND i.seller_id IN (SELECT seller_id FROM dim_seller))""",
    """lines_state AS (SELECT f.*, g.state, g.lat, g.lng FROM fact_sales f
        JOIN dim_customer c USING (customer_id)
        JOIN dim_geo g ON g.zip_code_prefix = c.customer_zip_code_prefix)""",
    """lines_person AS (SELECT f.*, c.customer_unique_id FROM fact_sales f
        JOIN dim_customer c USING (customer_id))""",
    """lines_product AS (SELECT f.*, p.product_category_name, p.product_weight_g
        FROM fact_sales f JOIN dim_product p USING (product_id))""",
])


def with_warehouse(select: str) -> str:
    """A complete query: the warehouse CTEs followed by ``select``."""
    return f"WITH {WAREHOUSE_CTES}\n{select}"


DIM_GEO_SQL = with_warehouse("SELECT * FROM dim_geo")
DIM_PRODUCT_CLEAN_SQL = with_warehouse("SELECT * FROM dim_product_clean")
TRANSLATE_CATEGORIES_SQL = with_warehouse("SELECT * FROM translate_categories")
FALLBACK_CATEGORIES_SQL = with_warehouse("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = with_warehouse("SELECT * FROM dim_customer")
DIM_SELLER_SQL = with_warehouse("SELECT * FROM dim_seller")
FACT_SALES_SQL = with_warehouse("SELECT * FROM fact_sales")
WEIGHT_CLASS_SQL = with_warehouse("""SELECT product_id, product_weight_g,
    CASE WHEN product_weight_g < 2000 THEN 'Paquetería Ligera'
         WHEN product_weight_g BETWEEN 2000 AND 10000 THEN 'Paquetería Media'
         ELSE 'Paquetería Pesada' END AS peso FROM dim_product""")
INGEST_FIRST_WINS_SQL = with_warehouse("SELECT * FROM s_items")
LOAD_RECONCILIATION_SQL = with_warehouse(
    "SELECT (SELECT count(*) FROM raw_order_items) AS total_csv, count(*) AS total_ventas "
    "FROM fact_sales")
WAREHOUSE_BUILD_SQL = LOAD_RECONCILIATION_SQL
SALES_BY_DATE_RANGE_SQL = with_warehouse(
    "SELECT * FROM fact_sales WHERE purchase_date >= TIMESTAMP '2018-01-01 00:00:00' "
    "AND purchase_date < TIMESTAMP '2018-07-01 00:00:00'")
WAREHOUSE_WRITE_SQL = with_warehouse("""
    SELECT 'dim_geo' AS tabla, count(*) AS filas FROM dim_geo
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales""")

"""The reports on prices, deliveries, nearest sellers and totals as DuckDB SQL over the raw feeds."""

from __future__ import annotations

from feira.operators.warehouse_sql import cents, half_up, with_warehouse

PRICE_CHANGES_SQL = with_warehouse(f"""
SELECT f.order_id, f.order_item_id, f.product_id, f.purchase_date, f.price, b.at AS fecha_anterior,
    b.price AS precio_anterior, CAST(f.price - b.price AS DECIMAL(20,2)) AS cambio,
    {half_up(f"({cents('f.price - b.price')} * 10000)", cents("b.price"), 2)} AS porcentaje_cambio
FROM fact_sales f LEFT JOIN (
    SELECT product_id, lead(purchase_date) OVER w AS until, purchase_date AS at, min(price) AS price
    FROM fact_sales WHERE purchase_date IS NOT NULL GROUP BY product_id, purchase_date
    WINDOW w AS (PARTITION BY product_id ORDER BY purchase_date)) b
  ON b.product_id = f.product_id AND b.until = f.purchase_date
WHERE f.purchase_date IS NOT NULL""")

ORDERS_IN_TRANSIT_SQL = with_warehouse("""
, sent AS (SELECT g.state, o.order_status, CAST(o.order_delivered_carrier_date AS DATE) AS s,
    CAST(o.order_delivered_customer_date AS DATE) AS c
  FROM s_orders o JOIN dim_customer d USING (customer_id) JOIN dim_geo g ON g.zip_code_prefix = d.customer_zip_code_prefix
  WHERE o.order_delivered_carrier_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(s) FROM sent), (SELECT greatest(max(s), max(c)) FROM sent), INTERVAL 1 DAY)) AS DATE) AS dia)
SELECT state AS estado, dia, count(*) AS en_camino FROM sent JOIN days ON dia >= s AND (dia <= c OR c IS NULL)
WHERE NOT (order_status = 'delivered' AND c IS NULL) GROUP BY 1, 2""")

SELLER_CANCELLATION_WATCH_SQL = with_warehouse(f"""
, months AS (SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, count(DISTINCT order_id) AS n,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS c
  FROM s_items JOIN s_orders USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
rises AS (SELECT b.seller_id, b.m, a.m AS pm, a.c AS pc, a.n AS pn, b.c, b.n,
    year(b.m) * 12 + month(b.m) - row_number() OVER (PARTITION BY b.seller_id ORDER BY b.m) AS island
  FROM months a JOIN months b ON a.seller_id = b.seller_id AND b.m = a.m + INTERVAL 1 MONTH WHERE b.c * a.n > a.c * b.n),
runs AS (SELECT seller_id, min(pm) AS desde, max(m) AS hasta, CAST(count(*) AS INTEGER) AS subidas,
    arg_min(pc, m) AS pc, arg_min(pn, m) AS pn, arg_max(c, m) AS c, arg_max(n, m) AS n FROM rises GROUP BY seller_id, island)
SELECT seller_id, desde, hasta, subidas, {half_up("(pc * 10000)", "pn", 2)} AS porcentaje_desde,
    {half_up("(c * 10000)", "n", 2)} AS porcentaje_hasta FROM runs""")

SALES_CUBE_SQL = with_warehouse("""
SELECT estado, categoria, CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes,
    grouping(estado) = 1 AS total_estado, grouping(categoria) = 1 AS total_categoria, grouping(m) = 1 AS total_mes,
    count(*) AS numero_ventas, CAST(sum(price) AS DECIMAL(20,2)) AS ingresos, count(DISTINCT customer_unique_id) AS personas
FROM (SELECT s.state AS estado, p.product_category_name AS categoria, date_trunc('month', s.purchase_date) AS m, s.price, c.customer_unique_id
      FROM lines_state s JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id))
GROUP BY CUBE (estado, categoria, m) HAVING count(*) > 0""")

FACT_ORDERS_SQL = with_warehouse(f"""
SELECT order_id, f.customer_id, customer_unique_id, estado, order_status, purchase_date, order_delivered_customer_date,
    order_estimated_delivery_date, lineas, vendedores, precio_total, envio_total, pagado, coalesce(r.n, 0) AS resenas, {half_up("(r.s * 100)", "r.n", 2)} AS puntuacion_media
FROM (SELECT order_id, min(customer_id) AS customer_id, min(customer_unique_id) AS customer_unique_id, min(state) AS estado,
        min(purchase_date) AS purchase_date, count(*) AS lineas, count(DISTINCT seller_id) AS vendedores,
        CAST(sum(price) AS DECIMAL(20,2)) AS precio_total, CAST(sum(freight_value) AS DECIMAL(20,2)) AS envio_total
      FROM lines_state JOIN dim_customer USING (customer_id) GROUP BY 1) f
JOIN s_orders o USING (order_id)
LEFT JOIN (SELECT order_id, CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(20,2)) AS pagado
           FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY 1) p USING (order_id)
LEFT JOIN (SELECT order_id, CAST(sum(review_score) AS HUGEINT) AS s, count(*) AS n
           FROM (SELECT DISTINCT * FROM raw_reviews) WHERE review_score IS NOT NULL GROUP BY 1) r USING (order_id)""")

UNPAID_LINES_SQL = with_warehouse("""
SELECT order_id, order_item_id, customer_id, seller_id, purchase_date, price, freight_value FROM fact_sales
WHERE order_id NOT IN (SELECT order_id FROM raw_payments)
  AND purchase_date < (SELECT max(purchase_date) FROM fact_sales) - INTERVAL 7 DAY""")

"""The reports stated as DuckDB SQL over the raw feeds, as an independent check.

Each constant is a complete query (the warehouse CTEs of
``feira.operators.warehouse_sql`` plus the report), compared with the Spark report
of the same name by the tests.
"""

from __future__ import annotations

from feira.operators.warehouse_sql import cents, half_up, with_warehouse

_W = """CASE WHEN {w} < 2000 THEN 'Paquetería Ligera' WHEN {w} BETWEEN 2000 AND 10000
    THEN 'Paquetería Media' ELSE 'Paquetería Pesada' END"""


def _share(alias: str = "") -> str:
    """Freight share 100·mf/(mp+mf) from exact means, over the current group."""
    p, f = cents("sum(price)"), cents("sum(freight_value)")
    np_, nf = "count(price)", "count(freight_value)"
    num = f"(100 * {f} * {np_} * 100)"
    den = f"({p} * {nf} + {f} * {np_})"
    return f"(CASE WHEN {nf} > 0 THEN {half_up(num, den, 2)} END)"


DATE_RANGE_SQL = with_warehouse(
    "SELECT max(purchase_date) AS ultima_fecha, min(purchase_date) AS primera_fecha FROM fact_sales")
TOTAL_SPEND_SQL = with_warehouse("SELECT CAST(sum(price) AS DECIMAL(20,2)) AS gasto FROM fact_sales")
ENTITY_COUNTS_SQL = with_warehouse(
    "SELECT count(DISTINCT order_id) AS total_compras, count(DISTINCT customer_id) AS "
    "total_compradores, count(DISTINCT seller_id) AS total_vendedores FROM fact_sales")
PRICE_RANGE_SQL = with_warehouse(
    "SELECT max(price) AS precio_maximo, min(price) AS precio_minimo FROM fact_sales")
WEIGHT_RANGE_SQL = with_warehouse(
    "SELECT max(product_weight_g) AS peso_maximo, min(product_weight_g) AS peso_minimo "
    "FROM dim_product")
MONTHLY_SALES_SQL = with_warehouse(
    "SELECT CAST(year(purchase_date) AS INTEGER) AS anio, CAST(month(purchase_date) AS INTEGER) "
    "AS mes, count(*) AS numero_ventas, CAST(sum(price) AS DECIMAL(20,2)) AS ingresos_mensuales "
    "FROM fact_sales GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")
AVG_ORDER_VALUE_SQL = with_warehouse(
    f"SELECT {half_up(cents('sum(price)'), 'count(DISTINCT order_id)', 2)} AS ticket_medio "
    "FROM fact_sales")
TOP_SELLERS_SQL = with_warehouse(
    "SELECT seller_id, count(DISTINCT order_id) AS total_pedidos, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS facturacion_total FROM fact_sales GROUP BY 1 "
    "ORDER BY facturacion_total DESC, seller_id LIMIT 10")
ORDERS_PER_SELLER_SQL = with_warehouse(
    f"SELECT CAST({half_up('CAST(count(DISTINCT order_id) AS HUGEINT) * 10000', '(SELECT count(*) FROM dim_seller)', 4)} "
    "AS DECIMAL(20,4)) AS media FROM fact_sales")
CATEGORY_VOLUME_SQL = with_warehouse(
    "SELECT product_category_name, count(*) AS numero_ventas, CASE WHEN count(*) < 1000 THEN "
    "'bajo' WHEN count(*) > 5000 THEN 'alto' ELSE 'normal' END AS volumen_ventas "
    "FROM lines_product GROUP BY 1")
LOYAL_CUSTOMERS_SQL = with_warehouse(
    "SELECT customer_unique_id, count(DISTINCT order_id) AS total_compras, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS gasto_total FROM lines_person GROUP BY 1 "
    "HAVING count(DISTINCT order_id) > 1 ORDER BY total_compras DESC, customer_unique_id LIMIT 10")
CUSTOMERS_BY_STATE_SQL = with_warehouse(
    "SELECT state AS estado, count(DISTINCT customer_id) AS numero_clientes FROM lines_state "
    "GROUP BY 1")
_RANK_BY_STATE = """SELECT s.state AS estado, p.product_category_name AS categoria,
    count(DISTINCT s.order_id) AS total,
    CAST(rank() OVER (PARTITION BY s.state ORDER BY count(DISTINCT s.order_id) DESC) AS INTEGER)
      AS ranking
    FROM lines_state s JOIN dim_product p USING (product_id) GROUP BY 1, 2"""
CATEGORY_RANK_BY_STATE_SQL = with_warehouse(_RANK_BY_STATE)
TOP_CATEGORIES_PER_STATE_SQL = with_warehouse(
    f"SELECT * FROM ({_RANK_BY_STATE}) WHERE ranking <= 3")
WEIGHT_CLASS_ECONOMICS_SQL = with_warehouse(
    f"SELECT {_W.format(w='product_weight_g')} AS peso, CAST(sum(price) AS DECIMAL(20,2)) AS "
    f"ingresos_totales, count(*) AS cantidad_pedidos, "
    f"{half_up(cents('sum(price)'), 'count(price)', 2)} AS precio_medio_producto, "
    f"{half_up(cents('sum(freight_value)'), 'count(freight_value)', 2)} AS gasto_envio_medio, "
    f"{_share()} AS porcentaje_envio FROM lines_product GROUP BY 1 "
    "ORDER BY cantidad_pedidos DESC, peso")
DEMAND_CENTROID_SQL = with_warehouse(
    f"SELECT state, CAST({half_up('CAST(sum(lat) * 100000000 AS HUGEINT)', 'count(*) * 10000', 4)} AS DECIMAL(20,4)) "
    f"AS latitud_centro_demanda, "
    f"CAST({half_up('CAST(sum(lng) * 100000000 AS HUGEINT)', 'count(*) * 10000', 4)} AS DECIMAL(20,4)) "
    "AS longitud_centro_demanda, count(*) AS volumen_ventas FROM lines_state GROUP BY 1 "
    "HAVING count(*) > 100 ORDER BY volumen_ventas DESC, state")
REPEAT_RATE_SQL = with_warehouse(
    "SELECT count(*) AS total_clientes, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS "
    f"clientes_recurrentes, {half_up('CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS HUGEINT) * 10000', 'count(*)', 2)} "
    "AS porcentaje_fidelizacion FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS n "
    "FROM lines_person GROUP BY 1)")
SALES_BY_HOUR_SQL = with_warehouse(
    "SELECT CAST(hour(purchase_date) AS INTEGER) AS hora_dia, count(*) AS volumen_pedidos "
    "FROM fact_sales GROUP BY 1 ORDER BY volumen_pedidos DESC, hora_dia")
_STATE_LOGISTICS = (
    f"SELECT state, count(*) AS total_pedidos, "
    f"{half_up(cents('sum(price)'), 'count(price)', 2)} AS precio_medio, "
    f"{half_up(cents('sum(freight_value)'), 'count(freight_value)', 2)} AS envio_medio, "
    f"{_share()} AS coste_logistico FROM lines_state GROUP BY 1")
STATE_LOGISTICS_SQL = with_warehouse(_STATE_LOGISTICS)
LOGISTICS_DIAGNOSIS_SQL = with_warehouse(
    "SELECT state, total_pedidos, coste_logistico, CASE WHEN coste_logistico > 16 THEN "
    "'revisar transporte' WHEN coste_logistico BETWEEN 13.5 AND 16 THEN 'optimizable' ELSE "
    f"'eficiente' END AS diagnostico_logistico FROM ({_STATE_LOGISTICS}) WHERE total_pedidos > 100 "
    "ORDER BY coste_logistico DESC NULLS LAST, state")
_CATEGORY_SUMMARY = (
    "SELECT product_category_name AS categoria, count(*) AS volumen_pedidos, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS ingresos_totales, "
    + _W.format(w=half_up("CAST(sum(product_weight_g) AS HUGEINT)", "count(product_weight_g)", 0))
    + " AS perfil_logistico_medio, "
    f"{half_up('100 * 100 * ' + cents('sum(freight_value)'), cents('sum(freight_value)') + ' + ' + cents('sum(price)'), 2)} AS coste_envio, "
    f"{half_up(cents('sum(price)'), 'count(*)', 2)} AS precio_medio "
    "FROM lines_product GROUP BY 1 HAVING count(*) > 10 ORDER BY ingresos_totales DESC, categoria")
CATEGORY_SUMMARY_SQL = with_warehouse(_CATEGORY_SUMMARY)
REPORT_VIEWS_SQL = CATEGORY_SUMMARY_SQL

SELLER_BUYER_STATE_FLOW_SQL = with_warehouse(
    "SELECT gs.state AS estado_vendedor, l.state AS estado_comprador, count(*) AS numero_ventas, "
    "CAST(sum(l.price) AS DECIMAL(20,2)) AS ingresos, "
    f"{half_up(cents('sum(l.freight_value)'), 'count(l.freight_value)', 2)} AS envio_medio "
    "FROM lines_state l JOIN dim_seller s USING (seller_id) "
    "JOIN dim_geo gs ON gs.zip_code_prefix = s.seller_zip_code_prefix GROUP BY 1, 2")
MONTHLY_SALES_BY_STATE_SQL = with_warehouse(
    "SELECT state AS estado, CAST(year(purchase_date) AS INTEGER) AS anio, "
    "CAST(month(purchase_date) AS INTEGER) AS mes, count(*) AS numero_ventas, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS ingresos_mensuales FROM lines_state GROUP BY 1, 2, 3")
CATEGORY_MONTHLY_RANK_SQL = with_warehouse(
    "SELECT CAST(year(purchase_date) AS INTEGER) AS anio, CAST(month(purchase_date) AS INTEGER) "
    "AS mes, product_category_name AS categoria, CAST(sum(price) AS DECIMAL(20,2)) AS ingresos, "
    "CAST(rank() OVER (PARTITION BY year(purchase_date), month(purchase_date) ORDER BY sum(price) "
    "DESC) AS INTEGER) AS ranking FROM lines_product WHERE purchase_date IS NOT NULL "
    "GROUP BY 1, 2, 3, year(purchase_date), month(purchase_date)")
WEIGHT_CLASS_BY_STATE_SQL = with_warehouse(
    f"SELECT s.state AS estado, {_W.format(w='p.product_weight_g')} AS peso, count(*) AS "
    f"cantidad_pedidos, {_share()} AS porcentaje_envio FROM lines_state s "
    "JOIN dim_product p USING (product_id) GROUP BY 1, 2")
SELLER_REVENUE_SHARE_SQL = with_warehouse(
    "SELECT seller_id, facturacion_total, posicion, "
    f"CAST({half_up('CAST(facturacion_total * 100 AS HUGEINT) * 100 * 10000', 'tot', 4)} AS DECIMAL(20,4)) AS cuota, "
    f"CAST({half_up('CAST(cum * 100 AS HUGEINT) * 100 * 10000', 'tot', 4)} AS DECIMAL(20,4)) AS cuota_acumulada "
    "FROM (SELECT seller_id, facturacion_total, "
    "row_number() OVER (ORDER BY facturacion_total DESC, seller_id) AS posicion, "
    "sum(facturacion_total) OVER (ORDER BY facturacion_total DESC, seller_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, "
    "CAST((SELECT sum(price) FROM fact_sales) * 100 AS HUGEINT) AS tot "
    "FROM (SELECT seller_id, CAST(sum(price) AS DECIMAL(20,2)) AS facturacion_total "
    "FROM fact_sales GROUP BY 1))")
CUSTOMER_ORDER_HISTOGRAM_SQL = with_warehouse(
    "SELECT n AS num_compras, count(*) AS numero_clientes FROM (SELECT customer_unique_id, "
    "count(DISTINCT order_id) AS n FROM lines_person GROUP BY 1) GROUP BY 1 ORDER BY 1")
ZIP_STATE_CONFLICTS_SQL = with_warehouse(
    "SELECT z.zip_code_prefix, z.state, z.muestras, coalesce(g.state = z.state, false) AS elegido "
    "FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS state, "
    "count(*) AS muestras FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL AND "
    "geolocation_state IS NOT NULL GROUP BY 1, 2) z "
    "LEFT JOIN dim_geo g USING (zip_code_prefix) WHERE z.zip_code_prefix IN ("
    "SELECT geolocation_zip_code_prefix FROM raw_geolocation WHERE geolocation_state IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT geolocation_state) > 1)")
CATEGORY_MAPPING_AUDIT_SQL = with_warehouse(
    "SELECT c.product_category_name AS categoria_origen, p.product_category_name AS categoria_final, "
    "count(*) AS productos FROM dim_product_clean c JOIN dim_product p USING (product_id) "
    "GROUP BY 1, 2")

"""Profile queries and business reports over the warehouse.

Conventions, kept from the source reports so numbers stay comparable:

* "lines" (``numero_ventas``, ``total_pedidos``, ``cantidad_pedidos``…) count fact rows;
  "orders" count distinct ``order_id``.
* ``customer_id`` is issued per order; the person is ``customer_unique_id``.
* A line's state is the state of its buyer's zip in the geography dimension.
* Money is summed exactly; means and shares are exact ratios rounded half away
  from zero (``feira.functions.exact.ratio``).

Scale notes. What a report needs of a line's buyer, product and seller is stored with the
line when the warehouse is built, so a report scans the columns it groups by and Spark
combines its sums map-side: a very popular product or a seller with a third of all lines
costs one row per task. Sorted outputs carry their group key as a final
tie-break so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.exact import freight_share, ratio, weight_class, weight_class_of_mean
from feira.operators.warehouse import Warehouse, sales_lines
from feira.plans.workspace import stored




def _count() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- shared building blocks

def buyer_places(wh: Warehouse) -> DataFrame:
    """customer_id → state, lat, lng of the buyer's zip (geography is bounded, so broadcast)."""
    geo = F.broadcast(wh.geo.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                                    "state", "lat", "lng"))
    return wh.customer.select("customer_id", "customer_zip_code_prefix").join(
        geo, "customer_zip_code_prefix", "inner").drop("customer_zip_code_prefix")


def lines_with_state(wh: Warehouse) -> DataFrame:
    """Fact lines with the buyer's state and zip position (stored sales lines if present)."""
    if wh.lines is not None:
        return wh.lines
    return wh.fact.join(buyer_places(wh), "customer_id", "inner")


def lines_with_person(wh: Warehouse) -> DataFrame:
    """Fact lines with the buying person's id (stored sales lines if present)."""
    if wh.lines is not None:
        return wh.lines
    return wh.fact.join(wh.customer.select("customer_id", "customer_unique_id"),
                        "customer_id", "inner")


def lines_with_product(wh: Warehouse, state: bool = False) -> DataFrame:
    """Fact lines with the product's category and weight, and the buyer's state if asked (stored sales lines if present)."""
    if wh.lines is not None:
        return wh.lines
    return (lines_with_state(wh) if state else wh.fact).join(wh.product, "product_id", "inner")


def _money_partials() -> list[Column]:
    """Line count, price sum and count, freight sum and count: additive partial sums."""
    return [_count().alias("n"), F.sum("price").alias("sp"), F.count("price").alias("np"),
            F.sum("freight_value").alias("sf"), F.count("freight_value").alias("nf")]


# ---------------------------------------------------------------- profile queries

def date_range(wh: Warehouse) -> DataFrame:
    """Latest and earliest purchase time over all fact lines."""
    return wh.fact.agg(F.max("purchase_date").alias("ultima_fecha"),
                       F.min("purchase_date").alias("primera_fecha"))


def total_spend(wh: Warehouse) -> DataFrame:
    """Sum of line prices, freight excluded."""
    return wh.fact.agg(F.sum("price").alias("gasto"))


def entity_counts(wh: Warehouse) -> DataFrame:
    """Distinct orders, per-order buyer ids and sellers that have sales."""
    return wh.fact.agg(F.count_distinct("order_id").alias("total_compras"),
                       F.count_distinct("customer_id").alias("total_compradores"),
                       F.count_distinct("seller_id").alias("total_vendedores"))


def price_range(wh: Warehouse) -> DataFrame:
    """Highest and lowest line price."""
    return wh.fact.agg(F.max("price").alias("precio_maximo"),
                       F.min("price").alias("precio_minimo"))


def weight_range(wh: Warehouse) -> DataFrame:
    """Highest and lowest weight over all products, sold or not."""
    return wh.product.agg(F.max("product_weight_g").alias("peso_maximo"),
                          F.min("product_weight_g").alias("peso_minimo"))


# ---------------------------------------------------------------- reports

def monthly_sales(wh: Warehouse) -> DataFrame:
    """Lines and revenue per calendar month of purchase, oldest first."""
    f = wh.fact
    return (f.groupBy(F.year("purchase_date").alias("anio"), F.month("purchase_date").alias("mes"))
            .agg(_count().alias("numero_ventas"), F.sum("price").alias("ingresos_mensuales"))
            .orderBy("anio", "mes"))


def avg_order_value(wh: Warehouse, include_freight: bool = False) -> DataFrame:
    """Mean order value: total price over distinct orders, to 2 places.

    ``include_freight`` adds freight to each order's value.
    """
    value = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0)) if include_freight \
        else F.col("price")
    agg = wh.fact.agg(F.sum(value).alias("s"), F.count_distinct("order_id").alias("n"))
    return agg.select(ratio("s", "n", 2).alias("ticket_medio"))


def seller_totals(wh: Warehouse) -> DataFrame:
    """Per seller with sales: distinct orders and revenue."""
    return wh.fact.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_pedidos"),
        F.sum("price").alias("facturacion_total"))


def top_sellers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k sellers with the most revenue; equal revenue goes to the lower seller id."""
    return seller_totals(wh).orderBy(F.desc("facturacion_total"), "seller_id").limit(k)


def orders_per_seller(wh: Warehouse) -> DataFrame:
    """Distinct orders ÷ all sellers of the dimension (idle ones too), to 4 places."""
    sellers = wh.seller.select(_count()).scalar()
    return wh.fact.agg(F.count_distinct("order_id").alias("o")).select(
        ratio(F.col("o"), sellers, 4).alias("media"))


def category_volume(wh: Warehouse, low: int = 1000, high: int = 5000) -> DataFrame:
    """Lines per category, labelled bajo (< low), alto (> high) or normal."""
    per_cat = lines_with_product(wh).groupBy("product_category_name").agg(_count().alias("numero_ventas"))
    n = F.col("numero_ventas")
    return per_cat.select(
        "product_category_name", "numero_ventas",
        F.when(n < low, "bajo").when(n > high, "alto").otherwise("normal").alias("volumen_ventas"))


def orders_per_person(wh: Warehouse) -> DataFrame:
    """Per person with sales: distinct orders and spend."""
    return lines_with_person(wh).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_compras"),
        F.sum("price").alias("gasto_total"))


def loyal_customers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k people with the most orders among those with more than one."""
    return (orders_per_person(wh).where(F.col("total_compras") > 1)
            .orderBy(F.desc("total_compras"), "customer_unique_id").limit(k))


def customers_by_state(wh: Warehouse) -> DataFrame:
    """Distinct per-order buyer ids with sales, per buyer state."""
    return lines_with_state(wh).groupBy(F.col("state").alias("estado")).agg(
        F.count_distinct("customer_id").alias("numero_clientes"))


def category_rank_by_state(wh: Warehouse) -> DataFrame:
    """Distinct orders per (state, category), ranked within the state; ties share a rank."""
    per = (lines_with_product(wh, state=True)
           .groupBy(F.col("state").alias("estado"), F.col("product_category_name").alias("categoria"))
           .agg(F.count_distinct("order_id").alias("total")))
    w = Window.partitionBy("estado").orderBy(F.desc("total"))
    return per.withColumn("ranking", F.rank().over(w))


def top_categories_per_state(ranked: DataFrame, n: int = 3) -> DataFrame:
    """Rows of the category ranking with rank ≤ n, ties included."""
    return ranked.where(F.col("ranking") <= n)


def _economics() -> list[Column]:
    """Revenue, lines, mean price, mean freight and freight share from partial sums."""
    return [F.col("sp").alias("ingresos_totales"),
            F.col("n").alias("cantidad_pedidos"),
            ratio("sp", "np", 2).alias("precio_medio_producto"),
            ratio("sf", "nf", 2).alias("gasto_envio_medio"),
            freight_share(F.col("sp"), F.col("np"), F.col("sf"), F.col("nf")).alias("porcentaje_envio")]


def weight_class_economics(wh: Warehouse) -> DataFrame:
    """Revenue, lines, mean price, mean freight and freight share per weight class."""
    per = lines_with_product(wh).groupBy(weight_class("product_weight_g").alias("peso")).agg(*_money_partials())
    return per.select("peso", *_economics()).orderBy(F.desc("cantidad_pedidos"), "peso")


def demand_centroid(wh: Warehouse, min_lines: int = 100) -> DataFrame:
    """Per state with more than ``min_lines`` lines: line-weighted mean buyer position."""
    per = lines_with_state(wh).groupBy("state").agg(
        _count().alias("volumen_ventas"), F.sum("lat").alias("slat"), F.sum("lng").alias("slng"))
    return (per.where(F.col("volumen_ventas") > min_lines)
            .select("state",
                    ratio("slat", "volumen_ventas", 4).alias("latitud_centro_demanda"),
                    ratio("slng", "volumen_ventas", 4).alias("longitud_centro_demanda"),
                    "volumen_ventas")
            .orderBy(F.desc("volumen_ventas"), "state"))


def repeat_rate(wh: Warehouse) -> DataFrame:
    """People with sales, people with more than one order, and their percentage."""
    per = orders_per_person(wh)
    agg = per.agg(_count().alias("total_clientes"),
                  F.sum(F.when(F.col("total_compras") > 1, 1).otherwise(0)).alias("clientes_recurrentes"))
    return agg.select("total_clientes", "clientes_recurrentes",
                      ratio(F.col("clientes_recurrentes") * 100, "total_clientes", 2)
                      .alias("porcentaje_fidelizacion"))


def customer_order_histogram(wh: Warehouse) -> DataFrame:
    """How many people placed one, two, three… distinct orders."""
    return (orders_per_person(wh).groupBy(F.col("total_compras").alias("num_compras"))
            .agg(_count().alias("numero_clientes")).orderBy("num_compras"))


def sales_by_hour(wh: Warehouse) -> DataFrame:
    """Lines per hour of day of purchase, busiest first."""
    return (wh.fact.groupBy(F.hour("purchase_date").alias("hora_dia"))
            .agg(_count().alias("volumen_pedidos"))
            .orderBy(F.desc("volumen_pedidos"), "hora_dia"))


def state_logistics(wh: Warehouse) -> DataFrame:
    """Per buyer state: lines, mean price, mean freight and freight cost share."""
    per = lines_with_state(wh).groupBy("state").agg(*_money_partials())
    return state_logistics_from_partials(per)


def state_logistics_from_partials(per: DataFrame) -> DataFrame:
    """Finish the logistics view from per-state sums and counts (also used by streams)."""
    return per.select(
        "state", F.col("n").alias("total_pedidos"),
        ratio("sp", "np", 2).alias("precio_medio"),
        ratio("sf", "nf", 2).alias("envio_medio"),
        freight_share(F.col("sp"), F.col("np"), F.col("sf"), F.col("nf")).alias("coste_logistico"))


def logistics_diagnosis(logistics: DataFrame, min_lines: int = 100,
                        low: float = 13.5, high: float = 16) -> DataFrame:
    """Label busy states by freight share: revisar transporte, optimizable or eficiente."""
    share = F.col("coste_logistico")
    label = (F.when(share > high, "revisar transporte")
             .when(share.between(low, high), "optimizable").otherwise("eficiente"))
    return (logistics.where(F.col("total_pedidos") > min_lines)
            .select("state", "total_pedidos", "coste_logistico", label.alias("diagnostico_logistico"))
            .orderBy(F.desc("coste_logistico"), "state"))


def category_summary(wh: Warehouse, min_lines: int = 10) -> DataFrame:
    """Per category with more than ``min_lines`` lines: volume, revenue, weight profile,
    freight share of sums and mean price, highest revenue first."""
    per = lines_with_product(wh).groupBy(F.col("product_category_name").alias("categoria")).agg(
        *_money_partials(), F.sum("product_weight_g").alias("sw"), F.count("product_weight_g").alias("nw"))
    return (per.where(F.col("n") > min_lines)
            .select("categoria", F.col("n").alias("volumen_pedidos"),
                    F.col("sp").alias("ingresos_totales"),
                    weight_class_of_mean(F.col("sw"), F.col("nw")).alias("perfil_logistico_medio"),
                    ratio(F.col("sf") * 100, F.col("sf") + F.col("sp"), 2).alias("coste_envio"),
                    ratio("sp", "n", 2).alias("precio_medio"))
            .orderBy(F.desc("ingresos_totales"), "categoria"))


# ---------------------------------------------------------------- further reports

def seller_buyer_state_flow(wh: Warehouse) -> DataFrame:
    """Lines, revenue and mean freight per (seller state, buyer state) pair."""
    lines = wh.lines if wh.lines is not None else sales_lines(wh)
    per = lines.groupBy(F.col("seller_state").alias("estado_vendedor"), F.col("state").alias("estado_comprador")).agg(
        _count().alias("numero_ventas"), F.sum("price").alias("ingresos"),
        F.sum("freight_value").alias("sf"), F.count("freight_value").alias("nf"))
    return per.select("estado_vendedor", "estado_comprador", "numero_ventas", "ingresos",
                      ratio("sf", "nf", 2).alias("envio_medio"))


def monthly_sales_by_state(wh: Warehouse) -> DataFrame:
    """Lines and revenue per buyer state and calendar month of purchase."""
    return (lines_with_state(wh)
            .groupBy(F.col("state").alias("estado"), F.year("purchase_date").alias("anio"),
                     F.month("purchase_date").alias("mes"))
            .agg(_count().alias("numero_ventas"), F.sum("price").alias("ingresos_mensuales")))


def category_monthly_rank(wh: Warehouse) -> DataFrame:
    """Revenue per category and month, ranked within the month; ties share a rank."""
    per = (lines_with_product(wh).where(F.col("purchase_date").isNotNull())
           .groupBy(F.year("purchase_date").alias("anio"), F.month("purchase_date").alias("mes"),
                    F.col("product_category_name").alias("categoria"))
           .agg(F.sum("price").alias("ingresos")))
    w = Window.partitionBy("anio", "mes").orderBy(F.desc("ingresos"))
    return per.withColumn("ranking", F.rank().over(w))


def weight_class_by_state(wh: Warehouse) -> DataFrame:
    """Lines and freight share per (buyer state, weight class)."""
    per = (lines_with_product(wh, state=True)
           .groupBy("state", weight_class("product_weight_g").alias("peso")).agg(*_money_partials()))
    return per.select(F.col("state").alias("estado"), "peso", F.col("n").alias("cantidad_pedidos"),
                      freight_share(F.col("sp"), F.col("np"), F.col("sf"), F.col("nf"))
                      .alias("porcentaje_envio"))


def seller_revenue_share(wh: Warehouse) -> DataFrame:
    """Each seller's share of revenue and the running share from the largest seller down.

    The running sum is a distributed prefix sum: sellers are range-partitioned in
    ranking order, each partition is summed, the (few) partition totals are
    prefix-summed, and each partition then adds its offset to a local running sum.
    No single task ever holds all sellers.
    """
    per = wh.fact.groupBy("seller_id").agg(F.sum("price").alias("facturacion_total"))
    total = wh.fact.select(F.sum("price")).scalar()
    order = [F.desc("facturacion_total"), F.asc("seller_id")]
    parts = max(1, per.sparkSession.sparkContext.defaultParallelism)
    # Both sides below must see one and the same partitioning, so the partitioned sellers are stored.
    ranged = stored(per.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    offsets = (ranged.groupBy("_part").agg(F.sum("facturacion_total").alias("_sum"),
                                           _count().alias("_n"))
               .select("_part",
                       F.coalesce(F.sum("_sum").over(Window.orderBy("_part").rowsBetween(
                           Window.unboundedPreceding, -1)), F.lit(0)).alias("_rev_before"),
                       F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
                           Window.unboundedPreceding, -1)), F.lit(0)).alias("_n_before")))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.select("*", F.sum("facturacion_total").over(local).alias("_cum"),
                               F.row_number().over(Window.partitionBy("_part").orderBy(*order))
                               .alias("_pos"))
    out = with_local.join(F.broadcast(offsets), "_part", "inner")
    cum = F.col("_cum") + F.col("_rev_before")
    return out.select(
        "seller_id", "facturacion_total",
        (F.col("_pos") + F.col("_n_before")).cast("bigint").alias("posicion"),
        ratio(F.col("facturacion_total") * 100, total, 4).alias("cuota"),
        ratio(cum * 100, total, 4).alias("cuota_acumulada"))


def zip_state_conflicts(raw_geolocation: DataFrame, geo: DataFrame) -> DataFrame:
    """Zips whose samples carry two or more states, each state's samples, and the kept one."""
    z, s = F.col("geolocation_zip_code_prefix"), F.col("geolocation_state")
    per = (raw_geolocation.where(z.isNotNull() & s.isNotNull())
           .groupBy(z.alias("zip_code_prefix"), s.alias("state"))
           .agg(_count().alias("muestras")))
    conflicting = (per.groupBy("zip_code_prefix").agg(_count().alias("_states"))
                   .where("_states > 1").select("zip_code_prefix"))
    kept = geo.select("zip_code_prefix", F.col("state").alias("_kept"))
    return (per.join(conflicting, "zip_code_prefix", "left_semi")
            .join(kept, "zip_code_prefix", "left")
            .select("zip_code_prefix", "state", "muestras",
                    F.coalesce(F.col("_kept") == F.col("state"), F.lit(False)).alias("elegido")))


def category_mapping_audit(clean_products: DataFrame, final_products: DataFrame) -> DataFrame:
    """How each cleaned category maps to its final category, with product counts."""
    final = final_products.select("product_id", F.col("product_category_name").alias("categoria_final"))
    return (clean_products.select("product_id", F.col("product_category_name").alias("categoria_origen"))
            .join(final, "product_id", "inner")
            .groupBy("categoria_origen", "categoria_final")
            .agg(_count().alias("productos")))

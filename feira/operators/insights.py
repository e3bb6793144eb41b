"""Reports on payments, deliveries, reviews and buyers' loyalty.

Percentages and means are rounded half away from zero from exact sums. Rows of payments and reviews
that are equal in every column are one payment or review, since exports repeat rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.exact import freight_share, ratio
from feira.operators.reports import demand_centroid, lines_with_product, lines_with_state
from feira.operators.warehouse import Warehouse
from feira.plans.workspace import stored
from feira.sources.feeds import drop_position

MONEY = "decimal(20,2)"


def _percent(part: Column, whole: Column) -> Column:
    return ratio(part * 100, whole, 2)


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's lines cost beside what was paid for it, and whether that balances.

    ``lines`` holds one row per order line. An order found on one side only has NULL on the other.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    amount = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    due = lines.groupBy("order_id").agg(F.sum(amount).cast(MONEY).alias("importe"))
    paid = (drop_position(payments).distinct().groupBy("order_id")
            .agg(F.sum(F.coalesce("payment_value", zero)).cast(MONEY).alias("pagado")))
    nothing = F.lit(0).cast(MONEY)
    gap = (F.coalesce("pagado", nothing) - F.coalesce("importe", nothing)).cast(MONEY)
    verdict = (F.when(F.col("importe").isNull(), "sin lineas").when(F.col("pagado").isNull(), "sin pago")
               .when(gap == 0, "cuadra").when(gap < 0, "falta").otherwise("sobra"))
    return due.join(paid, "order_id", "full").select(
        "order_id", "importe", "pagado", gap.alias("diferencia"), verdict.alias("resultado"))


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each payment type's share of a purchase month's payments and value, with mean installments.

    ``orders`` holds one row per order. Payments of unknown or undated orders are in the NULL month.
    """
    dated = orders.select("order_id", F.year("order_purchase_timestamp").alias("anio"),
                          F.month("order_purchase_timestamp").alias("mes"))
    own = drop_position(payments).distinct().groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"),
        F.sum("payment_installments").alias("si"), F.count("payment_installments").alias("ni"))

    def total(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("v").cast(MONEY).alias("v"),
                                     F.sum("si").alias("si"), F.sum("ni").alias("ni"))
    per = total(own.join(dated, "order_id", "left"), "anio", "mes", "payment_type")
    month = total(per, "anio", "mes").select(*(F.col(c).alias(f"m_{c}") for c in ("anio", "mes", "n", "v", "si", "ni")))
    same = F.col("anio").eqNullSafe(F.col("m_anio")) & F.col("mes").eqNullSafe(F.col("m_mes"))
    return per.join(month, same).select(
        "anio", "mes", "payment_type", F.col("n").alias("pagos"),
        _percent(F.col("n"), F.col("m_n")).alias("porcentaje_pagos"), F.col("v").alias("valor"),
        _percent(F.col("v"), F.col("m_v")).alias("porcentaje_valor"),
        ratio("si", "ni", 2).alias("cuotas_medias"), ratio("m_si", "m_ni", 2).alias("cuotas_medias_mes"))


def review_score_by_category(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    """Mean review score and share of scores of 2 or less, per category of the reviewed orders.

    A review counts once in every category that its order has lines in.
    """
    per_order = (drop_position(reviews).distinct().where("review_score IS NOT NULL").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("s"),
                      F.count_if(F.col("review_score") <= 2).alias("low")))
    categories = lines_with_product(wh).select("order_id", F.col("product_category_name").alias("categoria")).distinct()
    per = categories.join(per_order, "order_id").groupBy("categoria").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("low").alias("low"))
    return per.select("categoria", F.col("n").alias("resenas"), ratio("s", "n", 2).alias("puntuacion_media"),
                      _percent(F.col("low"), F.col("n")).alias("porcentaje_bajas"))


def delivery_delay_by_state(orders: DataFrame, customer: DataFrame, geo: DataFrame) -> DataFrame:
    """Mean calendar days to delivery, promised and late, per buyer state; ``orders`` has one row per order."""
    bought, due, came = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date"))
    done = orders.where("order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL")
    days = done.select("customer_id", F.datediff(came, bought).alias("took"), F.datediff(due, bought).alias("promised"),
                       F.datediff(came, due).alias("late"))
    states = customer.join(geo, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix")).select("customer_id", "state")
    per = days.join(states, "customer_id").groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in ("took", "promised", "late")),
        F.count_if(F.col("late") > 0).alias("after"))
    return per.select(F.col("state").alias("estado"), F.col("n").alias("pedidos_entregados"),
                      ratio("took", "n", 2).alias("dias_entrega"), ratio("promised", "n", 2).alias("dias_estimados"),
                      ratio("late", "n", 2).alias("dias_retraso"), _percent(F.col("after"), F.col("n")).alias("porcentaje_tarde"))


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each month's first-time buyers with a second order within 3, 6 and 12 months.

    NULL where the sales end before the month could be followed that long.
    """
    orders = (wh.fact.where("purchase_date IS NOT NULL").groupBy("customer_id", "order_id")
              .agg(F.min("purchase_date").alias("at")).join(wh.customer, "customer_id")
              .groupBy("customer_unique_id", "order_id").agg(F.min("at").alias("at")))
    first_two = orders.groupBy("customer_unique_id").agg(
        F.min(F.struct("at", "order_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = (orders.join(first_two.where("n > 1"), "customer_unique_id").where("order_id <> first.order_id")
             .groupBy("customer_unique_id").agg(F.min("at").alias("second")))
    people = first_two.join(later, "customer_unique_id", "left").select(F.col("first.at").alias("at"), "second")
    spans = (3, 6, 12)
    until = {k: F.col("at") + F.make_ym_interval(F.lit(0), F.lit(k)) for k in spans}
    per = people.groupBy(F.trunc("at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("second") <= until[k]).alias(f"k{k}") for k in spans))
    last = wh.fact.select(F.trunc(F.max("purchase_date"), "month")).scalar()
    return per.select(
        F.year("month").alias("anio"), F.month("month").alias("mes"), F.col("n").alias("compradores_nuevos"),
        *(F.when(F.add_months("month", k) < last, _percent(F.col(f"k{k}"), F.col("n"))).alias(f"porcentaje_{k}m") for k in spans))


def seller_freight_outliers(wh: Warehouse, factor: int = 2) -> DataFrame:
    """Sellers whose freight share is more than ``factor`` times that of all sellers in their state."""
    sums = ("n", "sp", "np", "sf", "nf")
    per = wh.fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").cast(MONEY).alias("sp"), F.count("price").alias("np"),
        F.sum("freight_value").cast(MONEY).alias("sf"), F.count("freight_value").alias("nf"))
    states = wh.seller.join(wh.geo, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select("seller_id", F.col("state").alias("estado"))
    placed = per.join(states, "seller_id")
    share = lambda p="": freight_share(*(F.col(p + c) for c in sums[1:]))
    whole = placed.groupBy("estado").agg(*(F.sum(c).cast(MONEY if c[0] == "s" else "bigint").alias("e_" + c) for c in sums))
    return (placed.join(whole.select("estado", share("e_").alias("porcentaje_estado")), "estado")
            .select("seller_id", "estado", F.col("n").alias("lineas"), share().cast(MONEY).alias("porcentaje_envio"),
                    F.col("porcentaje_estado").cast(MONEY).alias("porcentaje_estado"))
            .where(F.col("porcentaje_envio") > F.col("porcentaje_estado") * factor))


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column with ``below``, the number of rows with a smaller one; NULL is the smallest.

    A distributed prefix sum: values are range-partitioned and stored, and each partition adds the
    rows of the partitions before it, so no task holds all values.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").agg(F.sum("n").alias("all")).select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(F.broadcast(offsets), "part")
            .select("value", (F.col("inside") + F.col("offset")).alias("below")))


def loyalty_scores(wh: Warehouse) -> DataFrame:
    """Every buyer's latest purchase, orders and spend, each scored from 1 to 5 against all buyers."""
    per_id = wh.fact.groupBy("customer_id", "order_id").agg(F.max("purchase_date").alias("at"), F.sum("price").alias("sp"))
    people = stored(per_id.join(wh.customer, "customer_id").groupBy("customer_unique_id").agg(
        F.max("at").alias("ultima_compra"), F.count_distinct("order_id").alias("num_compras"), F.sum("sp").cast(MONEY).alias("gasto_total")))
    n = people.count()
    out = people
    for column, score in (("ultima_compra", "recencia"), ("num_compras", "frecuencia"), ("gasto_total", "valor")):
        ranks = rows_below(people, column)
        out = out.join(ranks, F.col(column).eqNullSafe(F.col("value"))).withColumn(
            score, (F.lit(1) + F.expr(f"5 * below div {max(n, 1)}")).cast("int")).drop("value", "below")
    return out


def seller_scorecard(wh: Warehouse, lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, late shipping, cancelled orders and review scores of every seller with sales.

    ``lines`` and ``orders`` hold one raw row per order line and per order. A review counts once for
    each seller in its order.
    """
    scores = (drop_position(reviews).distinct().groupBy("order_id")
              .agg(F.count("review_score").alias("reviews"), F.sum("review_score").alias("score")))
    limits = lines.select("order_id", "order_item_id", "shipping_limit_date")
    known = orders.select("order_id", "order_status", "order_delivered_carrier_date")
    shipped = (wh.fact.select("seller_id", "order_id", "order_item_id", "price")
               .join(limits, ["order_id", "order_item_id"]).join(known, "order_id"))
    sent = F.col("order_delivered_carrier_date")
    per_order = shipped.groupBy("seller_id", "order_id").agg(
        F.sum("price").alias("sp"), F.count(sent).alias("sent"),
        F.count_if(sent > F.col("shipping_limit_date")).alias("late"),
        F.max((F.col("order_status") == "canceled").cast("int")).alias("canceled"))
    per = per_order.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("sp").cast(MONEY).alias("facturacion_total"),
        *(F.sum(c).alias(c) for c in ("sent", "late", "canceled", "score")),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("resenas"))
    return per.select(
        "seller_id", "pedidos", "facturacion_total", _percent(F.col("late"), F.col("sent")).alias("porcentaje_tarde"),
        _percent(F.col("canceled"), F.col("pedidos")).alias("porcentaje_cancelado"), "resenas",
        ratio("score", "resenas", 2).alias("puntuacion_media"))


EARTH_KM = 6371


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    a, b = F.radians(lat_a.cast("double")), F.radians(lat_b.cast("double"))
    turn = F.radians(lng_b.cast("double")) - F.radians(lng_a.cast("double"))
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def warehouse_site_distances(wh: Warehouse) -> DataFrame:
    """Mean distance from sellers to buyers now, and from each busy state's demand centre to its buyers."""
    routes = lines_with_state(wh).groupBy("state", "lat", "lng", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    sellers = wh.seller.join(wh.geo, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "seller_id", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    centres = demand_centroid(wh).drop("volumen_ventas")
    here = (F.col("lat"), F.col("lng"))
    now = distance_km(F.col("from_lat"), F.col("from_lng"), *here)
    then = distance_km(F.col("latitud_centro_demanda"), F.col("longitud_centro_demanda"), *here)
    return routes.join(sellers, "seller_id").join(centres, "state").groupBy("state").agg(
        F.sum("n").alias("volumen_ventas"), (F.sum(now * F.col("n")) / F.sum("n")).alias("km_actual"),
        (F.sum(then * F.col("n")) / F.sum("n")).alias("km_centro"))

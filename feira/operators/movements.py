"""How prices, deliveries and purchases move: over time, between zips and across all totals."""

from __future__ import annotations

from functools import reduce
from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.exact import ratio
from feira.operators.insights import MONEY, distance_km
from feira.operators.reports import lines_with_product, lines_with_state
from feira.operators.warehouse import Warehouse
from feira.plans.workspace import stored
from feira.sources.feeds import drop_position


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone is."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000 + (seconds * 1_000_000).cast("long")


def price_changes(wh: Warehouse) -> DataFrame:
    """Each dated line's price beside the price at the product's previous time of sale.

    Where several lines share the previous time, the lowest price counts. Lines are dealt by
    ranges of product and time, so a product with very many sales spans several tasks; the last
    sale of each range is then handed to the next one.
    """
    sale = F.struct(_micros(F.col("purchase_date")).alias("at"), (-F.col("price")).alias("minus"), "purchase_date", "price")
    lines = wh.fact.where("purchase_date IS NOT NULL").select("order_id", "order_item_id", "product_id", "purchase_date", "price", sale.alias("_sale"))
    ranges = stored(lines.repartitionByRange("product_id", "purchase_date").withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy("_part", "product_id").orderBy("_sale.at").rangeBetween(Window.unboundedPreceding, -1)
    last = ranges.groupBy("_part").agg(F.max(F.struct("product_id", "_sale")).alias("_last"))
    handed = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_handed"))
    own = F.max("_sale").over(earlier)
    before = F.coalesce("_own", F.when(F.col("_handed.product_id") == F.col("product_id"), F.col("_handed._sale")))
    known = ranges.withColumn("_own", own).join(F.broadcast(handed), "_part").withColumn("_before", before)
    change = (F.col("price") - F.col("_before.price")).cast(MONEY)
    return known.select(
        "order_id", "order_item_id", "product_id", "purchase_date", "price",
        F.col("_before.purchase_date").alias("fecha_anterior"), F.col("_before.price").alias("precio_anterior"),
        change.alias("cambio"), ratio(change * 100, "_before.price", 2).alias("porcentaje_cambio"))


def orders_in_transit(orders: DataFrame, customer: DataFrame, geo: DataFrame) -> DataFrame:
    """Orders under way to buyers on each day, per buyer state; ``orders`` has one row per order.

    An order is under way from the carrier's day to the delivery's, or to the last day known. Only its
    first and last day are counted up; a running sum over the days gives the rest.
    """
    states = customer.join(F.broadcast(geo), F.col("customer_zip_code_prefix") == F.col("zip_code_prefix")).select("customer_id", "state")
    sent, came = (F.to_date(c) for c in ("order_delivered_carrier_date", "order_delivered_customer_date"))
    all_sent = orders.select("customer_id", "order_status", sent.alias("sent"), came.alias("came")).where("sent IS NOT NULL").join(states, "customer_id")
    latest = all_sent.select(F.greatest(F.max("sent"), F.max("came"))).scalar()
    under_way = all_sent.where("came >= sent OR came IS NULL AND order_status <> 'delivered'")
    both = F.array(F.struct(F.col("sent").alias("dia"), F.lit(1).alias("n")), F.struct(F.date_add(F.coalesce("came", latest), 1).alias("dia"), F.lit(-1).alias("n")))
    days = under_way.select("state", F.inline(both)).groupBy("state", "dia").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("state").orderBy("dia")
    spans = days.select("state", "dia", F.sum("n").over(order).alias("en_camino"), F.lead("dia").over(order).alias("next")).where("en_camino > 0")
    return spans.select(F.col("state").alias("estado"), F.explode(F.sequence("dia", F.date_sub("next", 1))).alias("dia"), "en_camino")


def seller_cancellation_watch(items: DataFrame, orders: DataFrame, min_rises: int = 1) -> DataFrame:
    """Sellers whose share of cancelled orders rises month over month, one row for each unbroken run.

    ``items`` and ``orders`` have one row per key. A month is compared with the calendar month before;
    one without orders ends a run. Orders are counted up per seller and month before any window, so a
    seller's rows there are as few as the months.
    """
    month = F.trunc("order_purchase_timestamp", "month").alias("mes")
    dated = orders.select("order_id", month, (F.col("order_status") == "canceled").cast("long").alias("cancelled")).where("mes IS NOT NULL")
    sold = items.select("seller_id", "order_id").distinct().join(dated, "order_id")
    months = sold.groupBy("seller_id", "mes").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("cancelled"), F.lit(0)).alias("c"))
    order = Window.partitionBy("seller_id").orderBy("mes")
    before = F.lag(F.struct("mes", "n", "c")).over(order)
    rises = (F.add_months("_before.mes", 1) == F.col("mes")) & (F.col("c") * F.col("_before.n") > F.col("_before.c") * F.col("n"))
    run = F.count_if(~F.coalesce("_rises", F.lit(False))).over(order)
    runs = months.withColumn("_before", before).withColumn("_rises", rises).withColumn("_run", run)
    ends = runs.groupBy("seller_id", "_run").agg(
        F.min(F.struct("mes", "n", "c")).alias("first"), F.max(F.struct("mes", "n", "c")).alias("last"), (F.count(F.lit(1)) - 1).cast("int").alias("subidas"))
    share = lambda end: ratio(F.col(f"{end}.c") * 100, f"{end}.n", 2)
    return ends.where(F.col("subidas") >= max(min_rises, 1)).select(
        "seller_id", F.col("first.mes").alias("desde"), F.col("last.mes").alias("hasta"), "subidas",
        share("first").alias("porcentaje_desde"), share("last").alias("porcentaje_hasta"))


def sales_cube(wh: Warehouse) -> DataFrame:
    """Lines, revenue and people by buyer state, category and month, with every subtotal.

    Lines are summed per person first, so the eight ways to total them up work on fewer rows.
    """
    keys = [F.col("state").alias("estado"), F.col("product_category_name").alias("categoria"), F.trunc("purchase_date", "month").alias("mes")]
    people = lines_with_product(wh, state=True) if wh.lines is not None else lines_with_product(wh, state=True).join(wh.customer.select("customer_id", "customer_unique_id"), "customer_id")
    per_person = people.groupBy(*keys, "customer_unique_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"))
    cube = per_person.cube("estado", "categoria", "mes").agg(
        *(F.grouping(k).cast("boolean").alias(f"total_{k}") for k in ("estado", "categoria", "mes")),
        F.sum("n").alias("numero_ventas"), F.sum("sp").cast(MONEY).alias("ingresos"), F.count_distinct("customer_unique_id").alias("personas"))
    return cube.where("numero_ventas > 0").select(
        "estado", "categoria", F.year("mes").alias("anio"), F.month("mes").alias("mes"),
        "total_estado", "total_categoria", "total_mes", "numero_ventas", "ingresos", "personas")


def fact_orders(wh: Warehouse, orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per sold order: buyer, lines, payments, delivery and reviews; ``orders`` has one row per order.

    Payments and reviews are summed per order before they meet the lines, so neither multiplies the other.
    """
    people = wh.customer.select("customer_id", "customer_unique_id")
    lines = lines_with_state(wh) if wh.lines is not None else lines_with_state(wh).join(people, "customer_id")
    sold = lines.groupBy("order_id").agg(
        *(F.any_value(c).alias(c) for c in ("customer_id", "customer_unique_id", "state", "purchase_date")),
        F.count(F.lit(1)).alias("lineas"), F.count_distinct("seller_id").alias("vendedores"),
        F.sum("price").cast(MONEY).alias("precio_total"), F.sum("freight_value").cast(MONEY).alias("envio_total"))
    paid = drop_position(payments).distinct().groupBy("order_id").agg(
        F.sum(F.coalesce("payment_value", F.lit(0).cast("decimal(10,2)"))).cast(MONEY).alias("pagado"))
    scored = drop_position(reviews).distinct().where("review_score IS NOT NULL").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("resenas"), F.sum("review_score").alias("_score"))
    sent = orders.select("order_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date")
    joined = sold.join(sent, "order_id").join(paid, "order_id", "left").join(scored, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "customer_unique_id", F.col("state").alias("estado"), "order_status", "purchase_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "lineas", "vendedores", "precio_total", "envio_total",
        "pagado", F.coalesce("resenas", F.lit(0)).alias("resenas"), ratio("_score", "resenas", 2).alias("puntuacion_media"))


#: Edge of the cells in which near sellers are looked for, in earth radii: from about 12 km up to the whole earth.
CELLS = (1 / 512, 1 / 128, 1 / 32, 1 / 8, 1 / 2, 5)


def _cell(edge: float, shift: float = 0) -> list[Column]:
    """The cube of space that lat and lng are in, so that neither poles nor the date line need care."""
    a, b = F.radians(F.col("lat").cast("double")), F.radians(F.col("lng").cast("double"))
    return [F.floor(x / edge + shift).alias(n) for n, x in (("x", F.cos(a) * F.cos(b)), ("y", F.cos(a) * F.sin(b)), ("z", F.sin(a)))]


def _two_nearest(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """The two sellers closest to each buyer zip within a category, as an array of (km, seller_id).

    A buyer looks into its own cell and those on its nearer sides. A seller elsewhere is farther away than
    half a cell's edge, so two that are closer than that are the right ones. Zips without two go on to larger
    cells; the largest hold everyone. A cell's sellers are one array, of which each buyer takes two at most,
    so the pairs of buyers and sellers are never shuffled.
    """
    found = []
    two = lambda sellers: F.slice(F.array_sort(sellers), 1, 2)
    for edge in CELLS:
        # A straight line of half the edge's length is the chord of this arc.
        reach = float("inf") if edge == CELLS[-1] else 2 * 6371 * asin(edge / 4) * (1 - 1e-9)
        around = buyers.select("zip", "categoria", "lat", "lng", *_cell(edge, -0.5))
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.array(F.col(axis), F.col(axis) + 1)))
        there = sellers.groupBy("categoria", *_cell(edge)).agg(F.collect_list(F.struct("seller_id", "lat", "lng")).alias("_there"))
        away = F.transform("_there", lambda s: F.struct(distance_km(s["lat"], s["lng"], F.col("lat"), F.col("lng")).alias("km"), s["seller_id"].alias("seller_id")))
        near = around.join(there, ["categoria", "x", "y", "z"]).select("zip", "categoria", two(F.filter(away, lambda s: s["km"] < reach)).alias("_near"))
        both = near.where(F.size("_near") > 0).groupBy("zip", "categoria").agg(two(F.flatten(F.collect_list("_near"))).alias("nearest"))
        done = stored(both if edge == CELLS[-1] else both.where(F.size("nearest") == 2))
        found.append(done)
        buyers = buyers.join(done, ["zip", "categoria"], "left_anti")
    return reduce(DataFrame.unionAll, found)


def nearest_alternative_seller(wh: Warehouse) -> DataFrame:
    """For each buyer zip, category and seller used: the closest other seller of the category, with both distances."""
    lines = wh.lines if wh.lines is not None else lines_with_product(wh, state=True).join(wh.customer, "customer_id")
    used = stored(lines.groupBy(F.col("customer_zip_code_prefix").alias("zip"), F.col("product_category_name").alias("categoria"), "seller_id", "lat", "lng")
                  .agg(F.count(F.lit(1)).alias("lineas")))
    places = F.broadcast(wh.geo.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng")))
    homes = wh.seller.join(places, "seller_zip_code_prefix").select("seller_id", "_lat", "_lng")
    # Of sellers at one place only the two lowest ids can be an answer.
    active = used.select("categoria", "seller_id").distinct().join(homes, "seller_id")
    rank = F.row_number().over(Window.partitionBy("categoria", "_lat", "_lng").orderBy("seller_id"))
    sellers = active.withColumn("_rank", rank).where("_rank <= 2").select("categoria", "seller_id", F.col("_lat").alias("lat"), F.col("_lng").alias("lng"))
    nearest = _two_nearest(used.select("zip", "categoria", "lat", "lng").distinct(), stored(sellers))
    other = F.get(F.filter("nearest", lambda s: s["seller_id"] != F.col("seller_id")), 0)
    joined = used.join(homes, "seller_id").join(nearest, ["zip", "categoria"]).withColumn("_other", other)
    return joined.select(
        F.col("zip").alias("zip_comprador"), "categoria", "seller_id", "lineas",
        distance_km(F.col("_lat"), F.col("_lng"), F.col("lat"), F.col("lng")).alias("km_actual"),
        F.col("_other.seller_id").alias("otro_vendedor"), F.col("_other.km").alias("km_otro"))

"""Building the warehouse: four dimensions and the order-line fact from staged feeds.

All functions are lazy DataFrame transformations; nothing runs until a caller
writes or collects. They take *staged* feeds, where each keyed feed already holds
one row per key (``feira.sources.feeds.stage_feeds``); ``build_warehouse`` stages
raw feeds itself when asked. Dimension rules skip offending rows; the fact's
money rules fail the load instead (``feira.operators.quality.assert_fact_sound``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.exact import ratio
from feira.sources.feeds import stage_feeds
from feira.sources.schemas import WAREHOUSE_SCHEMAS

GENERAL = "General"
ZIP_MIN, ZIP_MAX = 0, 99999
LAT_LIMIT, LNG_LIMIT = 90, 180


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables. ``product`` is the final, translated product dimension.

    ``lines``, when present, is the stored sales lines table (``sales_lines``):
    the fact with each line's person, buyer state and position, category, weight
    and seller state already joined, so reports by any of these need no join of
    the fact with a dimension.
    """

    geo: DataFrame
    customer: DataFrame
    product: DataFrame
    seller: DataFrame
    fact: DataFrame
    lines: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_geo": self.geo, "dim_customer": self.customer,
                "dim_product": self.product, "dim_seller": self.seller,
                "fact_sales": self.fact}


def typed(df: DataFrame, table: str) -> DataFrame:
    """Project a DataFrame onto a warehouse table's declared columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in WAREHOUSE_SCHEMAS[table].fields])


def geo_groups(raw_geolocation: DataFrame) -> DataFrame:
    """Sample count and coordinate sums per (zip, state), every sample counted.

    This is the additive part of the geography: partial sums of two batches can be
    added, which is how a second batch of samples is merged.
    """
    return (raw_geolocation
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                     F.col("geolocation_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("geolocation_lat").alias("sum_lat"),
                 F.sum("geolocation_lng").alias("sum_lng")))


def dim_geo_from_groups(groups: DataFrame) -> DataFrame:
    """Pick one valid (zip, state) group per zip: most samples, then lowest state."""
    g = groups.select(
        "zip_code_prefix", "state", "n",
        ratio(F.col("sum_lat"), F.col("n"), 8).alias("lat"),
        ratio(F.col("sum_lng"), F.col("n"), 8).alias("lng"))
    valid = g.where(
        F.col("zip_code_prefix").between(ZIP_MIN, ZIP_MAX)
        & F.col("state").isNotNull()
        & F.col("lat").between(-LAT_LIMIT, LAT_LIMIT)
        & F.col("lng").between(-LNG_LIMIT, LNG_LIMIT))
    best = (valid.groupBy("zip_code_prefix")
            .agg(F.min_by(F.struct("state", "lat", "lng"),
                          F.struct(-F.col("n"), F.col("state"))).alias("g")))
    return typed(best.select("zip_code_prefix", "g.state", "g.lat", "g.lng"), "dim_geo")


def dim_geo(raw_geolocation: DataFrame) -> DataFrame:
    """Zip geography: mean position of every sample of the kept (zip, state) group.

    Means are exact and rounded half away from zero to 8 places before the range
    check. Longitudes beyond ±100 are kept (the column is decimal(11,8)).
    """
    return dim_geo_from_groups(geo_groups(raw_geolocation))


def dim_product_clean(products: DataFrame) -> DataFrame:
    """Staged products: NULL category becomes 'General'; weight must be NULL or > 0."""
    return typed(
        products.where(F.col("product_weight_g").isNull() | (F.col("product_weight_g") > 0))
         .select("product_id",
                 F.coalesce("product_category_name", F.lit(GENERAL)).alias("product_category_name"),
                 "product_weight_g"),
        "dim_product")


def _match_key(col: str, collation: str | None) -> F.Column:
    """The text used to match categories: exact by default, or under a Spark collation
    such as ``UNICODE_CI_AI`` (case- and accent-insensitive)."""
    return F.collate(F.col(col), collation) if collation else F.col(col)


def translation_lookup(raw_translation: DataFrame, collation: str | None = None) -> DataFrame:
    """One English name per source category: the smallest non-NULL one (binary order)."""
    return (raw_translation.where(F.col("product_category_name_english").isNotNull())
            .groupBy(_match_key("product_category_name", collation).alias("_key"))
            .agg(F.min(F.collate(F.col("product_category_name_english"), "UTF8_BINARY"))
                 .alias("_english")))


def translate_categories(products: DataFrame, raw_translation: DataFrame,
                         collation: str | None = None) -> DataFrame:
    """Replace a category with its English name where the translation has one.

    Categories are matched exactly (binary) unless a ``collation`` is given. A
    category without a match, such as one already in English, is left as it is.
    """
    lookup = translation_lookup(raw_translation, collation)
    joined = products.join(lookup, _match_key("product_category_name", collation) == F.col("_key"),
                           "left")
    return typed(joined.withColumn(
        "product_category_name",
        F.coalesce(F.col("_english"), F.col("product_category_name"))), "dim_product")


def fallback_categories(products: DataFrame, raw_translation: DataFrame,
                        collation: str | None = None) -> DataFrame:
    """Any category that is not an English name becomes 'General'.

    Follows SQL ``NOT IN`` semantics: if the English-name column holds a NULL,
    nothing changes, and a NULL category is never changed. Names compare exactly
    unless a ``collation`` is given.
    """
    english = F.col("product_category_name_english")
    names = (raw_translation.where(english.isNotNull())
             .select(_match_key("product_category_name_english", collation).alias("_key"))
             .distinct().withColumn("_known", F.lit(True)))
    list_has_null = raw_translation.select(
        F.coalesce(F.max(english.isNull()), F.lit(False))).scalar()
    cat = F.col("product_category_name")
    joined = products.join(names, _match_key("product_category_name", collation) == F.col("_key"),
                           "left")
    final = (F.when(list_has_null | cat.isNull() | F.col("_known").isNotNull(), cat)
             .otherwise(F.lit(GENERAL)))
    return typed(joined.withColumn("product_category_name", final), "dim_product")


def dim_product(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """The final product dimension: clean, translate, then fall back to 'General'."""
    clean = dim_product_clean(raw_products)
    return fallback_categories(translate_categories(clean, raw_translation), raw_translation)


def dim_customer(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Staged per-order buyer ids with a person id and a zip known to the geography.

    The geography has at most one row per zip prefix (0..99999), so its zips are
    broadcast: the customers, one row per order and concentrated in a few zips, are
    filtered where they lie instead of being shuffled by zip.
    """
    c = customers
    zips = F.broadcast(geo.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix")))
    kept = (c.where(F.col("customer_unique_id").isNotNull())
            .join(zips, "customer_zip_code_prefix", "left_semi"))
    return typed(kept, "dim_customer")


def dim_seller(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Staged sellers whose zip is a known geography zip; idle sellers included.

    The geography's zips (at most 100,000) are broadcast.
    """
    s = sellers
    zips = F.broadcast(geo.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix")))
    return typed(s.join(zips, "seller_zip_code_prefix", "left_semi"), "dim_seller")


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines with their order's buyer and purchase time; unknown orders dropped."""
    orders = orders.select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchase_date"))
    return items.join(orders, "order_id", "inner")


def known_orders(orders: DataFrame, customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Staged orders whose buyer is in the customer dimension, with the buyer's person id,
    state and zip position.

    Filtering orders (one row per order) before they meet the order lines means the
    lines, the largest table, are shuffled once, by order id, rather than again by
    buyer id. The geography holds at most one row per zip prefix, so it is broadcast.
    """
    places = F.broadcast(geo.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                                    "state", "lat", "lng"))
    return buyers_orders(orders, customers).join(places, "customer_zip_code_prefix", "inner")


def buyers_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders whose buyer is in the customer dimension, with the buyer's person id and zip."""
    buyers = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return orders.select("order_id", "customer_id",
                         F.col("order_purchase_timestamp").alias("purchase_date")) \
        .join(buyers, "customer_id", "inner")


BUYER_DETAILS = ("customer_unique_id", "customer_zip_code_prefix", "state", "lat", "lng")
LINE_DETAILS = (*BUYER_DETAILS, "product_category_name", "product_weight_g", "seller_state")


def seller_states(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """seller_id and the state of the seller's zip; the geography is broadcast (at most 100,000 zips)."""
    places = F.broadcast(geo.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                                    F.col("state").alias("seller_state")))
    return sellers.join(places, "seller_zip_code_prefix", "inner").select("seller_id", "seller_state")


def fact_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, geo: DataFrame,
               products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Fact lines with what the dimensions say of them (the sales lines table).

    Lines of known orders whose product and seller are known. The dimensions hold one
    row per key, so these joins filter lines and never multiply them. Order status is
    ignored: cancelled orders count as sales. Lines meet their orders last, and the buyer's
    place comes after that, so that the joins before shuffle narrow rows.
    """
    goods = products.select("product_id", "product_category_name", "product_weight_g")
    places = F.broadcast(geo.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                                    "state", "lat", "lng"))
    kept = (items.join(seller_states(sellers, geo), "seller_id", "inner")
            .join(goods, "product_id", "inner")
            .join(buyers_orders(orders, customers), "order_id", "inner")
            .join(places, "customer_zip_code_prefix", "inner"))
    return kept.select(*WAREHOUSE_SCHEMAS["fact_sales"].fieldNames(), *LINE_DETAILS)


def fact_sales(items: DataFrame, orders: DataFrame, customers: DataFrame,
               products: DataFrame, sellers: DataFrame, geo: DataFrame | None = None) -> DataFrame:
    """Order lines whose order, buyer, product and seller are all known.

    Every customer of the dimension has a zip of the geography; without ``geo`` the
    buyer is checked against the customer dimension alone.
    """
    if geo is not None:
        return typed(fact_lines(items, orders, customers, geo, products, sellers), "fact_sales")
    kept = (order_lines(items, orders)
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(sellers.select("seller_id"), "seller_id", "left_semi"))
    return typed(kept, "fact_sales")


def sales_lines(wh: Warehouse) -> DataFrame:
    """Fact lines with the buyer's person, zip, state and position, the product's category and
    weight, and the seller's state.

    Every fact line has its rows in the dimensions and their zips are in the geography, so
    the inner joins keep every line. The geography holds at most one row per zip prefix
    (0..99999), so it is broadcast.
    """
    geo = F.broadcast(wh.geo.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                                    "state", "lat", "lng"))
    buyers = wh.customer.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return (wh.fact.join(buyers, "customer_id", "inner").join(geo, "customer_zip_code_prefix", "inner")
            .join(wh.product, "product_id", "inner").join(seller_states(wh.seller, wh.geo), "seller_id", "inner")
            .select(*WAREHOUSE_SCHEMAS["fact_sales"].fieldNames(), *LINE_DETAILS))


def build_warehouse(feeds: dict[str, DataFrame], staged: bool = True) -> Warehouse:
    """Lazy plan of the whole warehouse from staged feeds (``staged=False`` stages them).

    Translation only renames categories, so it never changes which lines are kept.
    """
    if not staged:
        feeds = stage_feeds(feeds)
    geo = dim_geo(feeds["raw_geolocation"])
    clean = dim_product_clean(feeds["raw_products"])
    product = fallback_categories(
        translate_categories(clean, feeds["raw_translation"]), feeds["raw_translation"])
    customer = dim_customer(feeds["raw_customers"], geo)
    seller = dim_seller(feeds["raw_sellers"], geo)
    lines = fact_lines(feeds["raw_order_items"], feeds["raw_orders"], customer, geo, product, seller)
    return Warehouse(geo=geo, customer=customer, product=product, seller=seller,
                     fact=typed(lines, "fact_sales"), lines=lines)


__all__ = [
    "Warehouse", "typed", "geo_groups", "dim_geo_from_groups", "dim_geo",
    "dim_product_clean", "translation_lookup", "translate_categories",
    "fallback_categories", "dim_product", "dim_customer", "dim_seller", "order_lines",
    "known_orders", "buyers_orders", "seller_states", "fact_lines", "fact_sales", "sales_lines", "build_warehouse",
]

"""Data-quality rules of the warehouse, run as Spark jobs.

The rules are the warehouse's table constraints: value ranges, required columns,
unique keys and references. Each check returns counts or offending rows as a
DataFrame; ``assert_fact_sound`` and ``validate_warehouse`` turn them into a gate.
Every rule scans a feed once, whatever the number of rules on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.warehouse import LAT_LIMIT, LNG_LIMIT, ZIP_MAX, ZIP_MIN, Warehouse
from feira.sources.feeds import POS_FILE, POS_ROW, first_wins, mark_first, with_table_order
from feira.sources.schemas import FEED_KEYS, WAREHOUSE_KEYS

# Range rules on the raw feeds: (feed, column, low, high); None means unbounded and a
# bound of 0 with no high side means "greater than 0". A NULL value passes a rule.
RANGE_RULES: tuple[tuple[str, str, str], ...] = (
    ("raw_geolocation", "geolocation_zip_code_prefix", f"BETWEEN {ZIP_MIN} AND {ZIP_MAX}"),
    ("raw_customers", "customer_zip_code_prefix", f"BETWEEN {ZIP_MIN} AND {ZIP_MAX}"),
    ("raw_sellers", "seller_zip_code_prefix", f"BETWEEN {ZIP_MIN} AND {ZIP_MAX}"),
    ("raw_geolocation", "geolocation_lat", f"BETWEEN {-LAT_LIMIT} AND {LAT_LIMIT}"),
    ("raw_geolocation", "geolocation_lng", f"BETWEEN {-LNG_LIMIT} AND {LNG_LIMIT}"),
    ("raw_products", "product_weight_g", "> 0"),
    ("raw_order_items", "price", ">= 0"),
    ("raw_order_items", "freight_value", ">= 0"),
)


def range_rule(column: str, condition: str) -> Column:
    """The rule as a boolean column, e.g. ``range_rule("price", ">= 0")``."""
    return F.expr(f"`{column}` {condition}")


# Columns the warehouse requires, per raw feed.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("raw_geolocation", "geolocation_zip_code_prefix"),
    ("raw_geolocation", "geolocation_state"),
    ("raw_customers", "customer_id"),
    ("raw_customers", "customer_unique_id"),
    ("raw_orders", "order_id"),
    ("raw_order_items", "order_id"),
    ("raw_order_items", "order_item_id"),
    ("raw_order_items", "price"),
    ("raw_products", "product_id"),
    ("raw_sellers", "seller_id"),
)

# References between raw feeds: (child feed, column, parent feed, parent column).
FEED_LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("raw_customers", "customer_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
    ("raw_sellers", "seller_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
)


def _violated(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(True))


def _per_feed_counts(feeds: Mapping[str, DataFrame],
                     rules: tuple[tuple[str, str, Column], ...]) -> DataFrame:
    """One row per (feed, column, rule) with the number of rows flagged.

    Each feed is scanned once: its rules become conditional counts in one global
    aggregate, which Spark combines map-side, then ``stack`` turns them into rows.
    """
    parts = []
    for feed in dict.fromkeys(f for f, _, _ in rules):
        mine = [(c, flag) for f, c, flag in rules if f == feed]
        agg = feeds[feed].agg(*[F.count_if(flag).alias(f"v{i}") for i, (_, flag) in enumerate(mine)])
        args = ", ".join(f"'{feed}', '{c}', v{i}" for i, (c, _) in enumerate(mine))
        parts.append(agg.selectExpr(f"stack({len(mine)}, {args}) AS (feed, column, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_range_checks(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each range rule, over every raw row; all rules always listed."""
    return _per_feed_counts(
        feeds, tuple((f, c, _violated(range_rule(c, r))) for f, c, r in RANGE_RULES))


def dq_not_null(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per required column; an empty string is not NULL."""
    return _per_feed_counts(feeds, tuple((f, c, F.col(c).isNull()) for f, c in REQUIRED_COLUMNS))


def _offending_rows(feeds: Mapping[str, DataFrame],
                    rules: tuple[tuple[str, str, Column], ...]) -> DataFrame:
    """Rows flagged by any rule: feed, column (the rule), table position and the row as JSON."""
    parts = []
    for feed, column, flag in rules:
        df = with_table_order(feeds[feed])
        data = [c for c in df.columns if c not in (POS_FILE, POS_ROW)]
        parts.append(df.where(flag).select(
            F.lit(feed).alias("feed"), F.lit(column).alias("column"), POS_FILE, POS_ROW,
            F.to_json(F.struct(*[F.col(c) for c in data])).alias("fila")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_violation_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The raw rows breaking each range rule, for a caller that skips or reports them."""
    return _offending_rows(
        feeds, tuple((f, c, _violated(range_rule(c, r))) for f, c, r in RANGE_RULES))


def not_null_violation_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The raw rows with a NULL in a required column."""
    return _offending_rows(feeds, tuple((f, c, F.col(c).isNull()) for f, c in REQUIRED_COLUMNS))


def _key_text(key: tuple[str, ...]) -> Column:
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.concat_ws("#", *[F.col(k).cast("string") for k in key])


def dq_unique_keys(feeds: Mapping[str, DataFrame],
                   keys: Mapping[str, tuple[str, ...]] = FEED_KEYS) -> DataFrame:
    """Key values held by two or more rows, per keyed feed; keys with a NULL part are ignored."""
    parts = []
    for feed, key in keys.items():
        df = feeds[feed]
        not_null = F.lit(True)
        for k in key:
            not_null = not_null & F.col(k).isNotNull()
        parts.append(df.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 1")
                     .select(F.lit(feed).alias("feed"), _key_text(key).alias("key_value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys.distinct(), column, "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row, n: the number of orphans. Child rows are counted per reference before the join,
    so a reference that a third of all rows share costs the join one row."""
    per = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return orphans(per, column, parent, parent_column).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n"))


def dq_orphans(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Dangling references per link, repeats included; all links always listed."""
    parts = []
    for child, col, parent, pcol in FEED_LINKS:
        n = orphan_count(feeds[child], col, feeds[parent], pcol).withColumnRenamed("n", "violations")
        parts.append(n.select(F.lit(child).alias("feed"), F.lit(col).alias("column"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_reconciliation(raw_order_items: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged order lines (every raw row) beside loaded fact lines, as one row."""
    total_csv = raw_order_items.select(F.count(F.lit(1))).scalar()
    return fact.agg(F.count(F.lit(1)).alias("total_ventas")).select(
        total_csv.alias("total_csv"), "total_ventas")


# Warehouse validation rules on the fact that fail the whole load rather than block publishing.
FACT_MONEY_RULES = ("price_not_null", "price_range", "freight_range")


class LoadError(RuntimeError):
    """A load broke a rule that fails the whole run."""


def fact_money_violations(fact: DataFrame) -> DataFrame:
    """Fact lines with NULL or negative price, or negative freight."""
    return fact.where(F.col("price").isNull() | (F.col("price") < 0)
                      | F.coalesce(F.col("freight_value") < 0, F.lit(False)))


def assert_fact_sound(fact: DataFrame) -> None:
    """Fail the load if any fact line breaks the price or freight rule."""
    bad = fact_money_violations(fact).select("order_id", "order_item_id", "price",
                                             "freight_value").limit(5).collect()
    if bad:
        raise LoadError(f"fact load refused: lines break the price/freight rules, e.g. {bad}")


def warehouse_violations(wh: Warehouse) -> DataFrame:
    """All rule breaks in built warehouse tables, one row per (table, rule) with a count.

    Covers unique keys, ranges, required columns and the five references. Per
    table, the key check and the row rules share one aggregation: rows are first
    counted per key (map-side combined), carrying the number of rule breaks, and
    a second, global aggregate adds up duplicates and breaks. An empty result
    means the warehouse is sound.
    """
    t = wh.tables()
    checks = {
        "dim_geo": [("zip_range", ~F.col("zip_code_prefix").between(ZIP_MIN, ZIP_MAX)),
                    ("state_not_null", F.col("state").isNull()),
                    ("lat_range", ~F.col("lat").between(-LAT_LIMIT, LAT_LIMIT)),
                    ("lng_range", ~F.col("lng").between(-LNG_LIMIT, LNG_LIMIT))],
        "dim_customer": [("unique_id_not_null", F.col("customer_unique_id").isNull()),
                         ("zip_range", ~F.col("customer_zip_code_prefix").between(ZIP_MIN, ZIP_MAX))],
        "dim_product": [("weight_positive", F.col("product_weight_g") <= 0)],
        "dim_seller": [("zip_range", ~F.col("seller_zip_code_prefix").between(ZIP_MIN, ZIP_MAX))],
        "fact_sales": [("price_not_null", F.col("price").isNull()),
                       ("price_range", F.col("price") < 0),
                       ("freight_range", F.col("freight_value") < 0)],
    }
    parts = []
    for table, rules in checks.items():
        keys = WAREHOUSE_KEYS[table]
        rules = [*rules, ("key_not_null", F.greatest(*(F.col(k).isNull() for k in (*keys, *keys[:1]))))]
        per_key = t[table].groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.coalesce(r, F.lit(False))).alias(f"v{i}") for i, (_, r) in enumerate(rules)])
        agg = per_key.agg(F.count_if(F.col("_n") > 1).alias("vk"),
                          *[F.sum(f"v{i}").alias(f"v{i}") for i in range(len(rules))])
        args = ", ".join([f"'{table}', 'unique_key', vk"]
                         + [f"'{table}', '{name}', v{i}" for i, (name, _) in enumerate(rules)])
        parts.append(agg.selectExpr(f"stack({len(rules) + 1}, {args}) AS (tabla, regla, v)"))
    links = [("dim_customer", "customer_zip_code_prefix", "dim_geo", "zip_code_prefix"),
             ("dim_seller", "seller_zip_code_prefix", "dim_geo", "zip_code_prefix"),
             ("fact_sales", "customer_id", "dim_customer", "customer_id"),
             ("fact_sales", "product_id", "dim_product", "product_id"),
             ("fact_sales", "seller_id", "dim_seller", "seller_id")]
    for child, col, parent, pcol in links:
        n = orphan_count(t[child], col, t[parent], pcol).withColumnRenamed("n", "v")
        parts.append(n.select(F.lit(child).alias("tabla"), F.lit(f"ref_{col}").alias("regla"), "v"))
    if wh.lines is not None:
        lost = wh.fact.select(F.count(F.lit(1))).scalar() - wh.lines.select(F.count(F.lit(1))).scalar()
        parts.append(wh.lines.sparkSession.range(1).select(
            F.lit("sales_lines").alias("tabla"), F.lit("lines_match_fact").alias("regla"),
            F.abs(lost).alias("v")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("v > 0").withColumnRenamed("v", "violations")


QUARANTINE_REASONS = {
    "raw_customers": ("repeated_key", "null_unique_id", "unknown_zip"),
    "raw_sellers": ("repeated_key", "unknown_zip"),
    "raw_products": ("repeated_key", "weight_not_positive"),
    "raw_orders": ("repeated_key",),
    "raw_order_items": ("repeated_key", "unknown_order", "unknown_customer",
                        "unknown_product", "unknown_seller"),
}


def _flag_in(df: DataFrame, column: str, values: DataFrame, name: str) -> DataFrame:
    """Mark rows whose ``column`` value occurs in ``values`` (a one-column frame)."""
    v = values.select(F.col(values.columns[0]).alias(column)).distinct().withColumn(name, F.lit(True))
    return df.join(v, column, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def quarantine(feeds: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Every raw row the warehouse build drops, with the first reason that applies.

    Columns: feed, reason, _src_file, _src_row (the dropped row's table position)
    and fila, the dropped row as JSON text. Reasons are checked in a fixed order.
    """
    def dropped(feed: str, df: DataFrame, reason: Column) -> DataFrame:
        return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
                .select(F.lit(feed).alias("feed"), "reason", POS_FILE, POS_ROW,
                        F.to_json(F.struct(*[F.col(c) for c in feeds[feed].columns
                                             if c not in (POS_FILE, POS_ROW)])).alias("fila")))

    parts = []
    geo_zips = wh.geo.select("zip_code_prefix")

    c = mark_first(feeds["raw_customers"], FEED_KEYS["raw_customers"], "_first")
    c = _flag_in(c, "customer_zip_code_prefix", geo_zips, "_zip_ok")
    parts.append(dropped("raw_customers", c,
                         F.when(~F.col("_first"), "repeated_key")
                          .when(F.col("customer_unique_id").isNull(), "null_unique_id")
                          .when(~F.col("_zip_ok"), "unknown_zip")))

    s = mark_first(feeds["raw_sellers"], FEED_KEYS["raw_sellers"], "_first")
    s = _flag_in(s, "seller_zip_code_prefix", geo_zips, "_zip_ok")
    parts.append(dropped("raw_sellers", s,
                         F.when(~F.col("_first"), "repeated_key")
                          .when(~F.col("_zip_ok"), "unknown_zip")))

    p = mark_first(feeds["raw_products"], FEED_KEYS["raw_products"], "_first")
    parts.append(dropped("raw_products", p,
                         F.when(~F.col("_first"), "repeated_key")
                          .when(F.col("product_weight_g") <= 0, "weight_not_positive")))

    o = mark_first(feeds["raw_orders"], FEED_KEYS["raw_orders"], "_first")
    parts.append(dropped("raw_orders", o, F.when(~F.col("_first"), "repeated_key")))

    i = mark_first(feeds["raw_order_items"], FEED_KEYS["raw_order_items"], "_first")
    first_orders = first_wins(feeds["raw_orders"], FEED_KEYS["raw_orders"]).select(
        "order_id", F.col("customer_id").alias("_order_customer"), F.lit(True).alias("_order_ok"))
    i = i.join(first_orders, "order_id", "left")
    known_customers = wh.customer.select(F.col("customer_id").alias("_order_customer"),
                                         F.lit(True).alias("_customer_ok"))
    i = i.join(known_customers, "_order_customer", "left")
    # Translation only renames categories, so the final product dimension has the clean
    # dimension's product ids.
    i = _flag_in(i, "product_id", wh.product.select("product_id"), "_product_ok")
    i = _flag_in(i, "seller_id", wh.seller.select("seller_id"), "_seller_ok")
    parts.append(dropped("raw_order_items", i,
                         F.when(~F.col("_first"), "repeated_key")
                          .when(F.col("_order_ok").isNull(), "unknown_order")
                          .when(F.col("_customer_ok").isNull(), "unknown_customer")
                          .when(~F.col("_product_ok"), "unknown_product")
                          .when(~F.col("_seller_ok"), "unknown_seller")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Dropped rows per (feed, reason)."""
    return quarantined.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("filas"))


__all__ = [
    "RANGE_RULES", "REQUIRED_COLUMNS", "FEED_LINKS", "dq_range_checks", "dq_not_null",
    "range_violation_rows", "not_null_violation_rows",
    "dq_unique_keys", "orphans", "dq_orphans", "load_reconciliation", "LoadError",
    "fact_money_violations", "assert_fact_sound", "warehouse_violations", "quarantine",
    "quarantine_report",
]

"""Runnable jobs: each takes a Spark session and a feeds folder and returns a DataFrame.

A feeds folder holds the nine raw feeds as ``<feed>.parquet``. Jobs that report
on sales open the warehouse built from that folder: the first job builds,
audits and publishes it under the session's checkpoint folder, named by a hash
of the input files, and later jobs over the same inputs read the stored tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import time
import uuid
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.exact import weight_class as weight_class_expr
from feira.operators import analytics, approx, insights, movements, quality, reports
from feira.operators import warehouse as wops
from feira.operators.warehouse import Warehouse
from feira.plans import fs
from feira.plans.parallel import run_all
from feira.plans.publish import (
    WAREHOUSE_FEEDS, PublishResult, build_and_publish, open_published, publish, reconciliation_frame,
    staged_in_this_run, version_root, write_staging)
from feira.plans.storage import (
    CATEGORY_SUMMARY_VIEW, read_table, read_warehouse, register_report_views,
    register_sql_catalog)
from feira.plans.storage import sales_by_date_range as _sales_by_date_range
from feira.plans.workspace import digest, work_dir
from feira.sources.csv_feeds import read_feed_csv
from feira.sources.feeds import (
    content_digest, feed_path, files_digest, first_wins, read_feed, read_feeds, stage_feeds)
from feira.sources.schemas import FEED_KEYS, FEEDS, WAREHOUSE_TABLES

@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Hash of the modules that decide what a build writes, so new code never reuses old tables."""
    import feira
    base = Path(feira.__file__).parent
    parts = sorted(str(p.relative_to(base)) + ":" + hashlib.sha256(p.read_bytes()).hexdigest()
                   for p in base.rglob("*.py"))
    return digest(parts)


def _inputs_digest(spark: SparkSession, root: str, feeds=WAREHOUSE_FEEDS, fresh: bool = False) -> str:
    """Version id of a build: the build code, the input files and the rows in them.

    The rows are read once for each state of the files, and what they were is noted in the
    checkpoint folder for later sessions. ``fresh`` reads them again, which also notices
    files rewritten with the same length and time.
    """
    files = files_digest(spark, [feed_path(root, f) for f in feeds])
    notes = work_dir(spark, "contents", digest(root.rstrip("/"), feeds, files))
    known = fs.list_names(spark, notes)
    content = fs.read_json(spark, f"{notes}/{known[-1]}") if known else None
    if fresh or content is None:
        read = content_digest(read_feeds(spark, root, feeds))
        if read != content:
            fs.write_json(spark, f"{notes}/{time.time_ns():020d}", read)
        content = read
    return digest(code_digest(), files, content)


def warehouse_store(spark: SparkSession, root: str) -> str:
    """The store folder of a feeds folder's warehouses, under the checkpoint folder."""
    return work_dir(spark, "warehouses", digest(root.rstrip("/")))


def build(spark: SparkSession, root: str, store: str | None = None,
          max_loss: float = 0.2, on_table_written=None, fresh: bool = False) -> PublishResult:
    """Build, audit and publish the warehouse of a feeds folder (idempotent).

    A version that already has a manifest is not rebuilt; its outcome is returned.
    """
    store = store or warehouse_store(spark, root)
    version = _inputs_digest(spark, root, fresh=fresh)
    if fs.exists(spark, f"{version_root(store, version)}/_MANIFEST"):
        return publish(spark, None, None, store, version, max_loss)
    return build_and_publish(spark, read_feeds(spark, root, WAREHOUSE_FEEDS), store,
                             version, max_loss, on_table_written)


_OPENED: dict[tuple[str, str], Warehouse] = {}


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The stored warehouse built from exactly these input files (built if missing).

    Stored versions never change, so the opened tables are reused within a session.
    """
    result = build(spark, root)
    vroot = version_root(warehouse_store(spark, root), result.version)
    key = (spark.sparkContext.applicationId, vroot)
    if key not in _OPENED:
        _OPENED[key] = read_warehouse(spark, vroot)
    return _OPENED[key]


def open_published_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that readers of this folder should see: the newest sound version.

    Builds the current inputs first; if that version is refused, the previous one stays in use.
    """
    try:
        build(spark, root)
    except quality.LoadError:
        pass  # the refused version is not published
    return open_published(spark, warehouse_store(spark, root))


def open_dimensions(spark: SparkSession, root: str) -> Warehouse:
    """The stored dimensions of these inputs, also where their fact was refused; it has no fact."""
    try:
        version = build(spark, root).version
    except quality.LoadError:
        version = _inputs_digest(spark, root)
    vroot = version_root(warehouse_store(spark, root), version)
    geo, customer, product, seller = (read_table(spark, vroot, t) for t in (
        "dim_geo", "dim_customer", "dim_product", "dim_seller"))
    return Warehouse(geo=geo, customer=customer, product=product, seller=seller, fact=None)


def _staged(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Some feeds of a folder, staged (first row per key in keyed feeds)."""
    return stage_feeds(read_feeds(spark, root, names))


# ---------------------------------------------------------------- dimensions and fact

def dim_geo(spark: SparkSession, root: str) -> DataFrame:
    """Zip geography: one state and the exact mean position per zip prefix."""
    return wops.dim_geo(read_feed(spark, root, "raw_geolocation"))


def dim_product_clean(spark: SparkSession, root: str) -> DataFrame:
    """Products before translation: first row per product, default category, weight NULL or > 0."""
    return wops.dim_product_clean(_staged(spark, root, "raw_products")["raw_products"])


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Clean products with categories replaced by their English names where known."""
    return wops.translate_categories(dim_product_clean(spark, root),
                                     read_feed(spark, root, "raw_translation"))


def fallback_categories(spark: SparkSession, root: str) -> DataFrame:
    """The final product dimension: categories outside the English names become 'General'."""
    return wops.fallback_categories(translate_categories(spark, root),
                                    read_feed(spark, root, "raw_translation"))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per-order buyer ids with a person id and a zip known to the geography."""
    staged = _staged(spark, root, "raw_customers")["raw_customers"]
    return wops.dim_customer(staged, dim_geo(spark, root))


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose zip is known to the geography, idle sellers included."""
    staged = _staged(spark, root, "raw_sellers")["raw_sellers"]
    return wops.dim_seller(staged, dim_geo(spark, root))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The order-line fact of the stored warehouse (built and audited if missing)."""
    return open_warehouse(spark, root).fact


def weight_class(spark: SparkSession, root: str) -> DataFrame:
    """Every product of the final dimension with its parcel weight class."""
    p = fallback_categories(spark, root)
    return p.select("product_id", "product_weight_g",
                    weight_class_expr("product_weight_g").alias("peso"))


# ---------------------------------------------------------------- loading and publishing

def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stage all nine feeds (first row per key in keyed feeds) and count rows in and staged."""
    raw = read_feeds(spark, root, FEEDS)
    staging = work_dir(spark, "staging", digest(root.rstrip("/")),
                       _inputs_digest(spark, root, FEEDS))
    staged = write_staging(spark, raw, staging, FEEDS, copy_all=True)
    parts = [raw[f].agg(F.count(F.lit(1)).alias("rows_in"))
             .select(F.lit(f).alias("feed"), "rows_in",
                     staged[f].select(F.count(F.lit(1))).scalar().alias("rows_staged"))
             for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, validate, reconcile and publish the warehouse; returns total_csv, total_ventas."""
    return reconciliation_frame(spark, build(spark, root, fresh=True))


def audited_publish(spark: SparkSession, root: str, max_loss: float = 0.2) -> DataFrame:
    """Build a version in its own store and publish it only if sound; adds the verdict."""
    store = work_dir(spark, "audited", digest(root.rstrip("/"), max_loss))
    return reconciliation_frame(spark, build(spark, root, store, max_loss), with_verdict=True)


def warehouse_write(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five stored tables, read back with their declared types."""
    result = build(spark, root)
    vroot = version_root(warehouse_store(spark, root), result.version)
    parts = [read_table(spark, vroot, t).agg(F.count(F.lit(1)).alias("filas"))
             .select(F.lit(t).alias("tabla"), "filas") for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_by_date_range(spark: SparkSession, root: str,
                        start: dt.datetime = dt.datetime(2018, 1, 1),
                        end: dt.datetime = dt.datetime(2018, 7, 1)) -> DataFrame:
    """Fact lines with start <= purchase_date < end, read from the month-clustered fact."""
    result = build(spark, root)
    vroot = version_root(warehouse_store(spark, root), result.version)
    return _sales_by_date_range(spark, vroot, start, end)


def report_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the warehouse for SQL (tables, the two report views, ``rango_peso``) and
    read the category summary back by its view name."""
    register_sql_catalog(open_warehouse(spark, root))
    return spark.table(CATEGORY_SUMMARY_VIEW)


# ---------------------------------------------------------------- data quality

def ingest_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """The order-line feed with one row per (order_id, order_item_id): the first in table order."""
    items = read_feed(spark, root, "raw_order_items")
    return first_wins(items, FEED_KEYS["raw_order_items"]).drop("_src_file", "_src_row")


def dq_range_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw feeds breaking each of the eight range rules."""
    return quality.dq_range_checks(read_feeds(spark, root))


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in each of the ten columns the warehouse requires."""
    return quality.dq_not_null(read_feeds(spark, root))


def dq_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row in the five keyed feeds."""
    return quality.dq_unique_keys(read_feeds(spark, root))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows of raw feeds whose reference matches nothing in the parent feed, per link."""
    return quality.dq_orphans(read_feeds(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines beside loaded fact lines."""
    return quality.load_reconciliation(read_feed(spark, root, "raw_order_items"),
                                       open_warehouse(spark, root).fact)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every dropped raw row with its reason, then count them per feed and reason."""
    feeds = read_feeds(spark, root, WAREHOUSE_FEEDS)
    wh = open_dimensions(spark, root)
    path = work_dir(spark, "quarantine", digest(root.rstrip("/")), _inputs_digest(spark, root))
    dropped = quality.quarantine(feeds, wh)
    folder, _ = fs.write_committed(spark, path,
                                   lambda f: dropped.write.partitionBy("feed").parquet(f))
    return quality.quarantine_report(spark.read.parquet(folder))


def zip_state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Zips whose samples carry several states, with the state the geography keeps."""
    raw = read_feed(spark, root, "raw_geolocation")
    return reports.zip_state_conflicts(raw, wops.dim_geo(raw))


def category_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned category with its final category and product count."""
    clean = dim_product_clean(spark, root)
    translation = read_feed(spark, root, "raw_translation")
    final = wops.fallback_categories(wops.translate_categories(clean, translation), translation)
    return reports.category_mapping_audit(clean, final)


# ---------------------------------------------------------------- reports

def _report(fn, **kwargs):
    """Wrap a report over a Warehouse as a job over a feeds folder."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(open_warehouse(spark, root), **kwargs)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


date_range = _report(reports.date_range)
total_spend = _report(reports.total_spend)
entity_counts = _report(reports.entity_counts)
price_range = _report(reports.price_range)
monthly_sales = _report(reports.monthly_sales)
avg_order_value = _report(reports.avg_order_value)
top_sellers = _report(reports.top_sellers)
orders_per_seller = _report(reports.orders_per_seller)
category_volume = _report(reports.category_volume)
loyal_customers = _report(reports.loyal_customers)
customers_by_state = _report(reports.customers_by_state)
category_rank_by_state = _report(reports.category_rank_by_state)
weight_class_economics = _report(reports.weight_class_economics)
demand_centroid = _report(reports.demand_centroid)
repeat_rate = _report(reports.repeat_rate)
sales_by_hour = _report(reports.sales_by_hour)
state_logistics = _report(reports.state_logistics)
category_summary = _report(reports.category_summary)
seller_buyer_state_flow = _report(reports.seller_buyer_state_flow)
monthly_sales_by_state = _report(reports.monthly_sales_by_state)
category_monthly_rank = _report(reports.category_monthly_rank)
weight_class_by_state = _report(reports.weight_class_by_state)
seller_revenue_share = _report(reports.seller_revenue_share)
customer_order_histogram = _report(reports.customer_order_histogram)


def weight_range(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest weight over all products, sold or not."""
    product = fallback_categories(spark, root)
    return reports.weight_range(Warehouse(geo=None, customer=None, product=product, seller=None, fact=None))


def logistics_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Busy states labelled by freight cost share."""
    return reports.logistics_diagnosis(reports.state_logistics(open_warehouse(spark, root)))


def top_categories_per_state(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n best categories by orders in each state, ties included."""
    return reports.top_categories_per_state(
        reports.category_rank_by_state(open_warehouse(spark, root)), n)


# The profile queries and reports of the suite, by name, with default parameters.
SUITE = {
    "date_range": reports.date_range,
    "total_spend": reports.total_spend,
    "entity_counts": reports.entity_counts,
    "price_range": reports.price_range,
    "weight_range": reports.weight_range,
    "monthly_sales": reports.monthly_sales,
    "avg_order_value": reports.avg_order_value,
    "top_sellers": reports.top_sellers,
    "orders_per_seller": reports.orders_per_seller,
    "category_volume": reports.category_volume,
    "loyal_customers": reports.loyal_customers,
    "customers_by_state": reports.customers_by_state,
    "category_rank_by_state": reports.category_rank_by_state,
    "weight_class_economics": reports.weight_class_economics,
    "demand_centroid": reports.demand_centroid,
    "repeat_rate": reports.repeat_rate,
    "sales_by_hour": reports.sales_by_hour,
    "state_logistics": reports.state_logistics,
    "logistics_diagnosis": lambda wh: reports.logistics_diagnosis(reports.state_logistics(wh)),
    "category_summary": reports.category_summary,
}


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run every profile query and report over the published warehouse; rows per report.

    The reports run as concurrent Spark jobs. Every column of every row is computed; only
    the row counts (and a hash of the values) come back to the driver.
    """
    wh = open_published_warehouse(spark, root)
    register_report_views(wh)

    def rows(report: DataFrame) -> int:
        return report.select(F.xxhash64(*report.columns).alias("h")).agg(F.count("h"), F.bit_xor("h")).first()[0]
    counts = run_all({name: (lambda fn=fn: rows(fn(wh))) for name, fn in SUITE.items()})
    return spark.createDataFrame([(name, int(counts[name])) for name in SUITE],
                                 "report string, filas bigint")


# ---------------------------------------------------------------- approximate reports

approx_buyers_by_state = _report(approx.approx_buyers_by_state)
approx_monthly_people = _report(approx.approx_monthly_people)
approx_price_quantiles_by_category = _report(approx.approx_price_quantiles_by_category)


# ---------------------------------------------------------------- analytics

demand_sites_kmeans = _report(analytics.demand_sites_kmeans)
monthly_revenue_forecast = _report(analytics.monthly_revenue_forecast)


def freight_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and score the freight model; product sizes come from the staged products feed."""
    products = _staged(spark, root, "raw_products")["raw_products"]
    return analytics.freight_model(open_warehouse(spark, root), products)


# ---------------------------------------------------------------- payments, deliveries, loyalty

cohort_retention = _report(insights.cohort_retention)
seller_freight_outliers = _report(insights.seller_freight_outliers)
loyalty_scores = _report(insights.loyalty_scores)

warehouse_site_distances = _report(insights.warehouse_site_distances)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Sales, late shipping, cancelled orders and review scores of every seller with sales."""
    staged = _staged(spark, root, "raw_order_items", "raw_orders")
    return insights.seller_scorecard(open_warehouse(spark, root), staged["raw_order_items"],
                                     staged["raw_orders"], read_feed(spark, root, "raw_reviews"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What each order's lines cost beside what was paid for it, and whether that balances."""
    return insights.payment_reconciliation(ingest_first_wins(spark, root), read_feed(spark, root, "raw_payments"))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each payment type's share of a month's payments and value, with mean installments."""
    orders = _staged(spark, root, "raw_orders")["raw_orders"]
    return insights.payment_mix_by_month(read_feed(spark, root, "raw_payments"), orders)


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and share of low scores per product category."""
    return insights.review_score_by_category(open_warehouse(spark, root), read_feed(spark, root, "raw_reviews"))


def delivery_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean days to delivery against the promised estimate, per buyer state."""
    orders = _staged(spark, root, "raw_orders")["raw_orders"]
    return insights.delivery_delay_by_state(orders, dim_customer(spark, root), dim_geo(spark, root))


# ---------------------------------------------------------------- prices, deliveries, nearest sellers, totals

price_changes = _report(movements.price_changes)
nearest_alternative_seller = _report(movements.nearest_alternative_seller)
sales_cube = _report(movements.sales_cube)


def orders_in_transit(spark: SparkSession, root: str) -> DataFrame:
    """Orders under way to buyers on each day, per buyer state."""
    orders = _staged(spark, root, "raw_orders")["raw_orders"]
    return movements.orders_in_transit(orders, dim_customer(spark, root), dim_geo(spark, root))


def seller_cancellation_watch(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose share of cancelled orders rises month over month, and for how long."""
    return movements.seller_cancellation_watch(ingest_first_wins(spark, root), _staged(spark, root, "raw_orders")["raw_orders"])


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per sold order, stored beside the warehouse's tables and read back."""
    others = ("raw_payments", "raw_reviews")
    version = build(spark, root).version
    path = f"{version_root(warehouse_store(spark, root), version)}/fact_orders/{_inputs_digest(spark, root, others)}"
    table = movements.fact_orders(open_warehouse(spark, root), _staged(spark, root, "raw_orders")["raw_orders"],
                                  *(read_feed(spark, root, f) for f in others))
    folder, _ = fs.write_committed(spark, path, lambda f: table.write.parquet(f))
    return spark.read.schema(table.schema).parquet(folder)


# ---------------------------------------------------------------- building from CSV exports

def build_from_csv(spark: SparkSession, paths: Mapping[str, str], max_loss: float = 0.2) -> DataFrame:
    """Build and publish the warehouse from the CSV files of the nine feeds, and return its sales.

    ``paths`` gives the files of each feed. One row per fact line comes back, with the buyer's
    person, both states, and the product's category and weight.
    """
    store = work_dir(spark, "csv-warehouses", digest(dict(paths)))
    landing = f"{store}/landing/{uuid.uuid4().hex}"
    try:
        feeds = land_csv(spark, paths, landing)
        version = digest(code_digest(), content_digest(feeds))
        staging, others = f"{store}/staging/{version}", ("raw_payments", "raw_reviews")
        before = set(staged_in_this_run(spark, staging, others))
        write_staging(spark, feeds, staging, others, copy_all=True)
        build_and_publish(spark, {n: feeds[n] for n in WAREHOUSE_FEEDS}, store, version, max_loss)
        for folder in set(staged_in_this_run(spark, staging, others)) - before:
            fs.retire_committed(spark, folder)
    finally:
        fs.delete_own(spark, landing)
    return sales_with_dimensions(open_published(spark, store))


def land_csv(spark: SparkSession, paths: Mapping[str, str], folder: str) -> dict[str, DataFrame]:
    """The feeds with their table positions, read from CSV once and kept as Parquet under ``folder``.

    A build reads its feeds several times, and putting CSV records together is the dearest way to do it.
    """
    def land(name: str) -> DataFrame:
        feed = read_feed_csv(spark, paths[name], name)
        feed.write.parquet(f"{folder}/{name}")
        return spark.read.schema(feed.schema).parquet(f"{folder}/{name}")
    return run_all({name: (lambda name=name: land(name)) for name in FEEDS})


def sales_with_dimensions(wh: Warehouse) -> DataFrame:
    """Fact lines with customer_unique_id, estado_comprador, estado_vendedor, categoria and product_weight_g."""
    lines = wh.lines if wh.lines is not None else wops.sales_lines(wh)
    return lines.select(*wh.fact.columns, "customer_unique_id", F.col("state").alias("estado_comprador"),
                        F.col("seller_state").alias("estado_vendedor"),
                        F.col("product_category_name").alias("categoria"), "product_weight_g")

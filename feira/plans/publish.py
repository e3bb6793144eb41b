"""Versioned, audited publishing of the warehouse.

Layout of a warehouse store::

    <store>/versions/<id>/<table>/attempt=<a>/   one write of a table
    <store>/versions/<id>/<table>/_COMMITTED_<a> marker: attempt <a> is complete
    <store>/versions/<id>/_MANIFEST              written last: counts, checks, verdict
    <store>/_published/<seq>_<id>                one empty marker per publication

Readers open the version named by the newest publication marker, so they see
either the previous complete warehouse or the new complete one, never a mix.
A build is named by a hash of its inputs: a rerun after a stop resumes the same
version, writing only tables without a committed attempt, and a rerun of a
finished build changes nothing. No write ever overwrites or deletes earlier
files; an interrupted attempt is just never committed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feira.operators.quality import (
    FACT_MONEY_RULES, LoadError, load_reconciliation, warehouse_violations)
from feira.operators.warehouse import (
    Warehouse, dim_customer, dim_geo, dim_product_clean, dim_seller, fact_lines,
    fallback_categories, translate_categories, typed)
from feira.plans import fs
from feira.plans.parallel import run_all
from feira.plans.storage import (
    is_stored, read_table, read_warehouse, write_table, write_warehouse)
from feira.sources.feeds import first_rows, with_table_order
from feira.sources.schemas import FEED_KEYS

MAX_LOSS = 0.2


@dataclass(frozen=True)
class PublishResult:
    version: str
    total_csv: int
    total_ventas: int
    published: bool
    violations: list

    def as_row(self) -> tuple[int, int, bool]:
        return (self.total_csv, self.total_ventas, self.published)


def version_root(store: str, version: str) -> str:
    return f"{store.rstrip('/')}/versions/{version}"


def current_version(spark: SparkSession, store: str) -> str | None:
    """The published version readers should open, or None if nothing is published."""
    marks = fs.list_names(spark, f"{store.rstrip('/')}/_published")
    return marks[-1].split("_", 1)[1] if marks else None


def open_published(spark: SparkSession, store: str) -> Warehouse:
    version = current_version(spark, store)
    if version is None:
        raise LoadError(f"no published warehouse under {store}")
    return read_warehouse(spark, version_root(store, version))


def _mark_published(spark: SparkSession, store: str, version: str) -> None:
    seq = f"{time.time_ns():020d}"
    fs.write_text(spark, f"{store.rstrip('/')}/_published/{seq}_{version}", "")


def publish(spark: SparkSession, wh: Warehouse | None, raw_order_lines: DataFrame | None,
            store: str,
            version: str, max_loss: float = MAX_LOSS,
            on_table_written: Callable[[str], None] | None = None,
            raw_line_count: int | None = None) -> PublishResult:
    """Write ``wh`` as ``version``, audit it, and publish it only if it is sound.

    The staged-line count comes from ``raw_order_lines`` (every raw row, repeats
    included) or, for a store fed in batches, from ``raw_line_count``.

    Every table is written, then the written tables are validated (keys, ranges,
    required columns, references) in one job and reconciled against the staged
    order lines. A fact line with a NULL or negative price or a negative freight
    fails the whole load: ``LoadError`` is raised and nothing is published. The
    version is published when the fact is not empty, the line loss is at most
    ``max_loss`` and no rule is broken; otherwise readers keep the previous version.
    """
    root = version_root(store, version)
    manifest = f"{root}/_MANIFEST"
    if fs.exists(spark, manifest):
        m = fs.read_json(spark, manifest)
        if m.get("load_error"):
            raise LoadError(m["load_error"])
        result = PublishResult(version, m["total_csv"], m["total_ventas"], m["published"],
                               m["violations"])
        if result.published and current_version(spark, store) != version:
            _mark_published(spark, store, version)
        return result

    def done(name: str) -> bool:
        return is_stored(spark, root, name)

    write_warehouse(wh, root, on_table_written=on_table_written, skip=done)
    stored = read_warehouse(spark, root)
    violations = [r.asDict() for r in warehouse_violations(stored).collect()]
    money = [v for v in violations if v["tabla"] == "fact_sales" and v["regla"] in FACT_MONEY_RULES]
    if money:
        error = f"fact load refused: lines break the price/freight rules: {money}"
        fs.write_json_once(spark, manifest, {"load_error": error, "published": False})
        raise LoadError(error)
    if raw_line_count is None:
        rec = load_reconciliation(raw_order_lines, stored.fact).first()
        total_csv, total_ventas = int(rec["total_csv"]), int(rec["total_ventas"])
    else:
        total_csv, total_ventas = raw_line_count, stored.fact.count()
    loss_ok = total_csv > 0 and 1 - total_ventas / total_csv <= max_loss
    sound = total_ventas > 0 and loss_ok and not violations
    fs.write_json_once(spark, manifest, {"total_csv": total_csv, "total_ventas": total_ventas,
                                         "published": sound, "violations": violations,
                                         "max_loss": max_loss})
    if sound:
        _mark_published(spark, store, version)
    return PublishResult(version, total_csv, total_ventas, sound, violations)


WAREHOUSE_FEEDS = ("raw_geolocation", "raw_customers", "raw_sellers", "raw_products",
                   "raw_translation", "raw_orders", "raw_order_items")


def write_staging(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str,
                  names: tuple[str, ...] = WAREHOUSE_FEEDS,
                  copy_all: bool = False) -> dict[str, DataFrame]:
    """Stage feeds (first row per key) into ``root/<feed>`` and read them back.

    Writing staging once means the five table writes and the audit reuse one
    deduplicated copy instead of re-running the per-key shuffles; it also cuts
    the lineage, so a lost executor costs a stage, not the whole load. A feed
    whose staging finished in an earlier, interrupted run is reused. Feeds
    without a key need no deduplication and are used as they are, unless ``copy_all``.
    """
    staged = [n for n in names if copy_all or n in FEED_KEYS]

    def stage(name: str, folder: str) -> None:
        key = FEED_KEYS.get(name)
        fs.compact(first_rows(feeds[name], key) if key else with_table_order(feeds[name])).parquet(folder)

    def task(name: str):
        return lambda: fs.write_committed(spark, f"{root}/{name}", lambda folder: stage(name, folder))
    written = run_all({name: task(name) for name in staged})
    out = {name: spark.read.parquet(written[name][0]) for name in staged}
    # Unkeyed feeds are staged whole: the input files themselves, which are never modified.
    out.update({n: feeds[n] for n in names if n not in staged})
    return out


def staged_in_this_run(spark: SparkSession, root: str, names: tuple[str, ...]) -> list[str]:
    """Committed staging folders under ``root`` (for retiring staging after a publication)."""
    return [f for f in (fs.committed(spark, f"{root}/{n}") for n in names) if f is not None]


def write_dimensions(spark: SparkSession, staged: Mapping[str, DataFrame], geo: DataFrame,
                     root: str, on_table_written: Callable[[str], None] | None = None
                     ) -> Warehouse:
    """Write the dimensions in dependency order and plan the fact over the stored ones.

    The geography is written first; the customer, seller and product dimensions,
    which filter on its zips, are then written concurrently from the stored copy.
    The sales lines (and so the fact) are planned over the stored dimensions, so
    no dimension is derived twice from its feed. Tables already committed by an
    interrupted earlier run are reused.
    """
    def write(name: str, df: DataFrame) -> None:
        if write_table(df, root, name) and on_table_written is not None:
            on_table_written(name)

    write("dim_geo", geo)
    stored_geo = read_table(spark, root, "dim_geo")
    clean = dim_product_clean(staged["raw_products"])
    translation = staged["raw_translation"]
    dims = {
        "dim_customer": dim_customer(staged["raw_customers"], stored_geo),
        "dim_seller": dim_seller(staged["raw_sellers"], stored_geo),
        "dim_product": fallback_categories(translate_categories(clean, translation), translation),
    }
    run_all({name: (lambda name=name, df=df: write(name, df)) for name, df in dims.items()})
    t = {name: read_table(spark, root, name) for name in dims}
    lines = fact_lines(staged["raw_order_items"], staged["raw_orders"], t["dim_customer"],
                       stored_geo, t["dim_product"], t["dim_seller"])
    return Warehouse(geo=stored_geo, customer=t["dim_customer"], product=t["dim_product"],
                     seller=t["dim_seller"], fact=typed(lines, "fact_sales"), lines=lines)


def build_and_publish(spark: SparkSession, feeds: Mapping[str, DataFrame], store: str,
                      version: str, max_loss: float = MAX_LOSS,
                      on_table_written: Callable[[str], None] | None = None) -> PublishResult:
    """The whole load: stage, build dimensions then the fact, write, audit, publish.

    Staging lives inside the version folder and is removed once the version has
    been audited; the input feeds are never touched.
    """
    root = version_root(store, version)
    if fs.exists(spark, f"{root}/_MANIFEST"):
        return publish(spark, None, None, store, version, max_loss, on_table_written)
    staging = f"{root}/_staging"
    before = set(staged_in_this_run(spark, staging, WAREHOUSE_FEEDS))
    geo = dim_geo(feeds["raw_geolocation"])

    def write_geo() -> None:
        if write_table(geo, root, "dim_geo") and on_table_written is not None:
            on_table_written("dim_geo")
    # The geography needs only the location feed, so it is written while the keyed
    # feeds are staged.
    staged = run_all({"staging": lambda: write_staging(spark, feeds, staging),
                      "dim_geo": write_geo}, max_workers=2)["staging"]
    wh = write_dimensions(spark, staged, geo, root, on_table_written)
    result = publish(spark, wh, feeds["raw_order_items"], store, version, max_loss,
                     on_table_written)
    # Retire the staging this run wrote; input files and earlier runs' folders are left alone.
    for folder in set(staged_in_this_run(spark, staging, WAREHOUSE_FEEDS)) - before:
        fs.retire_committed(spark, folder)
    return result


def reconciliation_frame(spark: SparkSession, result: PublishResult,
                         with_verdict: bool = False) -> DataFrame:
    """The publication outcome as a one-row DataFrame."""
    if with_verdict:
        return spark.createDataFrame([result.as_row()],
                                     "total_csv bigint, total_ventas bigint, publicado boolean")
    return spark.createDataFrame([result.as_row()[:2]], "total_csv bigint, total_ventas bigint")


__all__ = ["MAX_LOSS", "PublishResult", "version_root", "current_version", "open_published",
           "publish", "write_staging", "write_dimensions", "build_and_publish",
           "reconciliation_frame"]

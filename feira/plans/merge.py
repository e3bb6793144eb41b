"""Loading feeds in batches: later batches insert only new keys, as an insert-ignore load.

A merge store keeps what each batch added, one immutable generation per batch::

    <store>/generations/<n>-<batch>/<feed>      first row per key that no earlier batch has
    <store>/generations/<n>-<batch>/geo_groups  the batch's sample counts and coordinate sums
    <store>/generations/<n>-<batch>/_DONE       JSON: batch id, order lines seen so far; written last

The accumulated staging is the union of all complete generations, so a batch writes only its own new
rows. A generation is named for its batch: one that stopped midway is resumed by its own batch and
never taken up by another. Once a generation is complete, the dimensions and the fact are rebuilt from
the union and published as a new warehouse version; if a stop came in between, merging the batch again
does just that. Dimensions are rebuilt rather than patched because a new batch can change them in both
directions: new samples can move a zip's kept state or make a zip valid, which adds or removes customers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.warehouse import dim_geo_from_groups, geo_groups
from feira.plans import fs
from feira.plans.publish import MAX_LOSS, PublishResult, publish, version_root, write_dimensions
from feira.plans.workspace import digest
from feira.sources.feeds import first_rows, with_table_order
from feira.sources.schemas import FEED_KEYS

KEYED = ("raw_customers", "raw_sellers", "raw_products", "raw_orders", "raw_order_items")
SUM = "decimal(24,8)"


def generations(spark: SparkSession, store: str) -> list[str]:
    """Folders of the complete generations, in the order in which they were merged."""
    base = f"{store.rstrip('/')}/generations"
    return [f"{base}/{n}" for n in fs.list_names(spark, base) if fs.exists(spark, f"{base}/{n}/_DONE")]


def last_generation(spark: SparkSession, store: str) -> int:
    """How many batches have been merged, 0 when there are none yet."""
    return len(generations(spark, store))


def _read(spark: SparkSession, roots: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*(fs.committed(spark, f"{root}/{table}") for root in roots))


def _write(df: DataFrame, path: str) -> None:
    fs.write_committed(df.sparkSession, path, lambda f: fs.compact(df).parquet(f))


def merge_batch(spark: SparkSession, store: str, batch: Mapping[str, DataFrame], batch_id: str,
                max_loss: float = MAX_LOSS) -> PublishResult:
    """Merge one batch of the seven warehouse feeds and publish the resulting warehouse.

    ``batch_id`` names the batch; merging an id that is already merged only returns
    the outcome of its earlier merge, or publishes it if that is still to be done.
    """
    before = generations(spark, store)
    for n, root in enumerate(before, 1):
        if fs.read_json(spark, f"{root}/_DONE")["batch_id"] == batch_id:
            return _publish_generations(spark, store, before[:n], max_loss)
    root = f"{store.rstrip('/')}/generations/{len(before) + 1:06d}-{digest(batch_id)}"
    for feed in KEYED:
        known = _read(spark, before, feed) if before else None
        _write(first_rows(batch[feed], FEED_KEYS[feed], known), f"{root}/{feed}")
    groups = geo_groups(batch["raw_geolocation"])
    _write(groups.select("zip_code_prefix", "state", "n", F.col("sum_lat").cast(SUM).alias("sum_lat"),
                         F.col("sum_lng").cast(SUM).alias("sum_lng")), f"{root}/geo_groups")
    _write(with_table_order(batch["raw_translation"]), f"{root}/raw_translation")
    lines = fs.read_json(spark, f"{before[-1]}/_DONE")["lines"] if before else 0
    fs.write_json_once(spark, f"{root}/_DONE", {"lines": lines + batch["raw_order_items"].count(), "batch_id": batch_id})
    return _publish_generations(spark, store, [*before, root], max_loss)


def _publish_generations(spark: SparkSession, store: str, roots: list[str], max_loss: float) -> PublishResult:
    """Publish the warehouse of these generations, built first if its version is not complete."""
    warehouse = f"{store.rstrip('/')}/warehouse"
    version = f"gen{len(roots):06d}-{digest(roots)}"
    if fs.exists(spark, f"{version_root(warehouse, version)}/_MANIFEST"):
        return publish(spark, None, None, warehouse, version, max_loss)
    staged = {feed: _read(spark, roots, feed) for feed in (*KEYED, "raw_translation")}
    groups = _read(spark, roots, "geo_groups").groupBy("zip_code_prefix", "state").agg(
        F.sum("n").alias("n"), F.sum("sum_lat").cast(SUM).alias("sum_lat"), F.sum("sum_lng").cast(SUM).alias("sum_lng"))
    wh = write_dimensions(spark, staged, dim_geo_from_groups(groups), version_root(warehouse, version))
    lines = fs.read_json(spark, f"{roots[-1]}/_DONE")["lines"]
    return publish(spark, wh, None, warehouse, version, max_loss, raw_line_count=lines)


__all__ = ["merge_batch", "last_generation"]

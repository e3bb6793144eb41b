"""Reading the raw feeds and resolving repeated keys.

Every feed row carries its table position as two hidden columns, ``_src_file`` and
``_src_row`` (the Parquet file path and the row index inside it). Table order is
file path, then row index. Keeping the position as data, rather than relying on
partition order, makes "first row per key" deterministic however Spark splits
the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.plans.workspace import stored
from feira.sources.schemas import FEED_KEYS, FEED_SCHEMAS, FEEDS

POS_FILE = "_src_file"
POS_ROW = "_src_row"
POSITION = (POS_FILE, POS_ROW)


def feed_path(root: str, feed: str) -> str:
    """Location of a feed under a feeds directory: ``<root>/<feed>.parquet``."""
    return f"{root.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read one Parquet feed with its declared schema and its table position."""
    return (spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(root, feed))
            .select("*", F.col("_metadata.file_path").alias(POS_FILE),
                    F.col("_metadata.row_index").alias(POS_ROW)))


def read_feeds(spark: SparkSession, root: str,
               feeds: Iterable[str] = FEEDS) -> dict[str, DataFrame]:
    """Read several feeds (all nine by default) from a feeds directory."""
    return {f: read_feed(spark, root, f) for f in feeds}


def with_table_order(df: DataFrame) -> DataFrame:
    """Give a DataFrame without a stored position one taken from its current order.

    Used for DataFrames built in memory; feeds read from files already carry
    their file position.
    """
    if POS_ROW in df.columns:
        return df
    return df.select("*", F.lit("").alias(POS_FILE),
                     F.monotonically_increasing_id().alias(POS_ROW))


def position(df: DataFrame | None = None) -> Column:
    """The table-order sort key as one comparable struct."""
    return F.struct(F.col(POS_FILE), F.col(POS_ROW))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*POSITION)


def mark_first(df: DataFrame, key: Iterable[str], name: str) -> DataFrame:
    """Append whether a row is the earliest of its key in table order.

    Keys are counted first, without the rest of the row. Only the places of repeated keys' rows
    are then compared, and the other rows stay where they lie. NULL key parts group
    together like any other value. The position columns are kept; where there are none, the
    rows are stored with new ones, as another reading might bring them in another order.
    """
    df = df if POS_ROW in df.columns else stored(with_table_order(df))
    named = [F.col(k).alias(f"_key{i}") for i, k in enumerate(key)]
    names = [f"_key{i}" for i in range(len(named))]
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(n)) for k, n in zip(key, names, strict=True)))
    repeated = df.select(*named).groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    places = df.select(*key, position().alias("_place")).join(repeated, same, "left_semi")
    first = places.select(*named, "_place").groupBy(*names).agg(F.min("_place").alias("_first_place"))
    return (df.join(first, same, "left")
            .withColumn(name, F.col("_first_place").isNull() | (F.col("_first_place") == position()))
            .select(*df.columns, name))


def first_wins(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Keep the earliest row per key in table order, all columns unchanged.

    Rows are shuffled once, and of a key that is repeated within a task only the first row is.
    """
    df = df if POS_ROW in df.columns else stored(with_table_order(df))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*POSITION))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")


#: Most key hashes that are broadcast to find repeated keys (8 bytes each).
MANY_REPEATS = 1_000_000


def first_rows(df: DataFrame, key: Iterable[str], known: DataFrame | None = None) -> DataFrame:
    """The same rows as ``first_wins``, of which only those with a repeated key are shuffled.

    Rows whose key is in ``known`` are left out. Keys are counted by their hashes at once; rows whose
    hash comes once stay where they lie, and the others are compared by the whole key. If too many
    hashes repeat to be broadcast, all rows are compared that way.
    """
    df = df if POS_ROW in df.columns else stored(with_table_order(df))
    key, hashed = list(key), F.xxhash64(*key).alias("_hash")
    known = None if known is None else known.select(*key)
    hashes = df.select(hashed) if known is None else df.select(hashed).unionAll(known.select(hashed))
    repeated = stored(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))

    def new(rows: DataFrame, old: DataFrame | None) -> DataFrame:
        first = first_wins(rows, key)
        return first if old is None else first.join(old, key, "left_anti").select(*rows.columns)

    if repeated.count() > MANY_REPEATS:
        return new(df, known)

    def split(rows: DataFrame, how: str) -> DataFrame:
        return rows.select("*", hashed).join(F.broadcast(repeated), "_hash", how).drop("_hash")
    old = None if known is None else split(known, "left_semi")
    return split(df, "left_anti").unionByName(new(split(df, "left_semi"), old))


def stage_feed(df: DataFrame, feed: str) -> DataFrame:
    """Staging rule for one feed: keyed feeds keep their first row per key."""
    key = FEED_KEYS.get(feed)
    return first_wins(df, key) if key else with_table_order(df)


def stage_feeds(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: stage_feed(df, name) for name, df in feeds.items()}


def content_digest(feeds: Mapping[str, DataFrame]) -> list[list]:
    """Name, row count and sum of row hashes of each feed, in one Spark job; independent of row order."""
    parts = None
    for name, df in sorted(feeds.items()):
        rows = drop_position(df)
        part = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h"))
        part = part.select(F.lit(name).alias("feed"), "n", "h")
        parts = part if parts is None else parts.unionByName(part)
    return sorted([r["feed"], r["n"], str(r["h"])] for r in parts.collect())


def files_digest(spark: SparkSession, paths: Iterable[str]) -> list:
    """Number of files under the paths and the sum of hashes of their names, lengths and times.

    Spark lists the files; no content is read and no list comes to the driver.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(list(paths)))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return [str(v) for v in files.agg(F.count(F.lit(1)), F.sum(mark)).first()]

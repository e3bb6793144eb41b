"""Reading feeds from their CSV export dialect.

The dialect: comma-separated, one header row, text in double quotes with inner
quotes doubled, NULL as an unquoted ``\\N``, timestamps as ``yyyy-MM-dd HH:mm:ss``
and decimals written plainly. Columns bind by position, not by header name.

A quoted field may hold commas, quotes, line breaks, ``\\N`` or nothing at all, and all of that
is text. Files are split among tasks all the same: a first pass counts the quotes in each part of a
file, which tells whether the next part begins inside a quoted field, and a record that
runs over the end of a part is put together from its pieces. Columns are then cast to their
declared types with ``try_cast``, so an unparsable value becomes NULL instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.sources.feeds import POS_FILE, POS_ROW
from feira.sources.schemas import FEED_SCHEMAS

NULL_MARK = "\\N"


def text_schema(feed: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True)
                         for f in FEED_SCHEMAS[feed].fields])


# A quoted field, or an unquoted NULL mark that fills its field. Possessive, so long texts need no stack.
QUOTED_OR_NULL = r'("(?:[^"]++|"")*+")|(?<![^,])\\N(?![^,])'
EMPTY_TEXT = "\u0001"


BLOCK = "_block"


def _assemble(edges: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the records of a file's part together from its lines, which come in order.

    A line belongs to the record before it while a quote is open. Returns whole records or, for
    edges, only the pieces of records that begin in an earlier part or end in a later one.
    """
    def pieces(records: pa.Array, file: str, places: np.ndarray, starts: bool) -> pa.RecordBatch:
        n = len(records)
        return pa.record_batch([records, pa.repeat(file, n), pa.array(places), pa.repeat(starts, n)],
                               ["record", POS_FILE, POS_ROW, "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_, made, held, starts = None, False, 0, [], True

        def rest(ends: bool) -> Iterator[pa.RecordBatch]:
            if held and edges != (starts and ends):
                yield pieces(pa.array(["\n".join(held)]), part[0], np.array([2 * part[1] + made]), starts)

        for batch in batches:
            files, blocks = batch.column(POS_FILE), batch.column(BLOCK).to_numpy()
            changes = pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False) | (blocks[1:] != blocks[:-1])
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if high == low:
                    continue
                own = files[low].as_py(), int(blocks[low])
                if own != part:
                    yield from rest(ends=not open_)
                    part, open_, made, held = own, batch.column("open")[low].as_py(), 0, []
                    starts = not open_
                lines = batch.column("value").slice(low, high - low)
                quotes = np.cumsum([open_, *pc.count_substring(lines, '"').to_numpy()])
                begin = np.flatnonzero(quotes[:-1] % 2 == 0)
                open_ = bool(quotes[-1] % 2)
                if not len(begin):
                    held += lines.to_pylist()
                    continue
                held += lines[: begin[0]].to_pylist()
                yield from rest(ends=True)
                made += bool(held)
                if not edges and len(begin) > 1:
                    whole = pa.ListArray.from_arrays(pa.array(begin - begin[0], pa.int32()), lines[begin[0] : begin[-1]])
                    yield pieces(pc.binary_join(whole, "\n"), own[0], 2 * own[1] + made + np.arange(len(whole)), True)
                made += len(begin) - 1
                held, starts = lines[begin[-1] :].to_pylist(), True
        if part:
            yield from rest(ends=not open_)

    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, without headers and blank lines: columns record, file path and place.

    Places increase through each file. What is known of the parts, one row for each, is broadcast.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias(POS_FILE), F.col("_metadata.file_block_start").alias(BLOCK))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy(POS_FILE, BLOCK).agg((F.sum(quotes) % 2).alias("odd"))
    order = Window.partitionBy(POS_FILE).orderBy(BLOCK)
    after = F.sum("odd").over(order.rowsBetween(Window.unboundedPreceding, 0)) % 2 == 1
    parts = parts.select(POS_FILE, BLOCK, after.alias("on")).withColumn("open", F.lag("on", 1, False).over(order))
    known = lines.join(F.broadcast(parts), [POS_FILE, BLOCK])
    schema = f"record string, {POS_FILE} string, {POS_ROW} long, starts boolean"

    whole = known.drop("on").mapInArrow(_assemble(edges=False), schema)
    cut = known.where("open OR on").drop("on").mapInArrow(_assemble(edges=True), schema)
    begun = F.sum(F.col("starts").cast("int")).over(Window.partitionBy(POS_FILE).orderBy(POS_ROW))
    joined = cut.withColumn("_of", begun).groupBy(POS_FILE, "_of").agg(
        F.min(POS_ROW).alias(POS_ROW), F.array_sort(F.collect_list(F.struct(POS_ROW, "record"))).alias("_pieces"))
    joined = joined.select(F.array_join("_pieces.record", "\n").alias("record"), POS_FILE, POS_ROW)
    return whole.drop("starts").unionByName(joined).where((F.col(POS_ROW) > 0) & (F.col("record") != ""))


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed from CSV files at ``path`` with its declared, positional types.

    Rows carry their position: the file path and a number that increases with the
    row's place in the file.
    """
    text = text_schema(feed)
    columns = ", ".join(f"{f.name} string" for f in text.fields)
    blanked = F.when(F.contains("record", F.lit(NULL_MARK)), F.regexp_replace("record", QUOTED_OR_NULL, "$1")).otherwise(F.col("record"))
    options = {"quote": '"', "escape": '"', "lineSep": "\n", "mode": "PERMISSIVE", "nullValue": "", "emptyValue": EMPTY_TEXT}
    read = read_records(spark, path).select(F.from_csv(blanked, columns, options).alias("_r"), POS_FILE, POS_ROW)

    def typed(field: T.StructField) -> Column:
        own = F.col("_r")[field.name]
        value = F.when(own == EMPTY_TEXT, "").otherwise(own)
        return (value if isinstance(field.dataType, T.StringType) else value.try_cast(field.dataType)).alias(field.name)
    return read.select(*(typed(f) for f in FEED_SCHEMAS[feed].fields), POS_FILE, POS_ROW)

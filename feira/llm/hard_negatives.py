"""Hard negatives for contrastive training: the rows of other labels that an anchor nearly takes for its own.

An anchor's positives are its best rows of the same label. For each positive, rows of other labels count that
score no higher than it, but nearly as high. These ranges overlap, so they are not searched one by one: the
positives' scores cut all scores into disjoint slots, each task keeps the best few rows of every slot, and a
range is answered by the best of its own slot and those below.

The anchors lie in the shared folder. A task holds a slice of all rows and reads the anchors past it in blocks,
so no table is ever held whole, and what is shuffled are a few rows for each anchor and slice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.mapped import shared_store
from feira.plans.workspace import stored, work_dir

#: Components of the vectors that a task holds at once, about, and anchors that are compared with them in one step.
SLICE = 1 << 21
ANCHORS = 128
#: Share of a slice from which a first bound for the best scores is taken.
LEADING = 16


def grid_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """One row for each vector, its components rounded down to multiples of 1 / scale, as whole numbers; shorter vectors end in zeros."""
    values = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest arithmetic that holds them."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, limits: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Row, slot and column of the n best allowed scores in each slot; equal scores by column.

    limits: for each row, the slots' upper limits from the highest down.
    """
    row, column = np.nonzero(allowed)
    own = scores[row, column]
    slot = (own[:, None] <= limits[row]).sum(1) - 1
    key = row * limits.shape[1] + slot
    order = np.lexsort((column, -own, key))
    key = key[order]
    order = order[np.arange(len(key)) - np.searchsorted(key, key) < n]
    return row[order], slot[order], column[order]


def _search(rows: DataFrame, anchors: DataFrame, same: bool, n: int, scale: int) -> DataFrame:
    """The n best rows for each anchor and slot, as anchor_id, slot, score and vec_id.

    same: whether the rows must have the anchor's label, or another one. anchors may have limits, an array of
    slots' upper limits from the highest down, and lowest, the least score that counts.
    """
    folder = work_dir(rows.sparkSession, "hard-negatives", uuid.uuid4().hex)
    anchors.write.parquet(folder)

    def compare(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).sort_by("vec_id").combine_chunks()
        ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        vectors = grid_vectors(table.column("vector").combine_chunks(), scale)
        store, path = shared_store(folder)
        for block in dataset.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=ANCHORS):
            if not len(block):
                continue
            names, own = (block.column(c).to_numpy() for c in ("vec_id", "label"))
            scores = inner_products(grid_vectors(block.column("vector"), scale), vectors)
            allowed = (own[:, None] == labels) == same
            allowed &= names[:, None] != ids
            if "limits" in block.schema.names:
                limits = np.full((len(block), n), np.iinfo(np.int64).min)
                for i, some in enumerate(block.column("limits").to_pylist()):
                    limits[i, : len(some)] = some
                allowed &= (scores <= limits[:, :1]) & (scores >= block.column("lowest").to_numpy()[:, None])
            else:
                limits = np.full((len(block), 1), np.iinfo(np.int64).max)
                lead = max(n, len(ids) // LEADING)
                if lead < len(ids):
                    first = np.where(allowed[:, :lead], scores[:, :lead], np.iinfo(np.int64).min)
                    allowed &= scores >= np.partition(first, -n, axis=1)[:, -n :][:, :1]
            row, slot, column = _best(scores, allowed, limits, n)
            yield pa.record_batch([names[row], slot.astype(np.int32), scores[row, column], ids[column]], ["anchor_id", "slot", "score", "vec_id"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("vector").flatten())
            if size >= SLICE:
                yield from compare(held)
                held, size = [], 0
        if held:
            yield from compare(held)

    found = rows.select("vec_id", "label", "vector").mapInArrow(scan, "anchor_id long, slot int, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    n: int = 5, lowest_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its n positives, up to n hard negatives: anchor_id, positive_id, rank, negative_id and both scores.

    is_anchor: which rows are anchors. A score is the inner product with the anchor, in whole numbers after
    each component is rounded down to a multiple of 1 / scale; it must fit in 64 bits. Higher scores come first, equal ones by
    id. A negative scores at least lowest_percent of the positive's score and no more than that.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part. Rows
    that repeat an id are candidates of their own; as an anchor, an id counts once, with its smallest row.
    A shorter vector counts as if it ended in zeros. No anchors, or no rows, give an empty result.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    columns = F.col(vec_id).cast("long").alias("vec_id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector")
    anchors = usable.where(is_anchor).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    usable = usable.select(*columns)

    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))))
    positives = _search(usable, anchors, True, n, scale).groupBy("anchor_id").agg(ranked.alias("positives"))
    limits = F.array_distinct(F.filter(F.col("positives.positive_score"), lambda s: s >= 0))
    lowest = F.ceil(F.element_at("limits", -1) * lowest_percent / 100).cast("long")
    limited = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).withColumn("limits", limits).where("size(limits) > 0")
    limited = stored(limited.select("vec_id", "label", "vector", "positives", "limits", lowest.alias("lowest")))

    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "slot")))
    slots = _search(usable, limited.drop("positives"), False, n, scale).groupBy("anchor_id").agg(ranked.alias("negatives"))
    each = limited.select("vec_id", "limits", F.inline("positives")).join(slots, F.col("vec_id") == F.col("anchor_id"))
    slot = F.array_position("limits", F.col("positive_score")) - 1
    below = F.slice(F.filter("negatives", lambda x: x["slot"] >= slot), 1, n)
    near = F.filter(below, lambda x: x["negative_score"] * 100 >= F.col("positive_score") * lowest_percent)
    return (
        each.where("positive_score >= 0").select("anchor_id", "positive_id", "positive_score", F.posexplode(near).alias("at", "negative"))
        .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "negative.negative_id", "positive_score", "negative.negative_score")
    )

"""Near-duplicate documents by MinHash: word shingle sets of a given similarity are linked.

One permutation of all shingles is cut into bins, and a set's signature is the least shingle of each bin. An
empty bin borrows from a filled one, each in its own random order that all sets share, so two signatures agree
in a bin with the probability of the sets' similarity. Documents that agree in all bins of a band are candidates:
each is tied to one centre for the band's value, never to all others there. Sets connected by such ties are then
compared in full, so a link is only ever made by the sets themselves. At a similarity of 0.85, the chance that a
pair shares no band is 4 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from feira.llm.components import components
from feira.llm.spread import join_spread
from feira.llm.texts import LOWER, MULTIPLIER, NOT_SPACE, Words, map_texts, mix, text_bytes
from feira.plans.workspace import stored

WORDS = 5
PERCENT = 85
BINS = 256
BANDS = 32
#: Shingles of one group of candidates that are compared in one place, about.
PART = 1 << 20
_RANDOM = np.random.default_rng(13)
#: For each filled bin, its place in the order in which every bin looks for one to borrow from; itself first.
ORDERS = np.argsort(_RANDOM.random((BINS, BINS)), axis=0).astype(np.int16)
np.fill_diagonal(ORDERS, -1)
FACTORS = _RANDOM.integers(1, 1 << 63, (BANDS, BINS // BANDS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the distinct hashes of its word shingles in ascending order; a text with fewer words is one shingle."""
    data, offsets = text_bytes(column)
    found = Words(LOWER[data], offsets, NOT_SPACE)
    own, counts = found.hashes(), found.counts
    sums = np.zeros(len(own), np.uint64)
    short = np.zeros(len(counts), np.uint64)
    factor = 1
    for k in range(words):
        factor = factor * MULTIPLIER % (1 << 64)
        sums[: len(own) - k] += own[k:] * np.uint64(factor)
        ends = counts == k + 1
        short[ends] = sums[found.first[:-1][ends]] + np.uint64(k + 1)
    full = mix(sums + np.uint64(words))
    short = mix(short)
    for i, (first, count) in enumerate(zip(found.first.tolist(), counts.tolist(), strict=False)):
        yield np.unique(full[first : first + count - words + 1]) if count >= words else short[i : i + min(count, 1)]


def bands(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of the signature of a set that isn't empty."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.intp)
    least = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    signature = shingles[least][ORDERS[bins[least]].argmin(0)]
    return mix((signature.reshape(BANDS, -1) * FACTORS).sum(1))


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Pairs of places that connect all sets which links connect: from the first of a group to each other one.

    Sets reached by a link are compared with those not reached yet, until no more are found.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    own = np.split(codes, starts[1:-1])
    marked = np.zeros(len(codes), bool)
    left, reached, front = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while True:
        if not front:
            rest = np.flatnonzero(~reached)
            if len(rest) < 2:
                return
            seed = left[rest[0]]
            front, reached[rest[0]] = [seed], True
        if 2 * np.count_nonzero(reached) > len(left) > 2:
            codes = codes[np.repeat(~reached, sizes[left])]
            left = left[~reached]
            starts = np.concatenate([[0], np.cumsum(sizes[left])])
            reached = np.zeros(len(left), bool)
        one = front.pop()
        low, high = np.searchsorted(sizes[left], [-(-percent * sizes[one] // 100), 100 * sizes[one] // percent + 1])
        if low == high:
            continue
        marked[own[one]] = True
        shared = np.add.reduceat(marked[codes[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        marked[own[one]] = False
        same = ~reached[low:high] & (100 * shared >= percent * (sizes[one] + sizes[left[low:high]] - shared))
        reached[low:high] |= same
        for i in left[low:high][same].tolist():
            front.append(i)
            yield order[seed], order[i]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between the sets of each group; sets: root (the group), set_hash, shingles, total (shingles in the group).

    A group with very many shingles is cut into parts that meet pairwise. Small groups share a task's lot.
    """
    parts = F.ceil(F.col("total") / PART).cast("int")
    own = F.pmod(F.xxhash64("set_hash"), parts).cast("int")
    cells = (
        sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("set_hash", "shingles", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("set_hash", "ascending")]).combine_chunks()
        cell, names = (table.column(n).to_numpy() for n in ("cell", "set_hash"))
        cuts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])).tolist()
        ends = [], []
        for low, high in zip(cuts, [*cuts[1:], len(cell)], strict=True):
            held = [s.values.to_numpy().view(np.uint64) for s in table.column("shingles").slice(low, high - low)]
            for pair in linked(held, percent):
                for end, i in zip(ends, pair, strict=True):
                    end.append(names[low + i])
        return pa.table({n: pa.array(e, pa.int64()) for n, e in zip("ab", ends, strict=True)})

    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    lot = F.pmod("cell", F.lit(32 + total // PART))
    return cells.groupBy(lot.alias("lot")).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (whether that is its own).

    Documents are linked if 100 times their common shingles are at least percent times all shingles of
    both. Equal sets are compared once. Null, empty and blank texts have no shingles and no links. Rows
    that repeat an id keep a row each. A row without an id has no links and no component, and is kept.
    Texts of any length are taken whole. An empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def sign(batch: pa.RecordBatch) -> list:
        found = list(shingle_sets(batch.column("text"), words))
        hashes = np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64)
        signed = [bands(s).view(np.int64) if len(s) else [] for s in found]
        return [pa.array([len(s) for s in found], pa.int64()), pa.array(hashes.view(np.int64)), pa.array(signed, pa.list_(pa.int64()))]

    fields = [StructField("n_shingles", LongType()), StructField("set_hash", LongType()), StructField("bands", ArrayType(LongType()))]
    signed = stored(map_texts(texts, "text", fields, sign, ["doc_id"]))
    linkable = "doc_id is not null and n_shingles > 0"
    sets = stored(signed.where(linkable).groupBy("set_hash").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))

    filed = sets.select("set_hash", F.explode("bands").alias("band"))
    centres = filed.groupBy("band").agg(F.min("set_hash").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = join_spread(filed, centres, "band", "n", "set_hash").select(F.col("centre").alias("a"), F.col("set_hash").alias("b"))
    groups = components(stars)

    members = sets.select("set_hash", "first", "size").join(groups, F.col("set_hash") == F.col("node")).select("set_hash", "first", "size", "root")
    members = members.join(members.groupBy("root").agg(F.sum("size").alias("total")), "root").withColumnRenamed("set_hash", "wanted")

    def shingles(batch: pa.RecordBatch) -> list:
        found = list(shingle_sets(batch.column("text"), words))
        hashes = np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64)
        return [pa.array(hashes.view(np.int64)), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))]

    fields = [StructField("set_hash", LongType()), StructField("shingles", ArrayType(LongType()))]
    held = map_texts(texts.join(members, F.col("doc_id") == F.col("first")), "text", fields, shingles, ["wanted", "root", "total"])
    links = _links(stored(held.where("set_hash = wanted").drop("wanted")), percent)

    rooted = sets.join(components(links), F.col("set_hash") == F.col("node"), "left").select("set_hash", "first", "copies", F.coalesce("root", "set_hash").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("set_hash", "copies", "component_id")
    alone = signed.where(f"not ({linkable})").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = join_spread(signed.where(linkable).select("doc_id", "n_shingles", "set_hash"), named, "set_hash", "copies", "doc_id")
    result = found.select("doc_id", "n_shingles", "component_id").unionAll(alone)
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

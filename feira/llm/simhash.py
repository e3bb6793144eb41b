"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within the bit distance agree in some blocks of bits, so each is filed under every choice
of blocks that such a pair must share. Within a file, a table of Hamming distances to reference
fingerprints discards pairs by their largest difference, since two fingerprints can't be further apart
from any reference than from each other; the rest are verified. A file gives a spanning set of links,
not all pairs, and a file with very many fingerprints is cut into parts that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feira.llm.components import components
from feira.llm.texts import map_texts
from feira.plans.workspace import stored

WORDS = 3
BITS = 3
SEED = 42
#: Fingerprints of one file that are compared in one place, about.
PART = 4096
REFERENCES = np.random.default_rng(5).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.arange(16, dtype=np.uint64) % np.uint64(2)
TILE = 256


def fingerprint(text: str, words: int = WORDS) -> int:
    """SimHash of a text's lower-cased word shingles: a bit is set if it is in over half of their hashes."""
    own = text.encode().lower().split()
    if not own:
        return 0
    joined = memoryview(b" ".join(own))
    starts = np.cumsum([0, *(len(w) + 1 for w in own)])
    width = min(words, len(own))
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:-width].tolist(), (starts[width:] - 1).tolist(), strict=True)), np.uint64)
    counts = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 20):
        counts += np.unpackbits(hashes[low : low + (1 << 20)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Columns doc_id and fingerprint, a 64-bit pattern as a signed number."""

    def work(batch: pa.RecordBatch) -> list:
        found = np.array([fingerprint(t.as_py() or "", words) for t in batch.column("text")], np.uint64)
        return [pa.array(found.view(np.int64))]

    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", [StructField("fingerprint", LongType())], work, ["doc_id"])


def _filed(prints: DataFrame, bits: int) -> DataFrame:
    """Each fingerprint under the bits of every two of bits + 2 blocks; a pair within the distance shares one such file."""
    edges = [round(k * 64 / (bits + 2)) for k in range(bits + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = [int(np.array([x | y], np.uint64).view(np.int64)[0]) for x, y in combinations(masks, 2)]
    filed = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)))
    return prints.select("fingerprint", F.inline(filed))


def spanning_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints connected by pairs within the distance: arrays of both ends."""
    near = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    left = np.arange(len(prints))
    while len(left) > 1:
        seed, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            reached = np.zeros(len(left), bool)
            for low in range(0, len(front), TILE):
                some, open_ = front[low : low + TILE], np.flatnonzero(~reached)
                close = np.ones((len(some), len(open_)), bool)
                for k in range(near.shape[1]):
                    close &= np.abs(near[some, k][:, None] - near[left[open_], k]) <= bits
                i, j = np.nonzero(close)
                true = np.bitwise_count(prints[some[i]] ^ prints[left[open_[j]]]) <= bits
                reached[open_[j[true]]] = True
            front, left = left[reached], left[~reached]
            if len(front):
                yield np.full(len(front), prints[seed]), prints[front]


def similar_links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links a, b between distinct fingerprints, enough to connect all that pairs within the distance connect."""
    filed = _filed(prints, bits)
    crowded = filed.groupBy("choice", "shared").count().where(F.col("count") > PART)
    parts = F.coalesce(F.ceil(F.col("count") / PART).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (
        filed.join(crowded, ["choice", "shared"], "left").withColumn("parts", parts).withColumn("own", own)
        .select("fingerprint", "choice", "shared", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("choice", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in _and_end(batches):
            if batch is not None:
                held = tuple(np.concatenate([h, batch.column(n).to_numpy().view(h.dtype)]) for h, n in zip(held, ("cell", "fingerprint"), strict=True))
            cells_, own_ = held
            cuts = np.flatnonzero(np.append(True, cells_[1:] != cells_[:-1])) if len(cells_) else np.zeros(0, np.int64)
            last = len(cells_) if batch is None else (cuts[-1] if len(cuts) else 0)
            ends = np.append(cuts[1:], len(cells_))
            some = (ends - cuts > 1) & (ends <= last)
            for a, b in zip(cuts[some], ends[some], strict=True):
                for one, other in spanning_links(own_[a:b], bits):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (one, other)], ["a", "b"])
            held = (cells_[last:], own_[last:])

    return cells.repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(compare, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, bits: int = BITS) -> DataFrame:
    """Each document's fingerprint and component_id, the smallest doc_id that links lead to.

    Copies share a fingerprint and are compared once. Texts without words have fingerprint zero and
    link like any other. Repeated ids each keep their row; a null id never names a component, unless
    no other id is in it.
    """
    prints = stored(fingerprints(docs, doc_id, text, words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(similar_links(classes.select("fingerprint"), bits))
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; columns stay as they are.

    Documents without an id are kept; of rows that repeat an id, one stays.
    """
    known = docs.where(F.col(doc_id).isNotNull())
    first = near_duplicates(known, doc_id, text).where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return known.join(first, doc_id, "left_semi").dropDuplicates([doc_id]).unionByName(docs.where(F.col(doc_id).isNull()))

"""Find passages of benchmark items in documents with a multi-pattern search over words.

A pattern is a run of consecutive words of an item. The search follows Wu and Manber: a table of
shifts, indexed by a block of two words, tells how far the next possible match is, so most words are
never looked at; where the shift is zero, a bucket of patterns with that suffix is looked up, and the
words themselves are compared before a match counts. Many texts are searched in step, as lanes of one
array, which keeps the loop in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField

from feira.llm.texts import ALPHANUMERIC, LOWER, Words, free_name, map_texts, mix, text_bytes

WINDOW = 13
PATTERN_BYTES = 16 << 20
LANE = 512
TABLE_BITS = 20
STEP = np.uint64(0xA24BAED4963EE407)


def lower_words(column: pa.Array) -> Words:
    """Words of ASCII letters, digits and all non-ASCII characters; A to Z are lower-cased."""
    data, offsets = text_bytes(column)
    return Words(LOWER[data], offsets, ALPHANUMERIC)


def _block(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (mix(last * STEP + before) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class Patterns:
    """All patterns of one length in words, with their shift table and suffix buckets."""

    length: int
    shift: np.ndarray
    buckets: dict[int, list[tuple[bytes, tuple[str, ...]]]] = field(default_factory=dict)
    prints: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @classmethod
    def build(cls, length: int, texts: dict[bytes, set[str]]) -> Patterns:
        words = Words(*text_bytes(pa.array([t.decode() for t in texts])), ALPHANUMERIC)
        hashes = words.hashes().reshape(-1, length)
        width = min(2, length)
        shift = np.full(1 << TABLE_BITS, length - width + 1, np.int16)
        for end in range(width - 1, length):
            np.minimum.at(shift, _block(hashes[:, end], hashes[:, end - 1] if width > 1 else np.zeros(len(hashes), np.uint64)), length - 1 - end)
        prints = cls._prints(hashes.ravel(), np.arange(len(hashes)) * length + length - 1, length)
        buckets = defaultdict(list)
        for key, (text, items) in zip(prints.tolist(), texts.items(), strict=True):
            buckets[key].append((text, tuple(items)))
        return cls(length, shift, dict(buckets), np.unique(prints))

    @staticmethod
    def _prints(hashes: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
        out = np.zeros(len(last), np.uint64)
        for k in range(length):
            out = out * STEP + hashes[last - k]
        return mix(out)

    def find(self, words: Words, hashes: np.ndarray) -> list[tuple[int, tuple[str, ...]]]:
        """Index of the last word, and the items, of each occurrence; none crosses texts."""
        low = np.concatenate([np.arange(a + self.length - 1, b, LANE) for a, b in zip(words.first[:-1], words.first[1:], strict=True)] or [np.zeros(0, int)]).astype(np.int64)
        stop = np.minimum(low + LANE, words.first[np.searchsorted(words.first, low, "right")])
        found = []
        while len(low):
            skip = self.shift[_block(hashes[low], hashes[low - 1] if self.length > 1 else np.zeros(len(low), np.uint64))]
            found.append(low[skip == 0])
            low = low + np.maximum(skip, 1)
            open_ = low < stop
            low, stop = low[open_], stop[open_]
        if not found:
            return []
        last = np.sort(np.concatenate(found))
        prints = self._prints(hashes, last, self.length)
        likely = np.isin(prints, self.prints)
        out = []
        for at, key in zip(last[likely].tolist(), prints[likely].tolist(), strict=True):
            text = words.text(at - self.length + 1, at + 1)
            out += [(at, items) for pattern, items in self.buckets[key] if pattern == text]
        return out


def build_patterns(items: list[tuple[str, str]], window: int = WINDOW) -> list[Patterns]:
    """Patterns by length from (item id, text) pairs: every run of `window` words, or a shorter whole item."""
    texts: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = lower_words(pa.array([text]))
        size = min(window, len(words))
        for low in range(len(words) - size + 1 if size else 0):
            texts[size][words.text(low, low + size)].add(item)
    return [Patterns.build(size, of_size) for size, of_size in texts.items()]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
    into: tuple[str, str, str, str] = ("n_words", "n_hit", "items", "hit_words"),
) -> DataFrame:
    """Append to each document its number of words, the words inside benchmark passages, and the items.

    The last of the four new columns marks the hit words, one bit a word. The benchmark is a fixed
    query set; it is read in blocks of at most 16 MB of text, each of which the documents pass in turn,
    so what a task holds does not grow with it. Items without words and null items match nothing; a
    null item id is reported as an empty string. Null or empty documents have no words. Every row
    is judged by itself, so repeated rows all get the same result.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + 2 * size // PATTERN_BYTES
    spark, (n_words, n_hit, items, hits) = docs.sparkSession, into
    queries = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    fields = [StructField(n_words, LongType()), StructField(n_hit, LongType()), StructField(items, ArrayType(StringType())), StructField(hits, BinaryType())]
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        patterns = spark.sparkContext.broadcast(build_patterns([tuple(r) for r in rows], window))
        last = block == blocks - 1
        docs = _pass(docs, text, fields, patterns, block > 0, keep if last or keep is None else [*keep, text])
    return docs


def _pass(docs: DataFrame, text: str, fields: list[StructField], patterns, more: bool, keep: list[str] | None) -> DataFrame:
    _, _, items, hits = (f.name for f in fields)

    def search(batch: pa.RecordBatch) -> list:
        words = lower_words(batch.column(text))
        hashes = words.hashes()
        edges = np.zeros(len(words) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for group in patterns.value:
            for at, ids in group.find(words, hashes):
                edges[at - group.length + 1] += 1
                edges[at + 1] -= 1
                found[int(np.searchsorted(words.first, at, "right")) - 1].update(ids)
        hit = np.cumsum(edges[:-1]) > 0
        each = [hit[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        if more:
            for k, (ids, bits) in enumerate(zip(batch.column(items).to_pylist(), batch.column(hits).to_pylist(), strict=True)):
                found[k].update(ids)
                each[k] = each[k] | np.unpackbits(np.frombuffer(bits, np.uint8), count=len(each[k])).astype(bool)
        return [
            pa.array(words.counts, pa.int64()),
            pa.array([int(x.sum()) for x in each], pa.int64()),
            pa.array([sorted(found[k]) if k in found else [] for k in range(len(each))], pa.list_(pa.string())),
            pa.array([np.packbits(x).tobytes() for x in each], pa.binary()),
        ]

    return map_texts(docs, text, fields, search, keep)


def is_contaminated(n_hit, n_words):
    """A document is contaminated when at least a twentieth of its words are in benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their columns as they are."""
    into = tuple(free_name(docs, n) for n in ("n_words", "n_hit", "items", "hit_words"))
    marked = benchmark_matches(docs, benchmark, text, into=into)
    return marked.where(~is_contaminated(F.col(into[1]), F.col(into[0]))).drop(*into)

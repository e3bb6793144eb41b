"""Score texts with an interpolated modified Kneser-Ney model of word sequences.

Spark counts words, then pairs of words and so on up to the model's order, each task summing its own
first. The model is kept as sorted arrays in the shared checkpoint folder; workers map a file into
memory when they first look something up in it, so no process ever holds the model.

A sequence is named by its shard and its place there. Its key joins the place of all its words but the
last with the number of the last word, and its shard is the sum of both their shards. Keys never
collide, and the sequences that begin with one very frequent word are spread over all shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from feira.llm.mapped import from_planes, map_array, planes, write_array
from feira.llm.texts import LOWER, NOT_SPACE, Words, map_texts, slices, text_bytes
from feira.plans.workspace import work_dir

END = np.uint64(0x5851F42D4C957F2D)
ORDER = 3
HELD_KEYS = 2 << 20
#: Characters of training text for each shard, which bounds what the task of a shard holds.
SHARD_CHARS = 1 << 24
PARTS = "shard int, keys binary, counts binary"
#: What is summed for each sequence: how many words come before it; how many sequences that continue
#: it have a count of 1, 2 and more; and the sum of the counts above 2.
BEFORE, ONCE, OFTEN_SUM = 0, 1, 4


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, and where. Numbers of one or two bytes are sorted in a fraction of the time."""
    if not len(shards):
        return iter(())
    small = shards.astype(np.min_scalar_type(int(shards.max())))
    order = np.argsort(small, kind="stable")
    small = small[order]
    first = np.flatnonzero(np.append(True, small[1:] != small[:-1]))
    return zip(small[first].tolist(), np.split(order, first[1:]), strict=True)


def _row(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys, as compressed differences, and their counts."""
    steps = np.diff(keys.astype(np.uint64), prepend=np.uint64(0))
    columns = [pa.array([shard], pa.int32()), *(pa.array([zstandard.compress(planes(x), 1)], pa.binary()) for x in (steps, counts.astype(np.int64)))]
    return pa.RecordBatch.from_arrays(columns, ["shard", "keys", "counts"])


def _from_row(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.cumsum(from_planes(zstandard.decompress(keys), np.uint64), dtype=np.uint64), from_planes(zstandard.decompress(counts), np.int64)


def _rows(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each shard that has keys."""
    return (_row(shard, *summed(keys[at], counts[at])) for shard, at in by_shard(shards))


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for k, (a, b) in enumerate(zip(table["keys"], table["counts"], strict=True)):
        waiting.append(_from_row(a.as_py(), b.as_py()))
        if k == table.num_rows - 1 or sum(len(x) for x, _ in waiting) > HELD_KEYS:
            keys, counts = summed(np.concatenate([keys, *(x for x, _ in waiting)]), np.concatenate([counts, *(y for _, y in waiting)]))
            waiting = []
    return keys, counts


def count_keys(docs: DataFrame, keys_of: Callable[[Words], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Count keys of the texts by shard; tasks sum about two million at a time."""

    def parts(waiting: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        shards, keys = (np.concatenate(x) for x in zip(*waiting, strict=True))
        return _rows(shards, keys, np.ones(len(keys), np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for part in (p for batch in batches for p in slices(batch, "text")):
            waiting.append(keys_of(lower_words(part.column("text"))))
            if sum(len(keys) for _, keys in waiting) > HELD_KEYS:
                yield from parts(waiting)
                waiting = []
        if waiting:
            yield from parts(waiting)

    return docs.select("text").mapInArrow(run, PARTS)


def lower_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    return Words(LOWER[data], offsets, NOT_SPACE)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many keys have the counts 1 to 4."""
    n = np.maximum(counts_of_counts.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3))])


class Tokens:
    """The hashes of texts' words with an end before and after each text, and where the leading ends are."""

    def __init__(self, words: Words) -> None:
        self.hashes = np.insert(words.hashes(), np.concatenate([words.first[:-1], words.first[1:]]), END)
        self.lead = words.first[:-1] + 2 * np.arange(len(words.first) - 1)
        self.previous = np.arange(len(self.hashes)) - 1
        self.previous[self.lead] = self.lead
        self.counted = np.ones(len(self.hashes), bool)
        self.counted[self.lead] = False


@dataclass
class SortedKeys:
    """Sorted keys: whole, or as their lower halves and the place where each upper half begins."""

    low: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> SortedKeys:
        last = int(keys[-1]) >> 32 if len(keys) else 0
        if last >= len(keys) // 4:
            return cls(keys, np.zeros(0, np.int64))
        return cls(keys.astype(np.uint32), np.append(np.searchsorted(keys, np.arange(last + 1, dtype=np.uint64) << np.uint64(32)), len(keys)))

    def at(self, places: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return self.low[places]
        upper = np.searchsorted(self.starts, places, "right") - 1
        return upper.astype(np.uint64) << np.uint64(32) | self.low[places].astype(np.uint64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key; -1 for those that are not there."""
        last = len(self.low) - 1
        if last < 0:
            return np.full(len(wanted), -1)
        if len(self.starts):
            upper, lower = np.minimum(wanted >> np.uint64(32), np.uint64(len(self.starts) - 2)).astype(np.int64), wanted.astype(np.uint32)
            place, left = self.starts[upper], self.starts[upper + 1] - self.starts[upper]
            # All keys halve their ranges in step; where nothing is left, half is 0 and the place stays.
            for _ in range(int(left.max(initial=0)).bit_length()):
                half = (left + 1) >> 1
                place += half * (self.low[place + half - 1] < lower)
                left -= half
        else:
            place = np.searchsorted(self.low, wanted)
        place = np.minimum(place, last)
        return np.where(self.at(place) == wanted, place, -1)


@dataclass
class SequenceModel:
    """Where the arrays of a trained model are, and its totals. Lengths of sequences count from 1."""

    folder: str
    order: int
    shards: int
    first_number: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    tokens: int = 0
    #: For each length, how many sequences have the counts 1, 2, 3, 4, 3 or more, and the sum of all counts.
    spectra: dict[int, np.ndarray] = field(default_factory=dict)
    opened: dict[tuple, np.ndarray | SortedKeys] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    @property
    def vocabulary(self) -> int:
        return int(self.first_number[-1])

    @property
    def word_bits(self) -> np.uint64:
        """How many bits of a key hold the number of its last word; the others hold a place in a shard."""
        return np.uint64(self.vocabulary.bit_length())

    def save(self, name: str, length: int, shard: int, values: np.ndarray) -> None:
        """Write one number for each sequence in the fewest bytes that hold the largest."""
        write_array(f"{self.folder}/{length}-{name}-{shard}", values.astype(np.min_scalar_type(int(values.max(initial=0)))))

    def save_keys(self, length: int, shard: int, values: np.ndarray) -> None:
        keys = SortedKeys.of(values)
        write_array(f"{self.folder}/{length}-keys-{shard}", keys.low)
        write_array(f"{self.folder}/{length}-starts-{shard}", keys.starts)

    def keys(self, length: int, shard: int) -> SortedKeys:
        at = ("keys", length, shard)
        if at not in self.opened:
            starts = map_array(f"{self.folder}/{length}-starts-{shard}", "<i8")
            self.opened[at] = SortedKeys(map_array(f"{self.folder}/{length}-keys-{shard}", "<u4" if len(starts) else "<u8"), starts)
        return self.opened[at]

    def array(self, name: str, length: int, shard: int) -> np.ndarray:
        at = (name, length, shard)
        if at not in self.opened:
            data = map_array(f"{self.folder}/{length}-{name}-{shard}", "u1")
            self.opened[at] = data.view(f"<u{len(data) // len(self.keys(length, shard).low)}") if len(data) else data
        return self.opened[at]

    def take(self, name: str, length: int, shards: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Values of sequences by shard and place; zero where the place is -1, for unknown ones."""
        out = np.zeros(len(places), np.uint64)
        known = np.flatnonzero(places >= 0)
        for shard, at in by_shard(shards[known]):
            out[known[at]] = self.array(name, length, shard)[places[known[at]]]
        return out

    def save_sums(self, length: int, shard: int, sums: np.ndarray) -> None:
        """Write the different rows of sums, which are few, and for each sequence which one it has."""
        rows, which = np.unique(sums, axis=0, return_inverse=True)
        self.save("sums", length, shard, which.ravel())
        write_array(f"{self.folder}/{length}-rows-{shard}", rows)

    def take_sums(self, length: int, shards: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The five sums of each sequence; zeros for unknown ones."""
        out = np.zeros((len(places), 5), np.int64)
        known = np.flatnonzero(places >= 0)
        for shard, at in by_shard(shards[known]):
            name = ("rows", length, shard)
            if name not in self.opened:
                self.opened[name] = map_array(f"{self.folder}/{length}-rows-{shard}", "<i8").reshape(-1, 5)
            out[known[at]] = self.opened[name][self.array("sums", length, shard)[places[known[at]]]]
        return out

    def places(self, length: int, shards: np.ndarray, keys: np.ndarray, possible: np.ndarray) -> np.ndarray:
        """Where the keys are in their shards; -1 for those that are not there or not possible."""
        out = np.full(len(keys), -1, np.int64)
        possible = np.flatnonzero(possible)
        for shard, at in by_shard(shards[possible]):
            wanted, back = np.unique(keys[possible[at]], return_inverse=True)
            out[possible[at]] = self.keys(length, shard).find(wanted)[back]
        return out

    def word_shards(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int32)

    def longer(self, shards: np.ndarray, places: np.ndarray, word_shards: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shards and keys of sequences with one more word at their end."""
        return (shards + word_shards) % self.shards, places.astype(np.uint64) << self.word_bits | numbers.astype(np.uint64)

    def sequences(self, tokens: Tokens, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Shards, keys and places of the sequences that end at each token, for each length up to the given one."""
        own = shards = self.word_shards(tokens.hashes)
        word = places = self.places(1, own, tokens.hashes, np.ones(len(own), bool))
        yield own, tokens.hashes, word
        numbers = self.first_number[own] + word
        for k in range(2, length + 1):
            before, known = places[tokens.previous], (places[tokens.previous] >= 0) & (word >= 0)
            shards, keys = self.longer(shards[tokens.previous], before, own, numbers)
            places = self.places(k, shards, keys, known)
            yield shards, keys, places

    def keys_of(self, length: int) -> Callable[[Words], tuple[np.ndarray, np.ndarray]]:
        """What to count for one length. The leading ends count only as what later words follow."""

        def keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
            tokens = Tokens(words)
            if length == 1:
                shards, found = self.word_shards(tokens.hashes), tokens.hashes
            else:
                shorter = [*self.sequences(tokens, length - 1)]
                (own, _, word), (shards, _, places) = shorter[0], shorter[-1]
                shards, found = self.longer(shards[tokens.previous], places[tokens.previous], own, self.first_number[own] + word)
            chosen = tokens.counted if length in (1, self.order) else slice(None)
            return shards[chosen], found[chosen]

        return keys

    def parted(self, shards: np.ndarray | int, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Shard and place of a sequence without its last word; shard, place and number of that word."""
        numbers = (keys & ((np.uint64(1) << self.word_bits) - np.uint64(1))).astype(np.int64)
        own = np.searchsorted(self.first_number, numbers, "right") - 1
        return (shards - own) % self.shards, (keys >> self.word_bits).astype(np.int64), own, numbers - self.first_number[own], numbers

    def without_first(self, length: int, shards: np.ndarray | int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and place of sequences without their first word."""
        start_shards, start, own, place, numbers = self.parted(shards, keys)
        if length == 2:
            return own, place
        start_keys = np.zeros(len(start), np.uint64)
        for shard, at in by_shard(start_shards):
            start_keys[at] = self.keys(length - 1, shard).at(start[at])
        middle = self.without_first(length - 1, start_shards, start_keys)
        shards, keys = self.longer(*middle, own, numbers)
        return shards, self.places(length - 1, shards, keys, np.ones(len(keys), bool))

    def told_to_shorter(self, length: int, shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """What the sequences of a shard add to those that are one word shorter, and their spectrum."""
        few = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        yield _row(-length, np.arange(6), np.array([*few[:4], few[2:].sum(), counts.sum()]))
        step = HELD_KEYS // 4
        for low in range(0, len(keys) if length > 1 else 0, step):
            own, seen = keys[low : low + step], counts[low : low + step]
            own, seen = own[seen > 0], seen[seen > 0]
            shards, places, *_ = self.parted(shard, own)
            often = seen > 2
            after_shards, after = self.without_first(length, shard, own)
            added = [(shards, places * 8 + np.minimum(seen, 3), np.ones_like(seen)), (shards[often], places[often] * 8 + OFTEN_SUM, seen[often]), (after_shards, after * 8 + BEFORE, np.ones_like(seen))]
            yield from _rows(*(np.concatenate(x) for x in zip(*added, strict=True)))

    def token_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, its training count and the model's log10 probability; and each text's first token."""
        tokens = Tokens(words)
        chance = np.full(len(tokens.hashes), 1 / (self.vocabulary + 1))
        sums = np.zeros((0, 5))
        for k, (shards, _, places) in enumerate(self.sequences(tokens, self.order), 1):
            off, spectrum = discounts(self.spectra[k][:4]), self.spectra[k]
            if k == 1:
                known = self.take("seen", 1, shards, places).astype(np.int64)
                once, twice, often, total = (np.full(len(places), spectrum[x]) for x in (0, 1, 4, 5))
            else:
                once, twice, often, more = sums[tokens.previous].T[ONCE:]
                total = once + 2 * twice + more
            if k < self.order:
                sums = self.take_sums(k, shards, places)
                seen = sums[:, BEFORE]
            else:
                seen = self.take("counts", k, shards, places).astype(np.int64)
            left = np.where(total > 0, (once * off[1] + twice * off[2] + often * off[3]) / np.maximum(total, 1), 1)
            chance = np.maximum(seen - off[np.minimum(seen, 3)], 0) / np.maximum(total, 1) + left * chance
        return known[tokens.counted], np.log10(chance[tokens.counted]), words.first + np.arange(len(words.first))


def train(docs: DataFrame, order: int = ORDER) -> SequenceModel:
    """Count the texts of all rows and write the model; the number of shards follows the amount of text."""
    if order < 2:
        raise ValueError("the order is at least 2")
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    model = SequenceModel(work_dir(spark, "language-model", uuid.uuid4().hex), order, 8 + chars // SHARD_CHARS)
    every = spark.range(model.shards).select(F.col("id").cast("int").alias("shard"), F.lit(b"").alias("keys"), F.lit(b"").alias("counts"))
    spread = lambda parts: parts.unionAll(every).groupBy("shard")

    def write_keys(length: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def write(key: tuple, table: pa.Table) -> pa.Table:
            shard, (keys, counts) = key[0].as_py(), _merged(table)
            model.save_keys(length, shard, keys)
            if length == 1:
                model.save("seen", 1, shard, counts)
            if length < order:
                if len(keys) << int(model.word_bits) >= 1 << 64:
                    raise OverflowError("too many sequences in a shard for 64-bit keys: lower SHARD_CHARS")
                return pa.table({"shard": pa.array([shard], pa.int32()), "types": [len(keys)], "tokens": [int(counts.sum())]})
            model.save("counts", length, shard, counts)
            return pa.Table.from_batches(model.told_to_shorter(length, shard, keys, counts))

        return write

    def write_sums(length: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def write(key: tuple, table: pa.Table) -> pa.Table:
            shard, (keys, counts) = key[0].as_py(), _merged(table)
            if shard < 0:
                return pa.Table.from_batches([_row(shard, keys, counts)])
            own = model.keys(length, shard)
            own = own.at(np.arange(len(own.low)))
            sums = np.zeros((len(own), 5), np.int64)
            sums[(keys >> np.uint64(3)).astype(np.int64), (keys & np.uint64(7)).astype(np.int64)] = counts
            model.save_sums(length, shard, sums)
            return pa.Table.from_batches(model.told_to_shorter(length, shard, own, sums[:, BEFORE].copy()))

        return write

    for length in range(1, order):
        sizes = sorted(spread(count_keys(docs, model.keys_of(length))).applyInArrow(write_keys(length), "shard int, types long, tokens long").collect())
        if length == 1:
            model.first_number, model.tokens = np.cumsum([0, *(r.types for r in sizes)]), sum(r.tokens for r in sizes)
    told = spread(count_keys(docs, model.keys_of(order))).applyInArrow(write_keys(order), PARTS)
    for length in range(order - 1, 0, -1):
        told = spread(told).applyInArrow(write_sums(length), PARTS)
    for shard, *row in told.groupBy("shard").applyInArrow(lambda key, table: pa.Table.from_batches([_row(key[0].as_py(), *_merged(table))]), PARTS).collect():
        model.spectra[-shard] = _from_row(*row)[1]
    return model


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Train on the rows that are not held out and score all of them.

    order: how many words a sequence has, the scored one included; at least 2.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one word frequencies) and score (this model), both as the sum of
    log10 probabilities; 10 ** (-score / n_tokens) is the perplexity. A null or empty text is the end
    alone. Where held_out is null the row is trained on. Without training rows all words are equally likely.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(rows.where("not held_out"), order)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> list:
        own = shared.value
        count, scores, first = own.token_scores(lower_words(batch.column("text")))
        base = np.log10((count + 1) / (own.tokens + own.vocabulary + 1))
        n_tokens, n_known, base, scores = (np.add.reduceat(x, first[:-1]) for x in (np.ones(len(count), np.int64), (count > 0).astype(np.int64), base, scores))
        return [n_tokens, n_known, np.full(batch.num_rows, own.tokens), base, scores]

    fields = [StructField(n, k) for n, k in (("n_tokens", LongType()), ("n_known", LongType()), ("train_tokens", LongType()), ("base_score", DoubleType()), ("score", DoubleType()))]
    return map_texts(rows, "text", fields, work, ["doc_id", "held_out"])

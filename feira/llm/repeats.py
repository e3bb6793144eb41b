"""Remove long passages that documents repeat, byte by byte.

A passage is any string of 100 bytes; every byte in a passage that also starts earlier goes. Sorting
the suffixes at all positions would move many times the text itself, so each passage is filed with one
suffix inside it: the one whose first 32 bytes have the least hash, which is the same suffix wherever the
passage occurs. Neighbouring passages with the same suffix form a stretch. Sampled splitters divide
suffixes by their leading bytes into buckets; each bucket sorts by leading bytes, suffix, stretch and
place, one key after the other, and compares neighbours. Repeats of a whole stretch are settled there.
Buckets are as many as the texts' size asks for, and leading bytes that fill several are dealt out by suffix.
Where stretches share a suffix but differ, their passages are compared one by one in the same way.
Equality is by 64-bit hashes. Splitters never part equal keys, so no bucket needs its neighbours.

Each task first drops what its own rows already settle, so a passage in very many documents costs a
bucket two rows from each task. The texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from feira.llm.mapped import from_planes, let_go, map_array, planes, write_array
from feira.llm.texts import map_texts, slices, span_hashes, text_bytes
from feira.plans.workspace import work_dir

PASSAGE = 100
LEADING = 32
SEGMENT = 1 << 20
POSITION_BITS = 21
SAMPLE = 64
SHARD_BYTES = 32 << 20
HELD_ROWS = 1 << 19
SIGN = np.uint64(1 << 63)


@dataclass
class Stretches:
    """Runs of passage starts that share a suffix: their leading bytes, hashes, documents and places."""

    lead: np.ndarray
    suffix: np.ndarray
    text: np.ndarray
    row: np.ndarray
    start: np.ndarray
    size: np.ndarray


def segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Parts of about a megabyte as (bytes, offsets of texts, first row, place in that row's text); long texts overlap their parts by one passage."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SEGMENT, "right")) - 1)
        own = offsets[low : high + 1]
        for at in range(0, max(int(own[-1] - own[0]) - PASSAGE + 1, 1), SEGMENT) if high == low + 1 else (0,):
            end = min(own[-1], own[0] + at + SEGMENT + PASSAGE - 1) if high == low + 1 else own[-1]
            yield data[own[0] + at : end], np.array([0, end - own[0] - at]) if high == low + 1 else own - own[0], low, at
        low = high


def stretches(data: np.ndarray, offsets: np.ndarray) -> Stretches:
    """All stretches of the texts; places count from the start of the data."""
    if len(data) < PASSAGE:
        return Stretches(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.uint64, np.int64, np.int64, np.int64)))
    at = np.arange(len(data) - LEADING + 1)
    hashes = span_hashes(data, at, at + LEADING)
    least = (hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | at.astype(np.uint64)
    width, wanted = 1, PASSAGE - LEADING + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + PASSAGE <= offsets[row + 1])
    anchors, rows = chosen[starts], row[starts]
    first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])))[: len(starts)]
    low, size = starts[first], np.diff(np.append(first, len(starts)))
    anchor = anchors[first]
    lead = np.ascontiguousarray(data[anchor[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)
    return Stretches(lead, hashes[anchor], span_hashes(data, low, low + size + PASSAGE - 1), rows[first], low, size)


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order by the first column, then only among ties by the next, and so on."""
    order = np.argsort(columns[0], kind="stable")
    run = np.zeros(len(order), np.int64)
    for before, column in zip(columns[:-1], columns[1:], strict=True):
        new = np.append(True, (before[order][1:] != before[order][:-1]) | (run[1:] != run[:-1]))[: len(order)]
        run = np.cumsum(new)
        tied = np.flatnonzero(~(new & np.append(new[1:], True)[: len(order)]))
        if not len(tied):
            break
        own = order[tied]
        order[tied] = own[np.lexsort((column[own], run[tied]))]
    return order


def _runs(columns: list[np.ndarray], keys: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns in order, and where a new combination of the first `keys` columns begins."""
    order = multikey_order(columns)
    columns = [c[order] for c in columns]
    new = np.zeros(max(len(order) - 1, 0), bool)
    for c in columns[:keys]:
        new |= c[1:] != c[:-1]
    return columns, np.append(True, new)[: len(order)]


def _first_two(columns: list[np.ndarray], keys: int) -> list[np.ndarray]:
    """Of each key, the two earliest places: enough to know the first one and that there are more."""
    columns, new = _runs(columns, keys)
    second = np.append(False, new[:-1])[: len(new)]
    return [c[new | second] for c in columns]


def shard_of(cuts: np.ndarray, lead: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The shard of each key: the cuts divide its leading value, and a value that makes up several cuts is dealt out by the key."""
    low, high = np.searchsorted(cuts, lead, "left"), np.searchsorted(cuts, lead, "right")
    return high - (key % np.maximum(high - low, 1).astype(np.uint64)).astype(np.int64)


def send(docs: DataFrame, columns_of: Callable[[pa.RecordBatch], Iterator[list[np.ndarray]]], keys: int, cuts: np.ndarray) -> DataFrame:
    """Rows of (shard, columns) from each task: keys, then document and start; the first two keys, or the only one, tell the shard."""

    def flush(waiting: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        columns = _first_two([np.concatenate(c) for c in zip(*waiting, strict=True)], keys)
        shards = shard_of(cuts, columns[0], columns[min(keys, 2) - 1])
        order = np.argsort(shards, kind="stable")
        columns, edges = [c[order] for c in columns], np.searchsorted(shards[order], np.arange(len(cuts) + 2))
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([[planes(c[a:b]) for c in columns]], pa.list_(pa.binary()))], ["shard", "columns"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for part in (p for batch in batches for p in slices(batch, "text")):
            for columns in columns_of(part):
                waiting.append(columns)
                rows += len(columns[0])
                if rows > HELD_ROWS:
                    yield from flush(waiting)
                    waiting, rows = [], 0
        if rows:
            yield from flush(waiting)

    return docs.mapInArrow(run, "shard int, columns array<binary>")


def _received(table: pa.Table, keys: int) -> tuple[list[np.ndarray], np.ndarray]:
    parts = [[from_planes(c, np.uint64) for c in row.as_py()] for row in table["columns"]]
    return _runs([np.concatenate(c) for c in zip(*parts, strict=True)], keys)


@dataclass
class FirstPlaces:
    """Keys that occur more than once, with their first place, in mapped files; and for stretches, the disputed ones."""

    folder: str
    name: str
    cuts: np.ndarray

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("folder", "name", "cuts")}

    def write(self, shard: int, what: str, values: np.ndarray) -> None:
        write_array(f"{self.folder}/{self.name}-{what}-{shard}", values)

    def _maps(self, what: str) -> list[np.ndarray]:
        return [map_array(f"{self.folder}/{self.name}-{what}-{k}", "<u8") for k in range(len(self.cuts) + 1)]

    @cached_property
    def keys(self) -> list[np.ndarray]:
        return self._maps("keys")

    @cached_property
    def documents(self) -> list[np.ndarray]:
        return self._maps("documents")

    @cached_property
    def starts(self) -> list[np.ndarray]:
        return self._maps("starts")

    @cached_property
    def disputed(self) -> list[np.ndarray]:
        return self._maps("disputed")

    def _each(self, arrays: list[np.ndarray], lead: np.ndarray, suffix: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        shard = shard_of(self.cuts, lead, suffix)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(len(arrays) + 1))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b and len(arrays[k]):
                own = order[a:b]
                at = np.searchsorted(arrays[k], keys[own])
                at[at == len(arrays[k])] = 0
                hit = arrays[k][at] == keys[own]
                yield k, own[hit], at[hit]

    def is_later(self, lead: np.ndarray, suffix: np.ndarray, keys: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each key has an earlier place than the given one."""
        out = np.zeros(len(keys), bool)
        for k, own, at in self._each(self.keys, lead, suffix, keys):
            first, place = self.documents[k][at], self.starts[k][at]
            let_go(self.keys[k], self.documents[k], self.starts[k])
            out[own] = (document[own] > first) | ((document[own] == first) & (start[own] > place))
        return out

    def is_disputed(self, lead: np.ndarray, suffix: np.ndarray, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), bool)
        for k, own, _ in self._each(self.disputed, lead, suffix, keys):
            let_go(self.disputed[k])
            out[own] = True
        return out


def _collect(docs: DataFrame, columns_of: Callable, keys: int, table: FirstPlaces) -> None:
    """Write the table of first places of all keys that the texts have."""

    def settle(key: tuple, rows: pa.Table) -> pa.Table:
        shard, (columns, new) = key[0].as_py(), _received(rows, keys)
        own, document, start = columns[keys - 1 :]
        more = new & ~np.append(new[1:], True)
        order = np.argsort(own[more])
        for what, values in (("keys", own), ("documents", document), ("starts", start)):
            table.write(shard, what, values[more][order])
        if keys > 1:
            first = np.flatnonzero(new)
            alike = np.ones(max(len(first) - 1, 0), bool)
            for c in columns[: keys - 1]:
                alike &= c[first][1:] == c[first][:-1]
            neighbour = (np.append(alike, False) | np.append(False, alike))[: len(first)]
            table.write(shard, "disputed", np.sort(own[first[neighbour]]))
        return pa.table({"n": [len(own)]})

    nothing = F.array(*(F.lit(b"") for _ in range(keys + 2)))
    every = docs.sparkSession.range(len(table.cuts) + 1).select(F.col("id").cast("int").alias("shard"), nothing.alias("columns"))
    send(docs, columns_of, keys, table.cuts).unionAll(every).groupBy("shard").applyInArrow(settle, "n long").agg(F.sum("n")).collect()


def _documents(batch: pa.RecordBatch) -> np.ndarray:
    """Document ids as unsigned numbers in the same order; null is the lowest."""
    return batch.column("doc_id").fill_null(-(1 << 63)).to_numpy().view(np.uint64) ^ SIGN


def _passages(found: Stretches, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passages of the chosen stretches, and the stretch of each."""
    which = np.repeat(np.flatnonzero(chosen), found.size[chosen])
    first = np.cumsum(found.size[chosen]) - found.size[chosen]
    return np.repeat(found.start[chosen] - first, found.size[chosen]) + np.arange(len(which)), which


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the bytes left) and kept_sha256.

    Earlier means a smaller doc_id, which must be an integer, or the same document and an earlier
    start; rows that share an id count as one document with several texts, and a null id comes first.
    Null texts are empty. Texts under 100 bytes lose nothing.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    folder = work_dir(docs.sparkSession, "repeats", uuid.uuid4().hex)
    parts = rows.rdd.getNumPartitions()
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, parts, -(-n_bytes // SHARD_BYTES))
    sampled = SAMPLE * -(-shards // max(parts, 1))

    def read(batch: pa.RecordBatch) -> Iterator[tuple[Stretches, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        """Per part: stretches, their documents and starts in the text, the part's bytes, and the first row and place."""
        ids, (data, offsets) = _documents(batch), text_bytes(batch.column("text"))
        for own, cuts, row, at in segments(data, offsets):
            found = stretches(own, cuts)
            yield found, ids[found.row + row], (found.start - cuts[found.row] + at).astype(np.uint64), own, cuts, int(offsets[row]) + at

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            leads = [found.lead for found, *_ in read(part)]
            some = np.sort(np.concatenate(leads))
            yield pa.RecordBatch.from_arrays([pa.array((some[:: max(1, len(some) // sampled)][:sampled] ^ SIGN).view(np.int64))], ["lead"])
            return

    leads = np.sort(np.array([r[0] for r in rows.mapInArrow(sample, "lead long").collect()], np.int64).view(np.uint64) ^ SIGN)
    cuts = leads[np.arange(1, shards) * len(leads) // shards] if len(leads) else np.zeros(0, np.uint64)
    whole = FirstPlaces(folder, "stretches", cuts)
    single = FirstPlaces(folder, "passages", (np.arange(1, shards, dtype=np.float64) / shards * 2.0**64).astype(np.uint64))

    def all_stretches(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for found, document, start, *_ in read(batch):
            yield [found.lead, found.suffix, found.text, document, start]

    def open_passages(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for found, document, start, own, *_ in read(batch):
            disputed = whole.is_disputed(found.lead, found.suffix, found.text)
            disputed &= ~whole.is_later(found.lead, found.suffix, found.text, document, start)
            at, which = _passages(found, disputed)
            yield [span_hashes(own, at, at + PASSAGE), document[which], start[which] + (at - found.start[which]).astype(np.uint64)]

    _collect(rows, all_stretches, 3, whole)
    _collect(rows, open_passages, 1, single)

    def remove(batch: pa.RecordBatch) -> list:
        data, offsets = text_bytes(batch.column("text"))
        edges = np.zeros(len(data) + 1, np.int32)
        for found, document, start, own, _, base in read(batch):
            later = whole.is_later(found.lead, found.suffix, found.text, document, start)
            np.add.at(edges, found.start[later] + base, 1)
            np.add.at(edges, found.start[later] + found.size[later] + PASSAGE - 1 + base, -1)
            at, which = _passages(found, whole.is_disputed(found.lead, found.suffix, found.text) & ~later)
            hashes = span_hashes(own, at, at + PASSAGE)
            again = single.is_later(hashes, hashes, hashes, document[which], start[which] + (at - found.start[which]).astype(np.uint64))
            np.add.at(edges, at[again] + base, 1)
            np.add.at(edges, at[again] + PASSAGE + base, -1)
        gone = np.cumsum(edges[:-1]) > 0
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = gone[a:b]
            n_bytes.append(int(b - a))
            n_removed.append(int(own.sum()))
            n_spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(data[a:b][~own].tobytes())
        return [pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]

    kinds = (("n_bytes", LongType()), ("n_removed", LongType()), ("n_spans", LongType()), ("kept", BinaryType()), ("kept_sha256", StringType()))
    return map_texts(rows, "text", [StructField(n, k) for n, k in kinds], remove, ["doc_id"])

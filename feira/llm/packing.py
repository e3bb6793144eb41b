"""Pack token sequences of documents into as few fixed-length training sequences as possible.

Documents become pieces of at most the sequence length. Each Spark partition packs its own pieces:
a first packing puts every piece, longest first, where it fits best; a local search then moves pieces
and exchanges one for one or two for one between bins that are not full, always towards the fuller
bin, which raises the sum of squared fills, until the emptiest bins have nothing left. What remains in
underfull bins of all partitions is packed once more, in as few partitions as their number allows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from feira.llm.texts import slices
from feira.llm.tokens import encode, read_ranks
from feira.plans.workspace import stored

LENGTH = 2048
#: How many pieces left over from all partitions are packed together in one task in the end.
LEFTOVERS = 1 << 17


def cut(length: int, limit: int) -> Iterator[tuple[int, int]]:
    """Starts and lengths of a document's pieces: all full but the first, which may be shorter."""
    first = length % limit or min(length, limit)
    yield 0, first
    for start in range(first, length, limit):
        yield start, limit


def token_pieces(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", limit: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each with id 0, and cut those longer than the limit.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), with the ids themselves if asked for. A null or empty text is one piece with the end id.
    """
    kind = docs.schema[doc_id].dataType
    fields = [StructField("doc_id", kind), StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids_crc32", LongType())]
    schema = StructType([*fields, *([StructField("ids", BinaryType())] if with_ids else [])])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            source, rows = [], []
            for k, value in enumerate(part.column("text")):
                ids = np.append(encode(shared.value, value.as_py() or ""), 0).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), limit)):
                    own = ids[start : start + length].tobytes()
                    source.append(k)
                    rows.append((piece, start, length, zlib.crc32(own), *([own] if with_ids else [])))
            columns = [part.column("doc_id").take(pa.array(source, pa.int64()))]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


class Bins:
    """Bins of one capacity, with the bins of each free space at hand."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self, order: list[int]) -> None:
        """Put each item into the bin with the least free space that still holds it."""
        by_free: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        some = 0
        for item in order:
            size = self.sizes[item]
            fitting = some >> size
            if fitting:
                free = size + (fitting & -fitting).bit_length() - 1
                target = by_free[free].pop()
                if not by_free[free]:
                    some ^= 1 << free
            else:
                free, target = self.capacity, len(self.items)
                self.items.append([])
                self.free.append(free)
            self.items[target].append(item)
            self.free[target] = left = free - size
            by_free[left].append(target)
            some |= 1 << left

    def local_search(self) -> None:
        """Empty bins by moves and exchanges towards fuller bins, until the emptiest one can't be emptied."""
        least = -(-sum(self.sizes) // self.capacity)
        used = sum(map(bool, self.items))
        while used > least:
            source = max((b for b, own in enumerate(self.items) if own), key=lambda b: self.free[b])
            while self.items[source] and self._improve(source):
                pass
            if self.items[source]:
                return
            used -= 1

    def _improve(self, source: int) -> bool:
        """One exchange that takes tokens from the source bin and gives them to a fuller one."""
        open_ = sorted((b for b, own in enumerate(self.items) if own and b != source and self.free[b]), key=lambda b: self.free[b])
        for item in sorted(self.items[source], key=lambda i: -self.sizes[i]):
            size = self.sizes[item]
            for target in open_:
                if self.free[target] >= size:
                    return self._exchange(source, item, target, ())
            for target in reversed(open_):
                least = size - self.free[target]
                own = sorted(self.items[target], key=lambda i: self.sizes[i])
                for back in own:
                    if least <= self.sizes[back] < size:
                        return self._exchange(source, item, target, (back,))
                low, high = 0, len(own) - 1
                while low < high:
                    both = self.sizes[own[low]] + self.sizes[own[high]]
                    if both < least:
                        low += 1
                    elif both >= size:
                        high -= 1
                    else:
                        return self._exchange(source, item, target, (own[low], own[high]))
        return False

    def _exchange(self, source: int, item: int, target: int, back: tuple[int, ...]) -> bool:
        self.items[source].remove(item)
        self.items[target].append(item)
        for other in back:
            self.items[target].remove(other)
            self.items[source].append(other)
        gained = self.sizes[item] - sum(self.sizes[i] for i in back)
        self.free[source] += gained
        self.free[target] -= gained
        return True


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item numbers; no item may be larger than the capacity."""
    bins = Bins(sizes, capacity)
    bins.best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i]))
    bins.local_search()
    return [own for own in bins.items if own]


def _pack_partitions(pieces: DataFrame, limit: int, turn: int) -> DataFrame:
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = StructType([*(pieces.schema[c] for c in columns), StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("fill", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sizes = table["length"].to_pylist()
        base = (turn << 60) + (TaskContext.get().partitionId() << 36)
        order, sequence, offset, fill = [], [], [], []
        for number, own in enumerate(pack(sizes, limit)):
            at = np.cumsum([0, *(sizes[i] for i in own)])
            order += own
            sequence += [base + number] * len(own)
            offset += at[:-1].tolist()
            fill += [int(at[-1])] * len(own)
        packed = table.take(pa.array(order))
        for name, values in (("sequence_id", sequence), ("offset", offset), ("fill", fill)):
            packed = packed.append_column(name, pa.array(values, pa.int64()))
        yield from packed.to_batches()

    return pieces.select(columns).mapInArrow(run, schema)


def pack_sequences(pieces: DataFrame, limit: int = LENGTH) -> DataFrame:
    """Append to each piece the sequence it goes to and its place there; sequences have no gaps.

    Only lengths and checksums move between partitions, never tokens. Repeated rows are packed as
    often as they occur; an empty table gives an empty result.
    """
    first = stored(_pack_partitions(pieces.repartition(F.xxhash64("doc_id", "piece")), limit, 0))
    rest = first.where(F.col("fill") < limit).select(pieces.schema.names[:5])
    parts = 1 + rest.count() // LEFTOVERS
    last = _pack_partitions(rest.repartition(parts, F.xxhash64("doc_id", "piece")), limit, 1)
    return first.where(F.col("fill") == limit).unionAll(last).drop("fill")


def packed_documents(docs: DataFrame, ranks: bytes | None = None, limit: int = LENGTH) -> DataFrame:
    """Encode, cut and pack whole documents; see token_pieces and pack_sequences."""
    return pack_sequences(token_pieces(docs, ranks or read_ranks(), limit=limit), limit)

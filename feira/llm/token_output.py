"""Training data as packed matrices of token ids, ready to be read without further work.

Each task encodes its documents and packs them buffer by buffer, longest piece first, into the
sequence with the least free space that still holds it; a segment tree over free space finds it. No
row is shuffled, and memory is bounded by the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from feira.llm.packing import LENGTH, cut
from feira.llm.texts import slices
from feira.llm.tokens import encode, encoding, read_ranks

BUFFER_TOKENS = 4 << 20
MATRIX_ROWS = 256


class FreeSpace:
    """Open sequences by free space, under a segment tree that counts them."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (free space, number) of the tightest sequence that holds the size."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        self._change(free, -1)
        return free, self.open[free].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of item numbers, the largest items placed first."""
    space, packed = FreeSpace(capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free, number = space.take(sizes[item]) or (capacity, len(packed))
        if number == len(packed):
            packed.append([])
        packed[number].append(item)
        space.put(free - sizes[item], number)
    return packed


def packed_matrices(docs: DataFrame, ranks: bytes | None = None, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Matrices of up to 256 packed sequences, a row each, holding every token of every document.

    Columns: n_sequences; dtype and ids, the row-major matrix of little-endian ids, padded with 0;
    positions, a matrix of 16- or 32-bit numbers that start again at 0 with each segment;
    segment_ends, the running sum of segment lengths of each sequence, from 0; and each segment's
    doc_id and first token in its document. A document ends with id 0; longer ones are cut and lose
    nothing. Null and empty texts are segments with the end id alone; an empty table gives no rows.
    """
    ranks = ranks or read_ranks()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    dtype = "<u2" if encoding(ranks).n_vocab <= 1 << 16 else "<u4"
    places = "<u2" if length <= 1 << 16 else "<u4"
    kind = docs.schema[doc_id].dataType
    schema = StructType([
        StructField("n_sequences", IntegerType()), StructField("dtype", StringType()), StructField("ids", BinaryType()), StructField("positions", BinaryType()),
        StructField("segment_ends", ArrayType(ArrayType(IntegerType()))), StructField("doc_ids", ArrayType(ArrayType(kind))), StructField("starts", ArrayType(ArrayType(LongType()))),
    ])

    def matrices(pieces: list[tuple[object, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        packed = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
        for low in range(0, len(packed), MATRIX_ROWS):
            rows = packed[low : low + MATRIX_ROWS]
            ids, positions, ends = np.zeros((len(rows), length), dtype), np.zeros((len(rows), length), places), []
            for k, own in enumerate(rows):
                at = np.cumsum([0, *(len(pieces[i][2]) for i in own)])
                ends.append(at.tolist())
                for i, start, end in zip(own, at[:-1], at[1:], strict=True):
                    ids[k, start:end] = pieces[i][2]
                    positions[k, start:end] = np.arange(end - start)
            row = {"n_sequences": len(rows), "dtype": dtype, "ids": ids.tobytes(), "positions": positions.tobytes(), "segment_ends": ends}
            row |= {"doc_ids": [[pieces[i][0] for i in own] for own in rows], "starts": [[pieces[i][1] for i in own] for own in rows]}
            yield pa.RecordBatch.from_pylist([row], arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens = [], 0
        for part in (p for batch in batches for p in slices(batch, "text")):
            for own, value in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                ids = np.append(encode(shared.value, value.as_py() or ""), 0).astype(dtype)
                for start, size in cut(len(ids), length):
                    waiting.append((own, start, ids[start : start + size]))
                tokens += len(ids)
                if tokens >= BUFFER_TOKENS:
                    yield from matrices(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield from matrices(waiting)

    arrow = to_arrow_schema(schema)
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)

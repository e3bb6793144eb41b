"""Whole text columns as numpy arrays: words and their hashes, for work inside Arrow tasks.

A null text counts as an empty one everywhere. Texts are handled in slices of a few megabytes, so
the memory of a task does not depend on how many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, set for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offsets where its texts begin and end."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about `limit` bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    cuts = np.flatnonzero(np.diff(offsets[:-1] // limit)) + 1
    for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(low, high - low)


class Words:
    """Words of several texts: where each begins and ends, which text it is in, and its hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        inside = letters[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def text(self, low: int, high: int) -> bytes:
        """Words low to high (exclusive), joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[low:high], self.ends[low:high], strict=True))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, MULTIPLIER, np.uint64), np.full(size, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, given in order of their starts; equal bytes, equal hashes."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(starts, base + SLICE_BYTES)))
        stop = int(ends[low:high].max())
        up, down = _powers(1 << max(16, int(stop - base).bit_length()))
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(CODES[data[base:stop]] * up[: stop - base], out=sums[1:])
        begin = starts[low:high] - base
        out[low:high] = (sums[ends[low:high] - base] - sums[begin]) * down[begin]
        low = high
    return mix(out)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values; first: index of each text's first value, then the end."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until the DataFrame has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(
    df: DataFrame, text: str, fields: list[StructField], work: Callable[[pa.RecordBatch], list | None], keep: list[str] | None = None
) -> DataFrame:
    """Append columns that `work` computes for slices of the rows.

    keep: the input columns to return, all by default. Where a kept column has a new column's name,
    the new one takes its place.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name.lower() not in names]
    schema = StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(part)]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *made], [f.name for f in schema])

    return df.mapInArrow(run, schema)

"""Whole texts as NumPy arrays, straight from Arrow batches.

Texts stay UTF-8 bytes.  Words are runs of word bytes, named by a 64-bit
polynomial hash that one pass of prefix sums gives for every word at once.
Texts are worked on in blocks of about ``BLOCK`` bytes, so memory depends on
the longest single text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"


def text_blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks ``(first, end, data, offsets)`` of a string column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit code per byte; A-Z share the codes of a-z when ``fold_case``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def word_bytes(separators: bytes) -> np.ndarray:
    """Which byte values belong to words when words are split at ``separators``."""
    mask = np.ones(256, bool)
    mask[list(separators)] = False
    return mask


class WordHasher:
    """Finds and names the words of a block of texts."""

    def __init__(self, separators: bytes = SPACES, fold_case: bool = True):
        self.inside = word_bytes(separators)
        self.codes = byte_codes(fold_case)
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, BLOCK + 1)
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(names, starts, ends, first word of each text plus the total)``; bounds are byte positions."""
        n = len(data)
        self._grow(n + 1)
        inside = self.inside[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:n]
        stops[:-1] &= ~inside[1:] | edge[1:n]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=self.sums[1:])
        return self.named(starts, ends), starts, ends, np.searchsorted(starts, offsets)

    def named(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of byte ranges of the block that was hashed last."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def shingles(names: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each text's begin.

    A text with fewer words, but at least one, gives its whole sequence as a
    single shingle; a text without words gives none.
    """
    counts = np.diff(first)
    n = len(names)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        rolled[:n - k] = rolled[:n - k] * np.uint64(BASE) + names[k:]
    rolled = mix(rolled)
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        value = width
        for name in names[first[i]:first[i + 1]].tolist():
            value = (value * 0xD6E8FEB86659FD93 + name) & 0xFFFFFFFFFFFFFFFF
        rolled[first[i]] = value
    kept = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(kept)])
    take = np.repeat(first[:-1] - bounds[:-1], kept) + np.arange(bounds[-1])
    return rolled[take], bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and where each text's begin."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)])


def binary_column(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a binary column, one value per row."""
    rows = np.ascontiguousarray(rows)
    width = rows.dtype.itemsize * rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def rows_of(column: pa.Array, width: int, dtype: type = np.uint8) -> np.ndarray:
    """The inverse of :func:`binary_column` for values of one length in bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, width // np.dtype(dtype).itemsize), dtype)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data.reshape(len(column), width).view(dtype)

"""Texts of an Arrow batch as flat numpy arrays: words, their hashes, and hashes of word windows.

A batch is cut into slices of a few megabytes of text, so that the arrays (eight
bytes for a byte of text) stay small whatever the number of rows in a batch; only
a single text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one after another, and where each row starts (one more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = texts(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, log_n: int) -> np.ndarray:
    out = np.full(1 << log_n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(10, int(n).bit_length()))[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * powers(inverse(base), len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(_WINDOW_BASE))


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row it belongs to."""
    filled = ~IS_SPACE[data]
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1]
    last[:-1] &= ~filled[1:]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[inner] = filled[inner]
    last[inner - 1] = filled[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(at, starts, side="right") - 1


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and where each row's words start (one more at the end)."""
    starts, ends, _ = word_spans(data, at)
    return span_hashes(data, starts, ends), np.searchsorted(starts, at)


def windows(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` neighbours within a row, and the position of their first one."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(n - size + 1, dtype=bool)
    for k in range(1, size):  # a window may not reach over the end of a row
        ends = at[1:-1] - k
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    starts = np.flatnonzero(inside)
    return span_hashes(hashes, starts, starts + size, _WINDOW_BASE), starts


def shingles(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` words and where each row's start; a row with fewer words has one shingle of them all."""
    found, starts = windows(hashes, at, size)
    counts = np.diff(at)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = span_hashes(hashes, at[short], at[short + 1], _WINDOW_BASE)
        starts = np.concatenate([starts, at[short]])
        order = np.argsort(starts, kind="stable")
        found, starts = np.concatenate([found, whole])[order], starts[order]
    return found, np.searchsorted(starts, at)

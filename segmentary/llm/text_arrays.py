"""Texts of an Arrow column as flat byte arrays, and word hashes over them.

Work on whole columns at once keeps Python out of the per-character path; a
chunk holds a bounded number of bytes (or one longer text), so memory does
not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def flat_texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), starts


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets from 0) for runs of whole texts of at most ``limit`` bytes, or one longer text."""
    data, offsets = flat_texts(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of the words of a chunk, A-Z lower-cased; words are split at ASCII white space."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in order, and for each text the index of its first word (n + 1 values)."""
        n = len(data)
        if n == 0:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        if n + 1 > len(self._up):
            self._up, self._down = powers(_BASE, n + 1), powers(_BASE_INVERSE, n + 1)
        inside = ~_SEPARATOR[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = offsets[(offsets > 0) & (offsets < n)]
        begins[cuts] = inside[cuts]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        ends[cuts - 1] = inside[cuts - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._up[:n], dtype=np.uint64, out=sums[1:])
        hashes = mixed((sums[stop] - sums[start]) * self._down[start])
        return hashes, np.searchsorted(start, offsets)


def slice_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of slices of ``data``, which may overlap; A-Z count as lower case."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, n), dtype=np.uint64, out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * powers(_BASE_INVERSE, n + 1)[starts])

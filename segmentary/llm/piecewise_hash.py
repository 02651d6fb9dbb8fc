"""Context-triggered piecewise hashing of whole texts.

A rolling hash over seven bytes decides where a piece ends, so an edit
changes only the pieces around it. A fingerprint is ``level:short:coarse``:
one character for each piece at the level, and one for each at the next
coarser level, where half of the borders remain. Fingerprints compare by edit
distance where their levels meet: equal, or one apart.

The level is the finest at which a text has fewer than 64 pieces. An empty
or null text has the fingerprint ``0::``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.llm.text_arrays import mixed, powers, text_chunks

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW = 7
PIECES = 64
# Fingerprints of unlike texts seldom share a run of this length, or of half a shorter one.
COMMON = 7

_rng = np.random.default_rng(5)
_CODE = _rng.integers(0, 2**32, 256, dtype=np.uint32)
_PIECE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = np.full(256, -1, dtype=np.int64)
_PLACE[ALPHABET] = np.arange(64)


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    out: list[str] = []
    up = down = np.ones(0, np.uint64)
    for _, data, offsets in text_chunks(column):
        n = len(data)
        if n + 1 > len(up):
            up, down = powers(_BASE, n + 1), powers(_INVERSE, n + 1)
        code, roll = _CODE[data], np.zeros(n, np.uint32)
        for i in range(min(WINDOW, n)):
            part = (code[: n - i] << np.uint32(i * 3)) ^ (code[: n - i] >> np.uint32(32 - 3 * i) if i else np.uint32(0))
            # The window starts anew with each text: the last i bytes before one do not reach into it.
            before = (offsets[1:-1, None] - np.arange(1, i + 1)).ravel()
            part[before[(before >= 0) & (before < n - i)]] = 0
            roll[i:] += part
        roll = (roll ^ (roll >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        roll ^= roll >> np.uint32(13)
        low = roll & (~roll + np.uint32(1))  # the lowest set bit: 2**(levels at which a piece ends here)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_PIECE[data] * up[:n], dtype=np.uint64, out=sums[1:])
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            ends, level = np.arange(a, b), 0
            own = low[a:b]
            while len(ends) >= PIECES:
                level += 1
                keep = (own >= 1 << level) | (own == 0)
                ends, own = ends[keep], own[keep]
            keep = (own >= 1 << level + 1) | (own == 0)
            out.append(f"{level}:{_signature(sums, down, ends, a, b)}:{_signature(sums, down, ends[keep], a, b)}")
    return out


def _signature(sums: np.ndarray, down: np.ndarray, ends: np.ndarray, a: int, b: int) -> str:
    cuts = np.unique(np.concatenate([[a], ends + 1, [b]]))
    if len(cuts) < 2:
        return ""
    pieces = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) * down[cuts[:-1]])
    return ALPHABET[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 for equal fingerprints, towards 0 with the edit distance, 0 at levels that do not meet or without a common run."""
    result = np.zeros(len(left))
    pairs, of = [], []
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        if a == b:
            result[i] = 1.0
            continue
        (la, a1, a2), (lb, b1, b2) = a.split(":"), b.split(":")
        apart = int(la) - int(lb)
        for x, y in ([(a1, b1), (a2, b2)] if apart == 0 else [(a2, b1)] if apart == -1 else [(a1, b2)] if apart == 1 else []):
            run = min(COMMON, (min(len(x), len(y)) + 1) // 2)
            if run and any(x[j : j + run] in y for j in range(len(x) - run + 1)):
                pairs.append((x, y))
                of.append(i)
    if pairs:
        np.maximum.at(result, of, np.minimum(_edit_likeness(pairs), 0.999))
    return result


def _edit_likeness(pairs: list[tuple[str, str]]) -> np.ndarray:
    """1 - insertions and deletions / both lengths, for all pairs at once; bit i of a word stands for place i of the left signature."""
    n = len(pairs)
    a = np.frombuffer("".join(x.ljust(PIECES) for x, _ in pairs).encode(), np.uint8).reshape(n, PIECES)
    b = np.frombuffer("".join(y.ljust(PIECES) for _, y in pairs).encode(), np.uint8).reshape(n, PIECES)
    rows, where = np.arange(n), np.zeros((n, PIECES + 1), np.uint64)
    for i in range(PIECES):
        where[rows, _PLACE[a[:, i]]] |= np.uint64(1 << i)
    where[:, PIECES] = 0  # padding matches nothing
    free = np.full(n, 2**64 - 1, np.uint64)
    for i in range(PIECES):
        hit = free & where[rows, _PLACE[b[:, i]]]
        free = (free + hit) | (free - hit)
    common = np.bitwise_count(~free)
    total = np.array([len(x) + len(y) for x, y in pairs])
    return 2 * common / total


def with_fingerprints(docs: DataFrame, columns: dict[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without ``drop``, plus a fingerprint column for each text column: {new column: text column}."""
    kept = [c for c in docs.columns if c not in drop]
    places, texts = [docs.columns.index(c) for c in kept], [docs.columns.index(c) for c in columns.values()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(fingerprints(batch.column(i)), pa.string()) for i in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), *found], [*kept, *columns])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"`{c}` string" for c in columns)])
    return docs.mapInArrow(read, schema)


def fingerprint_likeness(left: str, right: str) -> Column:
    """Likeness of two fingerprint columns; a null fingerprint counts as that of an empty text."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(a.fillna("0::").tolist(), b.fillna("0::").tolist()))

    return F.pandas_udf(compare, "double")(F.col(left), F.col(right))

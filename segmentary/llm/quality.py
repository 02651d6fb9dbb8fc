"""Document quality from preference pairs.

A Bradley-Terry model says that document a beats document b with probability
sigmoid(s(a) - s(b)), where s is linear in measures of the text. It is fitted
by logistic loss on the differences of all pairs (a document marked good, one
marked bad). A document is accepted when its score lies above a quantile of
the scores of the marked documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.llm.staging import staged
from segmentary.llm.text_arrays import WordHasher, text_chunks
from segmentary.sources.tables import read_table

ACCEPTED = 0.7
# Raw scores are told apart between -REACH and REACH, in so many ranges per unit for the fit and for the accepting quantile.
REACH = 32
RANGES = 16
FINE_RANGES = 1024

_CLASSES = ("lower", "upper", "digit", "space", "break", "bar", "stop", "symbol", "other", "wide", "tail")
_CLASS = np.full(256, _CLASSES.index("other"), dtype=np.int64)
for _name, _bytes in {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t", "break": b"\n\r", "bar": b"|",
    "stop": b".,;:!?'\"()-", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "wide": range(192, 256), "tail": range(128, 192),
}.items():
    _CLASS[list(_bytes)] = _CLASSES.index(_name)
# Measures of a text.
WIDTH = len(_CLASSES) + 14


@dataclass(frozen=True)
class QualityModel:
    """Weights on standardized measures; ``cut`` is the raw score at the accepting quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """0 to 1; :data:`ACCEPTED` exactly at the cut."""
        raw = ((measures - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(ACCEPTED / (1 - ACCEPTED)), -40, 40)))


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of measures per whole text: shares of character classes, word shape, repetition, length."""
    rows, hasher = [], WordHasher()
    for _, data, offsets in text_chunks(column):
        n = len(offsets) - 1
        size = np.diff(offsets)
        of = np.repeat(np.arange(n), size)
        counts = np.bincount(of * len(_CLASSES) + _CLASS[data], minlength=n * len(_CLASSES)).reshape(n, -1)
        some = np.maximum(size, 1)
        hashes, first = hasher(data, offsets)
        words = np.diff(first)
        again = np.zeros(len(hashes) + 1, dtype=np.int64)
        again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
        packed = np.array([len(zlib.compress(data[a:b], 1)) - 8 for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        some_words = np.maximum(words, 1)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
        shares = counts / some[:, None]
        letters = np.maximum(counts[:, [0, 1, 9]].sum(axis=1), 1)
        rows.append(np.column_stack([
            shares, counts[:, 1] / letters, counts[:, 6] / some_words, counts[:, 7] / some_words, counts[:, 5] / some_words,
            (again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]) / some_words,
            distinct / some_words, np.log1p(distinct), np.minimum(packed / some, 2), np.log1p(packed), np.log1p(size), np.log1p(words),
            np.minimum(size / some_words, 40) / 10, words <= 5, words == 0,
        ]))
    return np.vstack(rows) if rows else np.zeros((0, WIDTH))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every marked document outside the held-out quarter; without both marks every document is accepted."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_measures(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in values], pa.binary())], ["doc_id", "measures"])

    usable = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    # The measures of a text are far smaller than the text, so they are what the join moves.
    measured = docs.where(~held_out("doc_id")).select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, measures binary")
    return fit_pairs(staged(measured.join(usable, "doc_id").select("good", "measures"), "marked-documents"))


def _totals(marked: DataFrame, kernel: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``kernel(measures, good)``, a matrix of ``shape``, over all marked documents."""
    names = [f"s{i}" for i in range(shape[1])]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += kernel(np.frombuffer(b"".join(batch.column(1).to_pylist())).reshape(-1, WIDTH), batch.column(0).to_numpy(zero_copy_only=False).astype(bool))
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *[pa.array(total[rows, i]) for i in range(shape[1])]], ["row", *names])

    sums = marked.mapInArrow(add, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros(shape)
    total[sums["row"].to_numpy(dtype=np.int64)] = sums[names].to_numpy()
    return total


def _bins(scores: np.ndarray, per_unit: int) -> np.ndarray:
    return np.clip(np.floor((scores + REACH) * per_unit), 0, 2 * REACH * per_unit - 1).astype(np.int64)


def fit_pairs(marked: DataFrame, steps: int = 20, ridge: float = 1e-3) -> QualityModel:
    """Fit the model to all pairs of a good and a bad document by Newton steps over rows of (good, measures).

    The loss of a pair depends on two scores only. So documents are summed by
    mark and narrow range of scores, and pairs of ranges stand for all pairs of
    their documents. Rounding keeps the order of summation out of the result.
    """
    def moments(x, good):
        one = np.ones((len(x), 1))
        return np.vstack([np.hstack([x, one]).sum(axis=0), np.hstack([x * x, one]).sum(axis=0), np.hstack([x, one])[good].sum(axis=0)])

    (*total, n), (*squares, _), (*_, ups) = _totals(marked, moments, (3, WIDTH + 1))
    downs = n - ups
    if not ups or not downs:
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 0.0)
    mean = np.round(np.array(total) / n, 9)
    scale = np.round(np.sqrt(np.maximum(np.array(squares) / n - mean**2, 0)), 9)
    scale = np.where(scale > 1e-6, scale, 1.0)
    ranges, w = 2 * REACH * RANGES, np.zeros(WIDTH)
    for _ in range(steps):
        def by_range(x, good, w=w):
            z = (x - mean) / scale
            at = _bins(z @ w, RANGES) + ranges * good
            return np.column_stack([np.bincount(at, weights=v, minlength=2 * ranges) for v in [*z.T, np.ones(len(z))]])

        sums = _totals(marked, by_range, (2 * ranges, WIDTH + 1))
        count = sums[:, -1]
        middle = sums[:, :-1] / np.maximum(count, 1)[:, None]
        down, up = np.flatnonzero(count[:ranges]), np.flatnonzero(count[ranges:]) + ranges
        p = 1 / (1 + np.exp(np.clip((middle[up] @ w)[:, None] - middle[down] @ w, -40, 40)))
        pairs = count[up][:, None] * count[down] / (ups * downs)
        bent = p * (1 - p)
        slope = (pairs * p).sum(axis=1) @ middle[up] - (pairs * p).sum(axis=0) @ middle[down] - ridge * w
        weight = np.zeros(2 * ranges)
        weight[up], weight[down] = (pairs * bent).sum(axis=1) / count[up], (pairs * bent).sum(axis=0) / count[down]

        def spread(x, good, w=w, weight=weight):
            z = (x - mean) / scale
            return (z * weight[_bins(z @ w, RANGES) + ranges * good][:, None]).T @ z

        crossed = middle[up].T @ (pairs * bent) @ middle[down]
        bend = _totals(marked, spread, (WIDTH, WIDTH)) - crossed - crossed.T + ridge * np.eye(WIDTH)
        step = np.linalg.solve(bend, slope)
        w = np.round(w + step * min(1.0, 5.0 / max(np.linalg.norm(step), 1e-12)), 9)
        if np.linalg.norm(step) < 1e-3:
            break

    fine = 2 * REACH * FINE_RANGES

    def marks(x, good):
        at = _bins((x - mean) / scale @ w, FINE_RANGES)
        return np.column_stack([np.bincount(at[mark], minlength=fine) for mark in (good, ~good)]).astype(float)

    return QualityModel(mean, scale, w, _accepting_quantile(_totals(marked, marks, (fine, 2))))


def _accepting_quantile(marks: np.ndarray) -> float:
    """The score, midway between two neighbours, that parts the marks with the best balanced accuracy.

    ``marks`` counts the good and the bad documents in each narrow range of scores.
    """
    some = np.flatnonzero(marks.any(axis=1))
    score = (some + 0.5) / FINE_RANGES - REACH
    lost, caught = (np.concatenate([[0], np.cumsum(m)]) / m.sum() for m in marks[some].T)
    best = np.flatnonzero(np.isclose(caught - lost, (caught - lost).max()))
    edge = np.concatenate([[score[0] - 1], score, [score[-1] + 1]])
    middle = best[len(best) // 2]
    return float((edge[middle] + edge[middle + 1]) / 2)


def held_out(id_column: str):
    """Documents kept apart for measuring the model."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; a null text counts as empty, a null id is kept."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_measures(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text the model accepts."""
    schema, place = docs.schema, docs.columns.index("text")

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(text_measures(batch.column(place))) >= ACCEPTED))

    return docs.mapInArrow(accept, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document of the folder."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))

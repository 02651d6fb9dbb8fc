"""Distance metrics between a row's feature columns and a centroid.

Every metric is one JVM-side SQL expression, so the distance of a row to all
centroids of a model is computed inside whole-stage codegen with no Python in
the hot path. The expression is emitted as SQL text and parsed once by Spark,
which keeps plan construction cheap even for k * d terms. Sums fold left to
right in feature order, so any engine doing the same gets the same bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported metric names.
METRICS = ("sqeuclidean", "euclidean", "cosine", "manhattan", "chebyshev")

# Added to the product of norms in the cosine distance, so a zero vector is at
# distance exactly 1 from everything instead of dividing by zero.
COSINE_EPSILON = 1e-8


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_double(v: float) -> str:
    """A double literal in Spark SQL."""
    f = float(v)
    if f != f:
        return "CAST(NULL AS DOUBLE)"
    if f in (float("inf"), float("-inf")):
        raise ValueError("centroid values must be finite")
    return f"{f!r}D" if f >= 0 else f"({f!r}D)"


def _term(w) -> str:
    return w if isinstance(w, str) else sql_double(w)


def _fold(terms: Sequence[str]) -> str:
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} + {t})"
    return out


def distance_sql(xs: Sequence[str], ws: Sequence, metric: str) -> str:
    """SQL text of the distance between feature columns ``xs`` and ``ws``.

    ``ws`` holds numbers (a centroid held by the model; NaN stands for a
    missing coordinate and makes the distance null) or SQL expressions.
    """
    check_metric(metric)
    if len(xs) != len(ws) or not xs:
        raise ValueError("both sides need the same, non-zero number of features")
    xq = [quote(x) for x in xs]
    wq = [_term(w) for w in ws]
    if metric in ("sqeuclidean", "euclidean"):
        sq = _fold([f"(({x} - {w}) * ({x} - {w}))" for x, w in zip(xq, wq)])
        return sq if metric == "sqeuclidean" else f"sqrt({sq})"
    if metric == "manhattan":
        return _fold([f"abs({x} - {w})" for x, w in zip(xq, wq)])
    if metric == "chebyshev":
        diffs = [f"abs({x} - {w})" for x, w in zip(xq, wq)]
        return diffs[0] if len(diffs) == 1 else f"greatest({', '.join(diffs)})"
    dot = _fold([f"({x} * {w})" for x, w in zip(xq, wq)])
    nx = f"sqrt({_fold([f'({x} * {x})' for x in xq])})"
    nw = f"sqrt({_fold([f'({w} * {w})' for w in wq])})"
    return f"(1.0D - ({dot} / (({nx} * {nw}) + {sql_double(COSINE_EPSILON)})))"


def distance(xs: Sequence[str], ws: Sequence, metric: str) -> Column:
    """The distance as a column."""
    return F.expr(distance_sql(xs, ws, metric))

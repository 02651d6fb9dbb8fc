"""Starting centroids.

``init_sample`` takes k seeded random rows: rows are ordered by the MD5 of
``seed:id`` and then by id, and the first k become centroids ``base``,
``base + 1``, ... . The top-k is a bounded ``TakeOrderedAndProject``: each
task keeps k rows and only k reach the driver.

``init_uniform`` draws each coordinate uniformly within its feature's
observed range, from one aggregate pass for the ranges and a seeded MD5 draw
per centroid and feature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.functions.hashing import seeded_key, unit_uniform_py
from segmentary.operators.centroids import Centroids


def sample_rows(df: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """The k seeded sample rows, in draw order, with their draw position."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return (
        df.withColumn("_key", seeded_key(seed, F.col(id_col)))
        .orderBy("_key", id_col)
        .limit(k)
    )


def init_sample(df: DataFrame, id_col: str, features: Sequence[str], k: int, seed: int = 42,
                base: int = 1) -> tuple[Centroids, list]:
    """(centroids, chosen ids) from k seeded random rows."""
    rows = sample_rows(df.select(id_col, *features), id_col, k, seed).collect()
    rows.sort(key=lambda r: (r["_key"], r[id_col]))
    if len(rows) < k:
        raise ValueError(f"need at least k={k} rows to sample, found {len(rows)}")
    w = np.array([[float(r[f]) for f in features] for r in rows], dtype=np.float64)
    ids = tuple(range(base, base + k))
    return Centroids(tuple(features), ids, w), [r[id_col] for r in rows]


def init_uniform(df: DataFrame, features: Sequence[str], k: int, seed: int = 42,
                 base: int = 1) -> Centroids:
    """k centroids drawn uniformly inside each feature's [min, max]."""
    if k < 1:
        raise ValueError("k must be at least 1")
    aggs = [F.min(F.col(f).cast("double")).alias(f"_lo{i}") for i, f in enumerate(features)]
    aggs += [F.max(F.col(f).cast("double")).alias(f"_hi{i}") for i, f in enumerate(features)]
    r = df.agg(*aggs).first()
    lo = np.array([r[f"_lo{i}"] for i in range(len(features))], dtype=np.float64)
    hi = np.array([r[f"_hi{i}"] for i in range(len(features))], dtype=np.float64)
    ids = tuple(range(base, base + k))
    w = np.empty((k, len(features)))
    for a, cid in enumerate(ids):
        for j, f in enumerate(features):
            u = unit_uniform_py(f"{seed}:{cid}:{f}")
            w[a, j] = lo[j] + u * (hi[j] - lo[j])
    return Centroids(tuple(features), ids, w)

"""Centroids held by a model.

A model has k centroids over d named features. k is a model size (a few
dozen nodes at most in practice), never a data size, so the centroids live on
the driver and enter every distance as constants of one expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLUSTER_ID = "cluster_id"


@dataclass(frozen=True)
class Centroids:
    features: tuple[str, ...]
    ids: tuple[int, ...]
    weights: np.ndarray  # shape (k, d), float64; NaN marks a missing coordinate

    def __post_init__(self):
        w = np.asarray(self.weights, dtype=np.float64)
        if w.ndim != 2 or w.shape != (len(self.ids), len(self.features)):
            raise ValueError("weights must have one row per id and one column per feature")
        object.__setattr__(self, "weights", w)

    @property
    def k(self) -> int:
        return len(self.ids)

    def pairs(self):
        """(cluster_id, weight vector) in id order."""
        return [(int(c), [float(v) for v in row]) for c, row in zip(self.ids, self.weights)]

    def usable(self) -> "Centroids":
        """Those without a null, NaN or infinite coordinate; the others can win no row."""
        keep = np.isfinite(self.weights).all(axis=1)
        return Centroids(self.features, tuple(c for c, k in zip(self.ids, keep) if k), self.weights[keep])

    def with_weights(self, weights: np.ndarray) -> "Centroids":
        return Centroids(self.features, self.ids, weights)

    @classmethod
    def from_df(cls, df: DataFrame, features: Sequence[str], id_col: str = CLUSTER_ID, infinite: bool = False) -> "Centroids":
        """Collect a centroid table (one row per id; exact repeats count once); infinite values are an error unless expected."""
        rows = (
            df.select(F.col(id_col).cast("int").alias("_id"), *[F.col(c).cast("double") for c in features])
            .dropDuplicates(["_id"])
            .collect()
        )
        if not rows:
            raise ValueError("no centroids")
        rows.sort(key=lambda r: r[0])
        ids = tuple(int(r[0]) for r in rows)
        w = np.array([[r[i + 1] if r[i + 1] is not None else np.nan for i in range(len(features))] for r in rows],
                     dtype=np.float64)
        if np.isinf(w).any() and not infinite:
            raise ValueError("centroids hold infinite values")
        return cls(tuple(features), ids, w)

    def to_df(self, spark: SparkSession) -> DataFrame:
        """Wide table: cluster_id and one double column per feature."""
        schema = T.StructType(
            [T.StructField(CLUSTER_ID, T.IntegerType(), False)]
            + [T.StructField(f, T.DoubleType(), True) for f in self.features]
        )
        data = [(int(c), *[_value(v) for v in row]) for c, row in zip(self.ids, self.weights)]
        return spark.createDataFrame(data, schema)

    def to_long_df(self, spark: SparkSession) -> DataFrame:
        """Long table: cluster_id, feature, value."""
        schema = T.StructType(
            [
                T.StructField(CLUSTER_ID, T.IntegerType(), False),
                T.StructField("feature", T.StringType(), False),
                T.StructField("value", T.DoubleType(), True),
            ]
        )
        data = [
            (int(c), f, _value(v))
            for c, row in zip(self.ids, self.weights)
            for f, v in zip(self.features, row)
        ]
        return spark.createDataFrame(data, schema)


def _value(v) -> float | None:
    f = float(v)
    return None if f != f else f

"""The shared training pass of k-means and the map.

Both models advance from the same summary of the data: for each winning
centroid b, the number of rows n_b it wins and the sum S_b of their
features. One pass computes it: each row's nearest centroid is a per-row
projection, and the group-by on the winning id combines map-side, so only k
small rows per task cross the shuffle and k rows reach the driver. When the
previous centroids are given, the same pass also counts the rows whose
nearest centroid changed, which is the k-means convergence test.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.operators.centroids import Centroids
from segmentary.operators.nearest import nearest_struct


@dataclass(frozen=True)
class PassStats:
    ids: tuple[int, ...]        # centroid ids, model order
    counts: np.ndarray          # (k,) rows won by each centroid
    sums: np.ndarray            # (k, d) feature sums of those rows
    changed: int | None         # rows whose nearest centroid changed, if asked

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())


def training_pass(df: DataFrame, centroids: Centroids, metric: str,
                  previous: Centroids | None = None, where: Column | None = None) -> PassStats:
    """Counts and feature sums per winning centroid, in one distributed pass.

    Runs the per-task NumPy combiner of :mod:`segmentary.operators.batched`,
    whose code size does not grow with k * d the way one generated
    expression does.
    """
    from segmentary.operators.batched import ModelSlot, multi_model_pass

    slot = ModelSlot(0, centroids, metric, where=where, previous=previous)
    return multi_model_pass(df, list(centroids.features), [slot])[0]


def training_pass_sql(df: DataFrame, centroids: Centroids, metric: str,
                      previous: Centroids | None = None, where: Column | None = None) -> PassStats:
    """The same summary from one SQL expression per row; used as a cross-check."""
    feats = list(centroids.features)
    src = df if where is None else df.where(where)
    win = nearest_struct(feats, centroids, metric)["cluster_id"]
    cols = [win.alias("_win")] + [F.col(f) for f in feats]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(F.col(f).cast("double")).alias(f"_s{i}") for i, f in enumerate(feats)]
    if previous is not None:
        was = nearest_struct(feats, previous, metric)["cluster_id"]
        cols.append((was != win).cast("long").alias("_chg"))
        aggs.append(F.sum("_chg").alias("_changed"))
    rows = src.select(*cols).groupBy("_win").agg(*aggs).collect()
    index = {c: i for i, c in enumerate(centroids.ids)}
    counts = np.zeros(centroids.k, dtype=np.int64)
    sums = np.zeros((centroids.k, len(feats)), dtype=np.float64)
    changed = 0
    for r in rows:
        i = index[r["_win"]]
        counts[i] = r["_n"]
        sums[i] = [r[f"_s{j}"] for j in range(len(feats))]
        if previous is not None:
            changed += int(r["_changed"] or 0)
    return PassStats(centroids.ids, counts, sums, changed if previous is not None else None)

"""Centroid-based simplified silhouette.

The full silhouette needs every pair of rows, O(N^2). The simplified form
replaces the mean distance to the members of a cluster with the distance to
its centroid, O(N*k): a row's ``a`` is the distance to its nearest centroid
and ``b`` the distance to the second nearest, and s = (b - a) / max(a, b).
Because b >= a, s lies in [0, 1]. A row with a = b = 0 scores 0; with a
single centroid there is no ``b`` and the score is null.

Both scores are one pass with partial aggregation; for the score by cluster
each task sends the sums of k * k distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.operators.batched import cluster_distances
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.operators.nearest import nearest_two


def silhouette_term(a: Column, b: Column) -> Column:
    """(b - a) / max(a, b), 0 when both are 0, null when b is null."""
    top = F.greatest(a, b)
    return F.when(b.isNull(), F.lit(None).cast("double")).when(top == 0, F.lit(0.0)).otherwise((b - a) / top)


def silhouette(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """One row: score (mean of s over rows) and n_rows."""
    two = nearest_two(df, id_col, centroids, metric)
    return two.agg(
        F.avg(silhouette_term(F.col("a"), F.col("b"))).alias("score"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def silhouette_score(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> float | None:
    row = silhouette(df, id_col, centroids, metric).first()
    return None if row is None else row["score"]


def silhouette_by_cluster(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """Per non-empty cluster: n, a (own-centroid cohesion), b (closest other), s."""
    mean, own = F.col("total") / F.col("n"), F.col("other_id") == F.col(CLUSTER_ID)
    out = cluster_distances(df, centroids, metric).groupBy(CLUSTER_ID).agg(
        F.max("n").alias("n"), F.max(F.when(own, mean)).alias("a"), F.min(F.when(~own, mean)).alias("b"))
    return out.withColumn("s", silhouette_term(F.col("a"), F.col("b")))

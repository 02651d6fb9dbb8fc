"""Ranking every row's distance to every centroid.

For each row the distances to the k centroids form one array of
``(distance, cluster_id)`` structs. Struct order compares the distance first
and the id second, so sorting the array ranks centroids nearest first with
ties to the lower id, and ``array_min`` is the nearest centroid. A centroid
with a missing coordinate has a null distance; a leading ``missing`` flag in
the struct ranks such centroids after every known distance. Everything
is a per-row projection: no cross join, no shuffle and no window over the
N*k pairs, so the cost is one map-side pass whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.functions.distances import distance_sql
from segmentary.operators.centroids import CLUSTER_ID, Centroids


def _null_distance(w: Sequence[float], metric: str) -> bool:
    """Whether a centroid's missing coordinates make its distance null
    (Chebyshev skips them, as ``greatest`` skips nulls)."""
    missing = [v != v for v in w]
    return all(missing) if metric == "chebyshev" else any(missing)


def candidates_sql(feature_cols: Sequence[str], centroids: Centroids, metric: str,
                   nullable_rows: bool = False) -> str:
    """SQL array of (missing, distance, cluster_id) structs.

    Feature rows are validated, so only a centroid can make a distance null
    and the flag is a constant; ``nullable_rows`` tests each distance instead.
    """
    items = []
    for cid, w in centroids.pairs():
        d = distance_sql(feature_cols, w, metric)
        missing = f"isnull({d})" if nullable_rows else ("true" if _null_distance(w, metric) else "false")
        items.append(f"named_struct('missing', {missing}, 'distance', {d}, 'cluster_id', {int(cid)})")
    return f"array({', '.join(items)})"


def candidates(feature_cols: Sequence[str], centroids: Centroids, metric: str) -> Column:
    """array<struct<distance, cluster_id>> in centroid-id order."""
    return F.expr(candidates_sql(feature_cols, centroids, metric))


def ranked(feature_cols: Sequence[str], centroids: Centroids, metric: str, nullable_rows: bool = False) -> Column:
    """Candidates sorted nearest first, ties to the lower cluster id."""
    return F.expr(f"array_sort({candidates_sql(feature_cols, centroids, metric, nullable_rows)})")


def nearest_struct(feature_cols: Sequence[str], centroids: Centroids, metric: str) -> Column:
    return F.expr(f"array_min({candidates_sql(feature_cols, centroids, metric)})")


def ranked_distances(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """All row-centroid pairs: (id, cluster_id, distance, r), r from 1."""
    feats = list(centroids.features)
    return df.select(
        F.col(id_col), F.posexplode(ranked(feats, centroids, metric)).alias("_pos", "_c")
    ).select(
        F.col(id_col),
        F.col("_c.cluster_id").alias(CLUSTER_ID),
        F.col("_c.distance").alias("distance"),
        (F.col("_pos") + 1).cast("int").alias("r"),
    )


def pair_distances(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """All row-centroid pairs without ranking: (id, cluster_id, distance)."""
    feats = list(centroids.features)
    return df.select(F.col(id_col), F.explode(candidates(feats, centroids, metric)).alias("_c")).select(
        F.col(id_col), F.col("_c.cluster_id").alias(CLUSTER_ID), F.col("_c.distance").alias("distance")
    )


def assign(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """(id, cluster_id, distance): each row's nearest centroid."""
    from segmentary.operators.batched import assign_np

    return assign_np(df, id_col, centroids, metric)


def nearest_two(df: DataFrame, id_col: str, centroids: Centroids, metric: str) -> DataFrame:
    """(id, first_id, a, second_id, b); the second is null when k = 1."""
    from segmentary.operators.batched import nearest_two_np

    return nearest_two_np(df, id_col, centroids, metric)

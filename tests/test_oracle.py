"""Jobs against their reference SQL, on a regular and an odd table folder."""

from __future__ import annotations

import pytest

from segmentary.plans import stored, stored_sql
from segmentary.sources import ledger, snapshot
from tests.conftest import assert_same

CASES = [
    ("household_snapshot", snapshot.household_snapshot, snapshot.HOUSEHOLD_SNAPSHOT_SQL),
    ("run_params", ledger.run_params, ledger.RUN_PARAMS_SQL),
    ("uncommitted_runs", ledger.uncommitted_runs, ledger.UNCOMMITTED_RUNS_SQL),
    ("distance_sqeuclidean", stored.distance_sqeuclidean, stored_sql.DISTANCE_SQEUCLIDEAN_SQL),
    ("distance_euclidean", stored.distance_euclidean, stored_sql.DISTANCE_EUCLIDEAN_SQL),
    ("distance_cosine", stored.distance_cosine, stored_sql.DISTANCE_COSINE_SQL),
    ("distance_manhattan", stored.distance_manhattan, stored_sql.DISTANCE_MANHATTAN_SQL),
    ("distance_chebyshev", stored.distance_chebyshev, stored_sql.DISTANCE_CHEBYSHEV_SQL),
    ("ranked_distances", stored.ranked_distances, stored_sql.RANKED_DISTANCES_SQL),
    ("centroid_distances", stored.centroid_distances, stored_sql.CENTROID_DISTANCES_SQL),
    ("nearest_two", stored.nearest_two, stored_sql.NEAREST_TWO_SQL),
    ("silhouette", stored.silhouette, stored_sql.SILHOUETTE_SQL),
    ("silhouette_by_cluster", stored.silhouette_by_cluster, stored_sql.SILHOUETTE_BY_CLUSTER_SQL),
    ("kmeans_assign", stored.kmeans_assign, stored_sql.KMEANS_ASSIGN_SQL),
    ("cluster_sizes", stored.cluster_sizes, stored_sql.CLUSTER_SIZES_SQL),
    ("kmeans_update", stored.kmeans_update, stored_sql.KMEANS_UPDATE_SQL),
    ("som_bmu", stored.som_bmu, stored_sql.SOM_BMU_SQL),
    ("som_transform", stored.som_transform, stored_sql.SOM_TRANSFORM_SQL),
    ("som_node_hits", stored.som_node_hits, stored_sql.SOM_NODE_HITS_SQL),
    ("score_households", stored.score_households, stored_sql.SCORE_HOUSEHOLDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)

"""Attribute, encoder and ledger jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from segmentary.plans import features, features_sql, fitting, runs, runs_sql, stored_sql
from segmentary.sources import snapshot
from tests.conftest import assert_same, data_dir

CASES = [
    ("attribute_quarantine", features.attribute_quarantine, snapshot.ATTRIBUTE_QUARANTINE_SQL),
    ("feature_quarantine", features.feature_quarantine, stored_sql.FEATURE_QUARANTINE_SQL),
    ("categorical_levels", features.categorical_levels, features_sql.CATEGORICAL_LEVELS_SQL),
    ("attribute_drift", features.attribute_drift, features_sql.ATTRIBUTE_DRIFT_SQL),
    ("impute_mean", features.impute_mean, features_sql.IMPUTE_MEAN_SQL),
    ("rank_encode", features.rank_encode_occupation, features_sql.RANK_ENCODE_SQL),
    ("ordinal_encode", features.ordinal_encode, features_sql.ORDINAL_ENCODE_SQL),
    ("min_max_scale", features.min_max_scale_mortgage_rate, features_sql.MIN_MAX_SCALE_SQL),
    ("zero_fill_scale", features.zero_fill_scale_outdoor_score, features_sql.ZERO_FILL_SCALE_SQL),
    ("one_hot", features.one_hot, features_sql.ONE_HOT_SQL),
    ("search_leaderboard", runs.search_leaderboard, runs_sql.SEARCH_LEADERBOARD_SQL),
    ("leaderboard_by_metric", runs.leaderboard_by_metric, runs_sql.LEADERBOARD_BY_METRIC_SQL),
    ("som_grid_rect", runs.som_grid_rect, runs_sql.SOM_GRID_RECT_SQL),
    ("som_grid_hex", runs.som_grid_hex, runs_sql.SOM_GRID_HEX_SQL),
    ("som_neighbors", runs.som_neighbors, runs_sql.SOM_NEIGHBORS_SQL),
    ("som_influence", runs.som_influence, runs_sql.SOM_INFLUENCE_SQL),
    ("som_schedule", runs.som_schedule, runs_sql.SOM_SCHEDULE_SQL),
    ("init_sample", fitting.init_sample, stored_sql.INIT_SAMPLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_encode_scale_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(features.encode_scale(spark, path), features_sql.ENCODE_SCALE_SQL, path)


def test_household_features_matches_reference_sql(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    assert_same(features.household_features(spark, folder), features_sql.HOUSEHOLD_FEATURES_SQL, folder)

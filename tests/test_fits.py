"""Fits that share passes, mini-batch borders, trials under own schedules, and whole searches."""

from __future__ import annotations

import numpy as np
import pytest

from segmentary.operators import som
from segmentary.plans import fitting
from segmentary.plans.fitting import fit_kmeans
from segmentary.sources.feature_store import ID, split_features
from segmentary.sources.tables import read_table
from tests.brute import dist_matrix, seeded_order


@pytest.fixture(scope="module")
def small(sf001):
    return sf001.replace("sf0.01", "sf0.001")


def test_every_k_is_fitted_as_if_alone(spark, small):
    found = fitting.kmeans_choose_k(spark, small, ks=(2, 5, 9, 10**6)).collect()
    valid = split_features(read_table(spark, small, "segment_features"))[0]
    x = np.array([r[1:] for r in valid.collect()])
    assert [r["k"] for r in found] == [2, 5, 9]
    for r in found:
        alone = fit_kmeans(valid, k=r["k"])
        away = np.sort(dist_matrix(x, alone.centroids.weights, "sqeuclidean"), axis=1)
        a, b = np.sqrt(away[:, 0]), np.sqrt(away[:, 1])
        assert r["iterations"] == alone.iterations
        assert r["inertia"] == pytest.approx(away[:, 0].sum())
        assert r["score"] == pytest.approx(np.where(b == 0, 0, (b - a) / np.where(b == 0, 1, b)).mean())
    assert [r["k"] for r in found if r["best"]] == [max(found, key=lambda r: r["score"])["k"]]


@pytest.mark.parametrize("spread", [6.0, 1e-4])
def test_mini_batches_end_at_the_right_row(spark, monkeypatch, spread):
    """Also where the first range misses the last row and has to be widened."""
    monkeypatch.setattr(som, "_SPREAD", spread)
    rows = spark.range(50, 1050).withColumnRenamed("id", ID)
    for size in (1, 7, 100, 999, 1000):
        for t, cut in enumerate(som.batch_cuts(rows, ID, 42, 6, size)):
            got = {r[0] for r in rows.where(som.batch_predicate(ID, 42, t, cut)).collect()}
            assert got == set(seeded_order(range(50, 1050), 42, t)[:size])


def test_mini_batch_log_ends_with_the_fit(spark, small):
    log = fitting.som_fit_minibatch_history(spark, small).toPandas()
    final = fitting.som_fit_minibatch(spark, small).toPandas().set_index(["cluster_id", "feature"])["value"]
    last = log[log["t"] == log["t"].max()].set_index(["cluster_id", "feature"])["value"]
    assert sorted(log["t"].unique()) == list(range(1, log["t"].max() + 1)) and (log.groupby("t").size() == len(final)).all()
    np.testing.assert_allclose(last.sort_index(), final.sort_index())

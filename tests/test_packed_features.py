"""Packed features and the quick search for the nearest centroid give what the plain forms give."""

import numpy as np
import pytest

from segmentary.operators.batched import ModelSlot, assign_np, distances_np, distances_to, feature_blocks, means_by_id, multi_model_pass, nearest_np, two_nearest, winners
from segmentary.operators.centroids import Centroids
from segmentary.plans import features as jobs

METRICS = ("sqeuclidean", "euclidean", "cosine", "manhattan", "chebyshev")


@pytest.mark.parametrize("metric", METRICS)
def test_winners_keep_ties_and_unknown_coordinates(metric):
    rng = np.random.default_rng(3)
    # Few distinct values, so that many rows lie exactly between two centroids.
    x, w = rng.integers(0, 3, (5000, 6)) / 2, rng.integers(0, 3, (9, 6)) / 2
    w[4] = w[2]
    assert (winners(x, w, metric) == nearest_np(distances_np(x, w, metric))).all()
    w[0, 1] = np.nan
    assert (winners(x, w, metric) == nearest_np(distances_np(x, w, metric))).all()


def test_two_nearest_counts_a_tie_twice():
    least, second = two_nearest(np.array([[3.0, 1.0, 1.0], [np.nan, 5.0, 2.0]]))
    assert least.tolist() == [1.0, 2.0] and second.tolist() == [1.0, 5.0]


def test_a_pass_over_blocks_equals_a_pass_over_rows(spark):
    rows = spark.range(3000).selectExpr("id", "id % 7 / 6.0D as a", "id % 5 / 4.0D as b", "cast(id % 2 as int) as c").repartition(3)
    features = ["a", "b", "c"]
    start = Centroids(tuple(features), (1, 2, 3), np.array([[0, 0, 0], [1, 1, 1], [0.5, 0.5, 0]]))
    blocks = feature_blocks(rows, features)
    assert blocks.count() <= 3
    slots = [ModelSlot(i, start, m, previous=start.with_weights(start.weights[::-1])) for i, m in enumerate(METRICS)]
    by_row, by_block = multi_model_pass(rows, features, slots), multi_model_pass(blocks, features, slots)
    for i in range(len(METRICS)):
        assert (by_row[i].counts == by_block[i].counts).all() and by_row[i].changed == by_block[i].changed
        assert np.allclose(by_row[i].sums, by_block[i].sums)


@pytest.mark.parametrize("metric", METRICS)
def test_winners_among_indicators_equal_the_full_search(metric):
    rng = np.random.default_rng(5)
    x = np.hstack([rng.integers(0, 2, (5000, 19)).astype(float), rng.random((5000, 4))])
    w = np.vstack([rng.random((6, 23)), x[:3], x[:1]])
    for centroids in (w, np.round(w), np.where(rng.random(w.shape) < 0.02, np.nan, w)):
        won = nearest_np(distances_np(x, centroids, metric))
        assert (winners(x, centroids, metric) == won).all()
        full = distances_np(x, centroids, metric)[np.arange(len(x)), won]
        assert np.array_equal(distances_to(x, centroids, won, metric), full, equal_nan=True)


def test_snapshot_rows_packed_at_once_equal_their_wide_features(spark, odd):
    snap = jobs.household_snapshot(spark, odd)
    model = jobs.fit_model(spark, odd, snap, scale=("age",))
    wide, packed, names = model.transform(snap).toPandas(), model.packed(snap), model.feature_columns()
    assert list(wide.columns) == ["universal_id", *names]
    start = Centroids(tuple(names), (1, 2), wide[names].to_numpy()[:2] + [[0.01], [0.0]])
    by_row, by_block = (sorted(map(tuple, assign_np(rows, "universal_id", start, "euclidean").collect())) for rows in (model.transform(snap), packed))
    assert by_row == by_block and len(by_row) == len(wide) > 0

    # Every id has one row, so the means are the features themselves.
    small = snap.orderBy("universal_id").limit(3).selectExpr("*", "cast(universal_id % 1000003 as int) as universal_key")
    by_key = jobs.replace(model, spec=jobs.replace(model.spec, id_col="universal_key"))
    ids, means = means_by_id(by_key.packed(small), len(names))
    expected = by_key.transform(small).orderBy("universal_key").toPandas()
    assert list(ids) == list(expected["universal_key"]) and np.allclose(means, expected[names])

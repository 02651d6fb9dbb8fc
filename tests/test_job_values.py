"""Values of the stored-model, map and search jobs against row-by-row models."""

from __future__ import annotations

import csv
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from segmentary.operators.som import grid_coordinates
from segmentary.plans import features, fitting, runs, stored
from segmentary.sources import sinks
from segmentary.sources.feature_store import ID, feature_columns, split_features
from segmentary.sources.tables import read_table, scan_source
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def valid(spark, small):
    rows = split_features(read_table(spark, small, "segment_features"))[0]
    pdf = rows.toPandas().sort_values(ID).reset_index(drop=True)
    feats = feature_columns(rows)
    return pdf[ID].tolist(), pdf[feats].to_numpy(), feats


def _wide(long, feats):
    return long.toPandas().pivot(index="cluster_id", columns="feature", values="value")[feats].sort_index().to_numpy()


def _start(valid, k):
    ids, x, _ = valid
    at = {i: n for n, i in enumerate(ids)}
    return x[[at[i] for i in brute.seeded_order(ids, 42)[:k]]]


def _labels(df, column="cluster_id"):
    return {r[ID]: r[column] for r in df.collect()}


def _nearest(valid, weights, ids, metric):
    return dict(zip(valid[0], np.array(ids)[np.argmin(brute.dist_matrix(valid[1], weights, metric), axis=1)].tolist(), strict=True))


def test_source_by_name_and_by_query(spark, small):
    stored_rows = read_table(spark, small, "segment_runs")
    assert features.scan_ledger(spark, small).exceptAll(stored_rows).count() == 0
    assert features.scan_ledger(spark, small).count() == stored_rows.count()
    counted = scan_source(spark, "SELECT status, count(*) AS n FROM segment_runs GROUP BY status", small)
    assert {r["status"]: r["n"] for r in counted.collect()} == {r["status"]: r["count"] for r in stored_rows.groupBy("status").count().collect()}


def test_uniform_start_lies_in_the_range_of_each_feature(spark, small, valid):
    _, x, feats = valid
    found = _wide(fitting.init_uniform(spark, small), feats)
    assert found.shape == (4, len(feats))
    assert (found >= x.min(axis=0)).all() and (found <= x.max(axis=0)).all()
    np.testing.assert_array_equal(found, _wide(fitting.init_uniform(spark, small), feats))
    assert not np.array_equal(found, _wide(fitting.init_uniform(spark, small, seed=7), feats))


def test_kmeans_warm_start(spark, small, valid):
    model = stored.load_model(spark, small, None, model_name="kmeans").centroids
    centroids, *_ = brute.kmeans(valid[1], model.weights)
    assert _labels(fitting.kmeans_warm_start(spark, small)) == _nearest(valid, centroids, model.ids, "sqeuclidean")


def test_one_update_and_one_step_of_stored_models(spark, small, valid):
    _, x, feats = valid
    model = stored.load_model(spark, small, None, model_name="kmeans").centroids
    updated, *_ = brute.kmeans(x, model.weights, max_iter=1)
    was, now = (np.argmin(brute.dist_matrix(x, w, "sqeuclidean"), axis=1) for w in (model.weights, updated))
    assert tuple(stored.assignment_changes(spark, small).first()) == ((was != now).sum(), len(x))

    model = stored.load_model(spark, small, None, model_name="som")
    r = model.record
    grid = grid_coordinates(r["w"], r["h"], r["topology"])
    stepped = brute.som(x, model.centroids.weights, grid, r["sigma"], r["lr"], lambda t, n: 1.0, lambda t, n: 1.0, 1, model.metric)
    np.testing.assert_allclose(_wide(stored.som_step(spark, small), feats), stepped, atol=1e-9)


def _silhouette(x, weights, metric):
    a, b = np.sort(brute.dist_matrix(x, weights, metric), axis=1)[:, :2].T
    return np.mean(np.where(b > 0, (b - a) / np.where(b > 0, b, 1), 0))


def test_exported_files_hold_the_stored_centroids(spark, small, valid):
    committed = read_table(spark, small, "segment_centroids").join(read_table(spark, small, "segment_runs"), "run_id", "left_semi")
    wanted = committed.select("run_id", "cluster_id", *valid[2]).distinct().unpivot(["run_id", "cluster_id"], valid[2], "feature", "value")
    found = runs.export_centroids_csv(spark, small)
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).count() == 0


def test_many_tasks_share_small_files(spark):
    rows = spark.range(64).selectExpr("concat('run', id) as run_id", "id as x")
    assert sinks.dealt_by_key(rows, "run_id").rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism


def test_one_csv_for_each_run(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 0.5), ("a", 2, 0.25), ("b", 1, 1.0)], "run_id string, cluster_id int, x double")
    for _ in range(2):  # a second export replaces the files
        sinks.export_csv_per_key(rows, str(tmp_path), "run_id")
    with open(tmp_path / "a.csv", encoding="utf-8") as file:
        assert sorted(map(tuple, csv.reader(file))) == [("1", "0.5"), ("2", "0.25"), ("cluster_id", "x")]
    assert (tmp_path / "b.csv").exists()


def test_best_segments_come_from_the_best_run(spark, small, valid):
    ranked = runs.candidates(spark, small).where("experiment_id = '1'").orderBy(F.desc("score"), "run_id")
    model = stored.load_model(spark, small, ranked.first()["run_id"])
    assert _labels(stored.assign_best_segments(spark, small)) == _nearest(valid, model.centroids.weights, model.centroids.ids, model.metric)


def test_segments_of_households_are_settled(spark, small):
    """Every household lies nearest to the mean of its own segment."""
    labels = _labels(fitting.segment_households(spark, small))
    long = features.household_features(spark, small).withColumn("column", F.concat_ws(":", "feature", F.coalesce("level", F.lit("none"))))
    wide = long.toPandas().pivot_table(index=ID, columns="column", values="value")
    assert set(wide.index) == set(labels)
    x, own = wide.to_numpy(), np.array([labels[i] for i in wide.index])
    means = np.array([x[own == c].mean(axis=0) for c in (1, 2, 3, 4)])
    away = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    np.testing.assert_allclose(away[np.arange(len(x)), own - 1], away.min(axis=1), atol=1e-9)

"""Whole fits and sinks against brute-force models, on the smallest tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from segmentary.plans import features, fitting
from segmentary.sources import sinks
from segmentary.sources.feature_store import ID, feature_columns, split_features
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def valid_pdf(spark, small):
    v = split_features(read_table(spark, small, "segment_features"))[0]
    pdf = v.toPandas().sort_values(ID).reset_index(drop=True)
    return pdf, feature_columns(v)


def _start(pdf, feats, k, base=0):
    order = brute.seeded_order(list(pdf[ID]), 42)[:k]
    idx = pdf.set_index(ID)
    return np.array([[idx.loc[i, f] for f in feats] for i in order])


def test_kmeans_fit_matches_row_by_row(spark, small, valid_pdf):
    pdf, feats = valid_pdf
    x = pdf[feats].to_numpy()
    c, it, conv, _ = brute.kmeans(x, _start(pdf, feats, 4))
    got = fitting.kmeans_fit(spark, small).toPandas()
    assert got["iterations"].iloc[0] == it and bool(got["converged"].iloc[0]) == conv
    wide = got.pivot(index="cluster_id", columns="feature", values="value")[feats].sort_index().to_numpy()
    np.testing.assert_allclose(wide, c, atol=1e-9)


def test_centroid_history_is_complete_and_appends(spark, small, valid_pdf):
    pdf, feats = valid_pdf
    _, it, _, hist = brute.kmeans(pdf[feats].to_numpy(), _start(pdf, feats, 4))
    got = fitting.centroid_history(spark, small).toPandas()
    assert sorted(got["t"].unique()) == list(range(1, it + 1))
    assert (got.groupby("t")["cluster_id"].nunique() == 4).all()
    last = got[got["t"] == it].pivot(index="cluster_id", columns="feature", values="value")[feats].sort_index()
    np.testing.assert_allclose(last.to_numpy(), hist[-1], atol=1e-9)


def test_resume_equals_uninterrupted(spark, small, valid_pdf):
    pdf, feats = valid_pdf
    x = pdf[feats].to_numpy()
    log = read_table(spark, small, "kmeans_iterations")
    rid = log.agg(F.min("run_id")).first()[0]
    _, start = fitting.logged_centroids(log, rid, feats)
    c, _, _, _ = brute.kmeans(x, start.weights)
    labels = np.argmin(brute.dist_matrix(x, c, "sqeuclidean"), axis=1)
    want = dict(zip(pdf[ID], np.array(start.ids)[labels]))
    got = {r[ID]: r["cluster_id"] for r in fitting.kmeans_resume(spark, small).collect()}
    assert got == want


def test_stopped_kmeans_resumes_from_its_log(spark, small, monkeypatch):
    whole = {r[ID]: r["cluster_id"] for r in fitting.kmeans_segments(spark, small).collect()}
    history = new_workspace(spark, "stopped-run") + "/history"
    append, done = sinks.append, []

    def append_three(*args):
        if len(done) == 3:
            raise KeyboardInterrupt
        done.append(append(*args))

    monkeypatch.setattr(sinks, "append", append_three)
    with pytest.raises(KeyboardInterrupt):
        fitting.kmeans_segments(spark, small, run_id="stopped", history=history)
    monkeypatch.undo()
    assert {r["t"] for r in spark.read.parquet(history).collect()} == {1, 2, 3}
    for _ in range(2):
        assert {r[ID]: r["cluster_id"] for r in fitting.kmeans_resume(spark, small, "stopped", history).collect()} == whole
    logged = spark.read.parquet(history).groupBy("t", "cluster_id").count()
    assert logged.where("count > 1").count() == 0
    assert logged.count() == 4 * logged.agg(F.max("t")).first()[0]


def test_snapshot_matches_pandas(spark, small):
    raw = read_table(spark, small, "household_attributes").toPandas()
    want = brute.snapshot(raw)
    got = features.household_snapshot(spark, small).toPandas()
    assert sorted(got[ID]) == sorted(want[ID])
    quarantined = features.attribute_quarantine(spark, small).toPandas()
    assert set(quarantined[ID]).isdisjoint(set(got[ID]))
    assert set(quarantined[ID]) | set(got[ID]) == set(raw[ID])


def test_write_features_replaces_whole_table(spark, small):
    long = features.write_features(spark, small)
    snap_ids = {r[0] for r in features.household_snapshot(spark, small).select(ID).collect()}
    ids = {r[0] for r in long.select(ID).distinct().collect()}
    assert ids == snap_ids
    per_id = long.groupBy(ID).count().select("count").distinct().collect()
    assert len(per_id) == 1


def test_stopped_write_leaves_previous_version(spark):
    table = new_workspace(spark, "replace-check") + "/t"
    sinks.replace_table(spark.range(3), table)
    # a version folder without a commit marker, as a stopped write leaves it
    spark.range(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table + "/v-99999999999999999999-stopped")
    assert sinks.read_current(spark, table).count() == 3
    sinks.replace_table(spark.range(5), table)
    assert sinks.read_current(spark, table).count() == 5


def test_feature_model_apply_uses_fitted_levels(spark, small):
    fit = features.feature_model_fit(spark, small).toPandas()
    applied = features.feature_model_apply(spark, small).toPandas()
    fitted_onehot = set(zip(fit.loc[fit.kind == "onehot", "attribute"] + "_onehot", fit.loc[fit.kind == "onehot", "level"]))
    got_onehot = set(zip(applied.loc[applied.feature.str.endswith("_onehot"), "feature"],
                         applied.loc[applied.feature.str.endswith("_onehot"), "level"]))
    assert got_onehot == fitted_onehot
    assert applied["value"].notna().all()

"""Reports over stored models against row-by-row versions, with centroids that no row may win."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmentary.plans import segments
from segmentary.plans.features import text_attributes
from segmentary.sources.feature_store import ID
from segmentary.sources.snapshot import household_snapshot
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace
from tests.brute import dist_matrix

SOM = {"model_name": "som", "w": 3, "h": 2, "maxIter": 2, "sigma": 0.5, "lr": 1.0, "lr_func": "step", "sigma_func": "step"}
RUNS = [("a1", "manhattan", "hexagonal", 0.9), ("b2", "chebyshev", "rectangular", 0.8), ("c3", "euclidean", "rectangular", None)]


@pytest.fixture(scope="module")
def made(spark, sf001):
    """A folder with two small maps; some nodes have coordinates that are null, NaN or infinite."""
    folder = new_workspace(spark, "made-models")
    draw = np.random.default_rng(5)
    ids = [r[0] for r in household_snapshot(spark, sf001).select(ID).orderBy(ID).limit(300).collect()] + [-1, -2]
    rows = [(i, *map(float, draw.integers(0, 9, 3) / 8)) for i in ids]
    spark.createDataFrame(rows, f"{ID} long, f double, g double, h double").write.parquet(f"{folder}/segment_features.parquet")
    weights = {run: draw.random((6, 3)) for run, *_ in RUNS}
    weights["a1"][1, 0], weights["a1"][4, 2], weights["b2"][0, 1], weights["b2"][3] = math.nan, math.inf, math.nan, weights["b2"][2]
    cents = [("1", run, c, *[None if math.isnan(v) and c == 0 else float(v) for v in w]) for run, ws in weights.items() for c, w in enumerate(ws)]
    spark.createDataFrame(cents, "experiment_id string, run_id string, cluster_id int, f double, g double, h double").write.parquet(f"{folder}/segment_centroids.parquet")
    one = read_table(spark, sf001, "segment_runs").limit(1).drop("run_id", "score", "param", "experiment_id", "status")
    params = [(run, score, json.dumps(SOM | {"activation_distance": metric, "topology": topology})) for run, metric, topology, score in RUNS]
    runs = spark.createDataFrame(params, "run_id string, score double, param string").join(one).withColumns({"experiment_id": F.lit("1"), "status": F.lit("finished")})
    runs.select(read_table(spark, sf001, "segment_runs").columns).write.parquet(f"{folder}/segment_runs.parquet")
    read_table(spark, sf001, "household_attributes").write.parquet(f"{folder}/household_attributes.parquet")
    return folder, np.array([r[1:] for r in rows]), ids, weights


def _ranked(x, w, metric):
    """Nodes by distance, those with unusable coordinates last, and the distances."""
    away = dist_matrix(x, np.nan_to_num(w, nan=0, posinf=0), metric)
    away[:, ~np.isfinite(w).all(axis=1)] = np.inf
    return np.argsort(away, axis=1, kind="stable"), away


@pytest.mark.parametrize("run,metric,topology", [r[:3] for r in RUNS])
def test_map_report(spark, made, run, metric, topology):
    folder, x, _, weights = made
    w = weights[run]
    order, away = _ranked(x, w, metric)
    place = [(c % 3, c // 3 - (0.5 if topology == "hexagonal" and (2 - c % 3) % 2 == 0 else 0)) for c in range(6)]
    near = [[0 < (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 1.25 for b in place] for a in place]
    usable = np.isfinite(w).all(axis=1)
    for r in segments.som_map_report(spark, folder, run).collect():
        c = r["cluster_id"]
        won = order[:, 0] == c
        assert (r["x"], r["y"], r["n"]) == (*place[c], won.sum())
        assert r["quantization_error"] == (pytest.approx(away[won, c].mean()) if won.any() else None)
        assert r["topographic_errors"] == sum(not near[c][second] for second in order[won, 1])
        beside = [dist_matrix(w[c : c + 1], w[b : b + 1], metric)[0, 0] for b in range(6) if near[c][b] and usable[b] and usable[c]]
        assert r["u_height"] == (pytest.approx(np.mean(beside)) if beside else None)


def test_migration(spark, made):
    folder, x, _, weights = made
    old, new = (_ranked(x, weights[run], metric)[0][:, 0] for run, metric in (("b2", "chebyshev"), ("a1", "manhattan")))
    want = pd.Series(list(zip(old, new))).value_counts()
    found = segments.segment_migration(spark, folder).collect()
    assert {(r["old_run_id"], r["new_run_id"]) for r in found} == {("b2", "a1")}
    assert {(r["old_cluster_id"], r["new_cluster_id"]): r["n"] for r in found} == want.to_dict()
    assert all(r["share"] == pytest.approx(r["n"] / (old == r["old_cluster_id"]).sum()) for r in found)
    assert segments.segment_migration(spark, folder, experiment_id="none").count() == 0


def test_profiles(spark, made, sf001):
    folder, x, ids, weights = made
    label = dict(zip(ids, _ranked(x, weights["a1"], "manhattan")[0][:, 0]))
    snap = household_snapshot(spark, sf001)
    people = snap.where(F.col(ID).isin(ids)).toPandas()
    people["segment"] = people[ID].map(label)
    found = segments.segment_profiles(spark, folder).toPandas()
    assert found.groupby(["cluster_id", "attribute"])["share"].sum().loc[lambda s: s > 0].round(9).eq(1).all()
    for attribute in text_attributes(snap):
        levels = people[attribute].where(people[attribute].notna(), None)
        mine = found[found["attribute"] == attribute]
        want = pd.Series(list(zip(people["segment"], levels))).value_counts()
        assert {(r.cluster_id, None if pd.isna(r.level) else r.level): r.n for r in mine.itertuples()} == want.to_dict()
        for r in mine.itertuples():
            everyone = (levels.isna() if pd.isna(r.level) else levels == r.level).mean()
            assert r.lift == pytest.approx(r.n / (people["segment"] == r.cluster_id).sum() / everyone)
    for attribute in segments.AVERAGED:
        by = people.groupby("segment")[attribute]
        mine = found[found["attribute"] == attribute].set_index("cluster_id")
        assert mine["n"].to_dict() == by.count().to_dict() and mine["level"].isna().all() and mine["share"].isna().all()
        np.testing.assert_allclose(mine["mean"].sort_index(), by.mean().sort_index())

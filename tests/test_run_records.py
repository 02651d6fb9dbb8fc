"""Run records: maps given by k alone, restarts, failing trials, clocks and repeated batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from segmentary.plans import runs
from segmentary.sources.feature_store import ID
from segmentary.sources.ledger import read_table
from segmentary.sources.workspace import new_workspace
from segmentary.streaming.scoring import write_scores


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([(i, (i % 7) / 7, (i % 5) / 5) for i in range(60)], f"{ID} long, a double, b double")


def _map(**more):
    return {"model_name": "som", "w": 2, "h": 2, "maxIter": 2, "sigma": 0.5, "lr": 1.0, "lr_func": "step", "sigma_func": "step", "seed": 1} | more


def test_map_given_by_k_alone(spark, sf001):
    template = read_table(spark, sf001, "segment_runs").limit(1)
    param = json.dumps({"model_name": "som", "k": 3, "sigma": 0.5, "topology": "rectangular"})
    folder = new_workspace(spark, "k-only")
    template.withColumn("param", F.lit(param)).withColumn("run_id", F.lit("r")).write.parquet(f"{folder}/segment_runs.parquet")
    assert {(r["cluster_id"], r["x"], r["y"]) for r in runs.som_grid_rect(spark, folder).collect()} == {(i, i % 3, i // 3) for i in range(9)}
    assert runs.som_grid_hex(spark, folder).count() == 9
    pairs = {(r["bmu_id"], r["cluster_id"]): r["g"] for r in runs.som_neighbors(spark, folder).collect()}
    assert len(pairs) == 81 and pairs[0, 8] == 8 and pairs[4, 4] == 0
    weights = runs.som_influence(spark, folder).where("bmu_id = cluster_id")
    assert weights.count() == 9 and weights.where("h = 1").count() == 9


def test_repeated_batch_is_stored_once(spark):
    sink = new_workspace(spark, "scores")
    scores = spark.createDataFrame([(1, 2), (2, 3)], f"{ID} long, cluster_id int")
    for batch in (0, 1, 1):
        write_scores(scores, batch, sink)
    assert sorted(map(tuple, spark.read.parquet(sink).select("batch_id", ID).collect())) == [(0, 1), (0, 2), (1, 1), (1, 2)]

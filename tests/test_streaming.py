"""Arriving feature files are scored once each, like the batch scoring job."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from segmentary.plans import stored
from segmentary.sources.feature_store import ID, split_features
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace
from segmentary.streaming import start_scoring
from tests.conftest import data_dir


def test_stream_scores_each_file_once(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    features = read_table(spark, folder, "segment_features")
    model = stored.load_model(spark, folder)
    ws = new_workspace(spark, "stream-check")
    # two deliveries, written one after the other
    features.where(F.col(ID) % 2 == 0).write.parquet(f"{ws}/in/part=a")
    q = start_scoring(spark, f"{ws}/in", features.schema, model.centroids, model.metric, model.run_id,
                      f"{ws}/out", f"{ws}/checkpoint", available_now=True)
    q.awaitTermination()
    features.where(F.col(ID) % 2 != 0).write.parquet(f"{ws}/in/part=b")
    q = start_scoring(spark, f"{ws}/in", features.schema, model.centroids, model.metric, model.run_id,
                      f"{ws}/out", f"{ws}/checkpoint", available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{ws}/out")
    assert got.select("batch_id").distinct().count() == 2
    batch = stored.score_table(spark, folder, model)
    valid_ids = split_features(features)[0].select(ID)
    want = {(r[0], r[1]) for r in batch.join(valid_ids, ID, "left_semi").select(ID, "cluster_id").collect()}
    assert {(r[0], r[1]) for r in got.select(ID, "cluster_id").collect()} == want
    assert got.count() == len(want)

"""Plan shapes that must hold at any scale.

Per-row jobs may not gather rows into one partition, cross join, or run a
nested-loop join; the N*k distance outputs may not shuffle beyond the one
hash shuffle that validates the feature table.
"""

from __future__ import annotations

import re

import pytest

from segmentary.plans import features, runs, stored
from segmentary.sources import snapshot


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PER_ROW_JOBS = [
    ("household_snapshot", snapshot.household_snapshot),
    ("one_hot", features.one_hot),
    ("ordinal_encode", features.ordinal_encode),
    ("impute_mean", features.impute_mean),
    ("ranked_distances", stored.ranked_distances),
    ("nearest_two", stored.nearest_two),
    ("kmeans_assign", stored.kmeans_assign),
    ("som_bmu", stored.som_bmu),
]


@pytest.mark.parametrize("name,job", PER_ROW_JOBS, ids=[n for n, _ in PER_ROW_JOBS])
def test_no_single_partition_or_cross_join(spark, sf001, name, job):
    text = plan_text(job(spark, sf001))
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [stored.ranked_distances, stored.distance_cosine, stored.kmeans_assign])
def test_distance_outputs_shuffle_once(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    exchanges = re.findall(r"Exchange (\w+)", text)
    assert exchanges == ["hashpartitioning"], exchanges
    assert "universal_id" in text.split("Exchange hashpartitioning(")[1].split(")")[0]


def test_snapshot_shuffles_once_on_the_id(spark, sf001):
    text = plan_text(snapshot.household_snapshot(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)", text)
    assert exchanges == ["universal_id"], exchanges


def test_leaderboard_reads_only_the_run_id_of_centroids(spark, sf001):
    text = plan_text(runs.search_leaderboard(spark, sf001))
    scans = re.findall(r"segment_centroids\.parquet.*?ReadSchema: (struct<[^>]*>)", text)
    assert scans == ["struct<run_id:string>"], scans

"""Clean-up of run tables, agreement of trials, and refreshed segments against plain versions."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from segmentary.plans import agreement, upkeep
from segmentary.plans.runs import search_leaderboard
from segmentary.plans.stored import score_households
from segmentary.sources import sinks
from segmentary.sources.feature_store import ID
from segmentary.sources.ledger import run_params
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace
from tests.brute import dist_matrix, kmeans
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_compacted_tables_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(upkeep.compact_run_tables(spark, folder), upkeep.COMPACT_RUN_TABLES_SQL, folder)


def test_second_clean_up_changes_nothing(spark, sf001):
    root = new_workspace(spark, "run-tables")
    for name in upkeep.RUN_TABLE_KEYS:
        sinks.replace_table(read_table(spark, sf001, name).repartition(12), f"{root}/{name}")
    found = []
    for _ in range(2):
        upkeep.compact(spark, root)
        found.append({name: sorted(map(repr, sinks.read_current(spark, f"{root}/{name}").collect())) for name in upkeep.RUN_TABLE_KEYS})
        assert all(len(sinks.read_current(spark, f"{root}/{name}").inputFiles()) == 1 for name in upkeep.RUN_TABLE_KEYS)
    assert found[0] == found[1]
    for name in ("segment_runs", "kmeans_iterations"):
        assert set(found[0][name]) == set(map(repr, read_table(spark, sf001, name).collect()))


def rand_by_pairs(a, b):
    """Adjusted Rand index from the table of all pairs of rows."""
    upper = np.triu_indices(len(a), 1)
    same_a, same_b = ((v[:, None] == v[None, :])[upper] for v in (a, b))
    expected, most = same_a.sum() * same_b.sum() / len(same_a), (same_a.sum() + same_b.sum()) / 2
    return 1.0 if most == expected else ((same_a & same_b).sum() - expected) / (most - expected)


def test_rand_index_of_made_labels(spark):
    draw = np.random.default_rng(3)
    columns = [draw.integers(0, 4, 200), draw.integers(0, 2, 200) * 5, np.full(200, 7), np.arange(200), np.full(200, 1)]
    columns.append(9 - columns[0])
    labels = spark.createDataFrame([tuple(map(int, row)) for row in zip(*columns)], ", ".join(f"label_{i} int" for i in range(6))).repartition(5)
    ids = [sorted({*map(int, c), 9}) for c in columns]
    shared = agreement.shared_pairs(labels, ids)
    assert shared == agreement.shared_pairs(labels, ids, counters=50)
    for i, j in itertools.combinations(range(6), 2):
        found = agreement.adjusted_rand(shared[i, j][2], shared[i, i][2], shared[j, j][2], 200 * 199 // 2)
        assert found == pytest.approx(rand_by_pairs(columns[i], columns[j]), abs=1e-12)
    assert [shared[i, i][1] for i in range(6)] == [4, 2, 1, 200, 1, 4]


def test_search_agreement(spark, small):
    found = {r["run_id"]: r for r in agreement.search_agreement(spark, small).collect()}
    board = search_leaderboard(spark, small).where("experiment_id = '1'").join(run_params(spark, small).select("run_id", "parent_run_id"), "run_id").toPandas()
    search = board[board["parent_run_id"] == board.loc[board["rank"].idxmin(), "parent_run_id"]].set_index("run_id")
    assert len(found) > 1 and {i: r["score"] for i, r in found.items()} == search["score"].to_dict()
    labels = {i: score_households(spark, small, i).toPandas().set_index(ID)["cluster_id"].sort_index().to_numpy() for i in found}
    for i, r in found.items():
        assert r["n_segments"] == len(set(labels[i]))
        assert r["agreement"] == pytest.approx(np.mean([rand_by_pairs(labels[i], labels[j]) for j in labels if j != i]))
    assert agreement.search_agreement(spark, small, "none").count() == 0

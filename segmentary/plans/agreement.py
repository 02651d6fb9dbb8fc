"""Whether the trials of a search find the same households together.

Two trials agree by their adjusted Rand index, which needs only the number
of rows for every pair of their segments. One scan labels the rows under all
trials, each task counts the pairs in one array, and Spark adds these up; the
numbering of segments doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators.batched import ModelSlot, multi_model_labels
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.plans.runs import search_leaderboard
from segmentary.sources.feature_store import ID, feature_columns, split_features
from segmentary.sources.ledger import run_params, scoring_metric
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace

# Counters that a task holds at once (32 MB); more pairs of segments take further scans of the labels.
COUNTERS = 4_000_000


def _pair_blocks(sizes: Sequence[int], counters: int) -> list[list[tuple[int, int]]]:
    """All pairs of trials, each trial with itself included, in blocks of at most ``counters`` pairs of segments."""
    blocks, used = [[]], 0
    for i in range(len(sizes)):
        for j in range(i, len(sizes)):
            if blocks[-1] and used + sizes[i] * sizes[j] > counters:
                blocks.append([])
                used = 0
            blocks[-1].append((i, j))
            used += sizes[i] * sizes[j]
    return blocks


def _count_block(labels: DataFrame, ids: list[np.ndarray], pairs: list[tuple[int, int]]) -> DataFrame:
    """(i, j, cell, n): rows per pair of segments, summed within each task."""
    starts = np.cumsum([0, *[len(ids[i]) * len(ids[j]) for i, j in pairs]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(starts[-1], np.int64)
        for batch in batches:
            at = [np.searchsorted(known, batch.column(i).to_numpy()) for i, known in enumerate(ids)]
            for (i, j), a, b in zip(pairs, starts[:-1], starts[1:], strict=True):
                sums[a:b] += np.bincount(at[i] * len(ids[j]) + at[j], minlength=b - a)
        cells = np.flatnonzero(sums)
        of = np.array(pairs, np.int32)[np.searchsorted(starts, cells, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(of[:, 0]), pa.array(of[:, 1]), pa.array(cells), pa.array(sums[cells])], ["i", "j", "cell", "n"])

    return labels.mapInArrow(count, "i int, j int, cell long, n long")


def shared_pairs(labels: DataFrame, ids: Sequence[Sequence[int]], counters: int = COUNTERS) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Per two columns of ``labels``: rows, pairs of segments that share rows, and pairs of rows that both columns keep together.

    ``ids`` lists the ascending segment ids that occur in each column.
    """
    known = [np.array(i) for i in ids]
    counts = reduce(DataFrame.union, [_count_block(labels, known, pairs) for pairs in _pair_blocks([len(i) for i in ids], counters)])
    cells = counts.groupBy("i", "j", "cell").agg(F.sum("n").alias("n"))
    n = F.col("n").cast("decimal(18,0)")
    together = cells.groupBy("i", "j").agg(F.sum("n").alias("rows"), F.count("*").alias("cells"), F.sum(n * (n - 1)).alias("twice"))
    return {(r["i"], r["j"]): (r["rows"], r["cells"], int(r["twice"]) // 2) for r in together.collect()}


def adjusted_rand(both: int, first: int, second: int, everything: int) -> float:
    """Agreement of two groupings from the pairs of rows that both, the first and the second keep together, out of all pairs."""
    expected, most = Fraction(first * second, everything), Fraction(first + second, 2)
    return 1.0 if most == expected else float((both - expected) / (most - expected))


def search_agreement(spark: SparkSession, base_dir: str, experiment_id: str = "1") -> DataFrame:
    """Per trial of the search that holds the experiment's best run: its score, segments in use, and mean agreement with the others.

    Centroids with a null, NaN or infinite coordinate win no row, and a trial
    that has no others is left out.
    """
    board = search_leaderboard(spark, base_dir).where(F.col("experiment_id") == experiment_id)
    board = board.join(run_params(spark, base_dir).select("run_id", "parent_run_id"), "run_id")
    search = board.where("rank = 1").select("parent_run_id")
    metric = F.coalesce(scoring_metric(F.col("model_name"), F.col("activation_distance")), F.lit("euclidean"))
    trials = board.join(search, "parent_run_id", "left_semi").select("run_id", "score", metric.alias("metric")).orderBy("run_id").collect()

    table = read_table(spark, base_dir, "segment_features")
    features = feature_columns(table)
    stored = read_table(spark, base_dir, "segment_centroids").where(F.col("run_id").isin([t["run_id"] for t in trials]))
    stored = stored.dropDuplicates(["run_id", CLUSTER_ID]).select("run_id", F.col(CLUSTER_ID).cast("int"), *[F.col(f).cast("double") for f in features])
    weights: dict[str, list] = {}
    for run_id, *row in sorted(stored.collect(), key=lambda r: r[:2]):
        weights.setdefault(run_id, []).append(row)
    models = {run: Centroids(tuple(features), tuple(r[0] for r in rows), np.array([r[1:] for r in rows], dtype=np.float64)).usable() for run, rows in weights.items()}
    trials = [t for t in trials if models[t["run_id"]].k]
    schema = "run_id string, score double, n_segments int, agreement double"
    if not trials:
        return spark.createDataFrame([], schema)

    slots = [ModelSlot(i, models[t["run_id"]], t["metric"]) for i, t in enumerate(trials)]
    path = new_workspace(spark, "staging/trial-labels")
    multi_model_labels(split_features(table)[0], ID, slots).drop(ID).write.parquet(path)
    shared = shared_pairs(spark.read.parquet(path), [s.centroids.ids for s in slots])
    out = []
    for i, t in enumerate(trials):
        rows, segments, own = shared.get((i, i), (0, 0, 0))
        others = [j for j in range(len(trials)) if j != i] if rows > 1 else []
        found = [adjusted_rand(shared[min(i, j), max(i, j)][2], own, shared[j, j][2], rows * (rows - 1) // 2) for j in others]
        out.append((t["run_id"], t["score"], segments, sum(found) / len(found) if found else None))
    return spark.createDataFrame(out, schema)

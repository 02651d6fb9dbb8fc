"""Reports over stored models: who is in a segment, how segments move, how well a map keeps its order.

A centroid with a null, NaN or infinite coordinate has no distance to any
row, so it wins none here and is nobody's second choice either.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.operators import nearest
from segmentary.operators.batched import ModelSlot, distances_np, multi_model_labels
from segmentary.operators.centroids import CLUSTER_ID
from segmentary.operators.som import grid_coordinates, grid_size, squared_grid_distances
from segmentary.plans.features import text_attributes
from segmentary.plans.runs import best_run_id, search_leaderboard
from segmentary.plans.stored import load_model
from segmentary.sources.feature_store import ID, split_features
from segmentary.sources.snapshot import split_snapshot
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace

# Squared grid distance up to which two nodes are neighbors: next to each other, also in a hexagonal grid.
ADJACENT = 1.25
AVERAGED = ("age", "length_of_residence")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_features(read_table(spark, base_dir, "segment_features"))[0]


def som_map_report(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Per node of a stored map: place, rows won and their fit, rows whose second node lies elsewhere, distance to the neighbors."""
    m = load_model(spark, base_dir, run_id, model_name="som", infinite=True)
    W, H = grid_size(m.record["k"] if m.record["w"] is None and m.record["h"] is None else None, m.record["w"], m.record["h"])
    coords = grid_coordinates(W, H, m.record["topology"] or "rectangular")
    apart = squared_grid_distances(coords)
    adjacent = (apart > 0) & (apart <= ADJACENT)
    nodes = m.centroids.usable()

    heights: dict[int, float] = {}
    if nodes.k:
        between, places = distances_np(nodes.weights, nodes.weights, m.metric), np.array(nodes.ids)
        for i, c in enumerate(nodes.ids):
            beside = between[i, adjacent[c, places]]
            heights[c] = float(beside.mean()) if len(beside) else None
    grid = spark.createDataFrame([(c, float(x), float(y), heights.get(c)) for c, (x, y) in enumerate(coords)], f"{CLUSTER_ID} int, x double, y double, u_height double")
    if not nodes.k:
        nothing = F.lit(None).cast("double")
        return grid.select(CLUSTER_ID, "x", "y", F.lit(0).cast("long").alias("n"), nothing.alias("quantization_error"), F.lit(0).cast("long").alias("topographic_errors"), "u_height")

    pairs = spark.createDataFrame([(int(a), int(b), True) for a, b in np.argwhere(adjacent)] or [(-1, -1, True)], "first_id int, second_id int, near boolean")
    two = nearest.nearest_two(_valid(spark, base_dir), ID, nodes, m.metric).join(F.broadcast(pairs), ["first_id", "second_id"], "left")
    hits = two.groupBy(F.col("first_id").alias(CLUSTER_ID)).agg(
        F.count("*").alias("n"), F.avg("a").alias("quantization_error"), F.count_if(F.col("second_id").isNotNull() & F.col("near").isNull()).alias("topographic_errors"))
    return grid.join(hits, CLUSTER_ID, "left").select(
        CLUSTER_ID, "x", "y", F.coalesce("n", F.lit(0)).alias("n"), "quantization_error", F.coalesce("topographic_errors", F.lit(0)).alias("topographic_errors"), "u_height")


def profiles(members: DataFrame, attributes: list[str], averaged: list[str]) -> DataFrame:
    """Levels and means of ``members`` (one row per household, with its cluster_id) by segment.

    One grouped pass counts the levels of all attributes; everything else
    follows from these counts.
    """
    null = lambda kind: F.lit(None).cast(kind)
    items = [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("level"), null("double").alias("value"), F.lit(True).alias("is_text")) for c in attributes]
    items += [F.struct(F.lit(c).alias("attribute"), null("string").alias("level"), F.col(c).cast("double").alias("value"), F.lit(False).alias("is_text")) for c in averaged]
    counts = members.select(CLUSTER_ID, F.explode(F.array(*items)).alias("_")).select(CLUSTER_ID, "_.*")
    counts = counts.groupBy(CLUSTER_ID, "attribute", "level", "is_text").agg(F.count("*").alias("households"), F.count("value").alias("known"), F.avg("value").alias("mean"))
    path = new_workspace(members.sparkSession, "staging/segment-levels")
    counts.write.parquet(path)
    counts = members.sparkSession.read.parquet(path)

    # One row per segment, and at most one row per segment in each level's window.
    sizes = counts.where(F.col("attribute") == attributes[0]).groupBy(CLUSTER_ID).agg(F.sum("households").alias("size"))
    everyone = sizes.agg(F.sum("size")).first()[0]
    share = F.col("households") / F.col("size")
    overall = F.sum("households").over(Window.partitionBy("attribute", "level", "is_text")) / F.lit(everyone)
    return counts.join(F.broadcast(sizes), CLUSTER_ID).select(
        CLUSTER_ID, "attribute", "level", F.when(F.col("is_text"), F.col("households")).otherwise(F.col("known")).alias("n"),
        F.when(F.col("is_text"), share).alias("share"), F.when(F.col("is_text"), share / overall).alias("lift"), "mean")


def segment_profiles(spark: SparkSession, base_dir: str, experiment_id: str = "1") -> DataFrame:
    """Who is in each segment of the experiment's best model, against all households."""
    m = load_model(spark, base_dir, best_run_id(spark, base_dir, experiment_id), infinite=True)
    snap = split_snapshot(read_table(spark, base_dir, "household_attributes"))[0]
    labels = multi_model_labels(_valid(spark, base_dir), ID, [ModelSlot(0, m.centroids.usable(), m.metric)]).withColumnRenamed("label_0", CLUSTER_ID)
    return profiles(snap.join(labels, ID), text_attributes(snap), list(AVERAGED))


def segment_migration(spark: SparkSession, base_dir: str, old_run_id: str | None = None, new_run_id: str | None = None, experiment_id: str = "1") -> DataFrame:
    """Households by their segments under an old and a new model; by default the second best and the best run of an experiment."""
    if old_run_id is None or new_run_id is None:
        board = search_leaderboard(spark, base_dir).where((F.col("experiment_id") == experiment_id) & (F.col("rank") <= 2))
        ranked = {r["rank"]: r["run_id"] for r in board.collect()}
        old_run_id, new_run_id = old_run_id or ranked.get(2), new_run_id or ranked.get(1)
    schema = "old_run_id string, new_run_id string, old_cluster_id int, new_cluster_id int, n long, share double"
    if old_run_id is None or new_run_id is None:
        return spark.createDataFrame([], schema)
    models = [load_model(spark, base_dir, r, infinite=True) for r in (old_run_id, new_run_id)]
    slots = [ModelSlot(i, m.centroids.usable(), m.metric) for i, m in enumerate(models)]
    labels = multi_model_labels(_valid(spark, base_dir), ID, slots)
    moves = labels.groupBy(F.col("label_0").alias("old_cluster_id"), F.col("label_1").alias("new_cluster_id")).agg(F.count("*").alias("n"))
    left = F.sum("n").over(Window.partitionBy("old_cluster_id"))
    return moves.select(F.lit(old_run_id).alias("old_run_id"), F.lit(new_run_id).alias("new_run_id"), "old_cluster_id", "new_cluster_id", "n", (F.col("n") / left).alias("share"))

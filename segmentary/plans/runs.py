"""Jobs over the trial ledger: parsed runs, leaderboards, grids and schedules.

The ledger holds one row per trial (a few thousand at most), so these jobs
are small; they are still plain DataFrame plans so that they read the
stored tables as they grow. Grid, neighborhood and schedule tables are
generated per run from its parameters with ``sequence``/``explode``: their
size is set by the map (at most (W*H)^2 rows per run), not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.functions.schedules import schedule_column
from segmentary.operators.som import grid_columns, influence_column
from segmentary.sources import sinks
from segmentary.sources.ledger import parse_runs, scoring_metric
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace
from segmentary.sources.feature_store import feature_columns


def _runs(spark, base_dir) -> DataFrame:
    return parse_runs(read_table(spark, base_dir, "segment_runs"))


def candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished runs with a real score and at least one centroid row."""
    cents = read_table(spark, base_dir, "segment_centroids").select("run_id")
    return (
        _runs(spark, base_dir)
        .where((F.col("status") == "finished") & F.col("score").isNotNull() & ~F.isnan("score"))
        .join(cents, "run_id", "left_semi")
    )


def search_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials ranked by score within each experiment, ties by run id."""
    w = Window.partitionBy("experiment_id").orderBy(F.col("score").desc(), F.col("run_id").asc())
    return candidates(spark, base_dir).select(
        "experiment_id", "run_id", F.row_number().over(w).cast("int").alias("rank"), "score",
        "model_name", "activation_distance",
    )


def leaderboard_by_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials ranked within each experiment and scoring metric."""
    c = candidates(spark, base_dir).withColumn("metric", scoring_metric(F.col("model_name"), F.col("activation_distance")))
    w = Window.partitionBy("experiment_id", "metric").orderBy(F.col("score").desc(), F.col("run_id").asc())
    return c.select("experiment_id", "metric", "run_id", F.row_number().over(w).cast("int").alias("rank"), "score")


def best_run_id(spark: SparkSession, base_dir: str, experiment_id: str) -> str:
    row = search_leaderboard(spark, base_dir).where(
        (F.col("experiment_id") == experiment_id) & (F.col("rank") == 1)
    ).select("run_id").first()
    if row is None:
        raise LookupError(f"experiment {experiment_id} has no scored trial")
    return row[0]


def export_centroids_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CSV per committed run; returns the files read back in long form."""
    cents = read_table(spark, base_dir, "segment_centroids")
    feats = [c for c in feature_columns(cents, "cluster_id") if c not in ("experiment_id", "run_id")]
    runs = read_table(spark, base_dir, "segment_runs").select("run_id")
    committed = cents.join(runs, "run_id", "left_semi").dropDuplicates(["run_id", "cluster_id"])
    folder = new_workspace(spark, "centroid-csv")
    sinks.export_csv_per_key(committed.select("run_id", "cluster_id", *feats), folder, "run_id")
    back = (
        spark.read.option("header", True)
        .schema(", ".join(["cluster_id int"] + [f"`{f}` double" for f in feats]))
        .csv(f"{folder}/*.csv")
        .withColumn("run_id", F.regexp_extract(F.input_file_name(), r"([^/]+)\.csv$", 1))
    )
    return back.unpivot(["run_id", "cluster_id"], feats, "feature", "value")


# ---------------------------------------------------------------- map tables

def _som_runs(spark, base_dir) -> DataFrame:
    """Map runs with a valid grid; a run given only by k has a k x k grid."""
    raw = read_table(spark, base_dir, "segment_runs").dropDuplicates(["run_id"])
    k_raw = F.get_json_object("param", "$.k").cast("int")
    r = _runs(spark, base_dir).where(F.col("model_name") == "som").join(
        raw.select("run_id", k_raw.alias("_k")), "run_id"
    )
    both_null = F.col("w").isNull() & F.col("h").isNull()
    sides = r.withColumns({
        "grid_w": F.when(both_null, F.col("_k")).otherwise(F.col("w")),
        "grid_h": F.when(both_null, F.col("_k")).otherwise(F.col("h")),
    })
    return sides.where("grid_w > 0 and grid_h > 0")


def _nodes(spark, base_dir) -> DataFrame:
    r = _som_runs(spark, base_dir)
    return r.select(
        "run_id", "grid_w", "topology", "sigma",
        F.explode(F.sequence(F.lit(0), F.col("grid_w") * F.col("grid_h") - 1)).alias("cluster_id"),
    )


def som_grid_rect(spark: SparkSession, base_dir: str) -> DataFrame:
    n = _nodes(spark, base_dir)
    x, y = grid_columns(F.col("cluster_id"), F.col("grid_w"), F.lit("rectangular"))
    return n.select("run_id", F.col("cluster_id").cast("int"), x.alias("x"), y.alias("y"))


def som_grid_hex(spark: SparkSession, base_dir: str) -> DataFrame:
    n = _nodes(spark, base_dir)
    x, y = grid_columns(F.col("cluster_id"), F.col("grid_w"), F.col("topology"))
    return n.select("run_id", F.col("cluster_id").cast("int"), x.alias("x"), y.alias("y"))


def _neighbor_pairs(spark, base_dir) -> DataFrame:
    r = _som_runs(spark, base_dir)
    k = F.col("grid_w") * F.col("grid_h")
    pairs = r.select(
        "run_id", "grid_w", "topology", "sigma",
        F.explode(F.sequence(F.lit(0), k - 1)).alias("bmu_id"),
        k.alias("_k"),
    ).select("run_id", "grid_w", "topology", "sigma", "bmu_id", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("cluster_id"))
    x1, y1 = grid_columns(F.col("bmu_id"), F.col("grid_w"), F.col("topology"))
    x2, y2 = grid_columns(F.col("cluster_id"), F.col("grid_w"), F.col("topology"))
    g = (x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2)
    return pairs.select("run_id", F.col("bmu_id").cast("int"), F.col("cluster_id").cast("int"), "sigma", g.alias("g"))


def som_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _neighbor_pairs(spark, base_dir).select("run_id", "bmu_id", "cluster_id", "g")


def som_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _neighbor_pairs(spark, base_dir).where(F.col("sigma").isNotNull())
    h = influence_column(F.col("g"), F.col("sigma"), F.col("bmu_id") == F.col("cluster_id"))
    return p.select("run_id", "bmu_id", "cluster_id", h.alias("h"))


def som_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """lr and sigma at every step of every map run."""
    known = F.array(F.lit("constant"), F.lit("step"), F.lit("decay"))
    r = (
        _runs(spark, base_dir)
        .where(F.col("model_name") == "som")
        .where(F.col("max_iter").isNotNull() & F.col("lr").isNotNull() & F.col("sigma").isNotNull())
        .where(F.col("max_iter") > 0)
        .where(F.array_contains(known, F.col("lr_func")) & F.array_contains(known, F.col("sigma_func")))
    )
    steps = r.select("run_id", "max_iter", "lr", "sigma", "lr_func", "sigma_func",
                     F.explode(F.sequence(F.lit(0), F.col("max_iter") - 1)).alias("t"))
    return steps.select(
        "run_id",
        F.col("t").cast("int"),
        (F.col("lr") * schedule_column(F.col("lr_func"), F.col("t"), F.col("max_iter"))).alias("lr"),
        (F.col("sigma") * schedule_column(F.col("sigma_func"), F.col("t"), F.col("max_iter"))).alias("sigma"),
    )

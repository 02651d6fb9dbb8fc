"""The trial ledger and the stored models it commits.

``segment_runs`` holds one ledger row per committed clustering trial (retried
writes repeat it exactly); ``segment_centroids`` holds the final centroids of
trials. A trial counts as stored only once its ledger row exists: centroid
rows without one are leftovers of a trial that stopped before committing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentary.sources.tables import read_table

# Parameters a trial records in its JSON ``param`` object.
PARAM_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("maxIter", T.IntegerType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("topology", T.StringType()),
        T.StructField("activation_distance", T.StringType()),
        T.StructField("lr_func", T.StringType()),
        T.StructField("sigma_func", T.StringType()),
    ]
)


def duration_seconds(text):
    """Seconds of an ``H:MM:SS`` duration column."""
    parts = F.split(text, ":")
    return (
        F.element_at(parts, 1).cast("double") * 3600.0
        + F.element_at(parts, 2).cast("double") * 60.0
        + F.element_at(parts, 3).cast("double")
    )


def parse_runs(runs: DataFrame) -> DataFrame:
    """One typed row per run: parameters from JSON, runtime in seconds."""
    p = F.from_json(F.col("param"), PARAM_SCHEMA, {"mode": "PERMISSIVE"})
    one = runs.dropDuplicates(["run_id"])
    return one.select(
        "experiment_id",
        "parent_run_id",
        "run_id",
        "status",
        "score",
        p.alias("_p"),
        F.col("start_timestamp").alias("started_at"),
        F.col("end_timestamp").alias("ended_at"),
        duration_seconds(F.col("runtime_timestamp")).alias("runtime_seconds"),
        "version",
    ).select(
        "experiment_id",
        "parent_run_id",
        "run_id",
        "status",
        "score",
        F.col("_p.model_name").alias("model_name"),
        F.col("_p.w").alias("w"),
        F.col("_p.h").alias("h"),
        F.coalesce(F.col("_p.k"), F.col("_p.w") * F.col("_p.h")).alias("k"),
        F.col("_p.maxIter").alias("max_iter"),
        F.col("_p.sigma").alias("sigma"),
        F.col("_p.lr").alias("lr"),
        F.col("_p.topology").alias("topology"),
        F.col("_p.activation_distance").alias("activation_distance"),
        F.col("_p.lr_func").alias("lr_func"),
        F.col("_p.sigma_func").alias("sigma_func"),
        "started_at",
        "ended_at",
        "runtime_seconds",
        "version",
    )


def run_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_runs(read_table(spark, base_dir, "segment_runs"))


def scoring_metric(model_name, activation_distance):
    """The metric a trial is scored in: its own for maps, Euclidean for k-means."""
    return F.when(model_name == "som", activation_distance).otherwise(F.lit("euclidean"))


def uncommitted_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs with centroid rows but no ledger row."""
    cents = read_table(spark, base_dir, "segment_centroids")
    runs = read_table(spark, base_dir, "segment_runs").select("run_id")
    return (
        cents.join(runs, "run_id", "left_anti")
        .groupBy("run_id")
        .agg(
            F.first("experiment_id").alias("experiment_id"),
            F.countDistinct("cluster_id").alias("n_clusters"),
        )
        .select("experiment_id", "run_id", "n_clusters")
    )


def default_run_id(spark: SparkSession, base_dir: str, model_name: str | None = None,
                   finished: bool = True, committed: bool = True) -> str:
    """The smallest run id that has centroid rows and matches the filters.

    With ``committed=False`` every run present in ``segment_centroids``
    qualifies.
    """
    cents = read_table(spark, base_dir, "segment_centroids").select("run_id").distinct()
    if committed:
        runs = run_params(spark, base_dir)
        if finished:
            runs = runs.where(F.col("status") == "finished")
        if model_name is not None:
            runs = runs.where(F.col("model_name") == model_name)
        cents = cents.join(runs.select("run_id"), "run_id", "left_semi")
    row = cents.agg(F.min("run_id")).first()
    if row is None or row[0] is None:
        raise LookupError("no stored run matches")
    return row[0]


def run_record(spark: SparkSession, base_dir: str, run_id: str):
    """The parsed ledger row of one run, or None when it is uncommitted."""
    return run_params(spark, base_dir).where(F.col("run_id") == run_id).first()


# Reference result for the parsed ledger, as DuckDB SQL.
RUN_PARAMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM segment_runs)
SELECT experiment_id, parent_run_id, run_id, status, score,
  json_extract_string(param, '$.model_name') AS model_name,
  TRY_CAST(json_extract(param, '$.w') AS INTEGER) AS w,
  TRY_CAST(json_extract(param, '$.h') AS INTEGER) AS h,
  coalesce(TRY_CAST(json_extract(param, '$.k') AS INTEGER),
           TRY_CAST(json_extract(param, '$.w') AS INTEGER) * TRY_CAST(json_extract(param, '$.h') AS INTEGER)) AS k,
  TRY_CAST(json_extract(param, '$.maxIter') AS INTEGER) AS max_iter,
  TRY_CAST(json_extract(param, '$.sigma') AS DOUBLE) AS sigma,
  TRY_CAST(json_extract(param, '$.lr') AS DOUBLE) AS lr,
  json_extract_string(param, '$.topology') AS topology,
  json_extract_string(param, '$.activation_distance') AS activation_distance,
  json_extract_string(param, '$.lr_func') AS lr_func,
  json_extract_string(param, '$.sigma_func') AS sigma_func,
  start_timestamp AS started_at, end_timestamp AS ended_at,
  (CAST(split_part(runtime_timestamp, ':', 1) AS DOUBLE) * 3600
   + CAST(split_part(runtime_timestamp, ':', 2) AS DOUBLE) * 60
   + CAST(split_part(runtime_timestamp, ':', 3) AS DOUBLE)) AS runtime_seconds,
  version
FROM r
"""

# Reference result for runs missing their ledger row, as DuckDB SQL.
UNCOMMITTED_RUNS_SQL = """
SELECT min(experiment_id) AS experiment_id, run_id,
       count(DISTINCT cluster_id)::BIGINT AS n_clusters
FROM segment_centroids
WHERE run_id NOT IN (SELECT run_id FROM segment_runs)
GROUP BY run_id
"""

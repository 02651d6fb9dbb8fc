"""Jobs over stored models: distances, assignments, scores and single steps.

A stored model is the distinct ``segment_centroids`` rows of one run, applied
to the valid rows of the feature table. The default run depends on the job:
the smallest run id with centroid rows for plain distances, the smallest
finished run (of the right model kind) with a ledger row for everything that
needs the model's metric or kind. The centroids are a model-sized table
(k rows, size-checked) loaded once to the driver; every per-row computation
is then a map-side projection of the feature table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators import evaluation, nearest
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.operators.kmeans import ASSIGN_METRIC, update_centroids
from segmentary.operators.som import apply_step, grid_coordinates, grid_size, influence, squared_grid_distances
from segmentary.operators.training import training_pass
from segmentary.sources.feature_store import ID, feature_columns, split_features
from segmentary.sources.ledger import default_run_id, run_record
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace


@dataclass
class StoredModel:
    run_id: str
    centroids: Centroids
    model_name: str | None
    metric: str
    record: object | None


def load_centroids(spark: SparkSession, base_dir: str, run_id: str, features: list[str], infinite: bool = False) -> Centroids:
    cents = read_table(spark, base_dir, "segment_centroids").where(F.col("run_id") == run_id)
    return Centroids.from_df(cents, features, infinite=infinite)


def load_model(spark: SparkSession, base_dir: str, run_id: str | None = None, model_name: str | None = None,
               committed: bool = True, features: list[str] | None = None, infinite: bool = False) -> StoredModel:
    """A stored run's centroids with its kind and scoring metric; callers that take ``usable`` centroids may allow infinite ones."""
    if run_id is None:
        run_id = default_run_id(spark, base_dir, model_name=model_name, committed=committed)
    if features is None:
        features = feature_columns(read_table(spark, base_dir, "segment_features"))
    rec = run_record(spark, base_dir, run_id)
    if committed and rec is None:
        raise LookupError(f"run {run_id} has no ledger row; its centroids are not committed")
    kind = rec["model_name"] if rec is not None else None
    metric = (rec["activation_distance"] or "euclidean") if kind == "som" else "euclidean"
    return StoredModel(run_id, load_centroids(spark, base_dir, run_id, features, infinite), kind, metric, rec)


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_features(read_table(spark, base_dir, "segment_features"))[0]


# ----------------------------------------------------------------- distances

def pair_distances(spark: SparkSession, base_dir: str, metric: str, run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id, committed=False)
    return nearest.pair_distances(_valid(spark, base_dir), ID, m.centroids, metric)


def distance_sqeuclidean(spark, base_dir):
    return pair_distances(spark, base_dir, "sqeuclidean")


def distance_euclidean(spark, base_dir):
    return pair_distances(spark, base_dir, "euclidean")


def distance_cosine(spark, base_dir):
    return pair_distances(spark, base_dir, "cosine")


def distance_manhattan(spark, base_dir):
    return pair_distances(spark, base_dir, "manhattan")


def distance_chebyshev(spark, base_dir):
    return pair_distances(spark, base_dir, "chebyshev")


def ranked_distances(spark: SparkSession, base_dir: str, metric: str = "euclidean",
                     run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id, committed=False)
    return nearest.ranked_distances(_valid(spark, base_dir), ID, m.centroids, metric)


def centroid_distances(spark: SparkSession, base_dir: str, metric: str = "euclidean",
                       run_id: str | None = None) -> DataFrame:
    """Ranked distances between the centroids of one run (k^2 rows)."""
    m = load_model(spark, base_dir, run_id, committed=False)
    return _centroid_pairs(m.centroids.to_df(spark), m.centroids, metric)


def _centroid_pairs(left: DataFrame, centroids: Centroids, metric: str) -> DataFrame:
    feats = list(centroids.features)
    return left.select(
        F.col(CLUSTER_ID).alias("left_cluster_id"),
        F.posexplode(nearest.ranked(feats, centroids, metric, nullable_rows=True)).alias("_pos", "_c"),
    ).select(
        "left_cluster_id",
        F.col("_c.cluster_id").alias("right_cluster_id"),
        F.col("_c.distance").alias("distance"),
        (F.col("_pos") + 1).cast("int").alias("r"),
    )


# ------------------------------------------------------------------- scoring

def nearest_two(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id)
    return nearest.nearest_two(_valid(spark, base_dir), ID, m.centroids, m.metric)


def silhouette(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id)
    return evaluation.silhouette(_valid(spark, base_dir), ID, m.centroids, m.metric).select(
        F.lit(m.run_id).alias("run_id"), "score", "n_rows"
    )


def silhouette_by_cluster(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id)
    return evaluation.silhouette_by_cluster(_valid(spark, base_dir), ID, m.centroids, m.metric)


def score_table(spark: SparkSession, base_dir: str, m: StoredModel) -> DataFrame:
    return nearest.assign(_valid(spark, base_dir), ID, m.centroids, m.metric).select(
        ID, F.lit(m.run_id).alias("run_id"), CLUSTER_ID, "distance"
    )


def score_households(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Label every valid household with a committed model's nearest segment; written and read back."""
    m = load_model(spark, base_dir, run_id, committed=True)
    path = new_workspace(spark, "scored") + "/scores"
    score_table(spark, base_dir, m).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------- k-means

def kmeans_assign(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id, model_name="kmeans")
    return nearest.assign(_valid(spark, base_dir), ID, m.centroids, ASSIGN_METRIC).select(ID, CLUSTER_ID)


def cluster_sizes(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    return kmeans_assign(spark, base_dir, run_id).groupBy(CLUSTER_ID).agg(F.count(F.lit(1)).alias("n"))


def _kmeans_one_update(spark, base_dir, run_id):
    m = load_model(spark, base_dir, run_id, model_name="kmeans")
    valid = _valid(spark, base_dir)
    stats = training_pass(valid, m.centroids, ASSIGN_METRIC)
    return m, valid, update_centroids(m.centroids, stats)


def kmeans_update(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    _, _, new = _kmeans_one_update(spark, base_dir, run_id)
    return new.to_long_df(spark)


def assignment_changes(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    m, valid, new = _kmeans_one_update(spark, base_dir, run_id)
    feats = list(m.centroids.features)
    was = nearest.nearest_struct(feats, m.centroids, ASSIGN_METRIC)["cluster_id"]
    now = nearest.nearest_struct(feats, new, ASSIGN_METRIC)["cluster_id"]
    return valid.agg(
        F.sum((was != now).cast("long")).alias("changed"), F.count(F.lit(1)).alias("n_rows")
    ).select(F.coalesce("changed", F.lit(0)).cast("long").alias("changed"), "n_rows")


# ---------------------------------------------------------------------- maps

def som_bmu(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    m = load_model(spark, base_dir, run_id, model_name="som")
    return nearest.assign(_valid(spark, base_dir), ID, m.centroids, m.metric).select(
        ID, F.col(CLUSTER_ID).alias("bmu_id"), "distance"
    )


def som_transform(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    return som_bmu(spark, base_dir, run_id).select(ID, F.col("bmu_id").alias(CLUSTER_ID))


def som_node_hits(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Rows won per node, zero for nodes that win none."""
    m = load_model(spark, base_dir, run_id, model_name="som")
    hits = nearest.assign(_valid(spark, base_dir), ID, m.centroids, m.metric).select(
        CLUSTER_ID, F.lit(1).cast("long").alias("n")
    )
    # every node enters with a zero row, so nodes that win nothing keep n = 0
    nodes = spark.createDataFrame([(int(c), 0) for c in m.centroids.ids], f"{CLUSTER_ID} int, n long")
    return hits.unionByName(nodes).groupBy(CLUSTER_ID).agg(F.sum("n").cast("long").alias("n"))


def som_step(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """One full-batch step from a stored map's weights at its own lr and sigma."""
    m = load_model(spark, base_dir, run_id, model_name="som")
    rec = m.record
    W, H = grid_size(rec["k"] if rec["w"] is None and rec["h"] is None else None, rec["w"], rec["h"])
    g = squared_grid_distances(grid_coordinates(W, H, rec["topology"] or "rectangular"))
    stats = training_pass(_valid(spark, base_dir), m.centroids, m.metric)
    lr = float(rec["lr"]) if rec["lr"] is not None else 1.0
    sigma = float(rec["sigma"]) if rec["sigma"] is not None else 1.0
    new_w = apply_step(m.centroids.weights, stats.counts, stats.sums, influence(g, sigma), lr, stats.n_rows)
    return m.centroids.with_weights(np.asarray(new_w)).to_long_df(spark)


def assign_best_segments(spark: SparkSession, base_dir: str, experiment_id: str = "1") -> DataFrame:
    """Label households with the segments of the experiment's best trial."""
    from segmentary.plans.runs import best_run_id

    m = load_model(spark, base_dir, best_run_id(spark, base_dir, experiment_id), committed=True)
    return score_table(spark, base_dir, m)

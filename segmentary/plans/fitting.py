"""Fitting jobs: k-means and map fits, their logs and whole segmentation runs.

Every fit keeps the valid feature rows packed and runs one distributed pass
per iteration (k-means) or step (map); only the k-row summary reaches the
driver, so lineage never grows with the number of iterations. K-means jobs
log the centroids after every update, tagged with the run id, so a stopped
run resumes from its last iteration; map logs are appended once per fit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentary.operators.batched import ModelSlot, multi_model_quality
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.operators.init import init_sample as sample_centroids
from segmentary.operators.init import init_uniform as uniform_centroids
from segmentary.operators.kmeans import KMeans, KMeansModel, fit_each
from segmentary.operators.som import SOM, SOMModel
from segmentary.sources import sinks
from segmentary.sources.feature_store import ID, feature_columns, split_features
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_features(read_table(spark, base_dir, "segment_features"))[0]


def stored_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid feature rows, checked once and stored for all later passes."""
    checked = new_workspace(spark, "staging/valid-features")
    _valid(spark, base_dir).write.parquet(checked)
    return spark.read.parquet(checked)


def _features(df: DataFrame) -> list[str]:
    return feature_columns(df, ID)


def history_long(history: DataFrame) -> DataFrame:
    """(run_id, t, cluster_id, feature, value) rows of a wide history table."""
    feats = [c for c in history.columns if c not in (CLUSTER_ID, "t", "run_id")]
    return history.unpivot(["run_id", "t", CLUSTER_ID], feats, "feature", "value")


def wide_history_frame(spark: SparkSession, run_id: str, snapshots: list[tuple[int, Centroids]]) -> DataFrame:
    """History rows in the layout of the stored iteration table:
    cluster_id, the features, t, run_id."""
    if not snapshots:
        return None
    feats = list(snapshots[0][1].features)
    rows = [(int(cid), *[None if v != v else float(v) for v in wrow], int(t), run_id)
            for t, c in snapshots for cid, wrow in zip(c.ids, c.weights)]
    schema = T.StructType(
        [T.StructField(CLUSTER_ID, T.IntegerType())]
        + [T.StructField(f, T.DoubleType()) for f in feats]
        + [T.StructField("t", T.IntegerType()), T.StructField("run_id", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------ initialization

def init_sample(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42, base: int = 1) -> DataFrame:
    """Long table of k seeded sample rows as centroids, with the chosen ids."""
    valid = _valid(spark, base_dir)
    feats = _features(valid)
    cents, ids = sample_centroids(valid, ID, feats, k, seed, base)
    rows = [(int(cid), int(uid), f, float(v))
            for cid, uid, wrow in zip(cents.ids, ids, cents.weights) for f, v in zip(feats, wrow)]
    return spark.createDataFrame(rows, f"{CLUSTER_ID} int, {ID} bigint, feature string, value double")


def init_uniform(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    valid = _valid(spark, base_dir)
    return uniform_centroids(valid, _features(valid), k, seed).to_long_df(spark)


# -------------------------------------------------------------------- k-means

def fit_kmeans(valid: DataFrame, k: int = 4, seed: int = 42, max_iter: int | None = None,
               initial: Centroids | None = None, on_update: Callable[[int, Centroids], None] | None = None,
               features: Sequence[str] | None = None) -> KMeansModel:
    return KMeans(k=k, seed=seed, max_iter=max_iter).fit(valid, ID, features or _features(valid), initial=initial, on_update=on_update)


class UpdateLog:
    """Appends the centroids of each update to ``history``, numbered from ``after`` + 1.

    An update is written while the next pass runs, and is on storage before
    the one after it is begun, so a stopped run lacks its last update at most.
    """

    def __init__(self, spark: SparkSession, history: str, run_id: str, after: int = 0) -> None:
        self._spark, self._history, self._run_id, self._after = spark, history, run_id, after
        self._writer, self._pending = ThreadPoolExecutor(max_workers=1), None

    def __call__(self, t: int, centroids: Centroids) -> None:
        self._finish()
        update = wide_history_frame(self._spark, self._run_id, [(self._after + t, centroids)]).coalesce(1)
        self._pending = self._writer.submit(sinks.append, update, self._history)

    def _finish(self) -> None:
        if self._pending is not None:
            self._pending.result()

    def __enter__(self) -> "UpdateLog":
        return self

    def __exit__(self, *_) -> None:
        try:
            self._finish()
        finally:
            self._writer.shutdown()


def kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final centroids of a seeded k-means fit, with iterations and convergence."""
    m = fit_kmeans(_valid(spark, base_dir))
    return m.centroids.to_long_df(spark).select(
        "*", F.lit(m.iterations).cast("int").alias("iterations"), F.lit(m.converged).alias("converged")
    )


def run_kmeans_job(spark: SparkSession, valid_source: DataFrame, workspace: str, run_id: str,
                   k: int = 4, seed: int = 42, max_iter: int | None = None, history: str | None = None,
                   features: Sequence[str] | None = None, initial: Centroids | None = None) -> DataFrame:
    """Fit, logging every update as it ends; write and return the assignment.

    Packed rows need the names of their ``features`` and the ``initial`` centroids.
    """
    with UpdateLog(spark, history or f"{workspace}/history", run_id) as log:
        m = fit_kmeans(valid_source, k, seed, max_iter, initial=initial, on_update=log, features=features)
    path = f"{workspace}/assignments"
    m.transform(valid_source, ID).write.parquet(path)
    return spark.read.parquet(path)


def kmeans_segments(spark: SparkSession, base_dir: str, run_id: str | None = None, history: str | None = None) -> DataFrame:
    """Validate stored features, fit k-means, log iterations, label households.

    ``history`` is the log that the run appends to, by default one of its own.
    """
    run_id = run_id or uuid.uuid4().hex
    ws = new_workspace(spark, "kmeans-segments")
    valid, rejected = split_features(read_table(spark, base_dir, "segment_features"))
    rejected.write.parquet(f"{ws}/quarantine")
    # The fit and the labels read the validated rows again.
    checked = new_workspace(spark, "staging/valid-features")
    valid.write.parquet(checked)
    return run_kmeans_job(spark, spark.read.parquet(checked), ws, run_id, history=history)


def kmeans_warm_start(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    from segmentary.plans.stored import load_model

    m0 = load_model(spark, base_dir, run_id, model_name="kmeans")
    valid = _valid(spark, base_dir)
    m = fit_kmeans(valid, k=m0.centroids.k, initial=m0.centroids)
    return m.transform(valid, ID)


def logged_centroids(history: DataFrame, run_id: str, features: list[str]) -> tuple[int, Centroids]:
    """(greatest t, centroids at it) of one run of a wide iteration log."""
    mine = history.where(F.col("run_id") == run_id)
    last_t = mine.agg(F.max("t")).first()[0]
    if last_t is None:
        raise LookupError(f"run {run_id} has no logged iteration")
    return int(last_t), Centroids.from_df(mine.where(F.col("t") == last_t), features)


def kmeans_resume(spark: SparkSession, base_dir: str, run_id: str | None = None, history: str | None = None) -> DataFrame:
    """Continue a stopped run from its last logged centroids; log onwards.

    Iterations are read from the stored log and from ``history``, where new
    ones are appended. Without it the run continues in a log of its own, which
    only a later call that names it can read.
    """
    log = read_table(spark, base_dir, "kmeans_iterations")
    if history is not None and sinks.exists(spark, history):
        log = log.unionByName(spark.read.parquet(history))
    if run_id is None:
        run_id = log.agg(F.min("run_id")).first()[0]
    valid = stored_valid(spark, base_dir)
    last_t, start = logged_centroids(log, run_id, _features(valid))
    with UpdateLog(spark, history or f"{new_workspace(spark, 'kmeans-resume')}/history", run_id, after=last_t) as log_update:
        m = fit_kmeans(valid, k=start.k, initial=start, on_update=log_update)
    return m.transform(valid, ID)


def centroid_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of a k-means fit written to an empty history table and read back."""
    ws = new_workspace(spark, "centroid-history")
    valid = _valid(spark, base_dir)
    m = fit_kmeans(valid)
    sinks.append(wide_history_frame(spark, "history-check", list(enumerate(m.history, start=1))), f"{ws}/history")
    return history_long(spark.read.parquet(f"{ws}/history"))


# ----------------------------------------------------------------------- maps

def fit_som(valid: DataFrame, som: SOM | None = None, initial: Centroids | None = None) -> SOMModel:
    som = som or SOM()
    return som.fit(valid, ID, _features(valid), initial=initial)


def som_long(spark: SparkSession, m: SOMModel) -> DataFrame:
    coords = m.coordinates
    rows = [
        (int(cid), float(coords[i, 0]), float(coords[i, 1]), f, float(v))
        for i, (cid, wrow) in enumerate(zip(m.centroids.ids, m.centroids.weights))
        for f, v in zip(m.centroids.features, wrow)
    ]
    return spark.createDataFrame(rows, f"{CLUSTER_ID} int, x double, y double, feature string, value double")


def som_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return som_long(spark, fit_som(_valid(spark, base_dir)))


def som_fit_minibatch(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = _valid(spark, base_dir).persist()
    n = valid.count()
    som = SOM(max_iter=2, batch_size=max(1, n // 10))
    try:
        return som_long(spark, fit_som(valid, som))
    finally:
        valid.unpersist()


def som_history(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = new_workspace(spark, "som-history")
    m = fit_som(_valid(spark, base_dir))
    sinks.append(wide_history_frame(spark, "som-history-check", list(enumerate(m.history, start=1))), f"{ws}/history")
    return history_long(spark.read.parquet(f"{ws}/history"))


def som_from_record(rec) -> SOM:
    both_null = rec["w"] is None and rec["h"] is None
    return SOM(
        k=rec["k"] if both_null else None,
        w=rec["w"], h=rec["h"],
        sigma=float(rec["sigma"]), lr=float(rec["lr"]),
        topology=rec["topology"] or "rectangular",
        metric=rec["activation_distance"] or "euclidean",
        lr_func=rec["lr_func"] or "step", sigma_func=rec["sigma_func"] or "step",
        max_iter=int(rec["max_iter"]),
    )


def som_warm_start(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Continue a stored map with its own parameters, schedules restarted."""
    from segmentary.plans.stored import load_model

    m0 = load_model(spark, base_dir, run_id, model_name="som")
    m = fit_som(_valid(spark, base_dir), som_from_record(m0.record), initial=m0.centroids)
    return m.centroids.to_long_df(spark)


def som_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = new_workspace(spark, "som-segments")
    valid, rejected = split_features(read_table(spark, base_dir, "segment_features"))
    rejected.write.parquet(f"{ws}/quarantine")
    m = fit_som(valid)
    m.transform(valid, ID).write.parquet(f"{ws}/assignments")
    return spark.read.parquet(f"{ws}/assignments")


# ------------------------------------------------------------ end to end

def segment_households(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Raw extract -> feature table -> k-means -> one segment per person."""
    from segmentary.plans.features import build_features, first_centroids
    from segmentary.sources.snapshot import staged_snapshot

    run_id = run_id or uuid.uuid4().hex
    ws = new_workspace(spark, "segment-households")
    snap, quarantine = staged_snapshot(read_table(spark, base_dir, "household_attributes"), f"{ws}/latest")
    quarantine.write.parquet(f"{ws}/quarantine")
    model, _ = build_features(spark, base_dir, ws, snap)
    # Coding the few attributes of a row again is much faster than reading its many features.
    k, seed = 4, 42
    return run_kmeans_job(spark, model.packed(snap, exact=True), ws, run_id, k, seed,
                          features=model.feature_columns(), initial=first_centroids(model, snap, k, seed))


def kmeans_choose_k(spark: SparkSession, base_dir: str, ks: Sequence[int] = range(2, 13), seed: int = 42) -> DataFrame:
    """Fit k-means for every k and compare them: updates, inertia, silhouette, and which k scores best."""
    valid = stored_valid(spark, base_dir)
    rows, features = valid.count(), _features(valid)
    models = fit_each(valid, ID, features, [k for k in ks if k <= rows], seed)
    found = multi_model_quality(valid, features, [ModelSlot(k, m.centroids, "euclidean") for k, m in models.items()]) if models else {}
    best = min(found, key=lambda k: (-found[k][0], k), default=None)
    out = [(k, models[k].iterations, inertia, score, k == best) for k, (score, _, inertia) in sorted(found.items())]
    return spark.createDataFrame(out, "k int, iterations int, inertia double, score double, best boolean")


def som_fit_minibatch_history(spark: SparkSession, base_dir: str, run_id: str = "minibatch-history-check") -> DataFrame:
    """Log of a mini-batch map fit written to an empty history table and read back."""
    ws = new_workspace(spark, "som-minibatch-history")
    valid = _valid(spark, base_dir).persist()
    try:
        m = fit_som(valid, SOM(max_iter=2, batch_size=max(1, valid.count() // 10)))
    finally:
        valid.unpersist()
    sinks.append(wide_history_frame(spark, run_id, list(enumerate(m.history, start=1))), f"{ws}/history")
    return history_long(spark.read.parquet(f"{ws}/history"))

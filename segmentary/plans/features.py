"""Feature jobs: from the raw attribute extract to the stored feature table.

Every job starts from the current-row snapshot (one row per unambiguous
person). ``household_features`` is the full job: it quarantines ambiguous
people, fits the encoder statistics, writes the wide feature table (one row
per person, replacing the previous version atomically) with its statistics
beside it, and returns the features in long form so callers need not know
the level-dependent column names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentary.operators.centroids import Centroids
from segmentary.operators.encoders import (
    ENCODE_SUFFIX,
    ONE_HOT_COLUMNS,
    FeatureEncoder,
    FeatureModel,
    FeatureSpec,
    declared_orders,
    level_counts,
    level_places,
    min_max_scale,
    nominal_levels,
    rank_encode,
    text_at,
    zero_fill_scale,
)
from segmentary.operators.init import init_sample, sample_rows
from segmentary.sources import sinks
from segmentary.sources.snapshot import ID, split_snapshot, staged_snapshot
from segmentary.sources.tables import read_table, scan_source
from segmentary.sources.workspace import new_workspace
from segmentary.sources.feature_store import split_features

# Snapshot rows stamped before this time form the fit set of the
# fit-then-apply jobs; rows on or after it are the newer deliveries.
APPLY_CUTOFF = "2026-07-01 00:00:00"

# String columns that describe the delivery, not the household.
NON_ATTRIBUTE_COLUMNS = ("source_file",)


def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_snapshot(read_table(spark, base_dir, "household_attributes"))[0]


def _spec(spark: SparkSession, base_dir: str, snapshot: DataFrame, scale: Sequence[str] = ()) -> FeatureSpec:
    return FeatureSpec.for_table(snapshot, declared_orders(read_table(spark, base_dir, "level_orders")), scale=scale)


def text_attributes(snapshot: DataFrame) -> list[str]:
    """The text columns that describe the household."""
    return [f.name for f in snapshot.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in NON_ATTRIBUTE_COLUMNS]


def scan_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trial ledger as stored, loaded by table name."""
    return scan_source(spark, "segment_runs", base_dir)


def household_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return _snapshot(spark, base_dir)


def attribute_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ambiguous people to a quarantine folder and read them back."""
    _, quarantine = split_snapshot(read_table(spark, base_dir, "household_attributes"))
    path = new_workspace(spark, "attribute-quarantine") + "/quarantine"
    quarantine.write.parquet(path)
    return spark.read.parquet(path)


def feature_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected feature ids to a quarantine folder and read them back."""
    _, rejected = split_features(read_table(spark, base_dir, "segment_features"))
    path = new_workspace(spark, "feature-quarantine") + "/quarantine"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def categorical_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per observed value of every string attribute, with its declared position."""
    snap = _snapshot(spark, base_dir)
    counts = level_counts(snap, text_attributes(snap)).select("attribute", F.col("text").alias("level"), "n")
    orders = read_table(spark, base_dir, "level_orders").dropDuplicates(["attribute", "position"])
    declared = orders.select("attribute", F.col("level").alias("_lvl"), F.col("position").cast("int").alias("declared_position"))
    return counts.join(
        declared, (counts["attribute"] == declared["attribute"]) & (counts["level"] == declared["_lvl"]), "left"
    ).select(counts["attribute"], "level", "n", "declared_position")


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    from segmentary.operators.encoders import impute_mean as impute

    snap = _snapshot(spark, base_dir).select(ID, "age", "length_of_residence")
    return impute(snap, ("age", "length_of_residence"))


def rank_encode_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = _snapshot(spark, base_dir).select(ID, "occupation")
    return rank_encode(snap, "occupation").select(ID, "code")


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, attribute, code) for every declared attribute."""
    from segmentary.operators.encoders import ordinal_code

    snap = _snapshot(spark, base_dir)
    orders = declared_orders(read_table(spark, base_dir, "level_orders"))
    items = [F.struct(F.lit(a).alias("attribute"), ordinal_code(F.col(a), order).alias("code"))
             for a, order in sorted(orders.items()) if a in snap.columns]
    return snap.select(ID, F.explode(F.array(*items)).alias("_o")).select(ID, "_o.attribute", "_o.code")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, attribute, level, value) for the nominal attributes and every observed level."""
    path = new_workspace(spark, "staging/nominal-attributes")
    _snapshot(spark, base_dir).select(ID, *ONE_HOT_COLUMNS).write.parquet(path)
    snap = spark.read.parquet(path)
    places, tests = level_places(nominal_levels(level_counts(snap, ONE_HOT_COLUMNS), ONE_HOT_COLUMNS))
    if not tests:
        return snap.select(ID, *[F.lit(None).cast(t).alias(n) for n, t in (("attribute", "string"), ("level", "string"), ("value", "int"))])
    attributes, levels, hits = zip(*tests, strict=True)
    values = snap.select(ID, *[at.alias(name) for name, at in places.items()]).select(
        ID, F.posexplode(F.array(*[F.when(hit, 1).otherwise(0) for hit in hits])).alias("_place", "value"))
    return values.select(ID, text_at(attributes, "_place").alias("attribute"), text_at(levels, "_place").alias("level"), "value")


def min_max_scale_mortgage_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = _snapshot(spark, base_dir).select(ID, "mortgage_interest_rate")
    return min_max_scale(snap, "mortgage_interest_rate", "scaled").select(ID, "scaled")


def zero_fill_scale_outdoor_score(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = _snapshot(spark, base_dir).select(ID, "outdoor_interest_score")
    return zero_fill_scale(snap, "outdoor_interest_score").select(ID, "outdoor_interest_score_scale")


def fit_model(spark: SparkSession, base_dir: str, snapshot: DataFrame, scale: Sequence[str] = ()) -> FeatureModel:
    return FeatureEncoder(_spec(spark, base_dir, snapshot, scale)).fit(snapshot)


def encode_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, feature, value) of every encoded (ordinal or ranked) column."""
    snap, _ = staged_snapshot(read_table(spark, base_dir, "household_attributes"), new_workspace(spark, "staging/latest"))
    model = FeatureEncoder(replace(_spec(spark, base_dir, snap), one_hot=())).fit(snap)
    wide = model.transform(snap, exact=True)
    feats = model.encoded_columns()
    return wide.select(ID, *feats).unpivot([ID], feats, "feature", "value")


def release_tables(spark: SparkSession, base_dir: str, snapshot: DataFrame, scale: Sequence[str] = ()) -> tuple[FeatureModel, dict[str, DataFrame]]:
    """The model fitted on a snapshot, and its tables: features, the statistics behind them, and the catalog of their columns."""
    model = fit_model(spark, base_dir, snapshot, scale)
    catalog = spark.createDataFrame(model.feature_catalog(), "column string, feature string, level string")
    return model, {"features": model.transform(snapshot, exact=True), "statistics": model.statistics(spark), "catalog": catalog}


def build_features(spark: SparkSession, base_dir: str, destination: str, snapshot: DataFrame | None = None,
                   scale: Sequence[str] = ()) -> tuple[FeatureModel, DataFrame]:
    """Fit on the snapshot and release features, statistics and catalog as one version; returns
    (model, wide table read back)."""
    snap = snapshot if snapshot is not None else _snapshot(spark, base_dir)
    model, tables = release_tables(spark, base_dir, snap, scale)
    sinks.replace_release(tables, destination)
    return model, sinks.read_current(spark, destination, "features")


def first_centroids(model: FeatureModel, snapshot: DataFrame, k: int, seed: int, base: int = 1) -> Centroids:
    """The features of k seeded sample rows of the snapshot; no others are coded."""
    drawn = sample_rows(snapshot, ID, k, seed).select(*snapshot.columns)
    return init_sample(model.transform(drawn, exact=True), ID, model.feature_columns(), k, seed, base)[0]


def household_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full feature job; returns (id, feature, level, value)."""
    raw = read_table(spark, base_dir, "household_attributes")
    ws = new_workspace(spark, "household-features")
    snap, quarantine = staged_snapshot(raw, f"{ws}/latest")
    quarantine.write.parquet(f"{ws}/quarantine")
    model, wide = build_features(spark, base_dir, ws, snap)
    return model.to_long(wide)


def feature_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics fitted on snapshot rows stamped before the cutoff."""
    snap = _snapshot(spark, base_dir).where(F.col("updated_at") < F.lit(APPLY_CUTOFF).cast("timestamp_ntz"))
    return fit_model(spark, base_dir, snap).statistics(spark)


def feature_model_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode rows stamped on or after the cutoff with statistics of the earlier rows."""
    ws = new_workspace(spark, "feature-apply")
    snap, _ = staged_snapshot(read_table(spark, base_dir, "household_attributes"), f"{ws}/latest")
    cutoff = F.lit(APPLY_CUTOFF).cast("timestamp_ntz")
    model = fit_model(spark, base_dir, snap.where(F.col("updated_at") < cutoff))
    newer = snap.where(F.col("updated_at") >= cutoff)
    return model.to_long(model.transform(newer, exact=False))


def write_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode twice into one destination; the second table replaces the first."""
    ws = new_workspace(spark, "write-features")
    snap, _ = staged_snapshot(read_table(spark, base_dir, "household_attributes"), f"{ws}/latest")
    cutoff = F.lit(APPLY_CUTOFF).cast("timestamp_ntz")
    build_features(spark, base_dir, ws, snap.where(F.col("updated_at") < cutoff))
    model, wide = build_features(spark, base_dir, ws, snap)
    return model.to_long(wide)


def publish_feature_table(spark: SparkSession, base_dir: str, table: str = "household_feature_table",
                          scale_columns: Sequence[str] = ("age", "outdoor_interest_score")) -> DataFrame:
    """Build the features, with some columns also scaled as they are, and publish them under a catalog name."""
    ws = new_workspace(spark, "published-features")
    snap, quarantine = staged_snapshot(read_table(spark, base_dir, "household_attributes"), f"{ws}/latest")
    quarantine.write.parquet(f"{ws}/quarantine")
    model, _ = build_features(spark, base_dir, f"{ws}/release", snap, scale_columns)
    return model.to_long(sinks.publish(spark, table, f"{sinks.current_version(spark, f'{ws}/release')}/features"))


def describe_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """(feature, level, n_ids, mean_value, n_levels) per feature column of the current release."""
    features, statistics, catalog = (sinks.read_current(spark, release_dir, part) for part in ("features", "statistics", "catalog"))
    names = [c for c in features.columns if c != ID]
    means = features.agg(F.count("*").alias("n_ids"), *[F.avg(F.col(c).cast("double")).alias(c) for c in names])
    means = means.unpivot(["n_ids"], names, "column", "mean_value")
    levels = statistics.where("kind <> 'onehot'").groupBy(F.concat("attribute", F.lit(ENCODE_SUFFIX)).alias("feature")).agg(F.count("*").alias("levels"))
    return catalog.join(means, "column").join(levels, "feature", "left").select("feature", "level", "n_ids", "mean_value", F.coalesce("levels", F.lit(1)).cast("long").alias("n_levels"))


def release_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release twice; the second release stops once after its features, which readers must not notice."""
    ws = new_workspace(spark, "feature-release")
    snap, _ = staged_snapshot(read_table(spark, base_dir, "household_attributes"), f"{ws}/latest")
    build_features(spark, base_dir, f"{ws}/release", snap.where(F.col("updated_at") < F.lit(APPLY_CUTOFF).cast("timestamp_ntz")))
    _, tables = release_tables(spark, base_dir, snap)
    tables["features"].write.parquet(f"{sinks.new_version(f'{ws}/release')}/features")
    stopped = describe_release(spark, f"{ws}/release")
    sinks.replace_release(tables, f"{ws}/release")
    finished = describe_release(spark, f"{ws}/release")
    return stopped.select(F.lit("stopped").alias("stage"), "*").union(finished.select(F.lit("finished"), "*"))


def attribute_drift(spark: SparkSession, base_dir: str, cutoff: str = APPLY_CUTOFF) -> DataFrame:
    """How far the text attributes of rows updated since the cutoff differ from those of earlier rows."""
    snap = _snapshot(spark, base_dir)
    cols = text_attributes(snap)
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("level")) for c in cols])
    new = (F.col("updated_at") >= F.lit(cutoff).cast("timestamp_ntz")).cast("long")
    levels = snap.select(new.alias("new"), F.explode(pairs).alias("_")).groupBy("_.attribute", "_.level").agg(F.sum(1 - F.col("new")).alias("old"), F.sum("new").alias("new"))
    path = new_workspace(spark, "staging/level-shares")
    levels.write.parquet(path)
    levels = spark.read.parquet(path)
    named = spark.createDataFrame([(c,) for c in cols], "attribute string")
    totals = levels.groupBy("attribute").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"))
    moved = F.abs(F.col("old") / F.col("n_old") - F.col("new") / F.col("n_new")) / 2
    drift = levels.join(F.broadcast(totals.where("n_old > 0 and n_new > 0")), "attribute").groupBy("attribute").agg(F.sum(moved).alias("drift"))
    unseen = levels.where("old = 0").groupBy("attribute").agg(F.sum("new").alias("n_unseen"))
    found = named.join(totals, "attribute", "left").join(drift, "attribute", "left").join(unseen, "attribute", "left")
    return found.select("attribute", F.coalesce("n_old", F.lit(0)).alias("n_old"), F.coalesce("n_new", F.lit(0)).alias("n_new"), "drift", F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"))

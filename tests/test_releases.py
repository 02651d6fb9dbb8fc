"""Released and published feature tables, fitted statistics, and drift."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmentary.operators.encoders import FeatureEncoder, FeatureSpec, onehot_column_names
from segmentary.plans import features
from segmentary.sources import sinks
from segmentary.sources.snapshot import household_snapshot
from segmentary.sources.workspace import new_workspace


@pytest.fixture(scope="module")
def small(sf001):
    return sf001.replace("sf0.01", "sf0.001")


def test_published_table_has_scaled_columns(spark, small):
    snap = household_snapshot(spark, small).toPandas().set_index("universal_id")
    found = features.publish_feature_table(spark, small, table="features_for_test").toPandas()
    wide = spark.read.table("features_for_test")
    assert wide.count() == len(snap) and wide.select("universal_id").distinct().count() == len(snap)
    for column, filled in (("age", snap["age"].fillna(snap["age"].mean())), ("outdoor_interest_score", snap["outdoor_interest_score"].fillna(0))):
        want = (filled - filled.min()) / (filled.max() - filled.min())
        ranks = filled.rank(method="dense")
        for suffix, values in (("_scale", want), ("_encode", (ranks - 1) / (ranks.max() - 1))):
            mine = found[found["feature"] == column + suffix].set_index("universal_id")["value"]
            np.testing.assert_allclose(mine.sort_index(), values.sort_index().astype(float))
    plain = features.household_features(spark, small)
    scaled = spark.createDataFrame(found[~found["feature"].str.startswith(("outdoor", "age_scale"))].astype({"level": object}).where(lambda d: d.notna(), None), plain.schema)
    assert scaled.exceptAll(plain).count() == 0


def test_publishing_again_leaves_nothing_of_the_old_table(spark):
    for folder, rows in ((new_workspace(spark, "t"), [(1, 2)]), (new_workspace(spark, "t"), [(3, 4), (5, 6)])):
        spark.createDataFrame(rows, f"id int, c{len(rows)} int").write.parquet(folder)
        published = sinks.publish(spark, "published_for_test", folder)
    assert published.columns == ["id", "c2"] and sorted(map(tuple, spark.read.table("published_for_test").collect())) == [(3, 4), (5, 6)]


def test_readers_never_see_half_a_release(spark, small):
    found = features.release_features(spark, small).toPandas()
    snap = household_snapshot(spark, small)
    sizes = found.groupby("stage")["n_ids"].unique().map(list).to_dict()
    assert sizes == {"stopped": [snap.where("updated_at < '2026-07-01'").count()], "finished": [snap.count()]}
    assert not found.duplicated(["stage", "feature", "level"]).any()
    single = found[(found["stage"] == "finished") & (found["feature"] == "home_pool_encode")].iloc[0]
    assert single["n_levels"] == snap.select("home_pool").distinct().count()


def test_fitted_statistics_by_hand(spark):
    rows = [(1, 30, "low", "x", 2.5), (2, None, "high", None, None), (3, 40, "odd", "x", 0.5), (4, 30, None, "y", 2.5)]
    df = spark.createDataFrame(rows, "universal_id long, age int, size string, kind string, rate_interest double")
    spec = FeatureSpec.for_table(df, {"size": ("low", "mid", "high")}, impute=("age",), one_hot=("kind",))
    found = {(r["attribute"], r["kind"], r["level"]): (r["code"], r["scaled"], r["mean"]) for r in FeatureEncoder(spec).fit(df).statistics(spark).collect()}
    mean = 100 / 3
    assert found == {
        ("age", "rank", "30"): (1, 0.0, mean), ("age", "rank", str(mean)): (2, 0.5, mean), ("age", "rank", "40"): (3, 1.0, mean),
        ("size", "ordinal", "low"): (0, 0.0, None), ("size", "ordinal", "high"): (2, 1.0, None), ("size", "ordinal", "odd"): (0, 0.0, None), ("size", "ordinal", None): (0, 0.0, None),
        ("rate_interest", "rank", None): (1, 0.0, None), ("rate_interest", "rank", "0.5"): (2, 0.5, None), ("rate_interest", "rank", "2.5"): (3, 1.0, None),
        ("kind", "onehot", None): (None, None, None), ("kind", "onehot", "x"): (None, None, None), ("kind", "onehot", "y"): (None, None, None)}


def test_long_level_names_are_the_same_in_every_fit():
    a, b = "word " * 20 + "a", "word " * 20 + "b"
    both = dict(zip([a, b], onehot_column_names("c", [a, b])))
    assert onehot_column_names("c", [b]) == [both[b]] and both[a] != both[b] and all(len(n) < 70 for n in both.values())


def test_drift(spark, small):
    snap = household_snapshot(spark, small)
    rows = snap.toPandas()
    new = rows["updated_at"] >= pd.Timestamp("2026-07-01")
    found = {r["attribute"]: r for r in features.attribute_drift(spark, small).collect()}
    assert sorted(found) == sorted(features.text_attributes(snap)) and len(found) == 25
    for attribute, r in found.items():
        levels = rows[attribute].fillna("\0")
        old_share, new_share = levels[~new].value_counts(normalize=True), levels[new].value_counts(normalize=True)
        assert (r["n_old"], r["n_new"]) == ((~new).sum(), new.sum())
        assert r["drift"] == pytest.approx(old_share.sub(new_share, fill_value=0).abs().sum() / 2)
        assert r["n_unseen"] == (~levels[new].isin(levels[~new])).sum()
    early = {(r["drift"], r["n_old"], r["n_unseen"]) for r in features.attribute_drift(spark, small, cutoff="2000-01-01").collect()}
    assert early == {(None, 0, snap.count())}

"""Encoded features do not depend on how levels are looked up, and repeated work is stored."""

import pytest
from pyspark.sql import functions as F

from segmentary.operators import encoders
from segmentary.plans import features, fitting


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_levels_looked_up_in_tasks_equal_joined_ones(spark, odd, monkeypatch):
    snap = features.household_snapshot(spark, odd)
    early = F.col("updated_at") < F.lit(features.APPLY_CUTOFF).cast("timestamp_ntz")
    model = features.fit_model(spark, odd, snap.where(early), scale=("age",))
    looked_up = model.transform(snap)
    assert "Join" not in plan(looked_up)
    monkeypatch.setattr(encoders, "LOOKUP_LEVELS", 0)
    joined = model.transform(snap)
    assert "Join" in plan(joined) and joined.columns == looked_up.columns
    assert looked_up.count() > 0 and looked_up.exceptAll(joined).count() == 0 and joined.exceptAll(looked_up).count() == 0


def test_unseen_values_take_the_level_below(spark):
    fitted = spark.createDataFrame([(1, "b", 10), (2, "d", 20), (3, None, 30)], "universal_id long, golf_interest string, score_interest int")
    model = encoders.FeatureEncoder(encoders.FeatureSpec.for_table(fitted, {}, impute=(), one_hot=())).fit(fitted)
    later = spark.createDataFrame([(1, "a", 5), (2, "c", 25), (3, "e", None), (4, None, 30)], fitted.schema)
    rows = model.transform(later).orderBy("universal_id").collect()
    assert [r["golf_interest_encode"] for r in rows] == [0.0, 0.5, 1.0, 0.0]
    assert [r["score_interest_encode"] for r in rows] == [0.0, 0.5, 0.0, 1.0]


def test_scaled_codes_leave_out_indicators(spark, odd, monkeypatch):
    specs, fit = [], encoders.FeatureEncoder.fit
    monkeypatch.setattr(encoders.FeatureEncoder, "fit", lambda self, snap: specs.append((self.spec, plan(snap))) or fit(self, snap))
    features.encode_scale(spark, odd)
    (spec, read), = specs
    assert spec.one_hot == () and "Exchange" not in read


def test_a_resumed_run_checks_the_features_once(spark, odd, monkeypatch):
    seen, fit = [], fitting.fit_kmeans
    monkeypatch.setattr(fitting, "fit_kmeans", lambda valid, **how: seen.append(plan(valid)) or fit(valid, **how))
    fitting.kmeans_resume(spark, odd)
    assert len(seen) == 1 and "Exchange" not in seen[0]


def test_snapshot_compares_attributes_as_one_column(spark, odd):
    keys = [line for line in plan(features.household_snapshot(spark, odd)).splitlines() if "HashAggregate(keys=" in line]
    assert keys and all("_attributes" in line and "golf_interest" not in line.split("functions=")[0] for line in keys)

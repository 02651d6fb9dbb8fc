"""The long form of a wide feature table."""

from segmentary.operators.encoders import FeatureModel, FeatureSpec
from segmentary.plans import features


def test_long_form_takes_only_values_apart(spark):
    spec = FeatureSpec("id", ("age",), {}, (), ("home",), frozenset())
    model = FeatureModel(spec, {}, {}, None, {}, None, {"home": [None, "OWNER"]}, {})
    wide = spark.createDataFrame([(7, 0.5, 0.0, 1.0)], ["id", *[name for name, _, _ in model.feature_catalog()]])
    long = model.to_long(wide)
    assert sorted(map(tuple, long.collect()), key=str) == [
        (7, "age_encode", None, 0.5), (7, "home_onehot", "OWNER", 1.0), (7, "home_onehot", None, 0.0)]
    # Names in the exploded array would be copied for every value of every row.
    assert "posexplode(_values" in long._jdf.queryExecution().optimizedPlan().toString()


def test_indicators_come_from_stored_columns_and_tell_null_from_other_levels(spark, tmp_path):
    columns = ["education_level", "household_composition", "occupation", "dwelling_type", "home_ownership", "marital_status"]
    rows = [(1, "2026-01-01", *["a"] * 5, None), (2, "2026-01-01", None, *["b"] * 4, None), (2, "2026-01-01", None, *["b"] * 4, None)]
    schema = "universal_id long, updated_at string, " + ", ".join(f"{c} string" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/household_attributes.parquet")
    found = features.one_hot(spark, str(tmp_path))
    values = {(r[0], r[1], r[2]): r[3] for r in found.collect()}
    assert len(values) == found.count() == 2 * (5 * 2 + 1)
    assert {key for key, value in values.items() if value} == {(1, c, "a") for c in columns[:5]} | {(2, c, "b") for c in columns[1:5]}
    # Reading the indicators does not shuffle the attributes again.
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()

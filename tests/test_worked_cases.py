"""Small hand-built inputs with known answers for encoders, metrics and models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentary.functions.hashing import seeded_key, unit_uniform, unit_uniform_py
from segmentary.operators import encoders, evaluation, nearest
from segmentary.operators.batched import ModelSlot, distances_np, multi_model_pass
from segmentary.operators.centroids import Centroids
from segmentary.operators.kmeans import KMeans
from segmentary.operators.som import SOM, apply_step, grid_coordinates, influence, squared_grid_distances
from segmentary.operators.training import training_pass, training_pass_sql

SIX = [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 1.0, 0.0), (4, 4.0, 4.0), (5, 4.0, 5.0), (6, 5.0, 4.0)]


def six(spark):
    return spark.createDataFrame(SIX, "id int, f1 double, f2 double")


def cents(rows, base=1):
    return Centroids(("f1", "f2"), tuple(range(base, base + len(rows))), np.array(rows, dtype=float))


def col(spark, values, typ):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, x {typ}")


def by_id(df, c):
    return [r[c] for r in df.orderBy("id").collect()]


def test_impute_mean(spark):
    df = encoders.impute_mean(col(spark, [1, 2, None], "int"), ["x"])
    assert by_id(df, "x") == [1.0, 2.0, 1.5]


def test_rank_encode_null_first(spark):
    df = encoders.rank_encode(col(spark, ["b", None, "a", "b"], "string"), "x")
    assert by_id(df, "code") == [3, 1, 2, 3]


def test_ordinal_encode_unlisted_and_null_are_zero(spark):
    df = col(spark, ["hi", "lo", "other", None], "string").withColumn("c", encoders.ordinal_code(F.col("x"), ["lo", "mid", "hi"]))
    assert by_id(df, "c") == [2, 0, 0, 0]


def test_min_max_scale(spark):
    df = encoders.min_max_scale(col(spark, [10.0, 20.0, None, 50.0], "double"), "x", "s")
    assert by_id(df, "s") == [0.0, 0.25, None, 1.0]
    const = encoders.min_max_scale(col(spark, [7.0, 7.0, None], "double"), "x", "s")
    assert by_id(const, "s") == [0.0, 0.0, 0.0]


def test_zero_fill_scale(spark):
    df = encoders.zero_fill_scale(col(spark, [10.0, 20.0, None], "double"), "x")
    assert by_id(df, "x_scale") == [0.5, 1.0, 0.0]


def test_impute_then_rank_scale(spark):
    df = spark.createDataFrame([(i, v, "a") for i, v in enumerate([20, 30, None, 100])],
                               "universal_id int, age int, occupation string")
    spec = encoders.FeatureSpec("universal_id", ("age",), {}, ("age",), ("occupation",), frozenset({"age"}))
    model = encoders.FeatureEncoder(spec).fit(df)
    assert model.means["age"] == 50.0
    out = model.transform(df, exact=True).orderBy("universal_id").collect()
    assert [round(r["age_encode"], 6) for r in out] == [0.0, 0.333333, 0.666667, 1.0]
    # a later value between fitted levels takes the lower level's code
    later = spark.createDataFrame([(9, 99, "z"), (10, 5, None)], "universal_id int, age int, occupation string")
    got = model.transform(later).orderBy("universal_id").collect()
    assert [round(r["age_encode"], 6) for r in got] == [0.666667, 0.0]
    assert [r["occupation_onehot_a"] for r in got] == [0.0, 0.0]


def test_ranks_of_more_than_a_million_levels(spark):
    n = 1_200_000
    df = spark.range(n, numPartitions=8).select(F.col("id").alias("universal_id"), ((F.col("id") * 7919) % n * 2.0).alias("x_interest"))
    spec = encoders.FeatureSpec("universal_id", (), {}, ("x_interest",), (), frozenset({"x_interest"}))
    model = encoders.FeatureEncoder(spec).fit(df)
    assert model.rank_range["x_interest"] == (1, n)
    both = model.transform(df, exact=True).join(df, "universal_id")
    off = F.abs(F.col("x_interest_encode") - F.col("x_interest") / 2 / (n - 1))
    assert both.agg(F.count("*"), F.max(off) < 1e-12).first() == (n, True)
    # values between two levels take the lower one's code, those below all the first
    later = spark.createDataFrame([(1, 2001.0), (2, -5.0), (3, None), (4, 1e9)], "universal_id long, x_interest double")
    got = {r[0]: r[1] * (n - 1) for r in model.transform(later).collect()}
    assert {k: round(v) for k, v in got.items()} == {1: 1000, 2: 0, 3: 0, 4: n - 1}


def test_one_hot_names_and_levels(spark):
    names = encoders.onehot_column_names("c", [None, "a.b", "A.B", "x"])
    assert names == ["c_onehot_None", "c_onehot_a_b", "c_onehot_A_B_2", "c_onehot_x"]


@pytest.mark.parametrize("metric,expected", [
    ("sqeuclidean", 25.0), ("euclidean", 5.0), ("manhattan", 7.0), ("chebyshev", 4.0), ("cosine", 0.007722),
])
def test_metrics(spark, metric, expected):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 0.0, 0.0)], "id int, f1 double, f2 double")
    c = cents([[4.0, 6.0]])
    got = nearest.pair_distances(df, "id", c, metric).orderBy("id").collect()
    assert round(got[0]["distance"], 6) == expected
    x = np.array([[1.0, 2.0], [0.0, 0.0]])
    assert round(float(distances_np(x, c.weights, metric)[0, 0]), 6) == expected
    if metric == "cosine":
        assert got[1]["distance"] == 1.0


def test_kmeans_six_points(spark):
    df = six(spark)
    m = KMeans(k=2).fit(df, "id", ["f1", "f2"], initial=cents([[0, 0], [0, 1]]))
    assert m.converged and m.iterations == 2
    np.testing.assert_allclose(m.centroids.weights, [[1 / 3, 1 / 3], [13 / 3, 13 / 3]])
    assert by_id(m.transform(df, "id"), "cluster_id") == [1, 1, 1, 2, 2, 2]
    assert round(evaluation.silhouette_score(df, "id", m.centroids, "euclidean"), 6) == 0.884719
    per = evaluation.silhouette_by_cluster(df, "id", m.centroids, "euclidean").agg(F.avg("s")).first()[0]
    assert round(per, 6) == 0.884979


def test_kmeans_tie_and_empty_cluster(spark):
    df = six(spark)
    m = KMeans(k=3).fit(df, "id", ["f1", "f2"], initial=cents([[0, 0], [0, 0], [4, 4]]))
    np.testing.assert_allclose(m.centroids.weights, [[0.5, 0.5], [0, 0], [13 / 3, 13 / 3]])
    assert by_id(m.transform(df, "id"), "cluster_id") == [2, 1, 1, 3, 3, 3]
    assert round(evaluation.silhouette_score(df, "id", m.centroids, "euclidean"), 6) == 0.704843
    per = evaluation.silhouette_by_cluster(df, "id", m.centroids, "euclidean").agg(F.avg("s")).first()[0]
    assert round(per, 6) == 0.724299


def test_kmeans_max_iter_zero_keeps_start(spark):
    m = KMeans(k=2, max_iter=0).fit(six(spark), "id", ["f1", "f2"], initial=cents([[0, 0], [0, 1]]))
    assert m.iterations == 0 and not m.converged
    np.testing.assert_allclose(m.centroids.weights, [[0, 0], [0, 1]])


@pytest.mark.parametrize("sigma,node0,node1", [(0.0, 0.166667, 4.166667), (0.5, 0.459893, 3.918552),
                                               (1.0, 1.480816, 3.054694)])
def test_som_step_divides_by_batch_size(spark, sigma, node0, node1):
    df = six(spark)
    start = cents([[0, 0], [4, 4]], base=0)
    stats = training_pass(df, start, "euclidean")
    g = squared_grid_distances(grid_coordinates(2, 1))
    w = apply_step(start.weights, stats.counts, stats.sums, influence(g, sigma), 1.0, stats.n_rows)
    assert [round(w[0, 0], 6), round(w[0, 1], 6)] == [node0, node0]
    assert [round(w[1, 0], 6), round(w[1, 1], 6)] == [node1, node1]


def test_som_lr_zero_changes_nothing(spark):
    df = six(spark)
    start = cents([[0, 0], [4, 4]], base=0)
    m = SOM(w=2, h=1, lr=0.0, max_iter=3).fit(df, "id", ["f1", "f2"], initial=start)
    np.testing.assert_allclose(m.centroids.weights, start.weights)


def test_hex_grid():
    c = grid_coordinates(3, 2, "hexagonal")
    assert c.tolist() == [[0, -0.5], [1, 0], [2, -0.5], [0, 0.5], [1, 1], [2, 0.5]]
    assert squared_grid_distances(c)[0].tolist() == [0, 1.25, 4, 1, 3.25, 5]
    assert grid_coordinates(2, 2, "hexagonal").tolist() == [[0, 0], [1, -0.5], [0, 1], [1, 0.5]]
    assert squared_grid_distances(grid_coordinates(3, 2))[0].tolist() == [0, 1, 4, 1, 2, 5]


def test_minibatch_step_count(spark):
    som = SOM(w=2, h=1, max_iter=3, batch_size=4)
    assert som.plan_steps(6) == 4.5
    m = som.fit(six(spark), "id", ["f1", "f2"])
    assert m.steps == 5


def test_seeded_uniform(spark):
    assert round(unit_uniform_py("42:7"), 6) == 0.328162
    got = spark.range(1).select(unit_uniform(seeded_key(42, 7)).alias("u")).first()["u"]
    assert round(got, 6) == 0.328162


def test_kernels_agree_on_ties(spark):
    # many equal distances: duplicated centroids and repeated rows
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.integers(0, 3)) / 2, float(rng.integers(0, 3)) / 2) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, f1 double, f2 double")
    c = cents([[0, 0], [0, 0], [0.5, 0.5], [1, 1], [0.5, 0.5]])
    for metric in ("sqeuclidean", "euclidean", "cosine", "manhattan", "chebyshev"):
        a = training_pass(df, c, metric, previous=c.with_weights(c.weights[::-1].copy()))
        b = training_pass_sql(df, c, metric, previous=c.with_weights(c.weights[::-1].copy()))
        assert a.counts.tolist() == b.counts.tolist(), metric
        assert a.changed == b.changed, metric
        np.testing.assert_allclose(a.sums, b.sums)


def test_many_models_in_one_pass(spark):
    df = six(spark)
    slots = [ModelSlot(0, cents([[0, 0], [4, 4]]), "euclidean"), ModelSlot(1, cents([[5, 5]]), "manhattan")]
    out = multi_model_pass(df, ["f1", "f2"], slots)
    assert out[0].counts.tolist() == [3, 3]
    assert out[1].counts.tolist() == [6]
    assert math.isclose(out[1].sums[0, 0], 14.0)

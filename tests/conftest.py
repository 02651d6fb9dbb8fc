"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "household_attributes", "level_orders", "segment_features", "segment_runs",
    "segment_centroids", "kmeans_iterations",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(scratch)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 6) + 0.0:.6f}")
    if isinstance(v, int):
        return (2, f"{v}.000000" if abs(v) >= 2**53 else f"{float(v):.6f}")
    if hasattr(v, "isoformat"):
        return (3, v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat())
    return (5, str(v))


def assert_same(spark_df, duck_sql: str, folder: str, columns=None):
    """The Spark result and the SQL result hold the same rows (doubles to 6 places)."""
    cols = list(columns or spark_df.columns)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = duck(folder).sql(duck_sql)
    names = rel.columns
    assert sorted(cols) == sorted(c for c in names if c in cols), (cols, names)
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    g, w = sorted(got), sorted(want)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)} expected"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"

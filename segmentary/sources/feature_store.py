"""Validation of a stored feature table before clustering.

A feature table has an id column and numeric feature columns. Exact repeated
rows count once. An id with two or more distinct rows is a ``conflict``;
otherwise an id whose row has a null, NaN or infinite feature is
``invalid``. Every other id is valid and keeps its one row. Values outside
[0, 1] are kept: they are odd but usable.

Plan: one hash shuffle on the id; deduplication and the per-id count reuse
it, and each group holds one id's few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID = "universal_id"


def feature_columns(df: DataFrame, id_col: str = ID) -> list[str]:
    """Every non-id column, in stored order."""
    return [c for c in df.columns if c != id_col]


def any_unusable(features: list[str]):
    """True when any feature is null, NaN or infinite.

    One ``exists`` over the feature array keeps the predicate a single
    expression, however many features there are.
    """
    items = ", ".join("CAST(`" + c.replace("`", "``") + "` AS DOUBLE)" for c in features)
    return F.expr(f"exists(array({items}), v -> v IS NULL OR isnan(v) OR abs(v) = double('inf'))")


def _counted(df: DataFrame, id_col: str) -> DataFrame:
    """Distinct rows with ``_n_rows``, the id's number of distinct rows."""
    return (
        df.repartition(id_col)
        .dropDuplicates()
        .withColumn("_n_rows", F.count(F.lit(1)).over(Window.partitionBy(id_col)))
    )


def split_features(df: DataFrame, id_col: str = ID) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected ids with reason and n_rows)."""
    feats = feature_columns(df, id_col)
    counted = _counted(df, id_col)
    bad = any_unusable(feats)
    valid = counted.where((F.col("_n_rows") == 1) & ~bad).drop("_n_rows")
    rejected = (
        counted.where((F.col("_n_rows") >= 2) | bad)
        .groupBy(id_col)
        .agg(F.max("_n_rows").alias("n_rows"))
        .select(id_col, F.when(F.col("n_rows") >= 2, F.lit("conflict")).otherwise(F.lit("invalid")).alias("reason"),
                "n_rows")
    )
    return valid, rejected


# Reference result for the rejected ids, as DuckDB SQL.
FEATURE_QUARANTINE_SQL_TEMPLATE = """
WITH d AS (SELECT DISTINCT * FROM segment_features),
c AS (SELECT *, count(*) OVER (PARTITION BY universal_id) AS n FROM d)
SELECT universal_id,
       CASE WHEN max(n) >= 2 THEN 'conflict' ELSE 'invalid' END AS reason,
       max(n)::BIGINT AS n_rows
FROM c
WHERE n >= 2 OR {bad}
GROUP BY universal_id
"""


def bad_predicate_sql(features: list[str]) -> str:
    """SQL predicate: any feature null, NaN or infinite."""
    return " OR ".join(f"({c} IS NULL OR isnan({c}) OR isinf({c}))" for c in features)

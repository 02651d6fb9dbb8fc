"""Intermediate tables in the shared folder.

A staged table cuts the lineage: a lost executor costs a reread, not a
recomputation, and Spark knows its size when it plans the next join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from segmentary.sources.workspace import new_workspace


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back."""
    spark = df.sparkSession
    path = new_workspace(spark, f"staging/{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Loading source tables by name or by query text.

Jobs take a folder of Parquet tables (one ``<name>.parquet`` per table) or,
when no folder is given, resolve names through the session catalog. Nothing
is converted on the way in: names, types and values are those stored.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The tables of the segmentation data model, registered as views when a job
# passes query text instead of a table name.
TABLES = (
    "household_attributes",
    "level_orders",
    "segment_features",
    "segment_runs",
    "segment_centroids",
    "kmeans_iterations",
)

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str | None, name: str) -> DataFrame:
    """One table with its stored schema, from the folder or the catalog."""
    if base_dir is None:
        return spark.read.table(name)
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=TABLES) -> list[str]:
    """Expose the folder's tables as temporary views; returns those found."""
    found = []
    for name in names:
        try:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        found.append(name)
    return found


def scan_source(spark: SparkSession, source: str, base_dir: str | None = None) -> DataFrame:
    """Load ``source``, a table name or a SQL query over the known tables."""
    text = source.strip()
    if _IDENTIFIER.match(text):
        return read_table(spark, base_dir, text)
    if base_dir is not None:
        register_views(spark, base_dir)
    return spark.sql(text)

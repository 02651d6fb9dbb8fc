"""Upkeep of the tables that trials append to.

Every trial appends its own small files, a retried append repeats its rows,
and a trial that stops before its ledger row leaves centroids nobody uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.sources import sinks
from segmentary.sources.tables import read_table
from segmentary.sources.workspace import new_workspace

# The columns by which a repeated row of each table is known.
RUN_TABLE_KEYS = {
    "segment_runs": ["run_id"],
    "segment_centroids": ["run_id", "cluster_id"],
    "kmeans_iterations": ["run_id", "t", "cluster_id"],
}


def compact(spark: SparkSession, root: str) -> None:
    """Replace each run table under ``root`` by one without repeats and leftovers, in few files.

    No trial may append meanwhile. A stop between two tables does no harm:
    each is complete, old or new, and the next clean-up finishes the work.
    The log of k-means updates keeps runs without a ledger row, since those
    can be resumed.
    """
    for name, keys in RUN_TABLE_KEYS.items():
        rows = sinks.read_current(spark, f"{root}/{name}").dropDuplicates(keys)
        if name == "segment_centroids":
            rows = rows.join(sinks.read_current(spark, f"{root}/segment_runs").select("run_id"), "run_id", "left_semi").select(*rows.columns)
        sinks.replace_table(rows.hint("rebalance"), f"{root}/{name}")


def compact_run_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean up copies of the folder's run tables; rows of each run before and after, per table."""
    root = new_workspace(spark, "compacted-runs")
    before = {name: read_table(spark, base_dir, name) for name in RUN_TABLE_KEYS}
    for name, rows in before.items():
        sinks.replace_table(rows, f"{root}/{name}")
    compact(spark, root)
    counted = []
    for name, rows in before.items():
        for found, old, new in ((rows, 1, 0), (sinks.read_current(spark, f"{root}/{name}"), 0, 1)):
            counted.append(found.select(F.lit(name).alias("table_name"), "run_id", F.lit(old).alias("old"), F.lit(new).alias("new")))
    return reduce(DataFrame.union, counted).groupBy("table_name", "run_id").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"))


# Reference result for the rows of each run before and after a clean-up, as DuckDB SQL.
COMPACT_RUN_TABLES_SQL = """
SELECT 'segment_runs' AS table_name, run_id, count(*) AS rows_before, 1::BIGINT AS rows_after
FROM segment_runs GROUP BY run_id
UNION ALL
SELECT 'segment_centroids', run_id, count(*),
  CASE WHEN run_id IN (SELECT run_id FROM segment_runs) THEN count(DISTINCT cluster_id) ELSE 0 END
FROM segment_centroids GROUP BY run_id
UNION ALL
SELECT 'kmeans_iterations', run_id, count(*), count(DISTINCT (t, cluster_id))
FROM kmeans_iterations GROUP BY run_id
"""

"""The current attribute row of every person.

The vendor extract holds several rows per person: exact repeats of a
delivery, older and newer versions delivered in any order, and occasionally
two different rows stamped with the same time. The snapshot keeps, per
``universal_id``, the one distinct row with the greatest ``updated_at``.
People whose greatest timestamp carries two or more distinct rows are
ambiguous; they go to the quarantine instead, so every id lands in exactly
one of the two outputs.

Plan: one hash shuffle on ``universal_id``. Deduplication, the latest-row
window and the per-id count all reuse that partitioning, and each group is a
single person's handful of rows, so no group can grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.sources.tables import read_table

ID = "universal_id"
STAMP = "updated_at"

# Reference result for the snapshot, as DuckDB SQL over the raw table.
HOUSEHOLD_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM household_attributes),
l AS (
  SELECT *, max(updated_at) OVER (PARTITION BY universal_id) AS mx FROM d
),
t AS (
  SELECT * EXCLUDE (mx), count(*) OVER (PARTITION BY universal_id) AS n
  FROM l WHERE updated_at = mx
)
SELECT * EXCLUDE (n) FROM t WHERE n = 1
"""

# Reference result for the quarantine, as DuckDB SQL over the raw table.
ATTRIBUTE_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM household_attributes),
l AS (
  SELECT *, max(updated_at) OVER (PARTITION BY universal_id) AS mx FROM d
)
SELECT universal_id, max(updated_at) AS updated_at, count(*)::BIGINT AS n_rows
FROM l WHERE updated_at = mx
GROUP BY universal_id HAVING count(*) >= 2
"""


def latest_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows at each id's greatest timestamp, with ``_n_latest``.

    The attributes travel as one column, which is much faster to compare and
    to sort than dozens.
    """
    by_id = Window.partitionBy(ID)
    attributes = F.struct(*[c for c in raw.columns if c not in (ID, STAMP)])
    latest = (
        raw.select(ID, STAMP, attributes.alias("_attributes"))
        .repartition(ID)
        .dropDuplicates()
        .withColumn("_latest", F.max(STAMP).over(by_id))
        .where(F.col(STAMP) == F.col("_latest"))
        .drop("_latest")
        .withColumn("_n_latest", F.count(F.lit(1)).over(by_id))
    )
    return latest.select(*[c if c in (ID, STAMP) else F.col("_attributes")[c].alias(c) for c in raw.columns], "_n_latest")


def split_snapshot(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, quarantine) of a raw attribute extract."""
    return split_latest(latest_rows(raw))


def split_latest(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, quarantine) from the output of :func:`latest_rows`."""
    snapshot = latest.where(F.col("_n_latest") == 1).drop("_n_latest")
    quarantine = (
        latest.where(F.col("_n_latest") >= 2)
        .groupBy(ID)
        .agg(F.max(STAMP).alias(STAMP), F.count(F.lit(1)).alias("n_rows"))
    )
    return snapshot, quarantine


def staged_snapshot(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(snapshot, quarantine) from one shuffle whose result is written to
    ``folder`` and read back, so later passes scan Parquet instead of
    repeating the shuffle, and lost executors recompute nothing upstream."""
    latest_rows(raw).write.parquet(folder)
    return split_latest(raw.sparkSession.read.parquet(folder))


def household_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per unambiguous person, values exactly as stored."""
    return split_snapshot(read_table(spark, base_dir, "household_attributes"))[0]

"""Where jobs write their tables.

Jobs write under a shared folder that every executor can reach. The folder
comes from ``segmentary.output.dir`` when set, else from the session's
``spark.checkpoint.dir``; a job never invents a machine-local location. Each
call of :func:`new_workspace` returns a fresh sub-folder, so a job run never
sees rows of an earlier run unless it is pointed at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "segmentary.output.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_CONF} or spark.checkpoint.dir"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/segmentary/{label}-{uuid.uuid4().hex[:12]}"

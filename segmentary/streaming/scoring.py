"""Score arriving feature files with a stored model.

Each micro-batch is validated like a stored feature table (exact repeats
count once; ids with conflicting or unusable rows within the batch are left
out) and every remaining row gets its nearest centroid and distance in the
model's metric. Results go to a Parquet folder with one partition per batch;
the query's checkpoint records which files were scored. A batch that is
repeated after a crash replaces its own partition, so no row is lost or
doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from segmentary.operators import nearest
from segmentary.operators.centroids import CLUSTER_ID, Centroids
from segmentary.sources.feature_store import ID, split_features
from segmentary.sources.sinks import replace_partitions


def score_batch(batch: DataFrame, centroids: Centroids, metric: str, run_id: str) -> DataFrame:
    valid, _ = split_features(batch.select(ID, *centroids.features))
    return nearest.assign(valid, ID, centroids, metric).select(
        ID, F.lit(run_id).alias("run_id"), CLUSTER_ID, "distance"
    )


def write_scores(scored: DataFrame, batch_id: int, sink_dir: str) -> None:
    """Store the scores of one batch; writing the same batch again changes nothing."""
    replace_partitions(scored.withColumn("batch_id", F.lit(batch_id).cast("long")), sink_dir, "batch_id")


def start_scoring(spark: SparkSession, source_dir: str, schema: StructType, centroids: Centroids, metric: str,
                  run_id: str, sink_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start a stream that scores every new Parquet file under ``source_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_scores(score_batch(batch, centroids, metric, run_id), batch_id, sink_dir)

    stream = spark.readStream.schema(schema).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""segmentary: household segmentation on Spark.

The library turns a raw household attribute extract into numeric features,
clusters them with k-means or a self-organizing map, scores the clusters with
a centroid-based simplified silhouette, and searches map hyperparameters while
recording every trial in plain Parquet tables.

Sub-packages:

* ``sources``   -- table scans, the current-row snapshot, feature validation,
                   the trial ledger and the append-only run tables.
* ``functions`` -- column expressions: distance metrics, learning schedules,
                   seeded hash draws.
* ``operators`` -- encoders, nearest-centroid ranking, k-means, the map,
                   silhouette scoring.
* ``plans``     -- whole jobs over a folder of tables: feature builds,
                   segmentation runs, searches and leaderboards.
* ``streaming`` -- incremental scoring of newly delivered feature files.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

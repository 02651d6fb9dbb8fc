"""Writing the job tables.

* **Append-only run tables** (model table, ledger, centroid history): plain
  Parquet appends. A trial's ledger row is written last and is its commit
  marker; readers ignore centroid rows of runs without one.
* **Replaced tables** (the feature table): every write goes to a new version
  folder, and Spark's committer marks a finished write with ``_SUCCESS``.
  Readers take the newest version that has the marker, so a stopped write
  leaves the previous complete table readable and a finished one replaces it
  in full. Earlier versions stay on storage until an operator removes them.
* **Releases**: several tables that belong together lie in one version
  folder, whose marker is set once all of them are written.
* **Catalog tables**: a published table is a view over a finished version, so
  replacing it is one change of the catalog; appended tables are external
  tables in the shared folder.
* **CSV export**: one file per run, named after the run id.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
RENAMES_AT_ONCE = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Write a new complete version of the table; returns its folder."""
    version = new_version(table_dir)
    df.write.mode("errorifexists").parquet(version)
    return version


def new_version(table_dir: str) -> str:
    """The folder of a new version; readers ignore it until it has a marker."""
    return f"{table_dir.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_release(tables: dict[str, DataFrame], release_dir: str) -> str:
    """Write tables that belong together as one version; readers switch to all of them at once."""
    version = new_version(release_dir)
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}")
        spark = df.sparkSession
    fs, marker = _fs(spark, f"{version}/{_MARKER}")
    fs.create(marker).close()
    return version


def publish(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make the finished table in ``folder`` readable as ``name``, in place of what was published before."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    return spark.read.table(name)


def append_to_table(df: DataFrame, name: str, new_folder: str) -> None:
    """Append to a catalog table; a table that does not exist yet is created with its data in ``new_folder``."""
    if df.sparkSession.catalog.tableExists(name):
        df.select(*df.sparkSession.read.table(name).columns).write.insertInto(name)
    else:
        df.write.option("path", new_folder).saveAsTable(name)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version folder with a commit marker, or None."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v-")),
        reverse=True,
    )
    for name in names:
        folder = f"{table_dir.rstrip('/')}/{name}"
        mfs, marker = _fs(spark, f"{folder}/{_MARKER}")
        if mfs.exists(marker):
            return folder
    return None


def read_current(spark: SparkSession, table_dir: str, part: str | None = None) -> DataFrame:
    """The newest complete version, or one table of the newest release."""
    folder = current_version(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(f"{folder}/{part}" if part else folder)


def replace_partitions(df: DataFrame, folder: str, key: str) -> None:
    """Write ``df`` into a folder partitioned by ``key``, replacing only the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(folder)


def dealt_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of each key in one task; as files cost more than rows, many tasks share them however few the rows are."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, key)


def export_csv_per_key(df: DataFrame, folder: str, key: str) -> list[str]:
    """One headered CSV per distinct ``key``, named ``<key value>.csv``.

    Rows are shuffled by key so each key's rows land in one task and one
    file; the key column itself is not written. A file of the same name is
    replaced. Returns the file paths.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    dealt_by_key(df, key).write.partitionBy(key).option("header", True).csv(staging)
    fs, root = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    written: dict[str, list] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/*=*/*.csv")):
        path = status.getPath()
        written.setdefault(path.getParent().getName().split("=", 1)[1], []).append(path)

    def move(value: str) -> str:
        if len(written[value]) != 1:
            raise RuntimeError(f"expected one file for {key}={value}, found {len(written[value])}")
        target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{value}.csv")
        # A plain rename is far quicker, but some storages refuse it where a file of that name exists.
        if not fs.rename(written[value][0], target):
            context.rename(written[value][0], target, overwrite)
        return target.toString()

    # A rename mostly waits for the storage, so many are under way at once.
    with ThreadPoolExecutor(max_workers=RENAMES_AT_ONCE) as pool:
        return list(pool.map(move, written))

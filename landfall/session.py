"""Session-level helpers: shared scratch folders.

Scratch data (staging targets, materialised lineage cuts) must live on storage that
every executor can reach, so it goes under the folder the cluster names in
``spark.checkpoint.dir``.  Each call hands out a fresh sub-folder, so concurrent runs
never share state and nothing needs clearing up front.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    When the session names none, a folder under its warehouse directory (the other
    location a cluster configures for shared table data) is registered as the
    context's checkpoint directory and used from then on.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_landfall_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/landfall-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a scratch folder of their own and read from there.

    They are computed once, and joins know their real size: a small result of an aggregation is
    broadcast, where its estimate would have the other side shuffled.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path`` (JVM side)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))

"""Where jobs write their tables, and how they cut long lineages.

On a cluster, jobs never use machine-local scratch space.  Written tables and checkpoints go
under the shared folder that the cluster names in ``spark.checkpoint.dir``; a
caller can also pass an explicit output folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when a cluster names none.

    Read from ``spark.checkpoint.dir``, else from the SparkContext's checkpoint
    folder when the application set one.  A session that runs in this one
    process (master ``local[...]``) may go without: it gets a scratch folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path and (sc.master == "local" or sc.master.startswith("local[")):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickpath-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: jobs that write tables or cut lineage "
            "need a shared folder on the cluster's file system"
        )
    return path


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the shared folder."""
    root = base or os.path.join(shared_dir(spark), "clickpath")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, which must be new, and read it back.

    Reading the written files back cuts the lineage: later stages and retries
    after a lost executor start from the table, not from the source.  The
    schema is passed on, so a table without rows reads back too.

    Readers hold up to some thousand rows of a file at once.  ``rows_per_file``
    bounds that for tables whose rows are megabytes large; 0 sets no bound.
    """
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _file_system(spark: SparkSession, path: str, *parts: str):
    """The file system of ``path``, whatever it is, and the path with ``parts`` added."""
    found = spark._jvm.org.apache.hadoop.fs.Path("/".join([path, *parts]))
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written completely at ``path``."""
    files, done = _file_system(spark, path, "_SUCCESS")
    return files.exists(done)


def has_parts(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any part of a table, complete or not."""
    files, parts = _file_system(spark, path, "part-*")
    return bool(files.globStatus(parts))


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the latest version of the table kept in ``folder``, and read it back.

    A version counts once it is listed, which happens after it is complete, so a run that
    is stopped leaves the version before it in place.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "version", base=folder)
    written = write_table(df, path)
    number = _last_version(spark, folder).number + 1 if is_written(spark, f"{folder}/versions") else 1
    entry = spark.createDataFrame([(number, os.path.basename(path))], "number long, name string")
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return written


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete version of the table kept in ``folder``."""
    return spark.read.parquet(f"{folder}/{_last_version(spark, folder).name}")


def _last_version(spark: SparkSession, folder: str):
    return spark.read.parquet(f"{folder}/versions").orderBy("number", ascending=False).first()

"""Stored tables: where jobs write, and how a rerun replaces only its own part.

Jobs write under a *work root*: an explicit path, or a folder inside the shared
folder the cluster names in ``spark.checkpoint.dir``. Output is Parquet,
partitioned by a date column, written with dynamic partition overwrite so a
rerun replaces exactly the partitions it produces and leaves the rest.
"""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, or pass an explicit output path"
        )
    return value.rstrip("/")


def input_state(spark: SparkSession, table: str) -> str:
    """Library version and a digest of a stored table: its entries' names, sizes and times,
    and the file count and total bytes below it.

    Completion markers record it, so results of older input are built anew.
    """
    from churnlens import __version__

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    if fs.exists(root):
        summary = fs.getContentSummary(root)
        parts.append(f"{summary.getFileCount()}:{summary.getLength()}")
        for st in fs.listStatus(root):
            parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return f"{__version__}-{hashlib.sha1('|'.join(sorted(parts)).encode()).hexdigest()[:10]}"


def folder_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs that read ``data_dir``, the same whatever has landed there."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", posixpath.basename(data_dir.rstrip("/"))) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return posixpath.join(shared_folder(spark), "churnlens", f"{name}-{digest}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(posixpath.join(shared_folder(spark), "rdd-checkpoints"))


def write_partitioned(df: DataFrame, path: str, partition_by, *, max_records_per_file: int | None = None) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing only written partitions."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_run(df: DataFrame, path: str, partition_by: str, run_id: str) -> DataFrame:
    """Write partitions as :func:`write_partitioned` does and read back this run's rows.

    Each row carries its run, so partitions that an earlier run wrote and this one
    has no rows for stay in place but out of the result.
    """
    write_partitioned(df.withColumn("run_id", F.lit(run_id)), path, partition_by)
    return read_run(df.sparkSession, path, df.schema, run_id)


def read_run(spark: SparkSession, path: str, schema, run_id: str) -> DataFrame:
    """The rows that run ``run_id`` wrote to ``path``; ``schema`` is theirs."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = read_stored(spark, path, StructType([*columns.fields, StructField("run_id", StringType())]))
    return stored.where(F.col("run_id") == run_id).select(*columns.names)


def clustered_by(df: DataFrame, column: str) -> DataFrame:
    """Shuffle rows so that each value of ``column`` is written by few tasks.

    Without it every task writes one file per value it holds, so the file count is
    tasks x values. Spark splits values that hold too many rows for a task and
    merges small ones while the job runs, by the size it is set to aim at.
    """
    return df.hint("rebalance", column)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as a table of several part files is."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

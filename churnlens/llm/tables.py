"""Reading corpus tables, and storing steps in the cluster's shared folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.storage import shared_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder that driver and executors share."""
    return posixpath.join(shared_folder(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once and read them back, so later steps survive lost executors without repeating the work."""
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

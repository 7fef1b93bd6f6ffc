"""Streaming jobs over a data folder: each table is read as a stream of new files.

A table is a file or a folder of part files, to which exports add new ones.
Output and progress are kept in one place per job and data folder, so a restart
reads only what has landed since. When files that were read are gone or have
changed, the table was replaced: the job then starts anew in a further folder,
and leaves the earlier one as it is.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.storage import folder_root, is_folder, path_exists, read_stored
from churnlens.sources.tables import INVOICE_LINES, WORKBOOK_FILES, read_invoice_lines, read_workbook_files, table_path
from churnlens.streaming import landing

#: Files in a micro-batch; a failure repeats one batch, not the whole backlog.
FILES_PER_BATCH = 1000

_FILE = "path string, modificationTime timestamp, length bigint"


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict]:
    """Where the table's files land, and how to read only them."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return path, {"max_files": FILES_PER_BATCH}
    return data_dir, {"glob": posixpath.basename(path), "max_files": FILES_PER_BATCH}


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The table's files with their times and sizes; their content is not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return found.select("path", "modificationTime", "length")


def _files_read(spark: SparkSession, root: str) -> DataFrame:
    """The files that were there when the stream stored under ``root`` ran."""
    path = posixpath.join(root, "input_files")
    return read_stored(spark, path, _FILE) if path_exists(spark, path) else spark.createDataFrame([], _FILE)


def _current_root(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """Folder of the job's output and progress: the last one, or a new one if files it has read are gone or changed."""
    folder, number = posixpath.join(folder_root(spark, data_dir), "streams", job), 0
    while path_exists(spark, posixpath.join(folder, str(number + 1))):
        number += 1
    root = posixpath.join(folder, str(number))
    lost = _files_read(spark, root).join(_files(spark, table), ["path", "modificationTime", "length"], "left_anti")
    return root if lost.isEmpty() else posixpath.join(folder, str(number + 1))


def _run(spark: SparkSession, data_dir: str, job: str, name: str, schema, stream: Callable[..., DataFrame]) -> tuple[DataFrame, str]:
    """Run ``stream`` over what has landed in a table; returns its result and the folder that holds it."""
    table = table_path(data_dir, name)
    root = _current_root(spark, data_dir, job, table)

    def note_files() -> None:
        new = _files(spark, table).join(_files_read(spark, root), ["path", "modificationTime", "length"], "left_anti")
        new.write.mode("append").parquet(posixpath.join(root, "input_files"))

    # Before, so that a run that fails has noted what it read; after, for files that landed meanwhile.
    note_files()
    folder, options = _source(spark, data_dir, name)
    result = stream(spark, folder, root, schema=schema, **options)
    note_files()
    return result, root


def _clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    schema = read_invoice_lines(spark, data_dir).schema
    return _run(spark, data_dir, "clean", INVOICE_LINES, schema, landing.stream_clean_transactions)


def stream_ingest_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the folder's workbook listing as a stream, exactly once per file."""
    schema = read_workbook_files(spark, data_dir).schema
    return _run(spark, data_dir, "workbooks", WORKBOOK_FILES, schema, landing.stream_workbooks)[0]


def stream_clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the folder's raw lines as a stream into the processed table."""
    return _clean(spark, data_dir)[0]


def stream_cleaning_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, running counts of lines removed by each cleaning rule."""
    schema = read_invoice_lines(spark, data_dir).schema
    return _run(spark, data_dir, "cleaning_counts", INVOICE_LINES, schema, landing.stream_cleaning_counts)[0]


def stream_customer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines stream into the processed table, which feeds the sums per customer."""
    _, root = _clean(spark, data_dir)
    clean = posixpath.join(root, "processed_stream", "transactions")
    return landing.stream_customer_activity(spark, clean, root, max_files=FILES_PER_BATCH)

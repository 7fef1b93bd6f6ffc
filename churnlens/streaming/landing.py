"""Structured Streaming versions of the landing and cleaning jobs.

Each stream keeps its progress in a checkpoint folder, so a stop and restart
resumes where it stopped. Output is exactly-once either through Spark's file
sink (its commit log names the files of every committed batch) or through
``foreachBatch`` writes that replace the partition of their batch id, so a
replayed batch overwrites its own earlier attempt instead of adding to it.

Streams are started with ``trigger(availableNow=True)``: they process what has
landed and stop, which is how a scheduled incremental job runs. The same code
runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import day_of
from churnlens.operators.cleaning import CLEANING_RULES, clean_transactions, rule_drop_counts
from churnlens.sources.storage import clustered_by, path_exists, read_stored, write_partitioned
from churnlens.sources.tables import RAW_SCHEMA, WORKBOOK_FILE_SCHEMA
from churnlens.sources.workbooks import ORDER_COLUMNS, decode_workbook_files, file_status, landing_date, raw_rows

BATCH = "batch_id"


def _source(spark: SparkSession, folder: str, schema, glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_workbooks(
    spark: SparkSession,
    listing_folder: str,
    out_root: str,
    *,
    schema=None,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Land workbook files as they arrive; returns the landed raw lines.

    Input rows are (path, modificationTime, length, content) of newly arrived
    files. Each micro-batch decodes its files once and writes data rows and
    quarantine rows partitioned by landing date and batch id.
    """
    rows_path = posixpath.join(out_root, "raw_stream", "invoice_lines")
    bad_path = posixpath.join(out_root, "raw_stream", "quarantine")

    def land(batch: DataFrame, batch_id: int) -> None:
        xlsx = batch.where(F.col("path").endswith(".xlsx"))
        decoded = decode_workbook_files(xlsx).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = raw_rows(decoded).withColumns(
                {"dt": landing_date(F.col("source_path")), BATCH: F.lit(batch_id).cast("bigint")}
            )
            write_partitioned(rows, rows_path, ["dt", BATCH])
            bad = file_status(decoded).where(~F.col("readable")).select("path", "reason")
            write_partitioned(
                bad.withColumns({"dt": landing_date(F.col("path")), BATCH: F.lit(batch_id).cast("bigint")}),
                bad_path,
                ["dt", BATCH],
            )
        finally:
            decoded.unpersist()

    stream = _source(spark, listing_folder, schema or WORKBOOK_FILE_SCHEMA, glob, max_files)
    _run(
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", posixpath.join(out_root, "checkpoints", "workbooks"))
        .trigger(availableNow=True)
        .start()
    )
    landed = (
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
        "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
        f"source_path string, dt date, {BATCH} bigint"
    )
    if not path_exists(spark, rows_path):
        return spark.createDataFrame([], landed).select(*ORDER_COLUMNS, "source_path")
    return read_stored(spark, rows_path, landed).select(*ORDER_COLUMNS, "source_path")


def stream_clean_transactions(
    spark: SparkSession,
    raw_folder: str,
    out_root: str,
    *,
    schema=None,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Clean raw lines as they land into the processed table; returns it.

    Cleaning is row by row, so each micro-batch is filtered and appended
    through the file sink, partitioned by ingest date. Nothing is dropped for
    lateness and repeated rows stay. Extra columns of ``schema`` follow the standard ones.
    """
    out = posixpath.join(out_root, "processed_stream", "transactions")
    stream = _source(spark, raw_folder, schema or RAW_SCHEMA, glob, max_files)
    clean = clean_transactions(stream)
    _run(
        clustered_by(clean, "ingest_dt").writeStream.format("parquet")
        .partitionBy("ingest_dt")
        .option("checkpointLocation", posixpath.join(out_root, "checkpoints", "clean"))
        .trigger(availableNow=True)
        .start(out)
    )
    standard = [
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
        "CustomerID", "Country", "source_file", "ingest_dt", "line_amount",
    ]
    return spark.read.schema(clean.schema).parquet(out).select(*standard, *[c for c in clean.columns if c not in standard])


def stream_cleaning_counts(
    spark: SparkSession,
    raw_folder: str,
    out_root: str,
    *,
    schema=None,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per landing day: raw lines, lines removed by each cleaning rule, clean lines.

    Each micro-batch adds its own counts per ingest date (stored under its
    batch id); the result sums them, so a late row counts under its own date.
    """
    out = posixpath.join(out_root, "quality_stream", "cleaning_counts")
    names = [name for _, name in CLEANING_RULES]

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = rule_drop_counts(batch, by=["ingest_dt"]).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        write_partitioned(counts, out, BATCH)

    stream = _source(spark, raw_folder, schema or RAW_SCHEMA, glob, max_files)
    _run(
        stream.writeStream.foreachBatch(count)
        .option("checkpointLocation", posixpath.join(out_root, "checkpoints", "cleaning_counts"))
        .trigger(availableNow=True)
        .start()
    )
    cols = ["raw_lines", *names, "clean_lines"]
    schema = "ingest_dt date, " + ", ".join(f"{c} bigint" for c in cols) + f", {BATCH} bigint"
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema).drop(BATCH)
    return (
        read_stored(spark, out, schema)
        .groupBy("ingest_dt")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
        .select("ingest_dt", "raw_lines", *names, "clean_lines")
        .withColumnRenamed("cancellation", "cancelled")
    )


def stream_customer_activity(
    spark: SparkSession,
    clean_folder: str,
    out_root: str,
    *,
    max_files: int | None = None,
) -> DataFrame:
    """Purchases per customer, added up from a stream of clean lines.

    Each micro-batch sums its own lines per (customer, invoice) and stores the
    sums under its batch id; the result combines them, so a line arriving at any
    delay counts. A customer with many invoices is spread over all tasks.
    """
    out = posixpath.join(out_root, "activity_stream", "invoice_sums")
    schema = (
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
        "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID bigint, Country string, "
        "source_file string, line_amount double, ingest_dt date"
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("CustomerID", "InvoiceNo").agg(
            F.min(day_of("InvoiceDate")).alias("first_day"),
            F.max(day_of("InvoiceDate")).alias("last_day"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("line_amount").alias("spend"),
        )
        write_partitioned(sums.withColumn(BATCH, F.lit(batch_id).cast("bigint")), out, BATCH)

    _run(
        _source(spark, clean_folder, schema, None, max_files)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", posixpath.join(out_root, "checkpoints", "activity"))
        .trigger(availableNow=True)
        .start()
    )
    stored = f"CustomerID bigint, InvoiceNo string, first_day date, last_day date, lines bigint, spend double, {BATCH} bigint"
    sums = read_stored(spark, out, stored) if path_exists(spark, out) else spark.createDataFrame([], stored)
    invoices = sums.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("lines").alias("lines"), F.sum("spend").alias("spend")
    )
    return invoices.groupBy("CustomerID").agg(
        F.min("first_day").alias("first_purchase_date"),
        F.max("last_day").alias("last_purchase_date"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("InvoiceNo").cast("bigint").alias("invoices"),
        F.sum("spend").alias("spend"),
    )

"""Jobs on raw data: landing workbooks, cleaning, profiling.

Everything here is one pass over the raw table (narrow projections, filters
and single aggregations) except the workbook decoding, which runs per file on
the executors.
"""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import cleaning, profiling
from churnlens.plans.common import output_root
from churnlens.sources.storage import clustered_by, read_run, read_stored, write_partitioned, write_run
from churnlens.sources.tables import read_invoice_lines, read_workbook_files
from churnlens.sources.workbooks import (
    ORDER_COLUMNS,
    decode_workbook_files,
    file_status,
    landing_date,
    raw_rows,
)

log = logging.getLogger("churnlens")

PROCESSED_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
    "CustomerID", "Country", "source_file", "ingest_dt", "line_amount",
]
FILE_LOG_DDL = "path string, readable boolean, data_rows bigint, reason string, dt date"
LANDED_DDL = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
    "source_path string, dt date"
)


def land_workbooks(files: DataFrame, out_root: str) -> DataFrame:
    """Decode every ``*.xlsx`` file into raw lines stored partitioned by landing date.

    Unreadable workbooks go to a quarantine table (path, reason), once each.
    A log of all files tells how each was read. All three are partitioned by the
    ``dt=`` folder of the file's path, and a rerun replaces only the dates it
    writes. Returns the stored raw lines.
    """
    spark = files.sparkSession
    xlsx = files.where(F.col("path").endswith(".xlsx"))
    decoded = decode_workbook_files(xlsx).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw_path = posixpath.join(out_root, "raw", "invoice_lines")
        quarantine_path = posixpath.join(out_root, "raw", "quarantine")
        write_partitioned(raw_rows(decoded).withColumn("dt", landing_date(F.col("source_path"))), raw_path, "dt")
        bad = file_status(decoded).where(~F.col("readable")).select("path", "reason")
        write_partitioned(bad.withColumn("dt", landing_date(F.col("path"))), quarantine_path, "dt")
        log_path = posixpath.join(out_root, "raw", "files")
        write_partitioned(file_status(decoded).withColumn("dt", landing_date(F.col("path"))), log_path, "dt")
    finally:
        decoded.unpersist()
    return landed_lines(files, out_root).select(*ORDER_COLUMNS, "source_path")


def landed_lines(files: DataFrame, out_root: str) -> DataFrame:
    """Stored raw lines of those workbooks in ``files`` that gave any when last landed."""
    spark = files.sparkSession
    log_rows = read_stored(spark, posixpath.join(out_root, "raw", "files"), FILE_LOG_DDL)
    current = log_rows.where("data_rows > 0").join(files.select("path"), "path", "left_semi")
    lines = read_stored(spark, posixpath.join(out_root, "raw", "invoice_lines"), LANDED_DDL)
    return lines.join(current, lines["source_path"] == current["path"], "left_semi")


def quarantined_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed workbooks that could not be read, with landing date and reason, as the landing stored them."""
    root = output_root(spark, data_dir)
    files = read_workbook_files(spark, data_dir)
    land_workbooks(files, root)
    stored = read_stored(spark, posixpath.join(root, "raw", "quarantine"), "path string, reason string, dt date")
    # A file that has been readable since, or is gone, is no longer in quarantine.
    unread = read_stored(spark, posixpath.join(root, "raw", "files"), FILE_LOG_DDL).where("not readable")
    return stored.join(unread, "path", "left_semi").join(files, "path", "left_semi").select("path", F.col("dt").alias("landing_date"), "reason")


def ingest_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every spreadsheet export of the folder's file listing as raw lines."""
    return land_workbooks(read_workbook_files(spark, data_dir), output_root(spark, data_dir))


def workbook_file_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: readable or not, data rows of its first sheet, reason."""
    return file_status(decode_workbook_files(read_workbook_files(spark, data_dir)))


def store_clean_transactions(raw: DataFrame, path: str, run_id: str = "") -> tuple[int, int]:
    """Clean raw lines and store them partitioned by ``ingest_dt``.

    Returns and logs the row counts before and after cleaning, observed while
    the table is written (no extra pass). A rerun replaces only the ingest
    dates it writes. ``run_id`` marks the rows of this run.
    """
    seen_raw = Observation("raw_lines")
    seen_clean = Observation("clean_lines")
    counted = raw.observe(seen_raw, F.count(F.lit(1)).alias("rows"))
    clean = cleaning.clean_transactions(counted).observe(seen_clean, F.count(F.lit(1)).alias("rows"))
    write_run(clustered_by(clean, "ingest_dt"), path, "ingest_dt", run_id)
    before, after = seen_raw.get["rows"], seen_clean.get["rows"]
    log.info("cleaned invoice lines: %d raw, %d kept", before, after)
    return before, after


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase lines with integer customer and line amount, stored by ingest date.

    Returns the stored lines, the processed table that later jobs can read.
    Extra columns of the raw lines follow the standard ones.
    """
    path = posixpath.join(output_root(spark, data_dir), "processed", "transactions")
    raw = read_invoice_lines(spark, data_dir)
    run_id = uuid.uuid4().hex
    store_clean_transactions(raw, path, run_id)
    schema = cleaning.clean_transactions(raw).schema
    extra = [c for c in schema.names if c not in PROCESSED_COLUMNS]
    return read_run(spark, path, schema, run_id).select(*PROCESSED_COLUMNS, *extra)


def normalize_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with typed columns and an integer customer number."""
    return cleaning.normalize_schema(read_invoice_lines(spark, data_dir))


def cleaning_rule_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering, dropped by and leaving each cleaning rule in order."""
    return cleaning.cleaning_rule_counts(read_invoice_lines(spark, data_dir))


def raw_defect_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with each raw defect, counted independently, and their share."""
    return cleaning.raw_defect_counts(read_invoice_lines(spark, data_dir))


def customer_id_forms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw customer text with the number it parses to and its lines."""
    return cleaning.customer_id_forms(read_invoice_lines(spark, data_dir))


def raw_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw lines in a fixed, stated order."""
    return profiling.raw_preview(read_invoice_lines(spark, data_dir))


def table_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and declared type of each raw column."""
    return profiling.table_overview(read_invoice_lines(spark, data_dir))


def null_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of each raw column, highest first."""
    return profiling.null_rates(read_invoice_lines(spark, data_dir))


def raw_profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, missing values and identifier value forms."""
    return profiling.raw_profile_report(read_invoice_lines(spark, data_dir))


def value_type_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw identifier values by form: digits, decimal, other text, missing."""
    return profiling.value_type_census(read_invoice_lines(spark, data_dir))


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of raw Quantity and UnitPrice."""
    return profiling.describe(read_invoice_lines(spark, data_dir), ["Quantity", "UnitPrice"])


def sample_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 raw StockCode and 20 raw InvoiceNo values, drawn repeatably with seed 42.

    The draw depends on the rows' content alone, not on files or partitions.
    """
    return profiling.sample_values(read_invoice_lines(spark, data_dir))

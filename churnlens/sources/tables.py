"""Readers and schemas for the retention tables.

A data folder holds one Parquet table per name (``invoice_lines.parquet``,
``workbook_files.parquet``, ``retention_policies.parquet``,
``campaign_contacts.parquet``) or a directory of
that name. Readers never infer types from data: each stage declares the columns
it needs and fails early when one is missing, passing extra columns through.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = "invoice_lines"
WORKBOOK_FILES = "workbook_files"
RETENTION_POLICIES = "retention_policies"
CAMPAIGN_CONTACTS = "campaign_contacts"

# Raw invoice line columns as the exports deliver them, in table order.
RAW_COLUMNS = [
    ("InvoiceNo", "string"),
    ("StockCode", "string"),
    ("Description", "string"),
    ("Quantity", "bigint"),
    ("InvoiceDate", "timestamp_ntz"),
    ("UnitPrice", "double"),
    ("CustomerID", "string"),
    ("Country", "string"),
]

# Landing metadata added when a line is stored.
LANDING_COLUMNS = [("source_file", "string"), ("ingest_dt", "date")]

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}

RAW_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in RAW_COLUMNS + LANDING_COLUMNS])

WORKBOOK_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampNTZType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

POLICY_SCHEMA = T.StructType(
    [
        T.StructField("policy", T.StringType(), True),
        T.StructField("value_segment", T.StringType(), True),
        T.StructField("cost", T.DoubleType(), True),
        T.StructField("uplift", T.DoubleType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def require_columns(df: DataFrame, names, what: str = "input") -> None:
    """Fail early, naming every required column the DataFrame lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, INVOICE_LINES)
    require_columns(df, [n for n, _ in RAW_COLUMNS], "invoice_lines")
    return df


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, WORKBOOK_FILES)
    require_columns(df, ["path", "content"], "workbook_files")
    return df


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, RETENTION_POLICIES)
    require_columns(df, ["policy", "value_segment", "cost", "uplift"], "retention_policies")
    return df


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, CAMPAIGN_CONTACTS)
    require_columns(df, ["CustomerID", "contacted_on", "policy", "value_segment", "held_out"], "campaign_contacts")
    return df

"""Normalising and cleaning raw invoice lines.

All of it is narrow (no shuffle): typed projections and filters that Spark fuses
into one scan stage. Counts per rule are one aggregation pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import (
    DECIMAL_NUMBER,
    is_cancellation,
    nan_to_null,
    parse_customer_id,
    positive,
)
from churnlens.sources.tables import RAW_COLUMNS, require_columns

RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# Cleaning rules in the order they apply: (step, rule name).
CLEANING_RULES = [
    (1, "cancellation"),
    (2, "quantity_not_positive"),
    (3, "price_not_positive"),
    (4, "no_customer"),
]


def stringify_id(c: F.Column, dtype: str) -> F.Column:
    """Identifier as text; integral floating values lose their '.0' first."""
    if dtype in ("double", "float"):
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def normalize_schema(raw: DataFrame) -> DataFrame:
    """Typed raw lines without dropping any row.

    Identifiers and descriptions stay text exactly as landed; the customer
    number becomes a bigint (null when it is not a number); a NaN price becomes
    null. Extra columns pass through in place.
    """
    require_columns(raw, RAW_NAMES, "raw invoice lines")
    types = dict(raw.dtypes)
    return raw.withColumns(
        {
            "InvoiceNo": stringify_id(F.col("InvoiceNo"), types["InvoiceNo"]),
            "StockCode": stringify_id(F.col("StockCode"), types["StockCode"]),
            "Description": F.col("Description").cast("string"),
            "Country": F.col("Country").cast("string"),
            "Quantity": F.col("Quantity").cast("bigint"),
            "UnitPrice": nan_to_null(F.col("UnitPrice").cast("double")),
            "CustomerID": parse_customer_id(stringify_id(F.col("CustomerID"), types["CustomerID"])),
        }
    )


def drop_cancellations(df: DataFrame) -> DataFrame:
    """Drop invoices starting with upper-case 'C'; a null invoice is kept."""
    return df.where(~is_cancellation("InvoiceNo"))


def keep_positive_quantity(df: DataFrame) -> DataFrame:
    """Drop returns and missing quantities."""
    return df.where(positive("Quantity"))


def keep_positive_price(df: DataFrame) -> DataFrame:
    """Drop free, negative, NaN and missing prices."""
    return df.where(positive("UnitPrice"))


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Drop lines without a parsed customer number."""
    return df.where(F.col("CustomerID").isNotNull())


def with_line_amount(df: DataFrame) -> DataFrame:
    """Add ``line_amount = Quantity * UnitPrice``, unrounded."""
    return df.withColumn("line_amount", F.col("Quantity") * F.col("UnitPrice"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Valid purchase lines with an integer customer and ``line_amount``.

    Cancellations (invoice text starting with upper-case 'C'), non-positive or
    missing quantities and prices and lines without a parseable customer are
    dropped. Repeated lines stay, and returns are not netted against sales.
    """
    return (
        normalize_schema(raw)
        .transform(drop_cancellations)
        .transform(keep_positive_quantity)
        .transform(keep_positive_price)
        .transform(drop_anonymous)
        .transform(with_line_amount)
    )


def _first_failed_rule() -> F.Column:
    """Step number of the first cleaning rule a normalised line fails, 0 if none."""
    return (
        F.when(is_cancellation("InvoiceNo"), 1)
        .when(~positive("Quantity"), 2)
        .when(~positive("UnitPrice"), 3)
        .when(F.col("CustomerID").isNull(), 4)
        .otherwise(0)
    )


def rule_drop_counts(raw: DataFrame, by=()) -> DataFrame:
    """One row per group: raw lines, lines removed by each rule in turn, clean lines."""
    step = _first_failed_rule()
    aggs = [F.count(F.lit(1)).alias("raw_lines")]
    for number, name in CLEANING_RULES:
        aggs.append(F.count(F.when(step == number, 1)).alias(name))
    aggs.append(F.count(F.when(step == 0, 1)).alias("clean_lines"))
    norm = normalize_schema(raw)
    return norm.groupBy(*by).agg(*aggs)


def cleaning_rule_counts(raw: DataFrame) -> DataFrame:
    """Rows entering, dropped by and leaving each cleaning rule, applied in order."""
    totals = rule_drop_counts(raw)
    names = [name for _, name in CLEANING_RULES]
    # Rows reaching step k are the raw lines minus those dropped by earlier steps.
    stack_rows = ["0, 'raw', raw_lines, 0L"]
    for i, (number, name) in enumerate(CLEANING_RULES):
        before = " - ".join(["raw_lines"] + names[:i])
        stack_rows.append(f"{number}, '{name}', {before}, {name}")
    expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (step, rule, rows_in, dropped)"
    return totals.selectExpr(expr).select(
        F.col("step").cast("int"),
        F.col("rule"),
        F.col("rows_in").cast("bigint"),
        F.col("dropped").cast("bigint"),
        (F.col("rows_in") - F.col("dropped")).cast("bigint").alias("rows_out"),
    )


# Raw defects counted independently of each other, in report order.
DEFECTS = [
    "cancelled",
    "quantity_not_positive",
    "price_not_positive",
    "customer_null",
    "customer_unparseable",
    "date_null",
]


def raw_defect_counts(raw: DataFrame) -> DataFrame:
    """Lines with each raw defect and their share of all lines, one pass."""
    require_columns(raw, RAW_NAMES, "raw invoice lines")
    cust = F.col("CustomerID").cast("string")
    flags = {
        "cancelled": is_cancellation("InvoiceNo"),
        "quantity_not_positive": ~positive("Quantity"),
        "price_not_positive": ~positive("UnitPrice"),
        "customer_null": cust.isNull(),
        "customer_unparseable": cust.isNotNull() & ~cust.rlike(DECIMAL_NUMBER),
        "date_null": F.col("InvoiceDate").isNull(),
    }
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(flags[name], 1)).alias(name) for name in DEFECTS
    ]
    totals = raw.agg(*aggs)
    stack = ", ".join(f"'{name}', {name}" for name in DEFECTS)
    return totals.selectExpr(f"stack({len(DEFECTS)}, {stack}) as (defect, n)", "_rows").select(
        "defect",
        F.col("n").cast("bigint"),
        F.try_divide(F.col("n").cast("double"), F.col("_rows").cast("double")).alias("rate"),
    )


def customer_id_forms(raw: DataFrame) -> DataFrame:
    """Each distinct raw customer text, the customer number it parses to, and its lines."""
    require_columns(raw, ["CustomerID"], "raw invoice lines")
    text = F.col("CustomerID").cast("string")
    return (
        raw.groupBy(text.alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_value", parse_customer_id("raw_value").alias("parsed"), "lines")
    )

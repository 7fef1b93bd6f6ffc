"""Profiling raw and derived tables: shape, types, missing values, value forms.

Each profile is a single aggregation pass that yields one wide row, turned into
report rows with ``stack`` inside Spark. Quantiles are exact order statistics
from the distributed value histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import id_form, is_missing
from churnlens.operators.ordering import interpolated_quantiles


def _sql_type(dtype) -> str:
    return dtype.simpleString()


def _lit_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, declared type, rows, column count."""
    fields = df.schema.fields
    rows = ", ".join(
        f"{i + 1}, {_lit_str(f.name)}, {_lit_str(_sql_type(f.dataType))}" for i, f in enumerate(fields)
    )
    return df.agg(F.count(F.lit(1)).alias("_rows")).selectExpr(
        f"stack({len(fields)}, {rows}) as (position, column_name, data_type)", "_rows"
    ).select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        F.col("_rows").cast("bigint").alias("rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
    )


def _missing_aggs(df: DataFrame):
    return [
        F.count(F.when(is_missing(F.col(f"`{f.name}`"), _sql_type(f.dataType)), 1)).alias(f"_m{i}")
        for i, f in enumerate(df.schema.fields)
    ]


def null_rates(df: DataFrame, top: int = 20) -> DataFrame:
    """Missing share per column (null, or NaN in floating columns), highest first."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_missing_aggs(df))
    rows = ", ".join(f"{_lit_str(f.name)}, _m{i}" for i, f in enumerate(fields))
    long = wide.selectExpr(f"stack({len(fields)}, {rows}) as (column_name, nulls)", "_rows").select(
        "column_name",
        F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_rate"),
    )
    # One row per column of the table: a handful of rows.
    w = Window.orderBy(F.col("null_rate").desc_nulls_last(), F.col("column_name").asc())
    return (
        long.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .orderBy("rank")
    )


def raw_profile_report(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing values and, for text, the value forms."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + _missing_aggs(df)
    for i, f in enumerate(fields):
        if _sql_type(f.dataType) == "string":
            form = id_form(F.col(f"`{f.name}`"))
            for kind in ("int", "float", "str"):
                aggs.append(F.count(F.when(form == kind, 1)).alias(f"_{kind}{i}"))
    wide = df.agg(*aggs)
    parts = []
    for i, f in enumerate(fields):
        t = _sql_type(f.dataType)
        if t == "string":
            forms = f"_int{i}, _float{i}, _str{i}"
        else:
            forms = "cast(null as bigint), cast(null as bigint), cast(null as bigint)"
        parts.append(f"{_lit_str(f.name)}, {_lit_str(t)}, _m{i}, {forms}")
    long = wide.selectExpr(
        f"stack({len(fields)}, {', '.join(parts)}) as (column_name, data_type, nulls, int_like, float_like, text_like)",
        "_rows",
    )
    return long.select(
        "column_name",
        "data_type",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint"),
        F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_rate"),
        F.col("int_like").cast("bigint"),
        F.col("float_like").cast("bigint"),
        F.col("text_like").cast("bigint"),
    )


def value_type_census(df: DataFrame, columns=("InvoiceNo", "StockCode", "CustomerID")) -> DataFrame:
    """Rows per (column, value form) that occurs: 'null', 'int', 'float', 'str'."""
    kinds = ("null", "int", "float", "str")
    aggs = []
    for c in columns:
        form = id_form(F.col(c).cast("string"))
        for k in kinds:
            aggs.append(F.count(F.when(form == k, 1)).alias(f"_{k}_{c}"))
    wide = df.agg(*aggs)
    parts = [f"{_lit_str(c)}, {_lit_str(k)}, _{k}_{c}" for c in columns for k in kinds]
    return (
        wide.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (column_name, kind, n)")
        .where(F.col("n") > 0)
        .select("column_name", "kind", F.col("n").cast("bigint"))
    )


def describe(df: DataFrame, columns, fractions=(0.25, 0.5, 0.75), names=("q25", "q50", "q75")) -> DataFrame:
    """Count, mean, sample std, min, interpolated quantiles and max per column.

    Missing values (null, and NaN in floating columns) are skipped. The moments
    of all columns come from one aggregation; the quantiles are exact, found by
    counting ever narrower value ranges.
    """
    spark = df.sparkSession
    dtypes = dict(df.dtypes)
    values = {c: F.when(~is_missing(F.col(c), dtypes[c]), F.col(c).cast("double")) for c in columns}
    aggs = []
    for i, c in enumerate(columns):
        v = values[c]
        aggs += [
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    m = df.agg(*aggs).first()
    quantiles = interpolated_quantiles(df, values, fractions)
    rows = []
    for i, c in enumerate(columns):
        n, qs = quantiles[c]
        std = m[f"std{i}"] if n >= 2 else None
        rows.append((c, n, m[f"mean{i}"], std, m[f"min{i}"], *[qs[f] for f in fractions], m[f"max{i}"]))
    schema = ", ".join(
        ["column_name string", "count bigint", "mean double", "std double", "min double"]
        + [f"{nm} double" for nm in names]
        + ["max double"]
    )
    # One row per described column, computed above.
    return spark.createDataFrame(rows, schema)


def sample_values(df: DataFrame, columns=("StockCode", "InvoiceNo"), n: int = 20, seed: int = 42) -> DataFrame:
    """For each column, ``n`` rows drawn without replacement, repeatable by seed.

    Rows are ranked by a seeded 64-bit hash of all their values and, as repeated
    rows are drawn independently, of their number among equal rows. The ``n``
    smallest are kept per column; the column name is mixed into the hash so the
    draws are independent. Spark keeps the ``n`` best rows per partition and
    merges them.
    """
    content = F.xxhash64(*sorted(df.columns))
    parts = []
    for c in columns:
        copies = df.select(F.col(c).cast("string").alias("value"), content.alias("_row")).groupBy("value", "_row").count()
        rows = copies.select("value", "_row", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("_copy"))
        key = F.xxhash64(F.lit(seed), F.lit(c), "_row", "_copy")
        parts.append(rows.select(F.lit(c).alias("column_name"), "value", key.alias("_k")).orderBy("_k").limit(n).drop("_k"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_preview(df: DataFrame, order=None, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated total order, every column unchanged."""
    order = order or [
        "ingest_dt", "source_file", "InvoiceNo", "StockCode", "InvoiceDate",
        "Quantity", "UnitPrice", "CustomerID", "Description", "Country",
    ]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)

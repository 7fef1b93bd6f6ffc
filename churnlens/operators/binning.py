"""Fixed and equal-frequency bins, and churn rates per bin.

Fixed bins are closed on the right, the first also on the left. Equal-frequency
edges are exact order statistics with linear interpolation, found by counting
(no sort); a value equal to an edge
takes the lower bin, and repeated edges merge bins.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordering import interpolated_quantiles

RECENCY_EDGES = (0, 7, 14, 30, 60, 90, 120, 180)
SEGMENT_LABELS = ("low", "mid", "high")


def fixed_bin(value: F.Column, edges) -> tuple[F.Column, F.Column, F.Column]:
    """(bin, lower, upper) for right-closed bins; out of range gives nulls."""
    edges = list(edges)
    b = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (value >= lo) & (value <= hi) if i == 0 else (value > lo) & (value <= hi)
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    lowers = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    uppers = F.array(*[F.lit(float(e)) for e in edges[1:]])
    return b, _at(lowers, b), _at(uppers, b)


def _at(arr: F.Column, index: F.Column) -> F.Column:
    """0-based lookup; null index gives null (guarded, element_at rejects a null index)."""
    return F.when(index.isNotNull(), F.element_at(arr, index + 1))


def recency_bins(snapshot: DataFrame, edges=RECENCY_EDGES) -> DataFrame:
    b, lo, hi = fixed_bin(F.col("recency_days"), edges)
    return snapshot.select(
        "CustomerID", "recency_days", b.cast("int").alias("bin"), lo.alias("lower"), hi.alias("upper")
    )


def quantile_edges(df: DataFrame, columns: list[str], q: int) -> list[list[float]]:
    """The q + 1 equal-frequency edges of each column (none when it has no values), in the same scans for all.

    Over ascending values x0..x(n-1), edge j has lo = floor((n-1) j / q),
    rem = (n-1) j - q lo and equals x[lo] + (rem / q)(x[lo+1] - x[lo]).
    """
    found = interpolated_quantiles(df, {c: c for c in columns}, [Fraction(j, q) for j in range(q + 1)])
    return [list(edges.values()) if n else [] for n, edges in found.values()]


def edge_bin(value: F.Column, distinct_edges) -> tuple[F.Column, F.Column, F.Column]:
    """(bin, lower, upper) over sorted distinct edges; the lower bin on an edge."""
    if len(distinct_edges) < 2:
        null = F.lit(None)
        return null.cast("int"), null.cast("double"), null.cast("double")
    arr = F.array(*[F.lit(float(e)) for e in distinct_edges])
    below = F.size(F.filter(arr, lambda e: e < value))
    b = F.when(value.isNotNull(), F.greatest(below - 1, F.lit(0)))
    return b, _at(arr, b), _at(arr, b + 1)


def spend_deciles(snapshot: DataFrame, q: int = 10, column: str = "monetary_180d"):
    """Per customer: equal-frequency bin of spend. Returns (rows, distinct edges)."""
    edges = sorted(set(quantile_edges(snapshot, [column], q)[0]))
    b, lo, hi = edge_bin(F.col(column), edges)
    rows = snapshot.select(
        "CustomerID", column, b.cast("int").alias("bin"), lo.alias("lower"), hi.alias("upper")
    )
    return rows, edges


def value_segment_column(df: DataFrame, column: str = "monetary_180d", labels=SEGMENT_LABELS) -> F.Column:
    """Expression labelling rows by equal-frequency bins of ``column``.

    The edges are computed once (exact order statistics) and enter the
    expression as literals. Repeated edges are an error.
    """
    q = len(labels)
    edges = quantile_edges(df, [column], q)[0]
    if len(set(edges)) != len(edges):
        raise ValueError(f"repeated {q}-quantile edges of {column}: {edges}")
    if not edges:
        return F.lit(None).cast("string")
    b, _, _ = edge_bin(F.col(column), edges)
    names = F.array(*[F.lit(x) for x in labels])
    return _at(names, b)


def value_segments(snapshot: DataFrame, column: str = "monetary_180d", labels=SEGMENT_LABELS) -> DataFrame:
    """Label each customer by spend tercile; repeated tercile edges are an error."""
    seg = value_segment_column(snapshot, column, labels)
    return snapshot.select("CustomerID", column, seg.alias("value_segment"))


def _bin_table(spark, edges) -> DataFrame:
    rows = [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double")


def churn_by_bins(binned: DataFrame, edges, label: str = "churn_60d") -> DataFrame:
    """Churn rate and customers per bin; every bin appears, empty ones with n = 0."""
    counts = (
        binned.where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.avg(F.col(label).cast("double")).alias("churn_rate"), F.count(F.lit(1)).alias("n"))
    )
    table = _bin_table(binned.sparkSession, edges)
    # The bin table has one row per bin: a handful of rows.
    return (
        F.broadcast(table)
        .join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            "lower",
            "upper",
            "churn_rate",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def churn_by_recency(snapshot: DataFrame, edges=RECENCY_EDGES) -> DataFrame:
    """Churn rate and customers per fixed recency bin, empty bins included."""
    b, _, _ = fixed_bin(F.col("recency_days"), edges)
    return churn_by_bins(snapshot.select(b.alias("bin"), "churn_60d"), edges)


def churn_by_frequency(snapshot: DataFrame, top: int = 20) -> DataFrame:
    """Churn rate and customers for the ``top`` smallest order counts."""
    return (
        snapshot.groupBy("frequency_180d")
        .agg(F.avg(F.col("churn_60d").cast("double")).alias("churn_rate"), F.count(F.lit(1)).alias("n"))
        .orderBy("frequency_180d")
        .limit(top)
        .select(F.col("frequency_180d").cast("bigint"), "churn_rate", F.col("n").cast("bigint"))
    )


def churn_by_monetary(snapshot: DataFrame, q: int = 10) -> DataFrame:
    """Churn rate and customers per spend decile, empty deciles included."""
    edges = sorted(set(quantile_edges(snapshot, ["monetary_180d"], q)[0]))
    b, _, _ = edge_bin(F.col("monetary_180d"), edges)
    binned = snapshot.select(b.alias("bin"), "churn_60d")
    if len(edges) < 2:
        return _bin_table(snapshot.sparkSession, []).select(
            "bin", "lower", "upper", F.lit(None).cast("double").alias("churn_rate"), F.lit(0).cast("bigint").alias("n")
        )
    return churn_by_bins(binned, edges)


def rfm_segment_matrix(snapshot: DataFrame, q: int = 5) -> DataFrame:
    """Customers and churn rate per pair of a recency bin and an order-count bin.

    Both are equal-frequency bins over the whole snapshot, bin 0 holding the
    smallest values. Pairs without customers appear with a null churn rate.
    A column whose values are all equal has no bins, and then there are no rows.
    """
    columns = {"recency": "recency_days", "frequency": "frequency_180d"}
    edges = {k: sorted(set(e)) for k, e in zip(columns, quantile_edges(snapshot, list(columns.values()), q))}
    bins = {k: edge_bin(F.col(c), edges[k])[0].cast("int").alias(f"{k}_bin") for k, c in columns.items()}
    keys = ["recency_bin", "frequency_bin"]
    counts = (
        snapshot.select(*bins.values(), "churn_60d")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("customers"), F.avg(F.col("churn_60d").cast("double")).alias("churn_rate"))
    )
    pairs = [
        (i, j, *edges["recency"][i : i + 2], *edges["frequency"][j : j + 2])
        for i in range(len(edges["recency"]) - 1)
        for j in range(len(edges["frequency"]) - 1)
    ]
    ddl = "recency_bin int, frequency_bin int, recency_lower double, recency_upper double, frequency_lower double, frequency_upper double"
    # At most q * q pairs.
    return (
        snapshot.sparkSession.createDataFrame(pairs, ddl)
        .join(F.broadcast(counts), keys, "left")
        .withColumn("customers", F.coalesce("customers", F.lit(0)).cast("bigint"))
        .orderBy(*keys)
    )


def approx_churn_by_monetary(snapshot: DataFrame, q: int = 10, accuracy: int = 20000) -> DataFrame:
    """Churn per spend decile with cut points from the quantile sketch.

    Cut points c1..c(q-1) come from one ``percentile_approx`` pass (rank error
    1/accuracy); bin 0 holds values up to c1, bin k values in (c_k, c_(k+1)],
    the last bin values above c(q-1). Only non-empty bins are reported.
    """
    probs = [j / q for j in range(1, q)]
    cuts = snapshot.agg(F.percentile_approx("monetary_180d", probs, accuracy).alias("c")).first()["c"]
    if cuts is None:
        return snapshot.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint, churn_rate double")
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts])
    v = F.col("monetary_180d")
    b = F.size(F.filter(cut_arr, lambda c: c < v))
    lower = F.when(b > 0, F.element_at(cut_arr, F.greatest(b, F.lit(1))))
    upper = F.when(b < len(cuts), F.element_at(cut_arr, F.least(b + 1, F.lit(len(cuts)))))
    return (
        snapshot.where(v.isNotNull())
        .select(b.alias("bin"), lower.alias("lower"), upper.alias("upper"), "churn_60d")
        .groupBy("bin", "lower", "upper")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("churn_60d").cast("double")).alias("churn_rate"))
        .select(F.col("bin").cast("int"), "lower", "upper", F.col("n").cast("bigint"), "churn_rate")
    )

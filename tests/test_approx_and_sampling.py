"""Approximate ranks and percentiles stay within their stated error; samples repeat."""

import os

from pyspark.sql import functions as F

from churnlens.operators import ordering, profiling, scoring
from churnlens.plans.exploration import approx_snapshot_percentiles
from churnlens.plans.landing import sample_values_job
from tests.frames import data_dir


def snap(spark, n=5000):
    return spark.range(n).select(
        F.col("id").alias("CustomerID"),
        (F.col("id") % 181).alias("recency_days"),
        (F.col("id") % 7 + 1).alias("frequency_180d"),
        (F.when(F.col("id") % 4 == 0, F.lit(10.0)).otherwise(F.col("id") * 1.37)).alias("monetary_180d"),
        (F.col("id") * 0.5).alias("aov_180d"),
        (F.col("id") % 2).cast("int").alias("churn_60d"),
    )


def test_approx_ranks_within_bound(spark):
    df = snap(spark)
    exact = scoring.pct_ranks(df, {"e": "monetary_180d", "r": "recency_days"}).select("CustomerID", "e", "r")
    approx = scoring.approx_pct_ranks(df, {"a": "monetary_180d", "b": "recency_days"}).select("CustomerID", "a", "b", "monetary_180d")
    rows = exact.join(approx, "CustomerID").collect()
    assert max(abs(r.e - r.a) for r in rows) <= 0.001
    assert max(abs(r.r - r.b) for r in rows) <= 0.001
    by_value = {}
    for r in rows:
        by_value.setdefault(r.monetary_180d, set()).add(r.a)
    assert all(len(v) == 1 for v in by_value.values())
    ordered = sorted((r.monetary_180d, r.a) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_approx_percentiles_rank_error(spark):
    df = snap(spark)
    out = {r.column_name: r for r in approx_snapshot_percentiles(df).collect()}
    vals = sorted(r.monetary_180d for r in df.select("monetary_180d").collect())
    n = len(vals)
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = out["monetary_180d"][name]
        assert v in set(vals)
        assert sum(x <= v for x in vals) >= (p - 0.001) * n
        assert sum(x >= v for x in vals) >= (1 - p - 0.001) * n


def test_sample_is_repeatable_and_exact_size(spark):
    folder = data_dir("odd")
    a = sorted(map(tuple, sample_values_job(spark, folder).collect()), key=str)
    b = sorted(map(tuple, sample_values_job(spark, folder).collect()), key=str)
    assert a == b
    assert sum(1 for r in a if r[0] == "StockCode") == 20
    assert sum(1 for r in a if r[0] == "InvoiceNo") == 20


def test_sample_depends_on_content_alone(spark, scratch):
    folder = data_dir("odd")
    raw = spark.read.parquet(os.path.join(folder, "invoice_lines.parquet"))
    raw.orderBy(F.col("Description").desc()).repartition(7).write.parquet(os.path.join(scratch, "invoice_lines.parquet"))
    drawn = [sorted(map(tuple, sample_values_job(spark, f).collect()), key=str) for f in (folder, scratch)]
    assert drawn[0] == drawn[1]


def test_top_rows_positions(spark):
    df = snap(spark, 300)
    head = ordering.top_rows(df, [F.col("monetary_180d").desc(), F.col("CustomerID").asc()], 50).collect()
    assert [r.position for r in head] == list(range(1, 51)) or sorted(r.position for r in head) == list(range(1, 51))


def test_approx_spend_deciles_laws(spark):
    from churnlens.operators.binning import approx_churn_by_monetary

    df = snap(spark)
    rows = approx_churn_by_monetary(df).collect()
    vals = sorted(r.monetary_180d for r in df.select("monetary_180d").collect())
    n = len(vals)
    assert sum(r.n for r in rows) == n
    for r in rows:
        inside = [v for v in vals if (r.lower is None or v > r.lower) and (r.upper is None or v <= r.upper)]
        assert len(inside) == r.n
    cuts = sorted({r.upper for r in rows if r.upper is not None})
    for c in cuts:
        assert sum(v <= c for v in vals) >= 0.099 * n


def test_sampled_values_occur_often_enough(spark):
    from collections import Counter

    folder = data_dir("sf0.01")
    drawn = sample_values_job(spark, folder).collect()
    raw = spark.read.parquet(os.path.join(folder, "invoice_lines.parquet"))
    for column in ("StockCode", "InvoiceNo"):
        wanted = Counter(r.value for r in drawn if r.column_name == column)
        have = Counter(r[0] for r in raw.select(column).collect())
        assert all(have[v] >= k for v, k in wanted.items())

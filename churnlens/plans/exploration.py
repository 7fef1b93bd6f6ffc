"""Exploration of the customer snapshot: distributions and churn by segment.

Every job starts from the stored snapshot (see :mod:`churnlens.plans.common`),
so the raw lines are scanned once per job and everything after reads a table
of one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import binning, evaluation, profiling, scoring
from churnlens.plans.common import snapshot

PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.99)
PERCENTILE_NAMES = ("p50", "p75", "p90", "p95", "p99")
RFM_COLUMNS = ("recency_days", "frequency_180d", "monetary_180d", "aov_180d")


def snapshot_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, p50/p75/p90/p95/p99 and max of the RFM columns."""
    return profiling.describe(snapshot(spark, data_dir), RFM_COLUMNS, PERCENTILES, PERCENTILE_NAMES)


def approx_snapshot_percentiles(snap: DataFrame, columns=RFM_COLUMNS, accuracy: int = 20000) -> DataFrame:
    """Percentiles from Spark's quantile sketch: rank error at most 1/accuracy.

    One aggregation pass for all columns; each result is a value of the column.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"_n_{c}"),
            F.percentile_approx(F.col(c).cast("double"), list(PERCENTILES), accuracy).alias(f"_p_{c}"),
        ]
    wide = snap.agg(*aggs)
    parts = ", ".join(f"'{c}', _n_{c}, _p_{c}" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {parts}) as (column_name, count, p)")
    return long.select(
        "column_name",
        F.col("count").cast("bigint"),
        *[F.col("p")[i].alias(nm) for i, nm in enumerate(PERCENTILE_NAMES)],
    )


def approx_snapshot_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM percentiles from the quantile sketch, for snapshots too large for exact ones."""
    return approx_snapshot_percentiles(snapshot(spark, data_dir))


def churn_class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot customers per churn label, most frequent first."""
    return evaluation.class_balance(snapshot(spark, data_dir))


def base_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and the churn base rate of the snapshot."""
    return evaluation.base_rate(snapshot(spark, data_dir))


def recency_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the fixed recency bin and its edges."""
    return binning.recency_bins(snapshot(spark, data_dir))


def spend_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the equal-frequency spend decile and its edges."""
    rows, _ = binning.spend_deciles(snapshot(spark, data_dir))
    return rows


def value_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: low, mid or high spend tercile."""
    return binning.value_segments(snapshot(spark, data_dir))


def churn_by_recency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customers per fixed recency bin, empty bins included."""
    return binning.churn_by_recency(snapshot(spark, data_dir))


def churn_by_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customers for the 20 smallest order counts."""
    return binning.churn_by_frequency(snapshot(spark, data_dir))


def churn_by_monetary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customers per spend decile, empty deciles included."""
    return binning.churn_by_monetary(snapshot(spark, data_dir))


def approx_churn_by_monetary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per spend decile with sketch cut points, for very large snapshots."""
    return binning.approx_churn_by_monetary(snapshot(spark, data_dir))


def churn_segment_report(snap: DataFrame) -> DataFrame:
    """Churn by recency bin, order count and spend decile in one table, with lift."""
    rec = binning.churn_by_recency(snap).select(
        F.lit("recency").alias("dimension"), F.col("bin").cast("bigint").alias("bin"), "lower", "upper", "churn_rate", "n"
    )
    freq = binning.churn_by_frequency(snap).select(
        F.lit("frequency").alias("dimension"),
        F.col("frequency_180d").cast("bigint").alias("bin"),
        F.col("frequency_180d").cast("double").alias("lower"),
        F.col("frequency_180d").cast("double").alias("upper"),
        "churn_rate",
        "n",
    )
    mon = binning.churn_by_monetary(snap).select(
        F.lit("monetary").alias("dimension"), F.col("bin").cast("bigint").alias("bin"), "lower", "upper", "churn_rate", "n"
    )
    rate = snap.agg(F.avg(F.col("churn_60d").cast("double")).alias("r")).first()["r"]
    base = F.lit(rate).cast("double")
    return (
        rec.unionByName(freq)
        .unionByName(mon)
        .withColumn("base_rate", base)
        .withColumn("lift", F.when(base != 0, F.col("churn_rate") / base))
    )


def churn_segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by recency bin, order count and spend decile in one table, with lift."""
    return churn_segment_report(snapshot(spark, data_dir))


def snapshot_explore_report(snap: DataFrame) -> DataFrame:
    """The exploration report as one long table of (section, item, metric, value).

    Sections: class balance, base rate, RFM percentiles, churn by recency bin,
    order count and spend decile, the rule score summary and its lift at K.
    The sections are independent small jobs, submitted from a few threads so
    Spark runs them side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    def rows_of(section, build, item_col, metrics):
        out = []
        for r in build().collect():
            for m in metrics:
                v = r[m]
                out.append((section, str(r[item_col]), m, None if v is None else float(v)))
        return out

    def scored_sections():
        # Ranked once, read by the score summary and the lift table.
        scored = scoring.rule_risk_score(snap).persist()
        try:
            return rows_of(
                "risk_score", lambda: profiling.describe(scored, ["risk_score"]), "column_name",
                ["count", "mean", "std", "min", "q25", "q50", "q75", "max"],
            ) + rows_of("rule_lift", lambda: evaluation.lift_at_k(scored), "K", ["precision", "lift"])
        finally:
            scored.unpersist()

    tasks = [
        lambda: rows_of("class_balance", lambda: evaluation.class_balance(snap), "churn_60d", ["n"]),
        lambda: rows_of(
            "base_rate", lambda: evaluation.base_rate(snap).withColumn("item", F.lit("all")), "item",
            ["n", "churned", "base_rate"],
        ),
        lambda: rows_of(
            "percentiles", lambda: profiling.describe(snap, RFM_COLUMNS, PERCENTILES, PERCENTILE_NAMES),
            "column_name", ["count", "mean", "std", "min", *PERCENTILE_NAMES, "max"],
        ),
        lambda: rows_of(
            "churn_by_segment",
            lambda: churn_segment_report(snap).withColumn("item", F.concat_ws(":", "dimension", "bin")),
            "item", ["lower", "upper", "n", "churn_rate", "lift"],
        ),
        scored_sections,
    ]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        parts = [f.result() for f in [pool.submit(t) for t in tasks]]
    rows = [row for part in parts for row in part]
    # Report rows are a few dozen numbers computed above.
    return snap.sparkSession.createDataFrame(rows, "section string, item string, metric string, value double")


def snapshot_explore_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration report of the snapshot as (section, item, metric, value) rows."""
    return snapshot_explore_report(snapshot(spark, data_dir))


def rfm_segment_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customers per cell of recency quintile and order-count quintile."""
    return binning.rfm_segment_matrix(snapshot(spark, data_dir))

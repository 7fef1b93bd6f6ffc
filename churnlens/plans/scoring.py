"""Rule-based risk scoring jobs and how well the rule ranks churners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators import evaluation, profiling, scoring
from churnlens.operators.policy import target_list
from churnlens.plans.common import snapshot


def scored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot with the rule ranks and risk score."""
    return scoring.rule_risk_score(snapshot(spark, data_dir))


def rfm_percentile_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-averaged percentile ranks of recency, frequency and spend per customer."""
    return scoring.rfm_percentile_ranks(snapshot(spark, data_dir))


def rule_risk_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the three rule ranks, the risk score, the label and spend."""
    return scored_snapshot(spark, data_dir).select(
        "CustomerID", "recency_rank", "frequency_rank", "monetary_rank", "risk_score", "churn_60d", "monetary_180d"
    )


def approx_rule_risk_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule risk score from sketch-based ranks, for snapshots too large for exact ranks."""
    return scoring.approx_rule_risk_score(snapshot(spark, data_dir))


def risk_score_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the rule risk score."""
    return profiling.describe(scored_snapshot(spark, data_dir), ["risk_score"]).drop("column_name")


def retention_target_list_job(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` riskiest customers: the contact list of a campaign of capacity ``k``."""
    return target_list(
        scored_snapshot(spark, data_dir), k, ["CustomerID", "risk_score", "churn_60d", "monetary_180d"]
    )


def precision_at_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churners among the 100 riskiest customers."""
    return evaluation.precision_at_k(scored_snapshot(spark, data_dir), 100)


def rule_lift_at_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and lift of the rule at K = 100, 200, 500 and 1000."""
    return evaluation.lift_at_k(scored_snapshot(spark, data_dir))


def rule_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the rule risk score over the whole snapshot."""
    return evaluation.roc_auc(scored_snapshot(spark, data_dir), "risk_score")


def rule_lift_by_reference_date(backfill: DataFrame, ks=(100, 500)) -> DataFrame:
    """Per reference date: precision and lift of the rule at each K.

    Ranks are taken within each date's customers; the top-K rows per date come
    from a window over (date, risk order) limited to ``max(ks)`` positions.
    """
    long = precision_by_date(scoring.rule_risk_score(backfill, partition_by=["reference_date"]), "risk_score", ks)
    per_date = backfill.groupBy("reference_date").agg(F.avg(F.col("churn_60d").cast("double")).alias("base_rate"))
    # One row per reference date on each side.
    return long.join(per_date, "reference_date").select(
        "reference_date",
        "K",
        "precision",
        F.when(F.col("base_rate") != 0, F.col("precision") / F.col("base_rate")).alias("lift"),
        "base_rate",
    )


def precision_by_date(scored: DataFrame, score: str, ks, groups=("reference_date",)) -> DataFrame:
    """Per reference date (or ``groups``) and K: share of churners among the K highest scores."""
    w = Window.partitionBy(*groups).orderBy(*evaluation.risk_order(score))
    # The filter on the row number lets Spark keep only max(ks) rows per date
    # in each task before the shuffle.
    ranked = scored.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= max(ks))
    churn = F.col("churn_60d").cast("double")
    per_k = ranked.groupBy(*groups).agg(
        *[F.avg(F.when(F.col("_pos") <= k, churn)).alias(f"_p{k}") for k in ks]
    )
    stack = ", ".join(f"{k}, _p{k}" for k in ks)
    return per_k.selectExpr(*groups, f"stack({len(ks)}, {stack}) as (K, precision)")


def rule_weight_backtest(backfill: DataFrame, steps: int = 4, ks=(100, 500)) -> DataFrame:
    """Lift of the rule score over all reference dates, for every choice of its three weights.

    Weights are multiples of ``1 / steps`` that sum to 1. Within a date, ranks are
    multiples of the same fraction, so scores are compared as whole numbers and
    equal scores stay equal. Lifts follow :func:`rule_lift_by_reference_date`; a
    date without churners has none.
    """
    spark, names = backfill.sparkSession, ["recency_weight", "frequency_weight", "monetary_weight"]
    triples = [(i, j, steps - i - j) for i in range(steps + 1) for j in range(steps + 1 - i)]
    ranked = scoring.pct_ranks(
        backfill, {"_r": "recency_days", "_f": "frequency_180d", "_m": "monetary_180d"}, partition_by=["reference_date"]
    )
    # Twice each rank's numerator: high frequency and spend lower the risk.
    risks = [F.col("_r_a"), 2 * F.col("_f_n") - F.col("_f_a"), 2 * F.col("_m_n") - F.col("_m_a")]
    scores = [
        F.struct(*[F.lit(w).alias(n) for w, n in zip(triple, names)], sum(w * r for w, r in zip(triple, risks)).alias("score")) for triple in triples
    ]
    scored = ranked.select("reference_date", "CustomerID", "churn_60d", F.inline(F.array(*scores)))
    per_date = backfill.groupBy("reference_date").agg(F.avg(F.col("churn_60d").cast("double")).alias("base_rate"))
    lifts = precision_by_date(scored, "score", ks, ("reference_date", *names)).join(per_date, "reference_date")
    lift = F.when(F.col("base_rate") != 0, F.col("precision") / F.col("base_rate"))
    found = lifts.groupBy(*names, "K").agg(F.count(lift).alias("dates"), F.avg(lift).alias("mean_lift"), F.min(lift).alias("min_lift"))
    every = spark.createDataFrame([(*triple, k) for triple in triples for k in ks], ", ".join(f"{n} int" for n in names) + ", K int")
    # One row per choice of weights and K.
    joined = every.join(F.broadcast(found), [*names, "K"], "left")
    return joined.select(*[(F.col(n) / steps).alias(n) for n in names], "K", F.coalesce("dates", F.lit(0)).cast("bigint").alias("dates"), "mean_lift", "min_lift")

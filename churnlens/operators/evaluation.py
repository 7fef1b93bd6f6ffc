"""Measuring a churn ranking: base rate, precision and lift at K, ROC AUC.

Top-K steps take the best ``max(K)`` rows once (Spark keeps the best rows per
partition and merges them), so only those rows meet in the final window.
Ties in the score are broken by ``CustomerID`` ascending, which makes the
target list repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.ordering import top_rows, value_ranks

STANDARD_KS = (100, 200, 500, 1000)


def risk_order(score: str = "risk_score", key: str = "CustomerID"):
    """Highest score first, nulls last, then the key ascending."""
    return [F.col(score).desc_nulls_last(), F.col(key).asc()]


def base_rate(df: DataFrame, label: str = "churn_60d") -> DataFrame:
    """One row: customers, churners and their share."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label) == 1, 1)).alias("churned"),
    ).select(
        F.col("n").cast("bigint"),
        F.col("churned").cast("bigint"),
        F.try_divide(F.col("churned").cast("double"), F.col("n").cast("double")).alias("base_rate"),
    )


def class_balance(df: DataFrame, label: str = "churn_60d") -> DataFrame:
    """Rows per label value, most frequent first."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(label).asc())
        .select(F.col(label), F.col("n").cast("bigint"))
    )


def lift_at_k(
    df: DataFrame,
    score: str = "risk_score",
    label: str = "churn_60d",
    ks=STANDARD_KS,
    key: str = "CustomerID",
) -> DataFrame:
    """Precision and lift of the top ``min(K, n)`` rows for each K.

    precision = mean label of the top rows; lift = precision / base rate (null
    when the base rate is 0). When K exceeds the rows, all rows are used.
    """
    ks = sorted(set(int(k) for k in ks))
    spark = df.sparkSession
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("rate")).first()
    n, rate = stats["n"], stats["rate"]
    head = top_rows(df, risk_order(score, key), max(ks))
    # At most max(K) rows: running churner count down the target list.
    head = head.withColumn(
        "_churned",
        F.sum(F.col(label).cast("bigint")).over(
            Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    targets = spark.createDataFrame([(k, min(k, n)) for k in ks], "K int, _take bigint")
    per_k = targets.join(head, targets["_take"] == head["position"], "left")
    precision = F.col("_churned").cast("double") / F.col("_take").cast("double")
    base = F.lit(rate).cast("double")
    return per_k.select(
        F.col("K").cast("int"),
        precision.alias("precision"),
        F.when(base != 0, precision / base).alias("lift"),
        base.alias("base_rate"),
    ).orderBy("K")


def precision_at_k(df: DataFrame, k: int = 100, score: str = "risk_score", label: str = "churn_60d", key: str = "CustomerID") -> DataFrame:
    """One row: K, rows taken (``min(K, n)``), churners among them and their share."""
    head = top_rows(df, risk_order(score, key), k)
    return head.agg(
        F.count(F.lit(1)).alias("n_taken"),
        F.count(F.when(F.col(label) == 1, 1)).alias("churned"),
    ).select(
        F.lit(k).cast("int").alias("K"),
        F.col("n_taken").cast("bigint"),
        F.col("churned").cast("bigint"),
        F.try_divide(F.col("churned").cast("double"), F.col("n_taken").cast("double")).alias("precision"),
    )


def roc_auc(df: DataFrame, score: str, label: str = "churn_60d") -> DataFrame:
    """One row: ROC AUC with ties counting one half, positives and negatives.

    Per distinct score: positives and negatives at it, and negatives strictly
    below it (see :mod:`churnlens.operators.ordering`). AUC = sum over scores of
    ``pos * (neg_below + neg / 2)`` / (P N); null when a class is empty.
    """
    scored = df.where(F.col(score).isNotNull())
    ranked = value_ranks(
        scored,
        [score],
        extra={
            "pos": F.count(F.when(F.col(label) == 1, 1)),
            "neg": F.count(F.when(F.col(label) == 0, 1)),
        },
    )[score]
    pairs = F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2)
    return ranked.agg(
        F.sum(pairs).alias("_wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    ).select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def calibration_table(scored: DataFrame, score: str = "probability", label: str = "churn_60d", q: int = 10) -> DataFrame:
    """Per equal-frequency bin of a predicted probability: mean prediction against observed rate.

    Bin edges are exact interpolated quantiles of the score (repeated edges
    merge bins; a score on an edge takes the lower bin). A calibrated model has
    ``mean_probability`` close to ``churn_rate`` in every bin.
    """
    from churnlens.operators.binning import edge_bin, quantile_edges

    edges = sorted(set(quantile_edges(scored, [score], q)[0]))
    b, lo, hi = edge_bin(F.col(score), edges)
    binned = scored.where(F.col(score).isNotNull()).select(
        b.alias("bin"), lo.alias("lower"), hi.alias("upper"), F.col(score).alias("_s"), F.col(label).alias("_y")
    )
    return (
        binned.groupBy("bin", "lower", "upper")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_s").alias("mean_probability"),
            F.avg(F.col("_y").cast("double")).alias("churn_rate"),
        )
        .select(F.col("bin").cast("int"), "lower", "upper", F.col("n").cast("bigint"), "mean_probability", "churn_rate")
        .orderBy("bin")
    )

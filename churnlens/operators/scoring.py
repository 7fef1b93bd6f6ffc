"""Percentile ranks and the rule-based churn risk score.

``pct(v)`` is the ascending rank of ``v`` with ties given their average
position, divided by the number of non-null values: ``(below + (ties + 1)/2)/n``.
It is kept as the integer pair ``a = 2*below + ties + 1`` and ``n`` (``pct =
a / 2n``) so the risk score, a weighted sum of three ranks, can be formed from
integers and divided once: customers whose exact scores are equal always get
the same double.

The exact ranks come from :mod:`churnlens.operators.ordering` (distinct values
counted by value ranges). :func:`approx_pct_ranks` uses Spark's quantile sketch
instead, where one pass matters more than exact ranks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordering import pct_rank_column, tie_averaged_ranks

RULE_WEIGHTS = (0.5, 0.25, 0.25)


def pct_ranks(df: DataFrame, columns: dict, *, partition_by=()) -> DataFrame:
    """Add tie-averaged percentile ranks: ``{output name: input column}``.

    Adds ``<out>`` (double) and keeps ``<out>_a`` / ``<out>_n`` for exact
    arithmetic; ranks are taken within ``partition_by`` groups.
    """
    return tie_averaged_ranks(df, columns, partition_by=partition_by).withColumns({name: pct_rank_column(name) for name in columns})


def rfm_percentile_ranks(snapshot: DataFrame) -> DataFrame:
    """Recency, frequency and spend percentile ranks per customer."""
    ranked = pct_ranks(
        snapshot,
        {"recency_pct": "recency_days", "frequency_pct": "frequency_180d", "monetary_pct": "monetary_180d"},
    )
    return ranked.select("CustomerID", "recency_pct", "frequency_pct", "monetary_pct")


def _exact_rule_score(r: str, f: str, m: str) -> F.Column:
    """0.5 r + 0.25 (1 - f) + 0.25 (1 - m) from the integer rank pairs.

    With a common n the score is (2 a_r - a_f - a_m + 4 n) / (8 n): one
    correctly rounded division of two exact integers.
    """
    n = F.col(f"{r}_n")
    common = (F.col(f"{f}_n") == n) & (F.col(f"{m}_n") == n)
    num = 2 * F.col(f"{r}_a") - F.col(f"{f}_a") - F.col(f"{m}_a") + 4 * n
    exact = num.cast("double") / (8 * n).cast("double")
    loose = 0.5 * F.col(r) + 0.25 * (1 - F.col(f)) + 0.25 * (1 - F.col(m))
    return F.when(common, exact).otherwise(loose)


def rule_risk_score(
    snapshot: DataFrame,
    *,
    recency: str = "recency_days",
    frequency: str = "frequency_180d",
    monetary: str = "monetary_180d",
    weights=RULE_WEIGHTS,
    partition_by=(),
) -> DataFrame:
    """Add ``recency_rank``, ``frequency_rank``, ``monetary_rank`` and ``risk_score``.

    ``recency_rank = pct(recency)``; the frequency and spend ranks are inverted
    (``1 - pct``) so that higher means riskier for all three. The score is the
    weighted sum; with the default weights it is formed exactly.
    """
    ranked = pct_ranks(
        snapshot,
        {"_r": recency, "_f": frequency, "_m": monetary},
        partition_by=partition_by,
    )
    w_r, w_f, w_m = weights
    if tuple(weights) == RULE_WEIGHTS:
        score = _exact_rule_score("_r", "_f", "_m")
    else:
        score = w_r * F.col("_r") + w_f * (1 - F.col("_f")) + w_m * (1 - F.col("_m"))
    helper = [f"{p}{s}" for p in ("_r", "_f", "_m") for s in ("", "_a", "_n")]
    return ranked.withColumns(
        {
            "recency_rank": F.col("_r"),
            "frequency_rank": 1 - F.col("_f"),
            "monetary_rank": 1 - F.col("_m"),
            "risk_score": score,
        }
    ).drop(*helper)


# Grid size and sketch accuracy of the approximate ranks: the rank error is at
# most 1/(2 * GRID) from the grid plus 1/ACCURACY from the sketch.
APPROX_GRID = 2000
APPROX_ACCURACY = 20000


def approx_pct_ranks(df: DataFrame, columns: dict, *, grid: int = APPROX_GRID, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Percentile ranks within about 1/(2 grid) + 1/accuracy of the exact ones.

    One aggregation pass computes ``grid + 1`` quantiles per column with
    ``percentile_approx``; each value is then placed among them by binary
    search (``Bucketizer``). With ``lo`` grid points below the value and ``hi``
    at or below it, ``(lo + hi - 1) / (2 grid)`` estimates the average share
    rank of the values below and at it; the ``1/(2n)`` of the own position is
    added, and the result clipped to [0, 1]. The estimate is a non-decreasing function of the
    value, so equal values share a rank and order is kept.
    """
    probs = [i / grid for i in range(grid + 1)]
    sketch = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(name) for name, c in columns.items()],
        *[F.count(c).alias(f"_n_{name}") for name, c in columns.items()],
    ).first()
    out = df
    for name, c in columns.items():
        points = sketch[name]
        if points is None:
            out = out.withColumn(name, F.lit(None).cast("double"))
            continue
        distinct = sorted(set(points))
        # Grid points equal to each distinct value, and how many lie at or below it.
        count_at = [points.count(u) for u in distinct]
        at_or_below = []
        total = 0
        for k in count_at:
            total += k
            at_or_below.append(total)
        splits = [float("-inf")] + distinct + [float("inf")]
        bucket_col = f"_bk_{name}"
        bucketed = Bucketizer(
            splits=splits, inputCol=f"_bx_{name}", outputCol=bucket_col, handleInvalid="keep"
        ).transform(out.withColumn(f"_bx_{name}", F.col(c).cast("double")))
        # Bucket j holds distinct[j-1] <= v < distinct[j]; nulls get no bucket.
        j = F.coalesce(F.col(bucket_col).cast("int"), F.lit(0))
        hi_arr = F.array(*[F.lit(v) for v in [0] + at_or_below])
        at_arr = F.array(*[F.lit(v) for v in [0] + count_at])
        dist_arr = F.array(*[F.lit(float(v)) for v in [float("-inf")] + distinct])
        hi = F.element_at(hi_arr, j + 1)
        equal = F.element_at(dist_arr, j + 1) == F.col(f"_bx_{name}")
        lo = hi - F.when(equal, F.element_at(at_arr, j + 1)).otherwise(0)
        est = (lo + hi - 1).cast("double") / (2.0 * grid) + 0.5 / sketch[f"_n_{name}"]
        clipped = F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0))
        out = bucketed.withColumn(name, F.when(F.col(c).isNotNull(), clipped)).drop(bucket_col, f"_bx_{name}")
    return out


def approx_rule_risk_score(snapshot: DataFrame) -> DataFrame:
    """Rule risk score from approximate percentile ranks (within about 0.001)."""
    ranked = approx_pct_ranks(
        snapshot, {"_r": "recency_days", "_f": "frequency_180d", "_m": "monetary_180d"}
    )
    score = 0.5 * F.col("_r") + 0.25 * (1 - F.col("_f")) + 0.25 * (1 - F.col("_m"))
    return ranked.select("CustomerID", score.alias("risk_score"), "churn_60d")

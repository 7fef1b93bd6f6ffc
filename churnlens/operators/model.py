"""Logistic-regression churn model: features, split, scaling, fit and scoring.

* Features: recency, order count, log(1 + spend), log(1 + order value).
* Split: exact, stratified and repeatable. Each class is ordered by a seeded
  64-bit hash of the customer (ties by the customer) and the first rows up to
  the class's validation quota are held out. Counting finds the last of them, so
  nothing is sorted: the others compare with it. The quotas are exact, and the
  choice depends only on the seed and the customers, not on partitioning.
* Scaling: mean and population standard deviation of training rows only.
* Fit: ``0.5 * |w|^2 + C * sum(logloss)`` with an unpenalised intercept, solved
  by MLlib's distributed L-BFGS as ``regParam = 1 / (C * n_train)`` on the
  already-scaled features.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordering import order_statistics

FEATURES = ["recency_days", "frequency_180d", "monetary_180d_log", "aov_180d_log"]
Z_NAMES = {
    "recency_days": "recency_z",
    "frequency_180d": "frequency_z",
    "monetary_180d_log": "monetary_z",
    "aov_180d_log": "aov_z",
}
SEED = 42
TEST_SIZE = 0.3


def model_features(snapshot: DataFrame, keep=()) -> DataFrame:
    """Model input per customer, after the columns ``keep``; rows with any null feature are left out."""
    out = snapshot.select(
        *keep,
        "CustomerID",
        F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency_180d").cast("double").alias("frequency_180d"),
        F.log1p("monetary_180d").alias("monetary_180d_log"),
        F.log1p("aov_180d").alias("aov_180d_log"),
        F.col("churn_60d").cast("int").alias("churn_60d"),
    )
    return out.where(" AND ".join(f"{c} IS NOT NULL" for c in FEATURES))


def validation_quotas(n: int, positives: int, test_size: float = TEST_SIZE) -> tuple[int, int]:
    """(validation rows, validation positives): ceil(test_size n) and the nearest share."""
    n_val = math.ceil(Fraction(str(test_size)) * n)
    if n == 0:
        return 0, 0
    pos_val = math.floor(n_val * positives / n + 0.5)
    pos_val = min(pos_val, positives, n_val)
    pos_val = max(pos_val, n_val - (n - positives))
    return n_val, pos_val


def stratified_split(features: DataFrame, label: str = "churn_60d", test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' or 'validation') keeping the class ratio."""
    stats = features.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    n_val, p_val = validation_quotas(stats["n"], stats["p"], test_size)
    quotas = {name: quota for name, quota in (("1", p_val), ("0", n_val - p_val)) if quota}
    positive = F.when(F.col(label) == 1, "1").otherwise("0")
    keyed = features.withColumns({"_h": F.xxhash64(F.lit(seed), F.col("CustomerID")), "_class": positive})
    # Doubles hold the upper 53 bits of the hash exactly.
    upper = F.shiftright("_h", 11).cast("double")
    classes = {name: F.when(F.col("_class") == name, upper) for name in quotas}
    last = order_statistics(keyed, classes, lambda name, _: [quotas[name] - 1])
    bits = {name: values[quotas[name] - 1] for name, (_, values) in last.items()}
    cut = F.coalesce(*[F.when(F.col("_class") == name, F.lit(value)) for name, value in bits.items()], F.lit(-math.inf))
    # Hardly ever do several customers share these bits; then the rest of the hash decides.
    tied = F.collect_list(F.when(upper == cut, F.struct("_h", "CustomerID"))).alias("tied")
    held_out = F.lit(False)
    for row in keyed.where(upper <= cut).groupBy("_class").agg(F.count_if(upper < cut).alias("below"), tied).collect():
        h, customer = sorted(row.tied)[quotas[row._class] - row.below - 1]
        first = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col("CustomerID") <= customer))
        held_out = held_out | ((F.col("_class") == row._class) & first)
    return keyed.withColumn("split", F.when(held_out, "validation").otherwise("train")).drop("_h", "_class")


def scaling(train: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation (1 when it is 0) of each feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"_mean_{f}"), F.stddev_pop(f).alias(f"_sd_{f}")]
    stats = train.agg(*aggs).first()
    return {f: (stats[f"_mean_{f}"], stats[f"_sd_{f}"] or 1.0) for f in features}


def scaled(rows: DataFrame, by: dict[str, tuple[float, float]], names=Z_NAMES) -> DataFrame:
    """Add z = (x - mean) / sd for each feature of ``by``."""
    return rows.withColumns({names[f]: (F.col(f) - F.lit(mean)) / F.lit(sd) for f, (mean, sd) in by.items()})


def standardize(split: DataFrame, features=FEATURES, names=Z_NAMES) -> DataFrame:
    """Scale all rows by the training rows' mean and population deviation."""
    return scaled(split, scaling(split.where(F.col("split") == "train"), features), names)


def fit_on_all(train: DataFrame, label: str = "churn_60d") -> dict | None:
    """Fit on every row of ``train``: coefficients on the unscaled features.

    Returns ``{"intercept": b, feature: w, ...}``, or None unless both classes
    occur. The fit itself runs on scaled features; scaling is folded into the
    coefficients afterwards.
    """
    if train.select(label).where(F.col(label).isNotNull()).distinct().count() < 2:
        return None
    by = scaling(train)
    intercept, weights = fit_logistic(scaled(train, by), [Z_NAMES[f] for f in by], label)
    out = {f: w / sd for w, (f, (_, sd)) in zip(weights, by.items())}
    return {"intercept": intercept - sum(out[f] * mean for f, (mean, _) in by.items())} | out


def fit_logistic(train: DataFrame, z_cols, label: str = "churn_60d", c: float = 1.0, max_iter: int = 1000, tol: float = 1e-10):
    """Fit the L2-penalised logistic regression; returns (intercept, coefficients)."""
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembled = VectorAssembler(inputCols=list(z_cols), outputCol="_features").transform(train)
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(assembled.withColumn("_label", F.col(label).cast("double")))
    return float(model.intercept), [float(w) for w in model.coefficients]


def probability(intercept: float, coefficients, z_cols) -> F.Column:
    """1 / (1 + exp(-s)) with s = intercept + sum(w z), kept above 0 and below 1."""
    s = F.lit(intercept)
    for w, z in zip(coefficients, z_cols):
        s = s + F.lit(w) * F.col(z)
    return _logistic(s)


def _logistic(s: F.Column) -> F.Column:
    # Beyond +-36 a double would round the upper end to exactly 1; far below, to exactly 0.
    return 1.0 / (1.0 + F.exp(-F.greatest(F.least(s, F.lit(36.0)), F.lit(-700.0))))

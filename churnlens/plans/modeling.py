"""Churn model jobs: features, split, scaling, fit, scoring and comparison with the rule."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import day_of
from churnlens.operators import evaluation, model, scoring
from churnlens.operators.snapshot import HORIZON_DAYS, snapshots
from churnlens.plans.common import clean_lines, snapshot
from churnlens.plans.scoring import precision_by_date
from churnlens.plans.snapshots import snapshot_backfill_job
from churnlens.sources.storage import ensure_checkpoint_dir, folder_root, read_stored, write_partitioned

Z_COLS = [model.Z_NAMES[f] for f in model.FEATURES]


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of the stored snapshot."""
    return model.model_features(snapshot(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with the exact stratified 70/30 split."""
    return model.stratified_split(features(spark, data_dir))


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and scaled model rows, checkpointed to the shared folder.

    The fit, the predictions and the rule comparison all read these rows; the
    checkpoint computes the split and scaling once and cuts the lineage.
    """
    ensure_checkpoint_dir(spark)
    return model.standardize(split(spark, data_dir)).checkpoint(eager=True)


def fitted(std: DataFrame):
    """Intercept and coefficients fitted on the training rows."""
    return model.fit_logistic(std.where(F.col("split") == "train"), Z_COLS)


def predictions(std: DataFrame) -> DataFrame:
    """Model rows with the fitted churn probability."""
    intercept, coefs = fitted(std)
    return std.withColumn("probability", model.probability(intercept, coefs, Z_COLS))


def model_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input per customer: recency, order count, log spend, log order value, label."""
    return features(spark, data_dir)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split of model customers keeping the churn ratio."""
    return split(spark, data_dir).select("CustomerID", "churn_60d", "split")


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features scaled with training mean and population deviation."""
    return standardized(spark, data_dir).select("CustomerID", "split", "churn_60d", *Z_COLS)


def fit_churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one coefficient per standardized feature."""
    intercept, coefs = fitted(standardized(spark, data_dir))
    rows = [("intercept", intercept)] + list(zip(model.FEATURES, coefs))
    # Five coefficients of the fitted model.
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every model customer from the fitted regression."""
    return predictions(standardized(spark, data_dir)).select("CustomerID", "split", "churn_60d", "probability")


def model_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the model's probability on validation customers."""
    pred = predictions(standardized(spark, data_dir)).where(F.col("split") == "validation")
    return evaluation.roc_auc(pred, "probability")


def holdout_rule_score(split_rows: DataFrame) -> DataFrame:
    """Rule risk score with ranks recomputed inside the validation rows."""
    val = split_rows.where(F.col("split") == "validation")
    scored = scoring.rule_risk_score(val, monetary="monetary_180d_log")
    return scored.select("CustomerID", "churn_60d", "risk_score")


def holdout_rule_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule risk score with ranks taken inside the validation customers."""
    return holdout_rule_score(split(spark, data_dir))


def model_vs_rule(std: DataFrame, ks=evaluation.STANDARD_KS) -> DataFrame:
    """Precision and lift at K of the model and the rule on the same validation rows."""
    pred = predictions(std).where(F.col("split") == "validation")
    model_rows = evaluation.lift_at_k(pred, "probability", ks=ks).withColumn("scorer", F.lit("model"))
    rule_rows = evaluation.lift_at_k(holdout_rule_score(std), "risk_score", ks=ks).withColumn("scorer", F.lit("rule"))
    return model_rows.unionByName(rule_rows).select("scorer", "K", "precision", "lift", "base_rate")


def model_vs_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and lift at K of the model and of the rule on the same validation rows."""
    return model_vs_rule(standardized(spark, data_dir))


def model_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decile of predicted churn probability on validation customers: mean prediction and observed churn."""
    pred = predictions(standardized(spark, data_dir)).where(F.col("split") == "validation")
    return evaluation.calibration_table(pred, "probability")


def model_lift_by_reference_date(backfill: DataFrame, ks=evaluation.STANDARD_KS) -> DataFrame:
    """Precision and lift at K of the model and the rule, each month scored by an earlier month's model.

    A month's model comes from the latest month whose label window had ended by
    then. Months without such a predecessor give no rows; the model's columns
    are null where its training month holds one class only.
    """
    spark = backfill.sparkSession
    # One row per month.
    dates = sorted(r[0] for r in backfill.select("reference_date").distinct().collect())
    rows = backfill.select("reference_date", "CustomerID", "recency_days", "frequency_180d", "monetary_180d", "aov_180d", "churn_60d")
    trained_on = {s: max((t for t in dates if t + dt.timedelta(days=HORIZON_DAYS) <= s), default=None) for s in dates}
    fits = {t: model.fit_on_all(model.model_features(rows.where(F.col("reference_date") == F.lit(t)))) for t in set(trained_on.values()) - {None}}
    terms = ["intercept", *model.FEATURES]
    table = [(s, t, *((fits[t] or {}).get(x) for x in terms)) for s, t in trained_on.items() if t]
    models = spark.createDataFrame(table, "reference_date date, trained_on date, " + ", ".join(f"w_{x} double" for x in terms))
    inputs = model.model_features(rows, keep=["reference_date"]).join(F.broadcast(models), "reference_date")
    log_odds = F.col("w_intercept")
    for f in model.FEATURES:
        log_odds = log_odds + F.col(f"w_{f}") * F.col(f)
    inputs = inputs.withColumn("log_odds", log_odds)
    rule = scoring.rule_risk_score(inputs, monetary="monetary_180d_log", partition_by=["reference_date"])
    by_model = precision_by_date(inputs.where(F.col("log_odds").isNotNull()), "log_odds", ks)
    base = inputs.groupBy("reference_date", "trained_on").agg(F.avg(F.col("churn_60d").cast("double")).alias("base_rate"))

    def lift(precision: str):
        return F.when(F.col("base_rate") != 0, F.col(precision) / F.col("base_rate"))

    # A few rows per month on each side.
    return (
        precision_by_date(rule, "risk_score", ks)
        .withColumnRenamed("precision", "rule_precision")
        .join(base, "reference_date")
        .join(by_model.withColumnRenamed("precision", "model_precision"), ["reference_date", "K"], "left")
        .select(
            "reference_date", "K", "trained_on", "base_rate",
            "model_precision", lift("model_precision").alias("model_lift"),
            "rule_precision", lift("rule_precision").alias("rule_lift"),
        )
    )


def model_lift_by_reference_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on one month ranks a later month's churners, against the rule."""
    return model_lift_by_reference_date(snapshot_backfill_job(spark, data_dir))


def score_current_customers(clean: DataFrame, labelled: DataFrame, last_day: dt.date) -> DataFrame:
    """Rule score and churn probability of everyone active in the lookback up to ``last_day``.

    The model is fitted on all rows of the ``labelled`` snapshot. The probability
    is null for customers without an order number, and for all when the snapshot
    holds one class only.
    """
    current = scoring.rule_risk_score(snapshots(clean, [last_day], horizon_days=0))
    fit = model.fit_on_all(model.model_features(labelled))
    logs = current.withColumns({"monetary_180d_log": F.log1p("monetary_180d"), "aov_180d_log": F.log1p("aov_180d")})
    chance = model.probability(fit["intercept"], [fit[f] for f in model.FEATURES], model.FEATURES) if fit else F.lit(None).cast("double")
    return logs.select(
        "CustomerID", "recency_days", "frequency_180d", "monetary_180d", "risk_score",
        F.when(F.col("frequency_180d") > 0, chance).alias("churn_probability"), "reference_date",
    )


def score_current_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of today's customers, stored per last day of data; a rerun replaces only its own day."""
    clean = clean_lines(spark, data_dir)
    last_day = clean.agg(F.max(day_of("InvoiceDate"))).first()[0]
    if last_day is None:
        raise ValueError("no clean line has an invoice date")
    scores = score_current_customers(clean, snapshot(spark, data_dir), last_day)
    path = posixpath.join(folder_root(spark, data_dir), "scores", "current_customers")
    write_partitioned(scores, path, "reference_date")
    return read_stored(spark, path, scores.schema).where(F.col("reference_date") == F.lit(last_day)).select(*scores.columns)

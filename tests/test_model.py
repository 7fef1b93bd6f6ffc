"""Split, scaling and logistic fit on a planted-signal snapshot made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation, model, ordering


def planted(n=2000, seed=7):
    rng = np.random.default_rng(seed)
    rec = rng.integers(0, 181, n)
    freq = rng.integers(1, 12, n)
    spend = rng.gamma(2.0, 300.0, n) + 1
    s = -1.0 + 0.02 * rec - 0.3 * freq - 0.2 * np.log1p(spend) + 1.0
    p = 1 / (1 + np.exp(-s))
    y = (rng.random(n) < p).astype(int)
    return [
        (int(i), int(r), int(f), float(m), float(m / f), int(c))
        for i, r, f, m, c in zip(range(1, n + 1), rec, freq, spend, y)
    ]


@pytest.fixture()
def snap(spark):
    return spark.createDataFrame(
        planted(),
        "CustomerID bigint, recency_days bigint, frequency_180d bigint, monetary_180d double, aov_180d double, churn_60d int",
    )


def test_quotas():
    assert model.validation_quotas(100, 30) == (30, 9)
    assert model.validation_quotas(10, 3) == (3, 1)
    n_val, p_val = model.validation_quotas(731, 591)
    assert n_val == math.ceil(0.3 * 731) and abs(p_val - n_val * 591 / 731) < 1


@pytest.mark.parametrize("listed", [8192, 4], ids=["usual", "few-values-listed"])
def test_split_is_exact_stratified_and_repeatable(spark, snap, listed, monkeypatch):
    monkeypatch.setattr(ordering, "LISTED", listed)
    feats = model.model_features(snap)
    a = model.stratified_split(feats)
    b = model.stratified_split(feats.repartition(7).orderBy(F.rand(1)))
    n = feats.count()
    p = feats.where("churn_60d = 1").count()
    val = a.where("split = 'validation'")
    assert a.count() == n and a.select("CustomerID").distinct().count() == n
    assert {r.split for r in a.select("split").distinct().collect()} == {"train", "validation"}
    assert val.count() == math.ceil(0.3 * n)
    assert abs(val.where("churn_60d = 1").count() - math.ceil(0.3 * n) * p / n) < 1
    assert sorted(tuple(r) for r in a.select("CustomerID", "split").collect()) == sorted(
        tuple(r) for r in b.select("CustomerID", "split").collect()
    )


def newton(x, y, c=1.0, iters=50):
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + pen @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    return w


def test_fit_matches_newton_and_separates(spark, snap):
    std = model.standardize(model.stratified_split(model.model_features(snap)))
    zc = [model.Z_NAMES[f] for f in model.FEATURES]
    train = std.where("split = 'train'")
    intercept, coefs = model.fit_logistic(train, zc)
    rows = train.select(*zc, "churn_60d").collect()
    x = np.array([[r[c] for c in zc] for r in rows])
    y = np.array([r.churn_60d for r in rows], dtype=float)
    ref = newton(x, y)
    assert np.allclose([intercept, *coefs], ref, rtol=1e-4, atol=1e-6)
    # Training z values are centred with unit population spread.
    assert abs(x.mean(axis=0)).max() < 1e-9 and np.allclose(x.std(axis=0), 1.0)
    pred = std.withColumn("probability", model.probability(intercept, coefs, zc))
    auc = evaluation.roc_auc(pred.where("split = 'validation'"), "probability").first().auc
    assert auc > 0.6


def test_fit_job_matches_newton_on_shipped_tables(spark):
    from churnlens.plans import modeling
    from tests.frames import data_dir

    folder = data_dir("sf0.01")
    std = modeling.standardize_features_job(spark, folder)
    zc = modeling.Z_COLS
    rows = std.where("split = 'train'").select(*zc, "churn_60d").collect()
    x = np.array([[r[c] for c in zc] for r in rows])
    y = np.array([r.churn_60d for r in rows], dtype=float)
    ref = newton(x, y)
    got = {r.term: r.coefficient for r in modeling.fit_churn_model_job(spark, folder).collect()}
    mine = [got["intercept"]] + [got[f] for f in model.FEATURES]
    assert np.allclose(mine, ref, rtol=1e-4, atol=1e-6)
    pred = modeling.predict_churn_job(spark, folder).collect()
    assert all(0 < r.probability < 1 for r in pred)


def test_model_vs_rule_and_auc_laws(spark):
    from churnlens.plans import modeling
    from tests.frames import data_dir

    folder = data_dir("odd")
    n = modeling.model_features_job(spark, folder).count()
    auc = modeling.model_roc_auc_job(spark, folder).first()
    n_val = math.ceil(0.3 * n)
    assert auc.positives + auc.negatives == n_val
    rows = modeling.model_vs_rule_job(spark, folder).collect()
    assert sorted((r.scorer, r.K) for r in rows) == sorted((s, k) for s in ("model", "rule") for k in (100, 200, 500, 1000))
    assert len({r.base_rate for r in rows}) == 1
    for r in rows:
        if r.K >= n_val:
            assert r.precision == pytest.approx(r.base_rate) and r.lift == pytest.approx(1.0)
    holdout = modeling.holdout_rule_score_job(spark, folder)
    assert holdout.count() == n_val


def test_predictions_and_holdout_scores_agree_with_pandas(spark):
    from churnlens.plans import modeling
    from tests.frames import data_dir

    folder = data_dir("sf0.01")
    std = modeling.standardize_features_job(spark, folder).toPandas().set_index("CustomerID")
    coef = {r.term: r.coefficient for r in modeling.fit_churn_model_job(spark, folder).collect()}
    pred = modeling.predict_churn_job(spark, folder).toPandas().set_index("CustomerID")
    s = coef["intercept"] + sum(coef[f] * std[model.Z_NAMES[f]] for f in model.FEATURES)
    assert np.allclose(pred.loc[std.index, "probability"], 1 / (1 + np.exp(-s)), rtol=1e-12)

    feats = modeling.model_features_job(spark, folder).toPandas().set_index("CustomerID")
    split = modeling.stratified_split_job(spark, folder).toPandas().set_index("CustomerID")
    val = feats[split.loc[feats.index, "split"] == "validation"]
    want = (
        0.5 * val.recency_days.rank(pct=True)
        + 0.25 * (1 - val.frequency_180d.rank(pct=True))
        + 0.25 * (1 - val.monetary_180d_log.rank(pct=True))
    )
    got = modeling.holdout_rule_score_job(spark, folder).toPandas().set_index("CustomerID").risk_score
    assert set(got.index) == set(val.index)
    assert np.allclose(got.loc[val.index], want, atol=1e-12)


def test_calibration_laws(spark):
    from churnlens.plans import modeling
    from tests.frames import data_dir

    folder = data_dir("sf0.01")
    rows = modeling.model_calibration_job(spark, folder).collect()
    val = modeling.predict_churn_job(spark, folder).where("split = 'validation'").collect()
    assert sum(r.n for r in rows) == len(val)
    for r in rows:
        assert r.lower - 1e-12 <= r.mean_probability <= r.upper + 1e-12
        assert 0.0 <= r.churn_rate <= 1.0
    assert sum(r.n * r.churn_rate for r in rows) == pytest.approx(sum(r.churn_60d for r in val))

"""On a real snapshot, results do not depend on how rows are spread over partitions, nor on the number of value ranges."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import binning, evaluation, model, ordering, scoring
from churnlens.plans.common import snapshot
from tests.frames import data_dir


@pytest.fixture(scope="module")
def snap(spark):
    return snapshot(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def spread(snap):
    return snap.repartition(37)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rule_score(snap, spread, monkeypatch):
    cols = ["CustomerID", "recency_rank", "frequency_rank", "monetary_rank", "risk_score"]
    usual = rows(scoring.rule_risk_score(snap).select(*cols))
    monkeypatch.setitem(ordering.tie_averaged_ranks.__kwdefaults__, "ranges", 3)
    assert rows(scoring.rule_risk_score(spread).select(*cols)) == usual


def test_running_total(snap, spread):
    def total(df, **kw):
        scored = scoring.rule_risk_score(df).withColumn("EV", F.col("risk_score") * F.col("monetary_180d") - 5)
        return rows(ordering.running_total(scored, -F.col("risk_score"), "CustomerID", "EV", **kw).select("position", "CustomerID", "total"))

    assert total(snap) == total(spread, ranges=3)


def test_split_auc_and_edges(snap, spread, monkeypatch):
    found = []
    for df in (snap, spread):
        split = model.stratified_split(model.model_features(df)).select("CustomerID", "split")
        edges = binning.quantile_edges(df, ["monetary_180d", "recency_days"], 10)
        found.append((rows(split), evaluation.roc_auc(df, "monetary_180d").first(), edges))
        monkeypatch.setattr(ordering, "LISTED", 5)
    assert found[0] == found[1]


def test_grouped_ranks(spark):
    from churnlens.plans.snapshots import snapshot_backfill_job

    back = snapshot_backfill_job(spark, data_dir("sf0.01"))
    together = scoring.rule_risk_score(back, partition_by=["reference_date"]).select("reference_date", "CustomerID", "risk_score")
    dates = [r[0] for r in back.select("reference_date").distinct().orderBy("reference_date").collect()]
    for date in (dates[0], dates[-1]):
        alone = scoring.rule_risk_score(back.where(F.col("reference_date") == date)).select("reference_date", "CustomerID", "risk_score")
        assert rows(together.where(F.col("reference_date") == date)) == rows(alone)

"""Snapshot, rule score, ranking metrics and policy value on a hand-computed case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import binning, evaluation, policy, scoring, snapshot

# (CustomerID, InvoiceNo, InvoiceDate, line_amount): the last day is 2011-12-09,
# so the reference date is 2011-10-10 and the lookback starts 2011-04-13.
LINES = [
    (1, "A", dt.datetime(2011, 4, 13, 0, 0), 10.0),
    (1, "B", dt.datetime(2011, 10, 10, 23, 59), 20.0),
    (1, "B", dt.datetime(2011, 10, 10, 23, 59), 5.0),
    (1, "D", dt.datetime(2011, 12, 9, 12, 0), 1.0),
    (2, "E", dt.datetime(2011, 4, 12, 23, 59), 99.0),
    (3, "F", dt.datetime(2011, 4, 13, 8, 0), 40.0),
    (4, "G", dt.datetime(2011, 10, 11, 0, 0), 50.0),
    (5, "H", dt.datetime(2011, 10, 3, 9, 0), 10.0),
    (5, "I", dt.datetime(2011, 10, 3, 15, 0), 30.0),
    (5, "J", dt.datetime(2011, 10, 11, 0, 0), 2.0),
    (6, None, dt.datetime(2011, 10, 2, 10, 0), 8.0),
]

# CustomerID -> recency, frequency, monetary, active days, order value, churn, score, uniform EV.
EXPECTED = {
    6: (8, 0, 8.0, 1, None, 1, 0.75, -4.4),
    3: (180, 1, 40.0, 1, 40.0, 1, 0.65625, -2.375),
    5: (7, 2, 40.0, 1, 20.0, 0, 0.3125, -3.75),
    1: (0, 2, 35.0, 2, 17.5, 0, 0.28125, -4.015625),
}


@pytest.fixture()
def clean(spark):
    return spark.createDataFrame(
        LINES, "CustomerID bigint, InvoiceNo string, InvoiceDate timestamp_ntz, line_amount double"
    )


@pytest.fixture()
def policies(spark):
    return spark.createDataFrame(
        [("uniform", None, 5.0, 0.10), ("segmented", "low", 5.0, 0.05),
         ("segmented", "mid", 5.0, 0.10), ("segmented", "high", 10.0, 0.30),
         ("segmented", "high", 10.0, 0.30)],
        "policy string, value_segment string, cost double, uplift double",
    )


def test_reference_date_and_snapshot(spark, clean):
    assert snapshot.pick_reference_date(clean) == dt.date(2011, 10, 10)
    rows = {r.CustomerID: r for r in snapshot.customer_snapshot(clean).collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (rec, freq, mon, days, aov, churn, _, _) in EXPECTED.items():
        r = rows[cid]
        assert (r.recency_days, r.frequency_180d, r.monetary_180d, r.days_active_180d, r.churn_60d) == (
            rec, freq, mon, days, churn)
        assert r.aov_180d == aov
        assert r.reference_date == dt.date(2011, 10, 10)


def test_multi_date_pass_equals_single_runs(spark, clean):
    refs = [dt.date(2011, 8, 1), dt.date(2011, 10, 10)]
    together = snapshot.snapshots(clean, refs)
    for ref in refs:
        one = sorted(tuple(r) for r in snapshot.snapshots(clean, [ref]).collect())
        part = sorted(tuple(r) for r in together.where(F.col("reference_date") == ref).collect())
        assert one == part


def test_rule_score_metrics_and_value(spark, clean, policies):
    snap = snapshot.customer_snapshot(clean)
    scored = scoring.rule_risk_score(snap)
    got = {r.CustomerID: r.risk_score for r in scored.collect()}
    assert got == {cid: e[6] for cid, e in EXPECTED.items()}
    lift = {r.K: r for r in evaluation.lift_at_k(scored, ks=(2, 100)).collect()}
    assert (lift[2].precision, lift[2].lift) == (1.0, 2.0)
    assert (lift[100].precision, lift[100].lift) == (0.5, 1.0)
    assert evaluation.roc_auc(scored, "risk_score").first().auc == 1.0
    valued = policy.uniform_ev(scored, policies)
    ev = {r.CustomerID: r.EV for r in valued.collect()}
    for cid, e in EXPECTED.items():
        assert ev[cid] == pytest.approx(e[7])
    running = policy.ev_running_total(valued).orderBy("position").collect()
    assert [r.CustomerID for r in running] == [6, 3, 5, 1]
    assert running[-1].cum_EV == pytest.approx(-14.540625)
    assert policy.ev_curve(valued).count() == 0
    with pytest.raises(ValueError, match="repeated"):
        binning.value_segments(snap)


def test_segmented_value(spark, policies):
    scored = spark.createDataFrame(
        [(1, 0.5, 100.0, "low"), (2, 0.5, 100.0, "mid"), (3, 0.5, 100.0, "high")],
        "CustomerID bigint, risk_score double, monetary_180d double, value_segment string",
    )
    ev = {r.CustomerID: r.EV_segmented for r in policy.segmented_ev(scored, policies).collect()}
    assert ev == pytest.approx({1: -2.5, 2: 0.0, 3: 5.0})
    bad = scored.withColumn("value_segment", F.lit("vip"))
    with pytest.raises(Exception, match="no segmented policy"):
        policy.segmented_ev(bad, policies).collect()


def test_backfill_skips_complete_dates(spark, clean, scratch):
    from churnlens.plans.snapshots import backfill_snapshots

    first, second = dt.date(2011, 8, 1), dt.date(2011, 10, 10)
    out = backfill_snapshots(spark, clean, [first], scratch)
    before = sorted(tuple(r) for r in out.collect())
    # New lines arrive; a restart builds only the missing date and keeps the complete one.
    more = clean.unionByName(
        spark.createDataFrame([(9, "Z", dt.datetime(2011, 7, 1, 9, 0), 70.0)], clean.schema)
    )
    out = backfill_snapshots(spark, more, [first, second], scratch)
    got = out.collect()
    assert sorted(tuple(r) for r in got if r.reference_date == first) == before
    assert {r.CustomerID for r in got if r.reference_date == second} == {1, 3, 5, 6, 9}


def test_backfill_rebuilds_one_date_only(spark, clean, scratch):
    from churnlens.plans.snapshots import backfill_snapshots

    first, second = dt.date(2011, 8, 1), dt.date(2011, 10, 10)
    backfill_snapshots(spark, clean, [first, second], scratch)
    more = clean.unionByName(
        spark.createDataFrame([(9, "Z", dt.datetime(2011, 7, 1, 9, 0), 70.0)], clean.schema)
    )
    out = backfill_snapshots(spark, more, [first, second], scratch, rebuild=[second]).collect()
    assert 9 in {r.CustomerID for r in out if r.reference_date == second}
    assert 9 not in {r.CustomerID for r in out if r.reference_date == first}


def test_lines_after_the_reference_date_change_only_the_label(spark, clean):
    ref = dt.date(2011, 10, 10)
    base = {r.CustomerID: r for r in snapshot.customer_snapshot(clean, ref).collect()}
    # A purchase by customer 3 in the label window, and one far after it.
    later = clean.unionByName(
        spark.createDataFrame(
            [(3, "K", dt.datetime(2011, 11, 1, 9, 0), 5.0), (3, "L", dt.datetime(2012, 6, 1, 9, 0), 5.0)],
            clean.schema,
        )
    )
    after = {r.CustomerID: r for r in snapshot.customer_snapshot(later, ref).collect()}
    assert set(after) == set(base)
    for cid, r in base.items():
        a = after[cid]
        assert (a.recency_days, a.frequency_180d, a.monetary_180d, a.days_active_180d) == (
            r.recency_days, r.frequency_180d, r.monetary_180d, r.days_active_180d)
        assert a.churn_60d == (0 if cid == 3 else r.churn_60d)
    # Row order and partitioning change nothing.
    shuffled = {r.CustomerID: tuple(r) for r in snapshot.customer_snapshot(clean.repartition(5), ref).collect()}
    assert shuffled == {cid: tuple(r) for cid, r in base.items()}

"""Measured campaign uplift, the backtest of rule weights, and the search for the last clean day."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import policy, snapshot
from churnlens.plans import campaigns, scoring, snapshots
from churnlens.plans.common import clean_lines
from churnlens.sources.tables import read_contacts, read_policies
from tests.frames import data_dir


def day(d, month=1):
    return dt.date(2024, month, d)


def test_uplift_by_hand(spark):
    contacts = [
        # Contacted: customer 1 comes back on the last day that counts, 2 on the campaign day alone.
        (1, day(1), "uniform", None, False), (2, day(1), "uniform", None, False), (2, day(1), "uniform", None, False),
        (3, day(1), "uniform", None, True), (4, day(1), "uniform", None, True), (5, day(1), "uniform", None, True), (6, day(1), "uniform", None, True),
        # The same customer on another day is another selection; its span ends after the last clean day.
        (1, day(2), "uniform", None, False),
        (1, day(1), "segmented", "low", False), (7, day(1), "segmented", "high", True), (6, day(1), "segmented", "high", False), (1, day(1), "other", "low", True),
    ]
    lines = [(1, day(1, 3)), (2, day(1)), (6, day(5)), (6, day(5)), (7, day(9))]
    rows = policy.measured_uplift(
        spark.createDataFrame(contacts, "CustomerID long, contacted_on date, policy string, value_segment string, held_out boolean"),
        spark.createDataFrame([(c, dt.datetime.combine(d, dt.time(23, 59))) for c, d in lines], "CustomerID long, InvoiceDate timestamp_ntz"),
        spark.createDataFrame([("uniform", None, 5.0, 0.1), ("segmented", "low", 5.0, 0.05), ("segmented", "low", 5.0, 0.05)], "policy string, value_segment string, cost double, uplift double"),
        day(1, 3),
    ).collect()
    assert {tuple(r) for r in rows} == {
        ("uniform", None, 2, 4, 0.5, 0.75, 1 - 0.5 / 0.75, 0.1),
        ("segmented", "low", 1, 0, 0.0, None, None, 0.05),
        ("segmented", "high", 1, 1, 0.0, 0.0, None, None),
        ("other", "low", 0, 1, None, 0.0, None, None),
    }


def test_uplift_matches_pandas(spark):
    folder = data_dir("sf0.01")
    got = campaigns.campaign_uplift_job(spark, folder).toPandas()
    contacts = read_contacts(spark, folder).toPandas().drop_duplicates(["CustomerID", "contacted_on", "policy"])
    lines = clean_lines(spark, folder).select("CustomerID", F.to_date("InvoiceDate").alias("d")).toPandas()
    days = lines.groupby("CustomerID")["d"].agg(set).to_dict()
    span = [dt.timedelta(days=i) for i in range(1, 61)]
    contacts = contacts[contacts.contacted_on + span[-1] <= lines.d.dropna().max()]
    contacts["churned"] = [not any(on + s in days.get(c, ()) for s in span) for c, on in zip(contacts.CustomerID, contacts.contacted_on)]
    assert len(got) == 4
    for r in got.itertuples():
        own = contacts[(contacts.policy == r.policy) & ((contacts.value_segment == r.value_segment) | (contacts.value_segment.isna() & pd.isna(r.value_segment)))]
        told, held = own[~own.held_out].churned, own[own.held_out].churned
        assert (r.contacted, r.held_out) == (len(told), len(held))
        assert r.contacted_churn_rate == pytest.approx(told.mean()) and r.held_out_churn_rate == pytest.approx(held.mean())
    policies = {(r.policy, r.value_segment): r.uplift for r in read_policies(spark, folder).collect()}
    assert {r.assumed_uplift for r in got.itertuples()} == set(policies.values())


def test_weight_backtest_by_hand_with_ties(spark):
    # Two customers tie in every rank; the smaller number comes first, and churned.
    rows = [(day(1), 1, 9, 1, 5.0, 1), (day(1), 2, 9, 1, 5.0, 0), (day(1), 3, 1, 7, 9.0, 0), (day(2), 1, 3, 1, 1.0, 0)]
    table = spark.createDataFrame(rows, "reference_date date, CustomerID long, recency_days long, frequency_180d long, monetary_180d double, churn_60d int")
    got = scoring.rule_weight_backtest(table, ks=(1, 2)).collect()
    assert len(got) == 30 and {r.K for r in got} == {1, 2}
    assert all(r.recency_weight + r.frequency_weight + r.monetary_weight == 1 for r in got)
    # The second date has no churners, so no lift.
    assert all((r.dates, r.mean_lift, r.min_lift) == (1, pytest.approx(3.0 if r.K == 1 else 1.5), r.mean_lift) for r in got)
    none = scoring.rule_weight_backtest(table.where("churn_60d > 1")).collect()
    assert len(none) == 30 and all((r.dates, r.mean_lift, r.min_lift) == (0, None, None) for r in none)


def test_standard_weights_agree_with_the_rule_by_date(spark):
    folder = data_dir("sf0.01")
    lifts = snapshots.rule_lift_by_reference_date_job(spark, folder).toPandas()
    got = snapshots.rule_weight_backtest_job(spark, folder).where("recency_weight = 0.5 and frequency_weight = 0.25").toPandas()
    for r in got.itertuples():
        own = lifts[lifts.K == r.K].lift.dropna()
        assert (r.dates, r.mean_lift, r.min_lift) == (len(own), pytest.approx(own.mean()), pytest.approx(own.min()))


@pytest.mark.parametrize("dirty_days", [0, 3, 60, 100_000])
def test_last_clean_day_behind_dirty_lines(spark, dirty_days):
    last = dt.datetime(2024, 3, 1, 23, 59, 59)
    rows = [(last, 1), (dt.datetime(2023, 1, 1), 1), (last - dt.timedelta(days=400), 1), (None, 1)]
    lines = spark.createDataFrame([*rows, *[(last + dt.timedelta(days=i), 0) for i in (1, dirty_days) if dirty_days]], "InvoiceDate timestamp_ntz, ok int")
    assert snapshot.last_clean_day(lines.where("ok = 1"), lines) == last.date()
    assert snapshot.last_clean_day(lines.where("ok = 2"), lines) is None


def test_date_search_reads_recent_lines_alone(spark):
    clean = clean_lines(spark, data_dir("sf0.01"))
    seen = []

    class Watched:
        columns = clean.columns

        def where(self, condition):
            seen.append(clean.where(condition))
            return seen[-1]

    assert snapshot.last_clean_day(Watched(), clean) is not None
    assert len(seen) == 1 and "GreaterThanOrEqual(InvoiceDate" in seen[0]._jdf.queryExecution().executedPlan().toString()

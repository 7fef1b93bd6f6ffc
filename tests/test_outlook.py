"""Segment grid, label validation, models over time, current scores and snapshots of workbooks."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import binning
from churnlens.operators.cleaning import clean_transactions
from churnlens.operators.snapshot import customer_snapshot, snapshots
from churnlens.plans import exploration, landing, modeling, snapshots as plans
from churnlens.sources.tables import read_workbook_files
from tests.frames import data_dir


@pytest.fixture(scope="module")
def backfill(spark):
    return plans.snapshot_backfill_job(spark, data_dir("sf0.001"))


def test_segment_matrix_matches_pandas(spark):
    folder = data_dir("sf0.01")
    snap = plans.customer_snapshot_job(spark, folder).toPandas()
    cut = {c: pd.qcut(snap[c], 5, labels=False, duplicates="drop") for c in ("recency_days", "frequency_180d")}
    want = snap.groupby([cut["recency_days"], cut["frequency_180d"]])["churn_60d"].agg(["size", "mean"])
    got = exploration.rfm_segment_matrix_job(spark, folder).toPandas().set_index(["recency_bin", "frequency_bin"])
    assert got["customers"].sum() == len(snap)
    filled = got[got["customers"] > 0]
    assert set(filled.index) == set(want.index)
    assert (filled["customers"] == want["size"].reindex(filled.index)).all()
    assert np.allclose(filled["churn_rate"], want["mean"].reindex(filled.index))
    assert got[got["customers"] == 0]["churn_rate"].isna().all()


def test_segment_matrix_without_bins(spark):
    rows = spark.createDataFrame([(1, 5, 1), (2, 5, 0)], "recency_days long, frequency_180d long, churn_60d int")
    assert binning.rfm_segment_matrix(rows).count() == 0


def test_label_validation_by_hand(spark):
    ref = dt.date(2024, 1, 1)
    # Days after the reference date on which each customer buys; a first line 10 days before makes them active.
    buys = {1: [70], 2: [91, 91], 3: [181], 4: [30, 100], 5: [180]}
    lines = [(c, f"i{c}{i}", dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(days=d), 1.0) for c, days in buys.items() for i, d in enumerate([-10, *days])]
    clean = spark.createDataFrame(lines, "CustomerID long, InvoiceNo string, InvoiceDate timestamp_ntz, line_amount double")
    late = dt.date(2024, 1, 3)
    out = plans.churn_label_validation(clean, snapshots(clean, [ref, late])).collect()
    assert [tuple(r) for r in out] == [(ref, 5, 4, 1, 2, 3, 0.75)]


def test_model_is_trained_on_known_labels_only(spark, backfill):
    out = modeling.model_lift_by_reference_date(backfill).toPandas()
    assert len(out) and not out.duplicated(["reference_date", "K"]).any()
    dates = sorted(r[0] for r in backfill.select("reference_date").distinct().collect())
    for r in out.itertuples():
        assert r.trained_on == max(t for t in dates if t + dt.timedelta(days=60) <= r.reference_date)
    first = out[out["reference_date"] == out["reference_date"].max()].iloc[0]
    rows = backfill.where(F.col("reference_date") == F.lit(first["reference_date"])).toPandas()
    assert first["base_rate"] == pytest.approx(rows.dropna()["churn_60d"].mean())
    assert np.allclose(out["model_lift"], out["model_precision"] / out["base_rate"], equal_nan=True)


def test_month_with_one_class_trains_no_model(spark, backfill):
    one_class = backfill.withColumn("churn_60d", F.lit(1))
    out = modeling.model_lift_by_reference_date(one_class).toPandas()
    assert out["model_precision"].isna().all() and (out["rule_precision"] == 1).all()


def test_current_customers_are_scored_at_the_last_day(spark):
    folder = data_dir("sf0.001")
    out = modeling.score_current_customers_job(spark, folder).toPandas()
    snap = plans.customer_snapshot_job(spark, folder).toPandas()
    assert (pd.to_datetime(out["reference_date"]) == pd.to_datetime(snap["reference_date"].iloc[0]) + pd.Timedelta(days=60)).all()
    assert out["CustomerID"].is_unique and out["recency_days"].min() == 0
    known = out["churn_probability"].dropna()
    assert len(known) == (out["frequency_180d"] > 0).sum() and known.between(0, 1).all()
    r, f, m = (out[c].rank(pct=True) for c in ("recency_days", "frequency_180d", "monetary_180d"))
    assert np.allclose(out["risk_score"], 0.5 * r + 0.25 * (1 - f) + 0.25 * (1 - m))


def test_workbooks_to_snapshot(spark, scratch):
    files = read_workbook_files(spark, data_dir("sf0.01"))
    got = plans.workbook_snapshot(files, scratch)
    lines = landing.land_workbooks(files, scratch + "/other").withColumnRenamed("source_path", "source_file")
    want = customer_snapshot(clean_transactions(lines))
    assert got.count() and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    # Made up for the test: every workbook but one arrives again cut short.
    kept = lines.groupBy("source_file").count().orderBy(F.desc("count")).first()["source_file"]
    cut = files.withColumn("content", F.when(F.col("path") == kept, F.col("content")).otherwise(F.substring("content", 1, 50)))
    again = plans.workbook_snapshot(cut, scratch)
    want = customer_snapshot(clean_transactions(lines.where(F.col("source_file") == kept)))
    assert again.exceptAll(want).count() == want.exceptAll(again).count() == 0


def test_quarantine_lists_unreadable_workbooks(spark):
    folder = data_dir("sf0.01")
    got = {r["path"]: r for r in landing.quarantined_workbooks_job(spark, folder).collect()}
    status = landing.workbook_file_status_job(spark, folder).where("not readable and endswith(path, '.xlsx')").collect()
    assert set(got) == {r["path"] for r in status} and all(r["reason"] for r in got.values())
    assert all(f"dt={r['landing_date']}" in p for p, r in got.items() if r["landing_date"])

"""Snapshots do not depend on the session's time zone."""

import datetime as dt

from churnlens.operators.snapshot import customer_snapshot

REF = dt.date(2024, 7, 1)


def test_window_edges_in_any_time_zone(spark):
    edges = [REF - dt.timedelta(days=181), REF - dt.timedelta(days=180), REF, REF + dt.timedelta(days=1), REF + dt.timedelta(days=60), REF + dt.timedelta(days=61)]
    times = [dt.datetime.combine(day, t) for day in edges for t in (dt.time(0, 0), dt.time(23, 59))]
    # Each customer has a line at one edge, and one in the lookback.
    rows = [(str(i), i, at, 2.0) for i, at in enumerate(times)] + [(f"x{i}", i, dt.datetime(2024, 5, 1), 1.0) for i in range(len(times))]
    lines = spark.createDataFrame(rows, "InvoiceNo string, CustomerID bigint, InvoiceDate timestamp_ntz, line_amount double")
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(tuple, customer_snapshot(lines, REF).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2]
    spend = {r[0]: 3.0 if 2 <= r[0] <= 5 else 1.0 for r in found[0]}
    snapshot = customer_snapshot(lines, REF).collect()
    assert {r.CustomerID: r.monetary_180d for r in snapshot} == spend
    assert {r.CustomerID for r in snapshot if r.churn_60d == 0} == {6, 7, 8, 9}

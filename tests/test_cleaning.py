"""Cleaning rules and identifier parsing on hand-written rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens.functions.columns import id_form, parse_customer_id
from churnlens.operators import cleaning, profiling
from churnlens.plans.landing import clean_transactions_job
from churnlens.sources.tables import RAW_SCHEMA

TS = dt.datetime(2024, 1, 2, 10, 30)
DAY = dt.date(2024, 1, 3)


def raw(spark, rows):
    full = [r + (TS, "Gift", "United Kingdom") for r in rows]
    shaped = [
        (inv, "85123A", desc, qty, ts, price, cust, country, "landing/a.xlsx", DAY)
        for (inv, qty, price, cust, ts, desc, country) in full
    ]
    return spark.createDataFrame(shaped, RAW_SCHEMA)


CASES = [
    ("1001", 6, 2.5, "7.0"),
    ("1001", 6, 2.5, "7.0"),
    ("C1002", 1, 2.5, "7"),
    ("c1003", 1, 2.5, "7"),
    (None, 1, 2.5, "7"),
    ("1004", 0, 2.5, "7"),
    ("1004", -1, 2.5, "7"),
    ("1004", None, 2.5, "7"),
    ("1005", 1, 0.0, "7"),
    ("1005", 1, -1.0, "7"),
    ("1005", 1, float("nan"), "7"),
    ("1005", 1, None, "7"),
    ("1006", 1, 2.5, None),
    ("1006", 1, 2.5, "guest"),
    ("1006", 1, 2.5, ""),
    ("1006", 1, 2.5, "N/A"),
    ("A1007", 2, 1.25, "20017"),
]


def test_clean_keeps_exactly_the_valid_lines(spark):
    out = cleaning.clean_transactions(raw(spark, CASES)).orderBy("InvoiceNo").collect()
    kept = [(r.InvoiceNo, r.CustomerID, r.line_amount) for r in out]
    assert sorted(kept, key=str) == sorted(
        [("1001", 7, 15.0), ("1001", 7, 15.0), ("c1003", 7, 2.5), (None, 7, 2.5), ("A1007", 20017, 2.5)],
        key=str,
    )


def test_normalize_keeps_every_row_and_nulls_nan(spark):
    out = cleaning.normalize_schema(raw(spark, CASES))
    assert out.count() == len(CASES)
    assert out.where(F.isnan("UnitPrice")).count() == 0
    ids = {r.CustomerID for r in out.select("CustomerID").collect()}
    assert ids == {7, 20017, None}


def test_fractional_customer_number_fails_the_job(spark):
    with pytest.raises(Exception, match="fraction"):
        cleaning.clean_transactions(raw(spark, [("1007", 1, 2.5, "12.5")])).collect()


def test_rule_counts_chain_and_match_clean_rows(spark):
    df = raw(spark, CASES)
    counts = {r.rule: r for r in cleaning.cleaning_rule_counts(df).collect()}
    assert counts["raw"].rows_out == len(CASES)
    assert counts["cancellation"].dropped == 1
    assert counts["quantity_not_positive"].dropped == 3
    assert counts["price_not_positive"].dropped == 4
    assert counts["no_customer"].dropped == 4
    assert counts["no_customer"].rows_out == cleaning.clean_transactions(df).count()
    for a, b in zip(["raw", "cancellation", "quantity_not_positive", "price_not_positive"],
                    ["cancellation", "quantity_not_positive", "price_not_positive", "no_customer"]):
        assert counts[a].rows_out == counts[b].rows_in


def test_id_forms_cover_every_row(spark):
    df = raw(spark, CASES)
    census = profiling.value_type_census(df).collect()
    per_col = {}
    for r in census:
        per_col[r.column_name] = per_col.get(r.column_name, 0) + r.n
    assert set(per_col.values()) == {len(CASES)}
    forms = {(r.column_name, r.kind): r.n for r in census}
    assert forms[("CustomerID", "float")] == 2
    assert forms[("CustomerID", "null")] == 1
    assert forms[("CustomerID", "str")] == 3


def test_customer_id_forms_merge_and_lose(spark):
    out = {r.raw_value: r for r in cleaning.customer_id_forms(raw(spark, CASES)).collect()}
    assert out["7.0"].parsed == out["7"].parsed == 7
    assert out["guest"].parsed is None and out[""].parsed is None
    assert sum(r.lines for r in out.values()) == len(CASES)


def test_a_final_line_break_is_no_part_of_a_number(spark):
    # Made-up identifiers that end in a line break, as a faulty export could write them.
    df = spark.createDataFrame([("20017\n",), ("20017.0\n",), ("20017",)], "v string")
    got = df.select(id_form("v").alias("form"), parse_customer_id("v").alias("number")).collect()
    assert [tuple(r) for r in got] == [("str", None), ("str", None), ("int", 20017)]


def test_stored_clean_lines_keep_extra_columns(spark, scratch):
    lines = raw(spark, [("536365", 6, 2.5, "20017"), ("C536366", -6, 2.5, "20017")]).withColumn("channel", F.lit("web"))
    lines.write.parquet(os.path.join(scratch, "invoice_lines.parquet"))
    rows = clean_transactions_job(spark, scratch).collect()
    assert [(r.CustomerID, r.line_amount, r.channel) for r in rows] == [(20017, 15.0, "web")]

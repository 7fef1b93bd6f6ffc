"""Streaming jobs: batches arriving over restarts give the batch results exactly once."""

import os

import pytest

from pyspark.sql import functions as F

from churnlens.operators import cleaning
from churnlens.plans import landing, streams
from churnlens.streaming.landing import stream_clean_transactions, stream_cleaning_counts, stream_customer_activity
from tests.frames import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_streams_over_restarts_equal_batch(spark, scratch):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "invoice_lines.parquet"))
    days = sorted(r.ingest_dt for r in raw.select("ingest_dt").distinct().collect() if r.ingest_dt)
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    parts = [
        raw.where(F.col("ingest_dt") <= cut1),
        raw.where((F.col("ingest_dt") > cut1) & (F.col("ingest_dt") <= cut2)),
        raw.where((F.col("ingest_dt") > cut2) | F.col("ingest_dt").isNull()),
    ]
    clean_path = os.path.join(out, "processed_stream", "transactions")
    for i, part in enumerate(parts):
        part.coalesce(2).write.mode("append").parquet(landing)
        clean = stream_clean_transactions(spark, landing, out, max_files=1)
        counts = stream_cleaning_counts(spark, landing, out, max_files=1)
        activity = stream_customer_activity(spark, clean_path, out)
        # A second run right after finds nothing new and changes nothing.
        assert stream_clean_transactions(spark, landing, out).count() == clean.count()
    batch_clean = cleaning.clean_transactions(raw).select(*clean.columns)
    assert _rows(clean) == _rows(batch_clean)
    totals = counts.agg(*[F.sum(c).alias(c) for c in counts.columns if c != "ingest_dt"]).first()
    steps = {r.rule: r.dropped for r in cleaning.cleaning_rule_counts(raw).collect()}
    assert totals.raw_lines == raw.count()
    assert totals.cancelled == steps["cancellation"]
    assert totals.no_customer == steps["no_customer"]
    assert totals.clean_lines == batch_clean.count()
    want = batch_clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("InvoiceNo").alias("invoices"), F.sum("line_amount").alias("spend")
    )
    got = {r.CustomerID: (r.lines, r.invoices, round(r.spend, 6)) for r in activity.collect()}
    assert got == {r.CustomerID: (r.lines, r.invoices, round(r.spend, 6)) for r in want.collect()}


def test_clean_stream_gathers_days_before_it_writes(spark, scratch):
    lines = spark.range(0, 4000, 1, 4).select(
        F.format_string("%06d", "id").alias("InvoiceNo"), F.lit("22423").alias("StockCode"), F.lit("CAKE STAND").alias("Description"),
        F.lit(2).cast("long").alias("Quantity"), F.lit("2024-03-01 10:00:00").cast("timestamp_ntz").alias("InvoiceDate"),
        F.lit(1.5).alias("UnitPrice"), F.lit("20017").alias("CustomerID"), F.lit("France").alias("Country"),
        F.lit("a.xlsx").alias("source_file"), F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 5).cast("int")).alias("ingest_dt"),
    )
    landing_folder, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    lines.write.option("parquet.block.size", 4096).parquet(landing_folder)
    keys = {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.files.openCostInBytes": "0"}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        clean = stream_clean_transactions(spark, landing_folder, out)
    finally:
        for key in keys:
            spark.conf.unset(key)
    assert clean.count() == 4000
    # A day's lines come from every task that read some, and are written together.
    assert len(clean.inputFiles()) == 5


@pytest.mark.parametrize("by_day", [False, True])
def test_stream_jobs_read_tables_of_part_files(spark, scratch, by_day):
    source = data_dir("odd")
    raw = spark.read.parquet(os.path.join(source, "invoice_lines.parquet")).withColumn("channel", F.lit("web"))
    writer = raw.repartition(3).write
    (writer.partitionBy("ingest_dt") if by_day else writer).parquet(os.path.join(scratch, "invoice_lines.parquet"))
    files = spark.read.parquet(os.path.join(source, "workbook_files.parquet"))
    files.repartition(2).write.parquet(os.path.join(scratch, "workbook_files.parquet"))
    clean = streams.stream_clean_transactions_job(spark, scratch)
    want = cleaning.clean_transactions(raw)
    assert "channel" in clean.columns
    assert _rows(clean) == _rows(want.select(*clean.columns))
    assert streams.stream_cleaning_counts_job(spark, scratch).agg(F.sum("raw_lines")).first()[0] == raw.count()
    assert streams.stream_customer_activity_job(spark, scratch).count() == want.select("CustomerID").distinct().count()
    landed = streams.stream_ingest_workbooks_job(spark, scratch)
    assert landed.count() == landing.ingest_workbooks_job(spark, source).count()
    # Another export lands: only its lines are added.
    raw.limit(5).write.mode("append").parquet(os.path.join(scratch, "invoice_lines.parquet")) if not by_day else None
    again = streams.stream_cleaning_counts_job(spark, scratch).agg(F.sum("raw_lines")).first()[0]
    assert again == raw.count() + (0 if by_day else 5)


@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_jobs_start_anew_when_a_table_is_replaced(spark, scratch, as_folder):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "invoice_lines.parquet"))
    days = [r.ingest_dt for r in raw.where("ingest_dt is not null").groupBy("ingest_dt").count().orderBy(F.desc("count")).limit(3).collect()]
    raw = raw.where(F.col("ingest_dt").isin(days))
    table = os.path.join(scratch, "invoice_lines.parquet")

    def put(rows):
        if as_folder:
            rows.repartition(2).write.mode("overwrite").parquet(table)
        else:
            rows.toPandas().to_parquet(table, coerce_timestamps="us")

    for rows in (raw.where("Quantity > 3"), raw):
        put(rows)
        want = cleaning.clean_transactions(rows)
        for _ in range(2):
            clean = streams.stream_clean_transactions_job(spark, scratch)
            assert _rows(clean) == _rows(want.select(*clean.columns))
            assert streams.stream_cleaning_counts_job(spark, scratch).agg(F.sum("raw_lines")).first()[0] == rows.count()
            activity = streams.stream_customer_activity_job(spark, scratch)
            assert activity.agg(F.sum("lines")).first()[0] == want.count()

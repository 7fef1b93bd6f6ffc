"""Partitioned storage: clustered writes keep every row and replace only their partitions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from churnlens.plans import common, landing, snapshots
from churnlens.sources.storage import clustered_by, folder_root, read_stored, write_partitioned
from tests.frames import data_dir


def test_clustered_write_keeps_rows_and_splits_hot_days(spark, scratch):
    days = [dt.date(2024, 1, 1)] * 300 + [dt.date(2024, 1, 2)] * 20 + [dt.date(2024, 1, 3)] * 5
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id bigint, day date")
    path = os.path.join(scratch, "t")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512b")
    try:
        write_partitioned(clustered_by(df.repartition(8), "day"), path, "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    back = read_stored(spark, path)
    assert sorted(r.id for r in back.collect()) == list(range(len(days)))
    hot = [f for f in os.listdir(os.path.join(path, "day=2024-01-01")) if f.endswith(".parquet")]
    assert len(hot) >= 4
    # Rewriting one day replaces it and leaves the others.
    write_partitioned(df.where("day = DATE'2024-01-03'").limit(2), path, "day")
    counts_after = {r.day: r.n for r in read_stored(spark, path).groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts_after == {dt.date(2024, 1, 1): 300, dt.date(2024, 1, 2): 20, dt.date(2024, 1, 3): 2}


def test_outputs_stay_in_place_when_lines_land(spark, scratch):
    """A new export rebuilds results at the same address, and other dates' partitions stay."""
    table = os.path.join(scratch, "tables", "invoice_lines.parquet")
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "invoice_lines.parquet"))
    cut = dt.date(2024, 9, 1)
    lines.where(F.col("ingest_dt") < F.lit(cut)).write.parquet(table)
    folder = os.path.dirname(table)
    jobs = (snapshots.snapshot_backfill_job, snapshots.customer_snapshot_job, landing.clean_transactions_job)
    before = [job(spark, folder).count() for job in jobs]
    root = folder_root(spark, folder)
    days = set(os.listdir(os.path.join(root, "processed", "transactions")))
    lines.where(F.col("ingest_dt") >= F.lit(cut)).write.mode("append").parquet(table)
    want = [job(spark, data_dir("sf0.001")) for job in jobs]
    # A job that only reads the snapshot must not take the old one.
    assert common.snapshot(spark, folder).exceptAll(want[1]).count() == 0
    for job, rows, old in zip(jobs, want, before):
        got = job(spark, folder)
        assert got.count() > old
        assert got.exceptAll(rows).count() == rows.exceptAll(got).count() == 0
    assert days <= set(os.listdir(os.path.join(root, "processed", "transactions")))
    # Lines taken back: their dates stay stored, but are not in the result.
    one = os.path.join(scratch, "one")
    first = lines.where(F.col("ingest_dt") < F.lit(cut)).limit(500)
    first.write.parquet(one)
    spark.read.parquet(one).write.mode("overwrite").parquet(table)
    assert landing.clean_transactions_job(spark, folder).count() <= 500

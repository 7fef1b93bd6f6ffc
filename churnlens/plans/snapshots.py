"""Jobs that build and store customer snapshots."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import day_of
from churnlens.operators.snapshot import (
    SNAPSHOT_DDL,
    last_clean_day,
    month_starts,
    pick_reference_date,
    reference_window,
    snapshot_columns,
    snapshots,
)
from churnlens.operators.cleaning import clean_transactions
from churnlens.plans.common import clean_lines, output_root, snapshot, stored_snapshot
from churnlens.plans.landing import land_workbooks, landed_lines, store_clean_transactions
from churnlens.sources.storage import folder_root, input_state, path_exists, read_stored, write_partitioned, write_run
from churnlens.sources.tables import INVOICE_LINES, read_invoice_lines, read_workbook_files, table_path


def customer_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active customer: recency, frequency, spend, active days, order value, churn.

    Cleans the raw lines, picks the reference date (last clean day minus 60),
    builds the snapshot in one aggregation and stores it partitioned by
    reference date. Always rebuilds; other jobs reuse what it stored.
    """
    return snapshot(spark, data_dir, rebuild=True)


def reference_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's reference date and the window bounds it implies, one row."""
    last_day = last_clean_day(clean_lines(spark, data_dir), read_invoice_lines(spark, data_dir))
    if last_day is None:
        raise ValueError("no clean line has an invoice date")
    window = reference_window(last_day)
    return spark.range(1).select(*[F.lit(day).alias(name) for name, day in window.items()])


def snapshot_as_of_ingest_job(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 10, 1)
) -> DataFrame:
    """The snapshot as it could be built from lines landed by ``cutoff``.

    Compared with the full snapshot it measures how late-landing lines change
    features and labels. The cutoff filter is on the landing date, which Parquet
    can prune on.
    """
    raw = read_invoice_lines(spark, data_dir).where(F.col("ingest_dt") <= F.lit(cutoff))
    root = output_root(spark, data_dir)
    path = posixpath.join(root, "features", f"customer_snapshot_ingested_by_{cutoff.isoformat()}")
    return stored_snapshot(spark, clean_transactions(raw), path)


def late_row_impact(raw: DataFrame, cutoff: dt.date) -> DataFrame:
    """How lines landed after ``cutoff`` change the snapshot known at the cutoff.

    The reference date is picked from the clean lines landed by the cutoff, as
    a snapshot built that day would pick it. At that date two snapshots are
    built, one from the lines landed by the cutoff and one from all lines, and
    compared per customer. Rows differ where late lines add a customer, change
    its order count or spend, or turn a churner into a buyer.
    """
    landed = clean_transactions(raw.where(F.col("ingest_dt") <= F.lit(cutoff)))
    ref = pick_reference_date(landed)
    keep = ["CustomerID", "frequency_180d", "monetary_180d", "churn_60d"]
    early = snapshots(landed, [ref]).select(*keep).withColumn("_early", F.lit(True))
    full = snapshots(clean_transactions(raw), [ref]).select(*keep).withColumn("_full", F.lit(True))
    e = {c: f"{c}_landed" for c in keep[1:]}
    f = {c: f"{c}_full" for c in keep[1:]}
    # Both sides hold one row per customer.
    joined = early.withColumnsRenamed(e).join(full.withColumnsRenamed(f), "CustomerID", "full_outer")
    same = F.lit(True)
    for c in keep[1:]:
        same = same & F.col(e[c]).eqNullSafe(F.col(f[c]))
    in_landed = F.coalesce(F.col("_early"), F.lit(False))
    in_full = F.coalesce(F.col("_full"), F.lit(False))
    return joined.select(
        "CustomerID",
        F.lit(ref).alias("reference_date"),
        in_landed.alias("in_landed"),
        in_full.alias("in_full"),
        F.col(e["frequency_180d"]),
        F.col(f["frequency_180d"]),
        F.col(e["monetary_180d"]),
        F.col(f["monetary_180d"]),
        F.col(e["churn_60d"]),
        F.col(f["churn_60d"]),
        (~same).alias("changed"),
    )


def late_row_impact_job(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Per customer: snapshot features and label from lines landed by 2024-10-01 against all lines."""
    return late_row_impact(read_invoice_lines(spark, data_dir), cutoff)


# Monthly reference dates of the standard backfill.
BACKFILL_FIRST = dt.date(2023, 7, 1)
BACKFILL_LAST = dt.date(2024, 11, 1)


def backfill_snapshots(
    spark: SparkSession,
    clean: DataFrame,
    refs,
    path: str,
    *,
    dates_per_job: int = 17,
    rebuild=(),
    state: str = "",
) -> DataFrame:
    """Store one snapshot partition per reference date, skipping completed dates.

    Dates are built in groups of ``dates_per_job``, each group in one pass over
    the lines of its combined window; monthly windows overlap, so one group
    reads the least data, while smaller groups lose less work to a stop. After a group's partitions are committed a
    marker per date is written; a restart skips dates with a marker. Listing a
    date in ``rebuild`` builds it again, replacing only its partition. ``state``
    names the state of the input; dates completed from another one are built again.
    """
    refs = sorted(set(refs))
    markers = posixpath.join(path, "_complete")
    marker_ddl = "reference_date date, run_id string, input_state string"
    done: set[dt.date] = set()
    if path_exists(spark, markers):
        done = {r["reference_date"] for r in read_stored(spark, markers, marker_ddl).where(F.col("input_state") == state).collect()}
    forced = set(rebuild)
    todo = [r for r in refs if r not in done or r in forced]
    data_path = posixpath.join(path, "snapshots")
    for i in range(0, len(todo), dates_per_job):
        group = todo[i : i + dates_per_job]
        run_id = uuid.uuid4().hex
        write_run(snapshots(clean, group), data_path, "reference_date", run_id)
        write_partitioned(spark.createDataFrame([(r, run_id, state) for r in group], marker_ddl), markers, "reference_date")
    # One marker per date; a partition left by an older run has no marker of its own.
    return (
        read_stored(spark, data_path, f"{SNAPSHOT_DDL}, run_id string")
        .where(F.col("reference_date").isin([F.lit(r) for r in refs]))
        .join(F.broadcast(read_stored(spark, markers, marker_ddl)), ["reference_date", "run_id"], "left_semi")
        .select(*snapshot_columns())
    )


def snapshot_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots at every month start from 2023-07-01 to 2024-11-01, one partition each."""
    root = output_root(spark, data_dir)
    return backfill_snapshots(
        spark,
        clean_lines(spark, data_dir),
        month_starts(BACKFILL_FIRST, BACKFILL_LAST),
        posixpath.join(root, "features", "snapshot_backfill"),
        state=input_state(spark, table_path(data_dir, INVOICE_LINES)),
    )


def backfill_churn_trend(backfill: DataFrame) -> DataFrame:
    """Per reference date: customers, churners, base rate and mean RFM features."""
    return (
        backfill.groupBy("reference_date")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("churn_60d") == 1, 1)).alias("churned"),
            F.avg("recency_days").alias("mean_recency_days"),
            F.avg("frequency_180d").alias("mean_frequency_180d"),
            F.avg("monetary_180d").alias("mean_monetary_180d"),
        )
        .select(
            "reference_date",
            F.col("customers").cast("bigint"),
            F.col("churned").cast("bigint"),
            (F.col("churned") / F.col("customers")).alias("base_rate"),
            "mean_recency_days",
            "mean_frequency_180d",
            "mean_monetary_180d",
        )
    )


def backfill_churn_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backfilled month: customers, base rate and mean RFM features."""
    return backfill_churn_trend(snapshot_backfill_job(spark, data_dir))


def rule_lift_by_reference_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backfilled month: precision and lift of the rule at K = 100 and 500."""
    from churnlens.plans.scoring import rule_lift_by_reference_date

    return rule_lift_by_reference_date(snapshot_backfill_job(spark, data_dir))


def rule_weight_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and smallest lift over the backfilled months for every choice of rule weights."""
    from churnlens.plans.scoring import rule_weight_backtest

    return rule_weight_backtest(snapshot_backfill_job(spark, data_dir))


def churn_label_validation(clean: DataFrame, backfill: DataFrame, days=(90, 120, 180)) -> DataFrame:
    """Per reference date: how many customers labelled as churned bought again within each span.

    Only dates whose longest span the data covers are judged.
    """
    last_day = last_clean_day(clean)
    span = max(days)
    judged = backfill.where(F.date_add("reference_date", span) <= F.lit(last_day).cast("date"))
    # One row per reference date.
    refs = F.array(*[F.lit(r[0]) for r in judged.select("reference_date").distinct().collect()]).cast("array<date>")
    # One row per customer and day, so a customer with very many lines weighs no more than others.
    back = (
        clean.select("CustomerID", day_of("InvoiceDate").alias("day"))
        .distinct()
        .withColumn("reference_date", F.explode(F.filter(refs, lambda r: (F.col("day") > r) & (F.col("day") <= F.date_add(r, span)))))
        .groupBy("reference_date", "CustomerID")
        .agg(F.min("day").alias("next_day"))
    )
    churned = F.col("churn_60d") == 1
    returned = [
        F.count_if(churned & (F.col("next_day") <= F.date_add("reference_date", d))).alias(f"returned_{d}d") for d in days
    ]
    return (
        judged.select("reference_date", "CustomerID", "churn_60d")
        .join(back, ["reference_date", "CustomerID"], "left")
        .groupBy("reference_date")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churned"), *returned)
        .withColumn(f"return_rate_{span}d", F.try_divide(f"returned_{span}d", "churned"))
    )


def churn_label_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers without a purchase for 60 days return within 90, 120 and 180 days."""
    return churn_label_validation(clean_lines(spark, data_dir), snapshot_backfill_job(spark, data_dir))


def workbook_snapshot(files: DataFrame, root: str) -> DataFrame:
    """Land workbooks, clean their stored lines and build the customer snapshot.

    Raw lines, clean lines and snapshot each have one place under ``root``
    whatever lands; a rerun replaces only the dates it writes.
    """
    spark = files.sparkSession
    land_workbooks(files, root)
    raw = landed_lines(files, root).withColumnsRenamed({"source_path": "source_file", "dt": "ingest_dt"})
    store_clean_transactions(raw, posixpath.join(root, "processed", "transactions"))
    return stored_snapshot(spark, clean_transactions(raw), posixpath.join(root, "features", "customer_snapshot"))


def workbook_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer snapshot of the folder's spreadsheet exports alone."""
    return workbook_snapshot(read_workbook_files(spark, data_dir), posixpath.join(folder_root(spark, data_dir), "workbooks"))

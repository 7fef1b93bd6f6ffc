"""Retention campaign value jobs: EV per customer, capacity curves, contact lists."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import binning, policy
from churnlens.operators.snapshot import last_clean_day
from churnlens.plans.common import clean_lines, output_root, snapshot
from churnlens.plans.scoring import scored_snapshot
from churnlens.sources.storage import read_stored, write_partitioned
from churnlens.sources.tables import read_contacts, read_invoice_lines, read_policies


def valued_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored snapshot with spend tercile, uniform EV and segmented EV."""
    scored = scored_snapshot(spark, data_dir)
    policies = read_policies(spark, data_dir)
    seg = binning.value_segment_column(snapshot(spark, data_dir), "monetary_180d")
    with_seg = scored.withColumn("value_segment", seg)
    return policy.segmented_ev(policy.uniform_ev(with_seg, policies), policies)


def uniform_ev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: uniform-policy value of a contact, risk x uplift x spend - cost."""
    scored = scored_snapshot(spark, data_dir)
    return policy.uniform_ev(scored, read_policies(spark, data_dir)).select(
        "CustomerID", "p_proxy", "monetary_180d", "EV"
    )


def segmented_ev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: spend tercile, its policy cost and uplift, and the contact's value."""
    return valued_snapshot(spark, data_dir).select("CustomerID", "value_segment", "cost", "uplift", "EV_segmented")


def uniform_ev_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total uniform-policy value of contacting the riskiest K, for the standard capacities."""
    scored = scored_snapshot(spark, data_dir)
    return policy.ev_curve(policy.uniform_ev(scored, read_policies(spark, data_dir)), "EV")


def segmented_ev_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total segmented-policy value of contacting the riskiest K, for the standard capacities."""
    return policy.ev_curve(valued_snapshot(spark, data_dir), "EV_segmented")


def compare_policies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform against segmented cumulative EV at the standard capacities."""
    return policy.compare_policies(valued_snapshot(spark, data_dir))


def policy_peak_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: the capacity with the largest total value and whether contacting pays."""
    return policy.policy_peaks(policy.compare_policies(valued_snapshot(spark, data_dir)))


def capacity_ev_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capacity and spend tercile: customers reached and their total value."""
    return policy.capacity_ev_by_segment(valued_snapshot(spark, data_dir))


def ev_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer in risk order with uniform EV and its running total."""
    scored = scored_snapshot(spark, data_dir)
    return policy.ev_running_total(policy.uniform_ev(scored, read_policies(spark, data_dir)))


EXPORT_DDL = (
    "position int, CustomerID bigint, risk_score double, value_segment string, cost double, "
    "EV_segmented double, cum_EV double, reference_date date"
)


def campaign_target_export_job(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Contact list of a segmented campaign of capacity ``k``, stored by reference date."""
    valued = valued_snapshot(spark, data_dir)
    head = policy.target_list(
        valued, k, ["CustomerID", "risk_score", "value_segment", "cost", "EV_segmented", "reference_date"]
    )
    from pyspark.sql import Window

    # At most k rows: the running total down the list.
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    export = head.withColumn("cum_EV", F.sum("EV_segmented").over(w)).select(
        "position", "CustomerID", "risk_score", "value_segment", "cost", "EV_segmented", "cum_EV", "reference_date"
    )
    path = posixpath.join(output_root(spark, data_dir), "exports", "campaign_targets")
    ref = valued.select("reference_date").first()
    write_partitioned(export, path, "reference_date")
    stored = read_stored(spark, path, EXPORT_DDL)
    if ref is not None:
        stored = stored.where(F.col("reference_date") == F.lit(ref["reference_date"]))
    return stored.select(
        "position", "CustomerID", "risk_score", "value_segment", "cost", "EV_segmented", "cum_EV", "reference_date"
    )


def campaign_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of contacted and held-out customers of past campaigns, and the uplift this measures."""
    clean = clean_lines(spark, data_dir)
    last_day = last_clean_day(clean, read_invoice_lines(spark, data_dir))
    return policy.measured_uplift(read_contacts(spark, data_dir), clean, read_policies(spark, data_dir), last_day)

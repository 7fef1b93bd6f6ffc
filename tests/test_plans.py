"""Physical plans: pushed filters, pruned columns, no cartesian products, no single-task windows."""

from pyspark.sql import functions as F

from churnlens.operators import model, ordering, scoring, snapshot
from churnlens.plans.common import clean_lines
from churnlens.plans.scoring import scored_snapshot
from tests.frames import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_scan_is_pruned_and_filtered(spark):
    clean = clean_lines(spark, data_dir("sf0.01"))
    ref = snapshot.pick_reference_date(clean)
    text = plan_text(snapshot.customer_snapshot(clean, ref))
    assert "PushedFilters: [IsNotNull(InvoiceDate), GreaterThanOrEqual(InvoiceDate" in text
    assert "Description" not in text and "Country" not in text and "source_file" not in text
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_rule_scoring_has_no_cartesian_product(spark):
    text = plan_text(scored_snapshot(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_ranks_running_totals_and_split_avoid_single_tasks_and_hot_joins(spark):
    df = spark.range(5000).select(F.col("id").alias("CustomerID"), (F.col("id") % 97).cast("double").alias("v"), (F.col("id") % 3 == 0).cast("int").alias("churn_60d"))
    plans = [
        scoring.pct_ranks(df, {"p": "v"}),
        ordering.running_total(df, -F.col("v"), "CustomerID", "v"),
        model.stratified_split(df),
    ]
    for text in map(plan_text, plans):
        assert "SinglePartition" not in text and "ArrowEval" not in text and "MapInArrow" not in text
    assert "Join" not in plan_text(plans[2]) and "Sort" not in plan_text(plans[2])

"""The exploration report carries every section and agrees with the single jobs."""

from churnlens.plans import exploration, scoring
from tests.frames import data_dir


def test_explore_report_sections_agree(spark):
    folder = data_dir("sf0.01")
    rows = exploration.snapshot_explore_report_job(spark, folder).collect()
    sections = {r.section for r in rows}
    assert sections == {"class_balance", "base_rate", "percentiles", "churn_by_segment", "risk_score", "rule_lift"}
    base = {r.metric: r.value for r in rows if r.section == "base_rate"}
    assert sum(r.value for r in rows if r.section == "class_balance") == base["n"]
    job = exploration.base_rate_job(spark, folder).first()
    assert (base["n"], base["churned"]) == (job.n, job.churned)
    lift = {int(r.item): r.value for r in rows if r.section == "rule_lift" and r.metric == "precision"}
    want = {r.K: r.precision for r in scoring.rule_lift_at_k_job(spark, folder).collect()}
    assert lift == want

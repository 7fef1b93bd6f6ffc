"""Value of retention campaigns that can contact only K customers.

A contact is worth ``EV = p * uplift * value - cost`` where ``p`` stands in for
the churn probability (the rule risk score, not calibrated), ``uplift`` is the
share by which contact reduces churn and ``value`` the customer's spend. The
uniform policy uses one (cost, uplift); the segmented one a pair per spend
tercile. Curves total EV over the riskiest K customers for standard
capacities; negative EVs count.

Curves need only the best ``max(K)`` customers, which Spark selects per
partition and merges; the running totals then run over at most ``max(K)``
rows. The full running total over every customer is summed by score ranges, see
:mod:`churnlens.operators.ordering`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import day_of
from churnlens.operators.evaluation import risk_order
from churnlens.operators.ordering import running_total, top_rows

STANDARD_CAPACITIES = (50, 100, 200, 300, 500, 800, 1000, 1500, 2000)


def _policy_rows(policies: DataFrame, policy: str) -> DataFrame:
    # Rows equal in (policy, value_segment) are copies; keep one of each.
    return (
        policies.where(F.col("policy") == policy)
        .dropDuplicates(["policy", "value_segment"])
        .select("value_segment", F.col("cost").cast("double"), F.col("uplift").cast("double"))
    )


def uniform_terms(policies: DataFrame) -> tuple[float, float]:
    """(cost, uplift) of the uniform policy; the table holds one row for it."""
    rows = _policy_rows(policies, "uniform").where(F.col("value_segment").isNull()).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one uniform policy row, found {len(rows)}")
    return rows[0]["cost"], rows[0]["uplift"]


def uniform_ev(scored: DataFrame, policies: DataFrame, value_col: str = "monetary_180d") -> DataFrame:
    """Add ``p_proxy`` and ``EV`` under the uniform policy."""
    cost, uplift = uniform_terms(policies)
    return scored.withColumns(
        {
            "p_proxy": F.col("risk_score"),
            "EV": F.col("risk_score") * F.lit(uplift) * F.col(value_col) - F.lit(cost),
        }
    )


def segmented_ev(scored: DataFrame, policies: DataFrame, value_col: str = "monetary_180d") -> DataFrame:
    """Add ``cost``, ``uplift`` and ``EV_segmented`` from each row's ``value_segment``.

    A segment with no policy row fails the job.
    """
    terms = _policy_rows(policies, "segmented")
    joined = scored.join(terms, "value_segment", "left")
    missing = F.raise_error(F.concat(F.lit("no segmented policy for segment "), F.coalesce(F.col("value_segment"), F.lit("NULL"))))
    cost = F.when(F.col("cost").isNotNull(), F.col("cost")).otherwise(missing.cast("double"))
    return joined.withColumns(
        {
            "cost": cost,
            "EV_segmented": F.col("risk_score") * F.col("uplift") * F.col(value_col) - cost,
        }
    )


def _head_with_running(scored: DataFrame, ev_cols, k: int) -> DataFrame:
    head = top_rows(scored, risk_order(), k)
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return head.withColumns({f"cum_{c}": F.sum(c).over(w) for c in ev_cols})


def ev_curve(scored: DataFrame, ev_col: str = "EV", ks=STANDARD_CAPACITIES) -> DataFrame:
    """Total ``ev_col`` over the riskiest K customers; K above the rows gives no row."""
    ks = sorted(set(int(k) for k in ks))
    head = _head_with_running(scored, [ev_col], max(ks))
    return (
        head.where(F.col("position").isin(ks))
        .select(F.col("position").cast("int").alias("K"), F.col(f"cum_{ev_col}").alias("cum_EV"))
        .orderBy("K")
    )


def compare_policies(scored: DataFrame, ks=STANDARD_CAPACITIES) -> DataFrame:
    """Uniform and segmented curves over the same customers, each peak flagged."""
    ks = sorted(set(int(k) for k in ks))
    head = _head_with_running(scored, ["EV", "EV_segmented"], max(ks)).where(F.col("position").isin(ks))
    long = head.selectExpr(
        "stack(2, 'uniform', cast(position as int), cum_EV, 'segmented', cast(position as int), cum_EV_segmented)"
        " as (policy, K, cum_EV)"
    )
    best = F.max("cum_EV").over(Window.partitionBy("policy"))
    return long.withColumn("is_peak", F.col("cum_EV") == best).orderBy(F.col("policy").desc(), "K")


def policy_peaks(curves: DataFrame) -> DataFrame:
    """Per policy: the capacity with the largest total EV (smallest on ties)."""
    w = Window.partitionBy("policy").orderBy(F.col("cum_EV").desc(), F.col("K").asc())
    return (
        curves.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(
            "policy",
            F.col("K").cast("int").alias("best_K"),
            F.col("cum_EV").alias("best_cum_EV"),
            (F.col("cum_EV") > 0).alias("worth_contacting"),
        )
    )


def capacity_ev_by_segment(scored: DataFrame, ks=STANDARD_CAPACITIES, labels=("low", "mid", "high")) -> DataFrame:
    """Per capacity K and segment: customers among the riskiest K and their EV."""
    ks = sorted(set(int(k) for k in ks))
    head = top_rows(scored, risk_order(), max(ks))
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    for s in labels:
        hit = F.col("value_segment") == s
        cols[f"_n_{s}"] = F.sum(F.when(hit, 1).otherwise(0)).over(w)
        cols[f"_v_{s}"] = F.sum(F.when(hit, F.col("EV_segmented")).otherwise(0.0)).over(w)
    at_k = head.withColumns(cols).where(F.col("position").isin(ks))
    stack = ", ".join(f"'{s}', _n_{s}, _v_{s}" for s in labels)
    return at_k.selectExpr(
        "cast(position as int) as K", f"stack({len(labels)}, {stack}) as (value_segment, customers, cum_EV)"
    ).select("K", "value_segment", F.col("customers").cast("bigint"), F.col("cum_EV").cast("double"))


def ev_running_total(scored: DataFrame) -> DataFrame:
    """Every customer in risk order with position and running total of EV.

    EVs are summed exactly, so the totals depend neither on partitions nor on order of arrival.
    """
    ordered = running_total(scored.select("CustomerID", "risk_score", "EV"), -F.col("risk_score"), "CustomerID", "EV")
    return ordered.select("position", "CustomerID", "risk_score", "EV", F.col("total").alias("cum_EV"))


def target_list(scored: DataFrame, k: int, columns) -> DataFrame:
    """The ``k`` riskiest customers with position 1..k and the given columns."""
    head = top_rows(scored, risk_order(), k)
    return head.select(F.col("position").cast("int"), *columns)


def measured_uplift(contacts: DataFrame, clean: DataFrame, policies: DataFrame, last_day: dt.date, days: int = 60) -> DataFrame:
    """How far contact reduced churn, per policy and value segment, against the uplift that the policies assume.

    A selected customer churned when no clean line falls on the ``days`` days after
    the campaign day. Customers held out from contact show what happens without
    it: measured uplift = 1 - (churn rate contacted / churn rate held out), null
    when either rate is unknown or nobody held out churned. Campaigns whose span
    ends after ``last_day``, the last clean day, are left out. A null segment is
    a segment of its own.
    """
    judged = contacts.where(F.date_add("contacted_on", days) <= F.lit(last_day).cast("date")).dropDuplicates(["CustomerID", "contacted_on", "policy"])
    # One row per customer and day, so customers with very many lines weigh no more than others.
    bought = clean.select(F.col("CustomerID").alias("_customer"), day_of("InvoiceDate").alias("_day")).distinct()
    back = (F.col("CustomerID") == F.col("_customer")) & (F.col("_day") > F.col("contacted_on")) & (F.col("_day") <= F.date_add("contacted_on", days))
    keys = ["CustomerID", "contacted_on", "policy"]
    returned = judged.select(*keys).join(bought, back).select(*keys).distinct().withColumn("_back", F.lit(True))
    churned = F.col("_back").isNull().cast("double")
    rates = (
        judged.join(returned, keys, "left")
        .groupBy("policy", "value_segment")
        .agg(
            F.count_if(~F.col("held_out")).alias("contacted"),
            F.count_if("held_out").alias("held_out"),
            F.avg(F.when(~F.col("held_out"), churned)).alias("contacted_churn_rate"),
            F.avg(F.when(F.col("held_out"), churned)).alias("held_out_churn_rate"),
        )
        .withColumn("measured_uplift", 1 - F.try_divide("contacted_churn_rate", "held_out_churn_rate"))
    )
    assumed = policies.dropDuplicates(["policy", "value_segment"]).select(
        F.col("policy").alias("_policy"), F.col("value_segment").alias("_segment"), F.col("uplift").cast("double").alias("assumed_uplift")
    )
    same = F.col("policy").eqNullSafe(F.col("_policy")) & F.col("value_segment").eqNullSafe(F.col("_segment"))
    return rates.join(assumed, same, "left").drop("_policy", "_segment")

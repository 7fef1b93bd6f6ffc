"""Point-in-time customer snapshots: RFM features and the churn label.

For a reference date ``ref`` a customer's features come from the clean lines of
the lookback window ``[ref - lookback, ref]`` (both ends included) and the label
from the horizon ``(ref, ref + horizon]``: ``churn = 1`` when the customer has
no line there. Only customers with a lookback line appear.

The whole snapshot is one scan and one aggregation: the scan keeps the lines of
``[ref - lookback, ref + horizon]`` (a literal range on ``InvoiceDate`` that
Parquet can skip on), and a single ``groupBy(CustomerID)`` computes features
with conditional aggregates and the label as "any line after ref". There is no
join. Partial aggregation runs before the shuffle, so a customer holding a
large share of all lines sends one partial row per task, and the distinct
invoice count is first deduplicated on (customer, invoice).

Several reference dates are built in the same single pass: lines are first
collapsed per (customer, invoice, day), each such row is repeated for the
dates whose window holds it, and the grouping key becomes (reference date,
customer).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import day_of
from churnlens.sources.tables import require_columns

LOOKBACK_DAYS = 180
HORIZON_DAYS = 60
# Days before the newest line that are searched first for a clean one.
SEARCH_DAYS = 7

SNAPSHOT_KEYS = ["CustomerID", "InvoiceNo", "InvoiceDate", "line_amount"]


def snapshot_columns(lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS) -> list[str]:
    return [
        "CustomerID",
        "last_purchase_date",
        f"frequency_{lookback_days}d",
        f"monetary_{lookback_days}d",
        f"days_active_{lookback_days}d",
        "recency_days",
        f"aov_{lookback_days}d",
        f"churn_{horizon_days}d",
        "reference_date",
        "lookback_days",
        "horizon_days",
    ]


SNAPSHOT_DDL = (
    "CustomerID bigint, last_purchase_date date, frequency_180d bigint, monetary_180d double, "
    "days_active_180d bigint, recency_days bigint, aov_180d double, churn_60d int, "
    "reference_date date, lookback_days int, horizon_days int"
)


def last_clean_day(clean: DataFrame, lines: DataFrame | None = None) -> dt.date | None:
    """The last calendar day with a clean line, None without any.

    The search starts at the newest day of ``lines``, the table that ``clean`` was
    made from, of which it reads the date alone. From there it looks back over ever
    longer spans, so usually only the newest lines are read and cleaned.
    """
    require_columns(clean, ["InvoiceDate"], "clean lines")
    newest = (clean if lines is None else lines).agg(F.max(day_of("InvoiceDate"))).first()[0]
    days = SEARCH_DAYS
    while newest is not None:
        oldest = newest.toordinal() - days
        recent = clean.where(F.col("InvoiceDate") >= _ts(dt.date.fromordinal(oldest))) if oldest > 1 else clean
        found = recent.agg(F.max(day_of("InvoiceDate"))).first()[0]
        if found is not None or oldest <= 1:
            return found
        days *= 8
    return None


def reference_window(last_day: dt.date, horizon_days: int = HORIZON_DAYS, lookback_days: int = LOOKBACK_DAYS) -> dict[str, dt.date]:
    """The reference date whose label window ends on ``last_day``, and the window bounds it implies."""
    ref = last_day - dt.timedelta(days=horizon_days)
    return {"last_day": last_day, "reference_date": ref, "lookback_start": ref - dt.timedelta(days=lookback_days), "label_end": last_day}


def pick_reference_date(clean: DataFrame, horizon_days: int = HORIZON_DAYS, lines: DataFrame | None = None) -> dt.date:
    """Last clean calendar day minus the horizon, so the label window is covered. Fails when no clean line has a date."""
    last_day = last_clean_day(clean, lines)
    if last_day is None:
        raise ValueError("no clean line has an invoice date")
    return reference_window(last_day, horizon_days)["reference_date"]


def _ts(day: dt.date) -> F.Column:
    return F.lit(day).cast("timestamp_ntz")


def _window_filter(first_day: dt.date, last_day: dt.date) -> F.Column:
    # Range on the raw timestamp so Parquet row groups outside it are skipped.
    return (F.col("InvoiceDate") >= _ts(first_day)) & (
        F.col("InvoiceDate") < _ts(last_day + dt.timedelta(days=1))
    )


def snapshots(
    clean: DataFrame,
    refs,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Snapshots for one or more reference dates, in one pass over ``clean``.

    One row per (reference_date, customer with a lookback line).
    """
    require_columns(clean, SNAPSHOT_KEYS, "clean lines")
    refs = sorted(set(refs))
    if not refs:
        raise ValueError("no reference date given")
    lines = clean.where(
        _window_filter(refs[0] - dt.timedelta(days=lookback_days), refs[-1] + dt.timedelta(days=horizon_days))
    ).select(
        "CustomerID",
        "InvoiceNo",
        day_of("InvoiceDate").alias("_d"),
        F.col("line_amount").cast("decimal(38,18)").alias("_amt"),
    )
    if len(refs) == 1:
        lines = lines.withColumn("reference_date", F.lit(refs[0]))
    else:
        # Collapse lines to one row per (customer, invoice, day) before each
        # is repeated for the dates whose window holds it: the key has no hot
        # value, and the repeat then multiplies far fewer rows.
        lines = lines.groupBy("CustomerID", "InvoiceNo", "_d").agg(F.sum("_amt").alias("_amt"))
        ref_array = F.array(*[F.lit(r) for r in refs])
        lines = lines.withColumn(
            "reference_date",
            F.explode(
                F.filter(
                    ref_array,
                    lambda r: (F.col("_d") >= F.date_sub(r, lookback_days))
                    & (F.col("_d") <= F.date_add(r, horizon_days)),
                )
            ),
        )
    in_lookback = (F.col("_d") >= F.date_sub("reference_date", lookback_days)) & (
        F.col("_d") <= F.col("reference_date")
    )
    in_label = F.col("_d") > F.col("reference_date")
    agg = lines.groupBy("reference_date", "CustomerID").agg(
        F.max(F.when(in_lookback, F.col("_d"))).alias("last_purchase_date"),
        F.count_distinct(F.when(in_lookback, F.col("InvoiceNo"))).alias("_freq"),
        F.sum(F.when(in_lookback, F.col("_amt"))).alias("_money"),
        *_day_bitmaps(in_lookback, lookback_days),
        F.max(F.when(in_label, F.lit(1))).alias("_future"),
    )
    money = F.col("_money").cast("double")
    n_words = _bitmap_words(lookback_days)
    days = sum((F.bit_count(F.col(f"_days{w}")) for w in range(1, n_words)), F.bit_count(F.col("_days0")))
    return agg.where(F.col("last_purchase_date").isNotNull()).select(
        F.col("CustomerID").cast("bigint"),
        "last_purchase_date",
        F.col("_freq").cast("bigint").alias(f"frequency_{lookback_days}d"),
        money.alias(f"monetary_{lookback_days}d"),
        days.cast("bigint").alias(f"days_active_{lookback_days}d"),
        F.datediff("reference_date", "last_purchase_date").cast("bigint").alias("recency_days"),
        F.try_divide(money, F.col("_freq").cast("double")).alias(f"aov_{lookback_days}d"),
        F.when(F.col("_future").isNull(), 1).otherwise(0).cast("int").alias(f"churn_{horizon_days}d"),
        F.col("reference_date").cast("date"),
        F.lit(lookback_days).cast("int").alias("lookback_days"),
        F.lit(horizon_days).cast("int").alias("horizon_days"),
    )


def _bitmap_words(lookback_days: int) -> int:
    return (lookback_days + 1 + 63) // 64


def _day_bitmaps(in_lookback: F.Column, lookback_days: int) -> list[F.Column]:
    """Distinct active days as OR-ed bit sets over the lookback's day offsets.

    A day's offset from the window start sets one bit in one of a few 64-bit
    words; ``bit_or`` merges them in partial aggregation like a sum does, and
    the popcount is the number of distinct days. This keeps the aggregation a
    plain hash aggregate instead of a second distinct count.
    """
    offset = F.datediff(F.col("_d"), F.date_sub("reference_date", lookback_days))
    out = []
    for w in range(_bitmap_words(lookback_days)):
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (offset - 64 * w).cast("int"))
        hit = in_lookback & (offset >= 64 * w) & (offset < 64 * (w + 1))
        out.append(F.coalesce(F.bit_or(F.when(hit, bit)), F.lit(0).cast("bigint")).alias(f"_days{w}"))
    return out


def customer_snapshot(
    clean: DataFrame,
    ref: dt.date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Snapshot at ``ref``, or at the last clean day minus the horizon when not given.

    A caller's ``ref`` is not checked: with less than a horizon of later data,
    churn is overstated.
    """
    if ref is None:
        ref = pick_reference_date(clean, horizon_days)
    return snapshots(clean, [ref], lookback_days, horizon_days)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of each month from ``first`` through ``last``."""
    out = []
    y, m = first.year, first.month
    cur = dt.date(y, m, 1)
    if cur < first:
        m += 1
        if m > 12:
            y, m = y + 1, 1
        cur = dt.date(y, m, 1)
    while cur <= last:
        out.append(cur)
        m += 1
        if m > 12:
            y, m = y + 1, 1
        cur = dt.date(y, m, 1)
    return out

"""Exact ranks, running totals and order statistics without a sort of all rows in one task.

A whole-table rank or running total needs every row's place in one global order.
Here the order is cut into value ranges. One aggregation finds bounds that split
the rows about evenly, a second one counts (and sums) the rows of each range, and
both are small: they enter the plan as literals and as a table of one row per
range. A row's place is then what lies before its range plus its place inside,
from a window partitioned by range. The bounds only balance the work; results do
not depend on them or on partitions.

Order statistics need no window at all: counts per piece of a value range are
enough to find the piece that holds a wanted position, which is then cut again.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable
from decimal import Decimal
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.storage import ensure_checkpoint_dir

#: Ranges that an order is cut into, and the accuracy of their bounds' quantiles.
RANGES = 200
ACCURACY = 10_000
#: Order statistics: pieces that a range is cut into, and values that are listed one by one instead.
PIECES = 1024
LISTED = 8192

MONEY = "decimal(38,18)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bounds(df: DataFrame, columns: list[str], ranges: int) -> dict[str, list[float]]:
    """About ``ranges`` quantiles of each column, in one aggregation; frequent values repeat."""
    shares = [i / ranges for i in range(1, ranges)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, ACCURACY).alias(f"b{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"b{i}"] or [] for i, c in enumerate(columns)}


def _placed(df: DataFrame, column: str, splits: Iterable[float], out: str) -> DataFrame:
    """Add the number of the range between ``splits`` that holds the column's value."""
    inner = sorted({s for s in splits if math.isfinite(s)}) or [0.0]
    value, place = f"{out}_value", f"{out}_place"
    ranged = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol=value, outputCol=place, handleInvalid="keep")
    return ranged.transform(df.withColumn(value, F.col(column).cast("double"))).withColumn(out, F.col(place).cast("int")).drop(value, place)


def value_ranks(df: DataFrame, columns: Iterable[str], *, partition_by=(), extra=None, ranges: int = RANGES) -> dict[str, DataFrame]:
    """For each column, its distinct non-null values with the rows below them.

    Each table has the group columns, the value under its column's name, ``cnt``
    (rows equal to it), ``below`` (rows strictly below it in its group), ``total``
    (non-null rows of its group) and the ``extra`` sums (name -> expr) per value
    with those of all lower values, ``<name>_below``. Groups are expected to be
    few, as the dates of a backfill are: each has a row per range.
    """
    columns, groups, extra = list(columns), list(partition_by), {"cnt": F.count(F.lit(1)), **(extra or {})}
    bounds, ranged = _bounds(df, columns, ranges), df
    for i, c in enumerate(columns):
        ranged = _placed(ranged, c, bounds[c], f"_range{i}")
    entries = F.array(*[F.struct(F.lit(i).alias("_column"), F.when(F.col(c).isNotNull(), F.col(f"_range{i}")).alias("_range")) for i, c in enumerate(columns)])
    counted = ranged.select("*", F.inline(entries)).where(F.col("_range").isNotNull()).groupBy(*groups, "_column", "_range")
    found = sorted(counted.agg(*[expr.alias(name) for name, expr in extra.items()]).collect(), key=lambda r: (r._column, r._range))
    offsets: dict[int, list[tuple]] = {i: [] for i in range(len(columns))}
    before: dict[tuple, list[int]] = {}
    for row in found:
        key = (row._column, *(row[g] for g in groups))
        sums = before.setdefault(key, [0] * len(extra))
        offsets[row._column].append((*key[1:], row._range, *sums))
        before[key] = [a + row[name] for a, name in zip(sums, extra)]
    kinds = [f"_group{i} {df.schema[g].dataType.simpleString()}" for i, g in enumerate(groups)]
    schema = ", ".join([*kinds, "_of int", *(f"_before_{name} bigint" for name in extra), "total bigint"])
    out = {}
    for i, c in enumerate(columns):
        rows = [(*o, before[(i, *o[: len(groups)])][0]) for o in offsets[i]]
        hist = df.where(F.col(c).isNotNull()).groupBy(*groups, c).agg(*[expr.alias(name) for name, expr in extra.items()])
        hist = _placed(hist, c, bounds[c], "_range")
        same = [F.col("_range") == F.col("_of"), *(F.col(g).eqNullSafe(F.col(f"_group{k}")) for k, g in enumerate(groups))]
        # One row per group and range, counted above.
        hist = hist.join(F.broadcast(df.sparkSession.createDataFrame(rows, schema)), same)
        lower = Window.partitionBy(*groups, "_range").orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
        names = {name: "below" if name == "cnt" else f"{name}_below" for name in extra}
        sums = [(F.col(f"_before_{name}") + F.coalesce(F.sum(name).over(lower), F.lit(0))).alias(to) for name, to in names.items()]
        out[c] = hist.select(*groups, c, *extra, "total", *sums)
    return out


def tie_averaged_ranks(df: DataFrame, columns: dict[str, str], *, partition_by=(), ranges: int = RANGES) -> DataFrame:
    """Add ``<name>_a`` = 2*below + ties + 1 and ``<name>_n`` per row, for each name -> column.

    The tie-averaged ascending percentile rank of a value is ``a / (2 n)``: the
    average of the 1-based positions its ties occupy, divided by the number of
    non-null values in its group. Both stay integers, so scores built from them
    can be formed exactly. Null values get null.
    """
    groups, out = list(partition_by), df
    ranks = value_ranks(df, dict.fromkeys(columns.values()), partition_by=groups, ranges=ranges)
    for name, column in columns.items():
        ranked = ranks[column].select(
            *[F.col(g).alias(f"_rkg_{i}") for i, g in enumerate(groups)],
            F.col(column).alias("_rk"),
            (2 * F.col("below") + F.col("cnt") + 1).alias(f"{name}_a"),
            F.col("total").alias(f"{name}_n"),
        )
        same = [F.col(column) == F.col("_rk"), *(F.col(g).eqNullSafe(F.col(f"_rkg_{i}")) for i, g in enumerate(groups))]
        out = out.join(ranked, same, "left").drop("_rk", *[f"_rkg_{i}" for i in range(len(groups))])
    return out


def pct_rank_column(prefix: str) -> Column:
    """Tie-averaged percentile rank from the integers of :func:`tie_averaged_ranks`."""
    return F.col(f"{prefix}_a").cast("double") / (2 * F.col(f"{prefix}_n")).cast("double")


def running_total(df: DataFrame, value: Column, key: str, amount: str, *, ranges: int = RANGES) -> DataFrame:
    """Add ``position`` (from 1) and ``total``, the exact sum of ``amount`` up to each row, in ascending order of (value, key).

    ``key`` is a number that tells rows of equal value apart; null values come
    last, null amounts count as 0. A value that many rows share is cut into
    ranges of the key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Three passes follow; whatever made these rows runs once.
    df = df.checkpoint()
    rows = df.withColumns({"_value": F.coalesce(value.cast("double"), F.lit(math.inf)), "_amount": F.coalesce(F.col(amount).cast(MONEY), F.lit(0).cast(MONEY))})
    bounds = _bounds(rows, ["_value", key], ranges)
    shared = sorted({a for a, b in zip(bounds["_value"], bounds["_value"][1:]) if a == b and math.isfinite(a)})
    # A shared value gets a range of its own, up to the next larger number.
    unscored = math.inf in bounds["_value"]
    splits = sorted({*bounds["_value"], *(math.nextafter(a, math.inf) for a in shared), *[sys.float_info.max] * unscored} - {math.inf}) or [0.0]
    rows = _placed(_placed(rows, "_value", splits, "_range"), key, bounds[key], "_part")
    alone = [splits.index(a) + 1 for a in shared] + [len(splits)] * unscored
    rows = rows.withColumn("_part", F.when(F.col("_range").isin(alone), F.col("_part")).otherwise(0)) if alone else rows.withColumn("_part", F.lit(0))
    before, total, offsets = 0, Decimal(0), []
    for r in sorted(rows.groupBy("_range", "_part").agg(F.count(F.lit(1)).alias("n"), F.sum("_amount").alias("s")).collect()):
        offsets.append((r._range, r._part, before, total))
        before, total = before + r.n, total + r.s
    table = df.sparkSession.createDataFrame(offsets, f"_range int, _part int, _rows bigint, _sum {MONEY}")
    order = Window.partitionBy("_range", "_part").orderBy("_value", key)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range.
    joined = rows.join(F.broadcast(table), ["_range", "_part"])
    position = (F.col("_rows") + F.row_number().over(order)).cast("bigint").alias("position")
    return joined.select(*df.columns, position, (F.col("_sum") + F.sum("_amount").over(upto)).cast("double").alias("total"))


def order_statistics(df: DataFrame, columns: dict[str, str | Column], wanted: Callable[[str, int], Iterable[int]]) -> dict[str, tuple[int, dict[int, float]]]:
    """Exact values at 0-based positions of the ascending values of each column, as doubles.

    ``wanted`` gives the positions for a name and its count of values; null and NaN are none.
    Returns (count, {position: value}) per name. Each round is one scan for all
    columns: it counts the values in the pieces of every range that still holds
    a wanted position.
    """
    names = list(columns)
    rows = df.select(*[F.nanvl(_as_col(c).cast("double"), F.lit(None).cast("double")).alias(f"v{i}") for i, c in enumerate(columns.values())])
    first = rows.agg(*[f(f"v{i}").alias(f"{f.__name__}{i}") for i in range(len(names)) for f in (F.count, F.min, F.max)]).first()
    counts = [first[f"count{i}"] for i in range(len(names))]
    found: dict[str, dict[int, float]] = {name: {} for name in names}
    # Ranges as (column, least and largest value, values below, values in it, wanted positions, whether to list values).
    spans = [(i, first[f"min{i}"], first[f"max{i}"], 0, n, set(wanted(names[i], n)), n <= LISTED) for i, n in enumerate(counts) if n]
    while spans:
        by_column: dict[int, Column] = {}
        for k, (i, low, high, _, _, _, listed) in enumerate(spans):
            v, width = F.col(f"v{i}"), high / PIECES - low / PIECES
            piece = v if listed or not width else F.floor(v / width - low / width).cast("double")
            entry = F.struct(F.lit(k).alias("span"), piece.alias("piece"), v.alias("v"))
            hit = (v >= low) & (v <= high)
            by_column[i] = by_column[i].when(hit, entry) if i in by_column else F.when(hit, entry)
        pieces = rows.select(F.inline(F.array_compact(F.array(*by_column.values())))).groupBy("span", "piece")
        found_pieces: dict[int, list] = {k: [] for k in range(len(spans))}
        for r in pieces.agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).collect():
            found_pieces[r.span].append((r.low, r.high, r.n))
        narrower = []
        for k, (i, low, high, below, _, positions, _) in enumerate(spans):
            for least, most, n in sorted(found_pieces[k]):
                inside = {p for p in positions if below <= p < below + n}
                if inside and least == most:
                    found[names[i]].update(dict.fromkeys(inside, least))
                elif inside:
                    # Values too close to be told apart by pieces are few: they are listed.
                    narrower.append((i, least, most, below, n, inside, n <= LISTED or (least, most) == (low, high)))
                below += n
        spans = narrower
    return {name: (n, found[name]) for name, n in zip(names, counts)}


def interpolated_quantiles(df: DataFrame, columns: dict[str, str | Column], fractions) -> dict[str, tuple[int, dict]]:
    """Linear-interpolation quantiles: count and ``{fraction: value}`` per column.

    For ``count`` values x0..x(count-1) in ascending order, quantile p uses
    h = (count - 1) p and returns x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]).
    ``fractions`` may be floats or ``Fraction``s; positions are computed exactly.
    """
    exact = {f: f if isinstance(f, Fraction) else Fraction(str(f)) for f in fractions}

    def wanted(_: str, n: int) -> set[int]:
        return {p for f in exact.values() for p in (math.floor((n - 1) * f), math.ceil((n - 1) * f))}

    out = {}
    for name, (n, values) in order_statistics(df, columns, wanted).items():
        out[name] = n, {}
        for f, share in exact.items():
            if not n:
                out[name][1][f] = None
                continue
            at = (n - 1) * share
            low, rest = values[math.floor(at)], at - math.floor(at)
            out[name][1][f] = low + float(rest) * (values[math.ceil(at)] - low) if rest else low
    return out


def top_rows(df: DataFrame, order_by, k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with a 1-based position.

    Spark keeps the best ``k`` rows per partition and merges them
    (TakeOrderedAndProject), so at most ``k`` rows reach the final window.
    """
    order_by = [_as_col(c) for c in order_by]
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order_by)))

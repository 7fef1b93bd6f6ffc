"""Global ranks, running totals and order statistics against brute force.

Few and many value ranges are exercised, and short lists of values against cut ranges.
"""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import binning, evaluation, ordering, scoring


def values(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Ties, a hot value holding a third of the rows, and some nulls.
        v = 7.0 if i % 3 == 0 else (None if i % 17 == 0 else float(rnd.randint(0, 60)))
        rows.append((i, v, rnd.choice([0, 1]), rnd.uniform(-5, 5)))
    return rows


@pytest.fixture(params=[(ordering.RANGES, ordering.LISTED), (2, 3)], ids=["usual", "few-ranges"], autouse=True)
def limits(request, monkeypatch):
    ranges, listed = request.param
    monkeypatch.setattr(ordering, "LISTED", listed)
    monkeypatch.setattr(ordering, "PIECES", max(3, listed // 8))
    return ranges


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(values(), "id bigint, v double, y int, w double").repartition(5)


def test_running_totals_match_brute_force(df, limits):
    # Ordered by a column with a hot value and nulls.
    out = ordering.running_total(df, -F.col("v"), "id", "w", ranges=limits).collect()
    ordered = sorted(values(), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert {r.id: r.position for r in out} == {r[0]: i for i, r in enumerate(ordered, 1)}
    totals = {r.id: r.total for r in out}
    assert [totals[r[0]] for r in ordered] == pytest.approx(list(accumulate(r[3] for r in ordered)), abs=1e-12)


def test_running_totals_do_not_depend_on_partitions(df):
    one = ordering.running_total(df.coalesce(1), F.col("w"), "id", "w").collect()
    many = ordering.running_total(df.repartition(200), F.col("w"), "id", "w").collect()
    assert sorted(one) == sorted(many)


def test_ranks_within_groups(df, limits):
    ranks = ordering.value_ranks(df, ["v", "id"], partition_by=["y"], ranges=limits)
    for y in (0, 1):
        own = [r for r in values() if r[2] == y]
        for c, at in (("v", 1), ("id", 0)):
            vals = [r[at] for r in own if r[at] is not None]
            want = {(v, vals.count(v), sum(x < v for x in vals), len(vals)) for v in vals}
            assert {(r[c], r.cnt, r.below, r.total) for r in ranks[c].where(F.col("y") == y).collect()} == want


def test_tie_averaged_ranks_match_pandas(df):
    ranked = scoring.pct_ranks(df, {"p": "v"}).collect()
    pdf = pd.DataFrame(values(), columns=["id", "v", "y", "w"])
    want = dict(zip(pdf.id, pdf.v.rank(pct=True)))
    for r in ranked:
        if r.v is None:
            assert r.p is None
        else:
            assert r.p == pytest.approx(want[r.id], abs=1e-12)


def test_order_statistics_and_quantiles(df):
    vals = sorted(r[1] for r in values() if r[1] is not None)
    own = sorted(r[3] for r in values())
    places = range(0, len(vals), 7)
    got = ordering.order_statistics(df, {"v": "v", "w": "w", "none": F.lit(None)}, lambda _, n: places if n else [])
    assert got["v"] == (len(vals), {p: vals[p] for p in places})
    assert got["w"] == (len(own), {p: own[p] for p in places}) and got["none"] == (0, {})
    n, q = ordering.interpolated_quantiles(df, {"v": "v"}, [0.25, 0.5, 0.9])["v"]
    s = pd.Series(vals)
    assert n == len(vals)
    for f in (0.25, 0.5, 0.9):
        assert q[f] == pytest.approx(s.quantile(f, interpolation="linear"))


def test_auc_matches_pair_count(df):
    rows = [r for r in values() if r[1] is not None]
    pos = [r[1] for r in rows if r[2] == 1]
    neg = [r[1] for r in rows if r[2] == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    got = evaluation.roc_auc(df, "v", "y").first()
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))
    assert (got.positives, got.negatives) == (len(pos), len(neg))


@pytest.mark.parametrize(
    "vals, q, bins",
    [
        (list(range(1, 11)), 4, [0, 0, 0, 1, 1, 2, 2, 3, 3, 3]),
        (list(range(1, 8)), 3, [0, 0, 0, 1, 1, 2, 2]),
        ([1, 1, 1, 1, 2, 3, 4], 3, [0, 0, 0, 0, 0, 1, 1]),
        ([5, 5, 5], 10, [None, None, None]),
    ],
)
def test_quantile_bins(spark, vals, q, bins):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "CustomerID bigint, monetary_180d double")
    rows, _ = binning.spend_deciles(df, q=q)
    got = [r.bin for r in rows.orderBy("CustomerID").collect()]
    assert got == bins


def test_fixed_recency_bins(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-1, 0, 7, 8, 14, 180, 181])], "CustomerID bigint, recency_days bigint")
    got = [r.bin for r in binning.recency_bins(df).orderBy("CustomerID").collect()]
    assert got == [None, 0, 0, 1, 1, 6, None]


def test_hand_ranks_and_quartiles(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "id bigint, v double")
    got = [r.p for r in scoring.pct_ranks(df, {"p": "v"}).orderBy("id").collect()]
    assert got == [0.25, 0.625, 0.625, 1.0, None]
    q = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    _, quartiles = ordering.interpolated_quantiles(q, {"v": "v"}, [0.25, 0.5])["v"]
    assert quartiles == {0.25: 1.75, 0.5: 2.5}


def test_ranks_match_pandas_on_generated_columns(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    values_strategy = st.lists(st.one_of(st.none(), st.integers(-3, 3).map(float)), min_size=1, max_size=40)

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(values_strategy)
    def check(vals):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id bigint, v double")
        got = {r.id: r.p for r in scoring.pct_ranks(df, {"p": "v"}).collect()}
        want = pd.Series(vals, dtype="float64").rank(pct=True)
        for i, v in enumerate(vals):
            if v is None:
                assert got[i] is None
            else:
                assert got[i] == pytest.approx(want[i], abs=1e-12)

    check()


def test_quantile_edges_match_the_integer_rule(spark):
    from fractions import Fraction

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.integers(0, 50).map(lambda x: x / 4), min_size=2, max_size=60), st.sampled_from([3, 10]))
    def check(vals, q):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "CustomerID bigint, monetary_180d double")
        xs = sorted(vals)
        n = len(xs)
        want = []
        for j in range(q + 1):
            lo, rem = divmod((n - 1) * j, q)
            want.append(xs[lo] if rem == 0 else xs[lo] + float(Fraction(rem, q)) * (xs[lo + 1] - xs[lo]))
        assert binning.quantile_edges(df, ["monetary_180d"], q) == [want]
        rows, edges = binning.spend_deciles(df, q=q)
        for r in rows.collect():
            if len(edges) < 2:
                assert r.bin is None
            else:
                below = sum(1 for e in edges if e < r.monetary_180d)
                assert r.bin == max(0, below - 1)

    check()


def test_order_statistics_of_very_close_and_very_far_values(spark):
    import math

    vals = [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0), 1e300, -1e300, 5e-324, 0.0, -1.5e308, 1.5e308, float("nan")] * 3
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    want = sorted(v for v in vals if v == v)
    n, got = ordering.order_statistics(df, {"v": "v"}, lambda _, n: range(n))["v"]
    assert n == len(want) and [got[p] for p in range(n)] == want

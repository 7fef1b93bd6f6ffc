"""Whitening against a dense eigenvalue solver."""

import numpy as np

from churnlens.llm import whitening
from churnlens.llm.bidiagonal import leading_directions

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def test_directions_match_a_dense_solver():
    rng = np.random.default_rng(3)
    cases = [rng.integers(-2, 3, (n + 4, n)).astype(float) for n in (1, 2, 3, 5, 8, 12) for _ in range(20)]
    cases += [np.eye(6), np.zeros((3, 3)), np.diag([3.0, 3, 3, 2, 2, 0]), rng.normal(size=(90, 40)) * np.geomspace(1, 1e-6, 40), rng.normal(size=(9, 4)) * 1e-150]
    for x in cases:
        values, vectors = leading_directions(np.linalg.qr(x, mode="r"), 4)
        expected = np.linalg.svd(x, compute_uv=False) ** 2
        expected = expected[:4][expected[:4] > 1e-13 * expected.max(initial=0)]
        assert np.allclose(values, expected, rtol=1e-12, atol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(x.T @ (x @ vectors), vectors * values, rtol=0, atol=1e-12 * expected.max(initial=1e-290))


def test_whitened_rows_match_the_covariance_of_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 7)).astype(np.float32) * np.arange(1, 8, dtype=np.float32)
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 200, axis=0)])
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    rows = [(i, v, i, "a") for i, v in enumerate([*vectors.tolist(), *odd])]
    whole = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    fit = whitening.fitted(whole)
    got = {(r.vec_id, r.component): r for r in whitening.whitened(whole, fit).collect()}
    assert set(got) == {(i, c) for i in range(500) for c in range(1, 5)}
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for c in range(1, 5):
        expected = (x - sums / n) @ directions[:, -c] / np.sqrt(values[-c])
        found = np.array([got[i, c].whitened for i in range(500)])
        assert np.allclose(found, expected * np.sign(found[0] * expected[0]), atol=1e-9)
        assert np.isclose(got[0, c].explained, values[-c] / values.sum(), rtol=1e-9)
    assert [got[i, 1].deviation for i in range(500)] == [sum((n * a - b) ** 2 for a, b in zip(row, sums.tolist())) for row in x.tolist()]
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-9


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, 0, "a")], [(1, [1.0, 2.0], 0, "a")] * 3):
        whole = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA))
        fit = whitening.fitted(whole)
        assert fit is None or whitening.whitened(whole, fit).count() == 0


def test_sums_beyond_64_bits_are_null(spark):
    rows = [(i, [3e38 * (-1) ** i, float(i)], 0, "a") for i in range(4)]
    whole = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    found = whitening.whitened(whole, whitening.fitted(whole)).collect()
    assert found and all(r.deviation is None and np.isfinite(r.whitened) for r in found)

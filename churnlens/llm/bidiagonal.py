"""Largest singular values and right singular vectors of a small triangular matrix.

The matrix is reduced to an upper bidiagonal B (diagonal a, superdiagonal b) by
Householder reflections. The singular values come from the differential quotient
difference algorithm with shifts (dqds), which works on q = a^2 and e = b^2 without
subtractions that cancel, and so keeps the relative accuracy of small values.
Each right singular vector comes from a twisted factorisation of B'B - s^2: the
stationary transform from the top and the progressive one from the bottom meet
where the remainder is smallest, and the vector follows by multiplications alone.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Squares below this count as zero, for matrices with entries up to 1.
SMALLEST = 1e-290


def bidiagonalised(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B = U'RV for a square R, and V."""
    r, n = r.astype(float).copy(), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for i in range(n):
        u = reflector(r[i:, i])
        r[i:, i:] -= 2 * np.outer(u, u @ r[i:, i:])
        if i < n - 2:
            w = reflector(r[i, i + 1 :])
            r[:, i + 1 :] -= 2 * np.outer(r[:, i + 1 :] @ w, w)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One dqds transform; the last value is the smallest d, negative when the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squares of B's singular values in falling order, by dqds with deflation."""
    found: list[float] = []
    parts = [(np.square(a), np.square(b), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q):
            small = np.flatnonzero(e <= EPS * EPS * (q[:-1] + moved) + SMALLEST)
            if len(small):
                # Nothing couples the two sides any more.
                k = int(small[-1]) + 1
                parts.append((q[:k], e[: k - 1], moved))
                q, e = q[k:], e[k:]
                continue
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            # The smaller eigenvalue of the last 2 by 2 block, close to the least of all once that block converges.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0))) if half else 0.0
            while True:
                new = _qd_step(q, e, shift)
                if new[2] >= 0 or not shift:
                    break
                # By the depth of the miss first: that lands just below the smallest value.
                nearer = shift + new[2]
                shift = nearer * (1 - 4 * EPS) if shift / 4 < nearer < shift * (1 - 4 * EPS) else shift / 4 if shift > EPS * q.max() else 0.0
            q, e, moved = np.maximum(new[0], 0.0), new[1], moved + shift
    return np.sort(np.maximum(found, 0.0))[::-1]


def _twisted_vector(a: np.ndarray, b: np.ndarray, value: float, taken: list[int]) -> tuple[np.ndarray, int]:
    """Unit eigenvector of B'B for the eigenvalue ``value``, and where its factorisation is twisted.

    That is at the smallest remainder, but for places ``taken`` by vectors of the same value.
    """
    n, q, e = len(a), np.square(a), np.square(b)
    off = a[:-1] * b
    top, bottom = np.empty(n), np.empty(n)
    s = -value
    above, below = np.empty(n), np.empty(n)
    for i in range(n):
        above[i] = s
        top[i] = q[i] + s or SMALLEST
        if i < n - 1:
            s = e[i] * (s / top[i]) - value
    p = q[-1] - value
    for i in range(n - 1, -1, -1):
        below[i] = p
        if i:
            bottom[i] = e[i - 1] + p or SMALLEST
            p = p * (q[i - 1] / bottom[i]) - value
    remainder = np.abs(above + below + value)
    remainder[taken] = np.inf
    k = int(np.argmin(remainder))
    z = np.zeros(n)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -off[i] * z[i + 1] / top[i]
    for i in range(k, n - 1):
        z[i + 1] = -off[i] * z[i] / bottom[i + 1]
    return z / np.linalg.norm(z), k


def leading_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of R, ``most`` at most and none of them zero, and their unit right singular vectors as columns.

    Equal values get orthogonal vectors.
    """
    # Powers of two scale without rounding and keep squares within range.
    size = 2.0 ** np.frexp(np.abs(r).max(initial=0.0))[1]
    a, b, v = bidiagonalised(r / size)
    values = squared_singular_values(a, b)[:most]
    values = values[values > len(a) * EPS * values[:1].sum()]
    # Where nothing couples two parts of B, each part has vectors of its own.
    scale = np.abs(a).max() if len(a) else 0.0
    cuts = [0, *(np.flatnonzero(np.abs(b) <= EPS * scale) + 1).tolist(), len(a)]
    parts = [(i, j, squared_singular_values(a[i:j], b[i : j - 1])) for i, j in zip(cuts, cuts[1:])]
    owners = sorted(((x, i, j) for i, j, own in parts for x in own), reverse=True)[: len(values)]
    vectors = np.zeros((len(a), len(values)))
    twists: list[tuple[float, int, int]] = []
    for k, (value, i, j) in enumerate(owners):
        taken = [at for x, part, at in twists if part == i and x - value <= 1e-12 * x]
        vectors[i:j, k], at = _twisted_vector(a[i:j], b[i : j - 1], value, taken)
        twists.append((value, i, at))
    # Vectors of values that agree to many digits are not yet orthogonal.
    vectors, upper = np.linalg.qr(vectors) if len(values) else (vectors, vectors)
    return values * size * size, v @ (vectors * np.where(np.diag(upper) < 0, -1.0, 1.0))

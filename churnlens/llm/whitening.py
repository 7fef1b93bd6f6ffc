"""Whitening of embeddings: directions of largest variance, scaled to variance one.

Entries are first rounded down to whole steps of 1/256, so sums over any number of
rows are exact and do not depend on their order. The mean and the directions come
from the distinct vectors: repeated ones, however many, count once.

Spark reduces the centred vectors block by block to triangular factors (QR) and
those to a single one, as small as the vectors are long; the covariance matrix is
never formed. Its singular values and vectors (see bidiagonal) give the directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bidiagonal import leading_directions
from churnlens.llm.tables import stored, table

STEPS = 256
COMPONENTS = 4
#: Vectors taken at once, and tasks that merge the triangular factors of all others.
ROWS = 4096
MERGERS = 16


@dataclass
class Whitening:
    """A fit: ``n`` distinct vectors with ``sums`` per dimension, ``directions`` as columns scaled to variance one,
    the share of all variance that each explains, and the largest entry by which the
    covariance of the whitened vectors departs from the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n x - sums, exactly: as 64-bit numbers where they fit, else as Python's."""
        largest = max(int(x.max(initial=0)), -int(x.min(initial=0)))
        wide = self.n * largest + max(map(abs, self.sums), default=0) >= 1 << 62
        return (x.astype(object) if wide else x) * self.n - np.array(self.sums, object if wide else np.int64)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x).astype(float) / self.n @ self.directions


def _squares(rows: np.ndarray) -> list[int | None]:
    """Each row's exact sum of squares; null beyond 64 bits."""
    if rows.dtype == object or np.abs(rows).max(initial=0) >= (1 << 31) // max(1, int(np.ceil(np.sqrt(rows.shape[1])))):
        exact = [sum(v * v for v in row) for row in rows.tolist()]
        return [v if v < 1 << 63 else None for v in exact]
    return np.square(rows).sum(axis=1).tolist()


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ROWS rows with their vectors as a matrix."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            yield part, np.asarray(part.column(column).flatten()).reshape(part.num_rows, -1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps, of the rows whose vector is complete.

    A null vector, or one with a null or non-finite entry, is left out.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", x.alias("x"))


def _column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Rows and exact sums per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for part, x in _matrices(batches, 0):
            n += part.num_rows
            wide = max(int(x.max(initial=0)), -int(x.min(initial=0))) >= 1 << 40
            sums = sums + x.sum(axis=0, dtype=object if wide else np.int64).astype(object)
        if n:
            sums = pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(range(len(sums)), pa.int32()), pa.array([n] * len(sums), pa.int64()), sums], ["i", "n", "total"])

    rows = vectors.mapInArrow(add, "i int, n long, total decimal(38,0)").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums = sorted(rows.collect())
    return sums[0].n if sums else 0, [int(r.total) for r in sums]


def _triangular_factor(vectors: DataFrame, centre: Whitening) -> np.ndarray:
    """R of the QR decomposition of all centred vectors."""

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = None
        for block in blocks:
            r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([r.tobytes()], pa.binary())], ["part", "r"])

    d = len(centre.sums)

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(r).reshape(-1, d) for batch in batches for r in batch.column(1).to_pylist())

    parts = vectors.mapInArrow(lambda batches: reduce(centre.deviations(x).astype(float) / centre.n for _, x in _matrices(batches, 0)), "part int, r binary")
    merged = parts.repartition(MERGERS, "part").mapInArrow(lambda batches: reduce(factors(batches)), "part int, r binary")
    rows = [np.frombuffer(r.r).reshape(-1, d) for r in sorted(merged.collect())]
    r = np.linalg.qr(np.vstack(rows), mode="r")
    return np.vstack([r, np.zeros((d - len(r), d))])


def _identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    k = fit.directions.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in _matrices(batches, 0):
            w = fit.whitened(x)
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "total"])

    rows = vectors.mapInArrow(add, "i int, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()
    total = np.array([r.total for r in sorted(rows)]).reshape(k + 1, k) / fit.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def fitted(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to the distinct vectors ``x`` of the rows.

    The vectors' length is the commonest one (the least of several). Directions
    without variance are left out, so a table of equal vectors has none.
    None without any vector.
    """
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if length is None or not length.d:
        return None
    distinct = distinct.where(F.size("x") == length.d)
    n, sums = _column_sums(distinct)
    fit = Whitening(n, sums, np.zeros((length.d, 0)), np.zeros(0))
    r = _triangular_factor(distinct, fit)
    values, directions = leading_directions(r, components)
    fit.directions, fit.explained = directions / np.sqrt(values / n), values / max(np.square(r).sum(), np.finfo(float).tiny)
    if len(values):
        fit.identity_error = _identity_error(distinct, fit)
    return fit


def whitened(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Each row's whitened components, one row each, with its squared distance from the mean times n^2 (``deviation``).

    Vectors of another length than the fit's are left out; a deviation beyond 64 bits is null.
    """
    k = len(fit.explained)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, 1):
            m = part.num_rows
            rows = np.repeat(np.arange(m), k)
            deviation = pa.array(_squares(fit.deviations(x)), pa.int64())
            columns = [
                part.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, fit.n)),
                deviation.take(pa.array(rows)), pa.array(fit.whitened(x).ravel()), pa.array(np.tile(fit.explained, m)), pa.array(np.full(m * k, fit.identity_error)),
            ]
            yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.where(F.size("x") == len(fit.sums)).select("vec_id", "x").mapInArrow(transform, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    rows = whole_vectors(table(spark, data_dir, "embeddings"))
    return whitened(rows, fitted(rows) or Whitening(0, [], np.zeros((0, 0)), np.zeros(0)))

"""Whitens embedding vectors: their leading components get variance one and no correlation.

The vectors' scatter is summed exactly in whole numbers, so the components do not
depend on how Spark deals the rows, and directions without any spread are known for
certain.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.exact_spectrum import (ROOT_BITS, characteristic_polynomial, eigenvectors,
                                          largest_roots)
from chairside.llm.vectors import matrix
from chairside.session import stage

# Sums travel in two parts, so that none outgrows Spark's decimals.
_PART = 1 << 60


def _products(x: np.ndarray) -> np.ndarray:
    """x transposed times x, exactly, as Python integers."""
    most = int(np.abs(x).max(initial=0))
    if most >= 1 << 20:
        return x.T.astype(object) @ x.astype(object)
    # Doubles hold whole numbers up to 2**53, so so many rows can be summed at once.
    rows = max(1, (1 << 53) // max(1, most * most))
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), rows):
        block = x[at:at + rows].astype(float)
        total += (block.T @ block).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, column: str = "x") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums per dimension, and n * sum(x x') - sum(x) sum(x)'.

    All are exact. The last is the covariance (divisor n) times n squared. Each
    task sends one number per pair of dimensions.
    """
    def add_up(batches):
        total, width = None, 0
        for batch in batches:
            x = matrix(batch.column(0))
            x = np.concatenate([np.ones((len(x), 1), np.int64), x], 1)
            total, width = _products(x) + (0 if total is None else total), x.shape[1]
        if width:
            row, col = np.triu_indices(width)
            high, low = zip(*(divmod(int(v), _PART) for v in total[row, col]))
            kind = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int32()), pa.array(col, pa.int32()),
                 pa.array(map(Decimal, high), kind), pa.array(map(Decimal, low), kind)],
                ["row", "col", "high", "low"])

    sums = vectors.select(column).mapInArrow(
        add_up, "row int, col int, high decimal(38,0), low decimal(38,0)")
    rows = sums.groupBy("row", "col").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    width = max((r.col for r in rows), default=-1) + 1
    whole = np.zeros((width, width), object)
    for r in rows:
        whole[r.row, r.col] = whole[r.col, r.row] = int(r.high) * _PART + int(r.low)
    if not width:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    n, sums_ = int(whole[0, 0]), whole[0, 1:]
    return n, sums_, n * whole[1:, 1:] - np.outer(sums_, sums_)


@dataclass
class Whitening:
    """Moves vectors to their mean and scales their leading components."""

    n: int
    sums: np.ndarray          # per dimension, over the n vectors fitted on
    components: np.ndarray    # a unit row for each component
    scales: np.ndarray        # n times each component's standard deviation
    explained: np.ndarray     # each component's share of the whole variance
    identity_error: float = float("nan")

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        small = largest ** 2 * max(1, x.shape[1]) < 1 << 62
        return self.n * x.astype(np.int64 if small else object) - self.sums.astype(np.int64 if small else object)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        """The whitened vectors, a column for each component."""
        return deviations.astype(float) @ self.components.T / self.scales


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit on each distinct ``x`` of ``vectors`` once.

    Components go by falling variance. Directions without variance are none, so
    there may be fewer than asked for, or none at all. ``identity_error`` is how
    far the covariance of the fitted vectors, once whitened, is from the identity.
    """
    distinct = stage(vectors.select("x").distinct(), "distinct-vectors")
    n, sums, spread = scatter(distinct)
    trace = int(np.trace(spread)) if len(spread) else 0
    if not trace:
        none = np.zeros(0)
        return Whitening(n, sums, np.zeros((0, len(sums))), none, none)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, spread), components)
    values = [root / 2 ** ROOT_BITS for root in roots]
    model = Whitening(n, sums, eigenvectors(spread, roots), np.sqrt(values),
                      np.array([root / (trace << ROOT_BITS) for root in roots]))
    model.identity_error = _identity_error(distinct, model)
    return model


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""
    width = len(model.scales)

    def add_up(batches):
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            white = model.apply(model.deviations(matrix(batch.column(0))))
            white = np.concatenate([np.ones((len(white), 1)), white], 1)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["at", "total"])

    rows = vectors.select("x").mapInArrow(add_up, "at int, total double").groupBy("at").agg(
        F.sum("total")).sort("at").collect()
    total = np.array([r[1] for r in rows]).reshape(width + 1, width + 1) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(width)).max())


def whiten(vectors: DataFrame, key: str, components: int) -> DataFrame:
    """Per row of ``vectors`` (``key`` bigint, x) and component: where the whitened vector lies.

    Returns ``key``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (exact squared length of n * x - sums), ``whitened``,
    ``explained`` and ``identity_error``. Rows that repeat and null keys are
    whitened like any other. Without variance there are no rows. A deviation
    beyond 38 digits is null.
    """
    model = fit_whitening(vectors, components)
    count = len(model.scales)

    def apply(batches):
        for batch in batches:
            deviations = model.deviations(matrix(batch.column(1)))
            squares = (deviations * deviations).sum(1)
            if squares.dtype == object:
                squares = pa.array([Decimal(v) if v < 10 ** 38 else None for v in squares], pa.decimal128(38, 0))
            else:
                squares = pa.array(squares).cast(pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(deviations)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), len(deviations)), pa.int32()),
                 squares.take(pa.array(each)), pa.array(model.apply(deviations).ravel()),
                 pa.array(np.tile(model.explained, len(deviations)))],
                [key, "component", "deviation", "whitened", "explained"])

    white = vectors.select(F.col(key).cast("bigint"), "x").mapInArrow(
        apply, f"`{key}` bigint, component int, deviation decimal(38,0), whitened double, explained double")
    return white.select(key, "component", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                        "explained", F.lit(model.identity_error).alias("identity_error"))

"""Whitening of embeddings: uncorrelated components of variance one, the most telling first.

Spark adds up the exact covariance of the distinct vectors.  Its eigenvectors come from contour integration:
solves with complex shifts, summed around an interval of eigenvalues, project onto the eigenvectors of that interval
(FEAST); a small Rayleigh-Ritz problem tells them apart; counts of the eigenvalues above each border show that none
is missed.  Only d x d matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import fresh_name
from tabml.session import read_table

COMPONENTS = 16
STEPS, ZERO = 64, 1_000_000  # an entry c counts as floor(64 c) + 1,000,000
IN_ONE_INTERVAL = 8
CONTOUR_POINTS = 8  # on the upper half of the circle; the lower half mirrors it
MAX_PROJECTIONS = 40
LARGEST = 1e12  # entries beyond it count as this much
EXACT_FLOAT, LONG = 1 << 53, 1 << 63


class Whitening(NamedTuple):
    """Step counts minus their mean, times ``axes``, are uncorrelated with variance one over the distinct vectors."""
    n: int
    sums: list[int]  # of the steps above ZERO, per dimension
    axes: np.ndarray
    explained: np.ndarray  # share of the whole variance, per component
    identity_error: float  # largest entry of the components' covariance minus the identity


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its elimination."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    while len(rest):
        at = int(np.argmax(np.abs(rest.diagonal())))
        pivot = rest[at, at] if abs(rest[at, at]) > tiny else -tiny
        above += pivot > 0
        others = np.delete(np.arange(len(rest)), at)
        column = rest[others, at]
        rest = rest[np.ix_(others, others)] - np.outer(column, column / pivot)
    return above


def intervals_from_top(matrix: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues between) from the largest down until ``wanted`` are covered.

    Intervals are halved until few eigenvalues are left in each, or until they are too narrow to tell them apart.
    """
    bound = float(np.abs(matrix).sum(axis=0).max())
    open_ones = [(-bound * 1e-3, bound * 1.001, 0, eigenvalues_above(matrix, -bound * 1e-3))]
    while open_ones and wanted > 0:
        low, high, above_high, above_low = open_ones.pop()
        inside = above_low - above_high
        if inside > IN_ONE_INTERVAL and high - low > 1e-7 * bound:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            open_ones += [(low, middle, above, above_low), (middle, high, above_high, above)]
        elif inside:
            wanted -= inside
            yield low, high, inside


def rayleigh_ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of ``matrix`` within the span of ``basis``, largest first."""
    q = np.linalg.qr(basis)[0]
    values, turn = np.linalg.eigh(q.T @ matrix @ q)
    return values[::-1], (q @ turn)[:, ::-1]


def contour_eigenvectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` unit eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    d = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(CONTOUR_POINTS) + 0.5) / CONTOUR_POINTS)
    shifted = np.array([(centre + radius * turn) * np.eye(d) - matrix for turn in turns])
    basis = np.random.default_rng(d).standard_normal((d, min(d, 2 * count + IN_ONE_INTERVAL)))
    found, best = basis, np.inf
    scale = np.linalg.norm(matrix)
    for _ in range(MAX_PROJECTIONS):
        solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (len(turns), *basis.shape)))
        basis = np.real(np.tensordot(radius * turns, solved, 1)) / CONTOUR_POINTS
        values, basis = rayleigh_ritz(matrix, basis)
        nearest = np.argsort(np.abs(values - centre), kind="stable")[:count]
        error = np.linalg.norm(matrix @ basis[:, nearest] - basis[:, nearest] * values[nearest])
        if error < best:
            best, found = error, basis[:, nearest]
        elif best < 1e-10 * scale:  # rounding is all that is left
            break
    return found


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, up to ``wanted``, and their unit eigenvectors.

    Those that are zero but for rounding are left out.
    """
    if not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = rayleigh_ritz(matrix, np.hstack([
        contour_eigenvectors(matrix, low, high, count)
        for low, high, count in intervals_from_top(matrix, min(wanted, len(matrix)))]))
    slack = 1e-9 * values[0]
    if eigenvalues_above(matrix, values[-1] - slack) != len(values) or np.abs(matrix @ vectors - vectors * values).max() > slack:
        raise ArithmeticError("the components found are not all the leading ones")
    real = np.flatnonzero(values > 1e-12 * values[0])[:wanted]
    return values[real], vectors[:, real]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def steps_of(vector: Column) -> Column:
    """The entries in whole steps, whose sums are exact."""
    return F.transform(vector, lambda c: F.floor(
        F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double"))) * STEPS) + ZERO)


def _exact_sums(batches: Iterator[pd.DataFrame], d: int) -> Iterator[pd.DataFrame]:
    """Count, sums and products of a task's vectors, one after another in ``at``, as whole numbers of any size."""
    n, sums, products = 0, np.zeros(d, object), np.zeros((d, d), object)
    for batch in batches:
        x = np.stack(batch["x"].to_numpy()) - ZERO
        n += len(x)
        sums += x.sum(axis=0)
        if int(np.abs(x).max()) ** 2 * len(x) < EXACT_FLOAT:
            products += np.rint(x.T.astype(float) @ x.astype(float)).astype(np.int64)
        else:
            products += x.T.astype(object) @ x.astype(object)
    if n:
        values = [n, *sums, *products.reshape(-1)]
        yield pd.DataFrame({"at": range(len(values)), "value": [Decimal(int(v)) for v in values]})


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct vector once; None if no vector is usable.  All must have the same length."""
    some = vectors.where(usable(F.col(column))).select(steps_of(F.col(column)).alias("x"))
    first = some.first()
    if first is None:
        return None
    d = len(first["x"])
    totals = (some.distinct().mapInPandas(partial(_exact_sums, d=d), "at int, value decimal(38,0)")
              .groupBy("at").agg(F.sum("value").alias("value")).collect())  # 1 + d + d * d rows
    n, *rest = (int(row["value"]) for row in sorted(totals))
    sums, products = np.array(rest[:d], object), np.array(rest[d:], object).reshape(d, d)
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
    values, axes = leading_eigenvectors(covariance, components)
    axes = axes / np.sqrt(values)
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, list(sums), axes, values / np.trace(covariance) if len(values) else values, float(error))


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding", out: str = "whitened") -> DataFrame:
    """Add a struct ``out``: ``deviation``, the summed squares of n times the distance to the mean in steps, and ``components``.

    Rows without a usable vector get a null; so does a deviation too large for a long.  All columns stay; ``out`` gets
    underscores while it clashes with one.
    """
    sums, mean = np.array(fit.sums, object), np.array([s / fit.n for s in fit.sums])

    @F.pandas_udf("deviation long, components array<double>")
    def project(steps: pd.Series) -> pd.DataFrame:
        deviations, components = [None] * len(steps), [None] * len(steps)
        given = np.flatnonzero(steps.notna())
        if len(given):
            x = np.stack(steps.iloc[given].to_numpy()) - ZERO
            most = fit.n * int(np.abs(x).max()) + max(map(abs, fit.sums))
            apart = fit.n * x - sums.astype(np.int64) if most ** 2 * x.shape[1] < LONG else fit.n * x.astype(object) - sums
            for i, deviation, row in zip(given, (apart ** 2).sum(axis=1).tolist(), (x - mean) @ fit.axes):
                deviations[i], components[i] = deviation if deviation < LONG else None, row
        return pd.DataFrame({"deviation": pd.array(deviations, "Int64"), "components": pd.Series(components, dtype=object)})
    steps = F.when(usable(F.col(column)), steps_of(F.col(column)))
    found = project(steps)
    return vectors.withColumn(fresh_name(vectors, out), F.when(steps.isNotNull(), found))


def whitening_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of every usable row of ``embeddings``, and how good the fit is."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors) or Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = whiten(vectors.where(usable(F.col("embedding"))), fit)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (rows.select("vec_id", "whitened.deviation", F.posexplode("whitened.components").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))

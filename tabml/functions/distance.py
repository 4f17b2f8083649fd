"""Distances between feature vectors, as Spark column expressions and as NumPy blocks.

Four metrics: ``euclidean`` sqrt(sum (a-b)^2), ``manhattan`` sum |a-b|,
``chebyshev`` max |a-b| and ``cosine`` 1 - a.b / (|a| |b|), which is NULL
(NaN in NumPy) when either vector is all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("euclidean", "manhattan", "chebyshev", "cosine")


def check_metric(metric: str) -> str:
    m = str(metric).strip().lower()
    if m not in METRICS:
        raise ValueError(f"unknown distance metric {metric!r}")
    return m


def _sum(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def distance_expr(a: Sequence[Column], b: Sequence[Column], metric: str = "euclidean") -> Column:
    """Distance between two coordinate lists of equal length."""
    metric = check_metric(metric)
    diffs = [x - y for x, y in zip(a, b)]
    if metric == "euclidean":
        return F.sqrt(_sum([d * d for d in diffs]))
    if metric == "manhattan":
        return _sum([F.abs(d) for d in diffs])
    if metric == "chebyshev":
        return F.greatest(*[F.abs(d) for d in diffs]) if len(diffs) > 1 else F.abs(diffs[0])
    dot = _sum([x * y for x, y in zip(a, b)])
    na = F.sqrt(_sum([x * x for x in a]))
    nb = F.sqrt(_sum([y * y for y in b]))
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(1 - dot / (na * nb))


def squared_euclidean_expr(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return _sum([(x - y) * (x - y) for x, y in zip(a, b)])


def block_distances(q: np.ndarray, t: np.ndarray, metric: str) -> np.ndarray:
    """(len(q), len(t)) distances; cosine pairs with a zero vector are NaN."""
    if metric == "cosine":
        nq = np.sqrt((q * q).sum(axis=1))
        nt = np.sqrt((t * t).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            out = 1.0 - (q @ t.T) / np.outer(nq, nt)
        out[(nq == 0)[:, None] | (nt == 0)[None, :]] = np.nan
        return out
    diff = q[:, None, :] - t[None, :, :]
    if metric == "euclidean":
        return np.sqrt((diff * diff).sum(axis=2))
    if metric == "manhattan":
        return np.abs(diff).sum(axis=2)
    return np.abs(diff).max(axis=2)

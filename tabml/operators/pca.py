"""Principal components from two aggregate passes and a d x d eigen-decomposition.

Pass one computes the column means; pass two sums the products of centred
columns (d(d+1)/2 sums, combined map-side), giving the sample covariance
with divisor n - 1.  Only the d x d matrix reaches the driver, where
``numpy.linalg.eigh`` yields the components.  Each component has unit length
and its largest-magnitude loading positive.  Projection is one column of
dot products per component: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def covariance(df: DataFrame, features: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, sample covariance) of the feature columns."""
    features = list(features)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]).collect()[0]
    n = int(first["n"])
    if n < 2:
        raise ValueError("covariance needs at least two rows")
    means = np.array([first[f"m{i}"] for i in range(len(features))], dtype=float)
    cent = [F.col(f) - F.lit(float(m)) for f, m in zip(features, means)]
    aggs = [F.sum(cent[i] * cent[j]).alias(f"c{i}_{j}") for i in range(len(features)) for j in range(i, len(features))]
    row = df.agg(*aggs).collect()[0]
    cov = np.zeros((len(features), len(features)))
    for i in range(len(features)):
        for j in range(i, len(features)):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] / (n - 1)
    return n, means, cov


@dataclass
class PCAModel:
    features: list[str]
    means: np.ndarray
    components: np.ndarray      # (k, d)
    eigenvalues: np.ndarray     # (k,)

    def projections(self, prefix: str = "pc_") -> list[Column]:
        out = []
        for i, comp in enumerate(self.components):
            expr = None
            for f, m, w in zip(self.features, self.means, comp):
                term = (F.col(f) - F.lit(float(m))) * F.lit(float(w))
                expr = term if expr is None else expr + term
            out.append(expr.alias(f"{prefix}{i}"))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, *self.projections())

    def component_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, float(w), float(self.eigenvalues[i]))
                for i, comp in enumerate(self.components) for f, w in zip(self.features, comp)]
        return spark.createDataFrame(rows, "component int, feature string, loading double, eigenvalue double")

    def mean_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(f, float(m)) for f, m in zip(self.features, self.means)],
                                     "feature string, mean double")


class PCA:
    def __init__(self, n_components: int = 3):
        if n_components < 1:
            raise ValueError("n_components must be at least 1")
        self.n_components = n_components

    def fit(self, df: DataFrame, features: Sequence[str]) -> PCAModel:
        features = list(features)
        k = min(self.n_components, len(features))
        _, means, cov = covariance(df, features)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")[:k]
        comps = vecs[:, order].T.copy()
        for i in range(k):
            j = int(np.argmax(np.abs(comps[i])))
            if comps[i, j] < 0:
                comps[i] = -comps[i]
        return PCAModel(features, means, comps, vals[order])

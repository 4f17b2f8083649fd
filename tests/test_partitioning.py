"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tabml.operators.kmeans import KMeans
from tabml.operators.neighbors import knn_join


def _points(spark, n=150, seed=12):
    rng = np.random.default_rng(seed)
    pts = np.round(np.vstack([rng.normal(c, 0.7, size=(n // 3, 2)) for c in ((0, 0), (5, 5), (0, 6))]), 2)
    rows = [(int(i), int(i % 3), float(p[0]), float(p[1]), float(p[0] + p[1] > 5)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, g int, x double, y double, t double")


def _shuffled(df):
    return df.repartition(7).orderBy(F.rand(3))


def test_kmeans_does_not_depend_on_partitioning(spark):
    df = _points(spark)
    a = KMeans(3, n_init=2, seed=5).fit(df, ["x", "y"], "g")
    b = KMeans(3, n_init=2, seed=5).fit(_shuffled(df), ["x", "y"], "g")
    for key in a.best:
        assert np.allclose(a.best[key][1], b.best[key][1])
        assert np.isclose(a.best[key][2], b.best[key][2])


def test_knn_does_not_depend_on_partitioning_or_block_size(spark):
    df = _points(spark)
    q = df.where("id % 5 = 0")
    t = df.where("id % 5 <> 0").withColumnRenamed("id", "tid")
    a = sorted(map(tuple, knn_join(q, t, "id", "tid", ["x", "y"], 4).collect()))
    b = sorted(map(tuple, knn_join(_shuffled(q), _shuffled(t), "id", "tid", ["x", "y"], 4, block_rows=9).collect()))
    assert a == b

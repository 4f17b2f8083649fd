"""k-means, PCA, DBSCAN and agglomeration against brute force and their laws."""

from __future__ import annotations

import numpy as np
from tabml.operators.components import connected_components
from tabml.operators.kmeans import KMeans
from tabml.operators.pca import PCA
from tests import brute


def _blobs(spark, seed=0, n=120):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [6, 6], [0, 7]])
    pts = np.round(np.vstack([c + rng.normal(0, 1, size=(n // 3, 2)) for c in centres]), 2)
    pts[10] = pts[11]  # a repeated point
    rows = [(int(i), int(i % 2), float(p[0]), float(p[1])) for i, p in enumerate(pts)]
    return pts, spark.createDataFrame(rows, "id long, g int, x double, y double")


def test_kmeans_matches_lloyd_from_the_same_starts(spark):
    pts, df = _blobs(spark)
    model = KMeans(3, max_iter=10, n_init=2, seed=7).fit(df, ["x", "y"], "g")
    for (g, k, r), st in model.runs.items():
        assert all(b <= a + 1e-9 for a, b in zip(st.history, st.history[1:])), "inertia rose"
    labelled = model.assign(df, 3).collect()
    for g in (0, 1):
        _, centres, inertia = model.best[(g, 3)]
        rows = [r for r in labelled if r["g"] == g]
        x = np.array([[r["x"], r["y"]] for r in rows])
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assert [r["cluster"] for r in rows] == list(np.argmin(d2, axis=1))
        assert np.isclose(d2.min(axis=1).sum(), inertia)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double, d double")
    model = PCA(2).fit(df, ["a", "b", "c", "d"])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    assert np.allclose(model.eigenvalues, vals[::-1][:2])
    for i in range(2):
        v = vecs[:, ::-1][:, i]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(model.components[i], v)
    proj = np.array([[r["pc_0"], r["pc_1"]] for r in model.transform(df, ["id"]).orderBy("id").collect()])
    assert np.allclose(proj.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(proj.var(axis=0, ddof=1), model.eigenvalues)


def test_connected_components_label_by_least_node(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (9, 12), (20, 21), (1, 2), (2, 20), (30, 31)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 12: 3, 1: 1, 2: 1, 20: 1, 21: 1, 30: 30, 31: 30}

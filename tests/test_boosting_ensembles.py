"""Boosting against a NumPy loop over brute-force trees; ensemble and out-of-bag laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tabml.operators.ensembles import RandomForest
from tests import brute


def _leaf(tree, row, cols):
    path = ""
    while not tree[path]["is_leaf"]:
        node = tree[path]
        path += "L" if row[cols.index(node["feature"])] <= node["threshold"] else "R"
    return path


def _frame(spark, seed=4, n=60, binary=False):
    rng = np.random.default_rng(seed)
    x = np.round(rng.uniform(0, 10, size=(n, 2)), 1)
    y = ((x[:, 0] > 5).astype(float) if binary else np.round(3 * x[:, 0] - x[:, 1] + rng.normal(0, 1, n), 1))
    if binary:
        y[:5] = 1 - y[:5]
    df = spark.createDataFrame([(i, float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "row_id long, a double, b double, y double")
    return x, y, df


def test_forest_members_votes_and_oob_laws(spark):
    x, y, df = _frame(spark, binary=True, n=80)
    forest = RandomForest("entropy", n_estimators=5, max_features=0.5, max_samples=0.5, max_depth=3, bins=8)
    model, weighted = forest.fit(df, "row_id", ["a", "b"], "y")
    rows = weighted.select("_wv", model.mean().alias("p"), model.votes().alias("v"),
                           model.vote_class().alias("c"), model.oob_mean().alias("oob")).collect()
    for r in rows:
        assert 0 <= r["p"] <= 1 and 0 <= r["v"] <= 5
        assert r["c"] == int(r["v"] >= 3)
        assert (r["oob"] is None) == all(w > 0 for w in r["_wv"])
    sizes = [sum(r["_wv"][m] for r in rows) for m in range(5)]
    assert sizes == [40.0] * 5


def test_absolute_loss_boosting_job_matches_numpy(spark, small):
    from tabml.plans import ensemble_jobs
    from tabml.plans.common import CLINIC_FEATURES, clinic
    rows = clinic(spark, small).collect()
    train = [r for r in rows if r["row_id"] % 5 != 0]
    valid = sorted((r for r in rows if r["row_id"] % 5 == 0), key=lambda r: r["row_id"])
    x = np.array([[r[f] for f in CLINIC_FEATURES] for r in train], dtype=float)
    y = np.array([r["target"] for r in train], dtype=float)
    xv = np.array([[r[f] for f in CLINIC_FEATURES] for r in valid], dtype=float)
    edges = brute.histogram_edges(x, 16)
    f, fv = np.full(len(y), np.median(y)), np.full(len(valid), np.median(y))
    for _ in range(10):
        tree = brute.grow_tree(x, np.sign(y - f), CLINIC_FEATURES, "variance", 5, 20, edges=edges)
        paths = [_leaf(tree, r, CLINIC_FEATURES) for r in x]
        value = {p: np.median((y - f)[[i for i, q in enumerate(paths) if q == p]]) for p in set(paths)}
        f = f + 0.1 * np.array([value[p] for p in paths])
        fv = fv + 0.1 * np.array([value[_leaf(tree, r, CLINIC_FEATURES)] for r in xv])
    got = {r["row_id"]: r["prediction"] for r in ensemble_jobs.boost_absolute_fit(spark, small).collect()}
    assert np.allclose([got[r["row_id"]] for r in valid], fv)

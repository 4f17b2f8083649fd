"""Stopping rules, resumed boosting, mini-batch training and importances against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from tabml.plans import ensemble_jobs, linear_jobs
from tabml.plans.common import OBS_FEATURES, current_observations
from tabml.operators.linear import finite_all


def test_every_metric_stops_on_its_own(spark, tiny):
    got = ensemble_jobs.boost_metric_stopping(spark, tiny, n_estimators=8, out_dir=None).collect()
    assert {(r["model"], r["metric"]) for r in got} == {("regressor", m) for m in ("mse", "mae", "r2")} | {
        ("classifier", m) for m in ("log_loss", "accuracy", "roc_auc")}
    assert all(1 <= r["n_trees"] <= 8 for r in got)


def test_a_resumed_run_grows_the_same_trees(spark, tiny):
    rows = ensemble_jobs.boost_resume_check(spark, tiny).toPandas()
    whole, resumed = (rows[rows["run"] == run].drop(columns="run").sort_values(["member", "path"], ignore_index=True)
                      for run in ("uninterrupted", "resumed"))
    assert len(whole) == len(resumed) and set(whole["member"]) == set(range(10))
    assert (whole[["path", "is_leaf", "n"]] == resumed[["path", "is_leaf", "n"]]).all(axis=None)
    assert np.allclose(whole[["threshold", "value"]], resumed[["threshold", "value"]], equal_nan=True)


def test_minibatch_models_come_near_the_best(spark, small):
    weights = {m: g.set_index("term")["weight"][["intercept", *OBS_FEATURES]].to_numpy()
               for m, g in linear_jobs.minibatch_regression_svm(spark, small).toPandas().groupby("model")}
    rows = linear_jobs.clipped(current_observations(spark, small).where(finite_all(OBS_FEATURES))).toPandas()
    x = np.column_stack((np.ones(len(rows)), rows[OBS_FEATURES].to_numpy(float)))
    held, y = rows["row_id"].to_numpy() % 5 == 0, rows["y"].to_numpy(float)
    known = np.isfinite(y)
    w = np.ones(15)
    for _ in range(50):
        a, b = x[~held & known], y[~held & known]
        w = w - 0.1 * 2 / len(a) * a.T @ (a @ w - b)

    def mse(w):
        return np.mean((x[held & known] @ w - y[held & known]) ** 2)
    assert abs(mse(weights["linear"]) / mse(w) - 1) < 0.1
    some = ~held & rows["label"].isin([0, 1]).to_numpy()
    a, s = x[some], 2 * rows["label"].to_numpy()[some].astype(float) - 1

    def objective(w):
        return w[1:] @ w[1:] + np.maximum(0, 1 - s * (a @ w)).mean()
    best, w = np.inf, np.zeros(15)
    for step in range(4000):
        pull = np.where(s * (a @ w) < 1, s, 0)
        w = w - 1 / (step + 20) * (np.array([0, *2 * w[1:]]) - pull @ a / len(a))
        best = min(best, objective(w))
    assert objective(weights["svm"]) < 1.05 * best

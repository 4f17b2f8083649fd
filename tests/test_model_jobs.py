"""Jobs whose faults only show on awkward rows: pure nodes, huge values in one fold, held-out targets, flat sets."""

from __future__ import annotations

import numpy as np

from tabml.operators.neighbors import closest_pairs
from tabml.operators.linear import least_squares_steps
from tabml.plans import ensemble_jobs, linear_jobs


def test_a_huge_feature_value_counts_as_ten_in_every_fold(spark, monkeypatch):
    rng = np.random.default_rng(5)
    names = linear_jobs.OBS_FEATURES
    data = rng.normal(size=(100, len(names)))
    target = data[:, 0] * 2 + 1
    data[10, 3] = 1e15  # row 10 lies in fold 0
    rows = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(data, target))],
                                 "row_id long, " + ", ".join(f"{f} double" for f in names) + ", y double")
    monkeypatch.setattr(linear_jobs, "regression_observations", lambda *_: rows)
    got = {r["fold"]: r["mse"] for r in linear_jobs.kfold_linreg_cv(spark, "unused").collect()}
    train = np.arange(100) % 5 != 0
    x = np.column_stack((np.ones(100), np.clip(data, -10, 10)))
    w = least_squares_steps(train.sum(), x[train].T @ x[train], x[train].T @ target[train], 100, 0.1, check=False)
    assert np.isclose(got[0], np.mean((x[~train] @ w - target[~train]) ** 2), rtol=1e-6)


def test_leaderboard_forest_never_sees_held_out_targets(spark, tiny, monkeypatch):
    seen = []
    real = ensemble_jobs.clinic_forest
    monkeypatch.setattr(ensemble_jobs, "clinic_forest", lambda rows: seen.append(rows) or real(rows))
    board = ensemble_jobs.model_leaderboard(spark, tiny)
    assert {r["model"] for r in board.collect()} == {"linear", "tree", "forest", "boost"}
    assert seen[0].where("row_id % 5 = 0").count() == 0


def test_closest_pair_of_far_apart_points_and_of_a_single_point(spark):
    points = spark.createDataFrame([(1, 1, 0.0, 0.0), (2, 1, 1e9, 1e9), (3, 1, 1e9, 1e9 + 1), (4, 2, 5.0, 5.0)],
                                   "row_id long, set_id int, x double, y double")
    got = [tuple(r) for r in closest_pairs(points, "row_id", "set_id", ["x", "y"]).collect()]
    assert got == [(1, 2, 3, 1.0)]

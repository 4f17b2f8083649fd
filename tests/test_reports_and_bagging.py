"""Training and out-of-bag reports, bagged trees and neighbours, and filled gaps."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tabml.operators.linear import LogisticRegressionGD
from tabml.plans import ensemble_jobs, linear_jobs
from tabml.plans.common import (OBS_FEATURES, classification_observations, clinic, current_observations,
                                is_validation, usable_vectors)
from tabml.plans.linear_jobs import clipped


def test_training_scores_equal_numpy(spark, tiny):
    rows = current_observations(spark, tiny).where(~is_validation()).select(*OBS_FEATURES, "y", "label").toPandas()
    rows = rows[np.isfinite(rows[OBS_FEATURES]).all(axis=1)]
    got = {(r["model"], r["metric"]): (r["n"], r["value"]) for r in linear_jobs.linear_training_scores(spark, tiny).collect()}
    assert len(got) == 10

    def design(part):
        return np.column_stack([np.ones(len(part)), part[OBS_FEATURES].clip(-10, 10)])
    part = rows[np.isfinite(rows["y"])]
    x, y, w = design(part), part["y"].to_numpy(), np.ones(15)
    for _ in range(100):
        w -= 0.1 * 2 / len(y) * x.T @ (x @ w - y)
    mse = np.mean((x @ w - y) ** 2)
    assert got["linear", "mse"][0] == len(y) and np.isclose(got["linear", "mse"][1], mse)
    assert np.isclose(got["linear", "r2"][1], 1 - mse / y.var())
    part = rows[rows["label"].isin([0, 1])]
    x, t, w = design(part), part["label"].to_numpy(float), np.ones(15)
    for _ in range(10):
        w -= 0.1 / len(t) * x.T @ (1 / (1 + np.exp(-x @ w)) - t)
    p = 1 / (1 + np.exp(-x @ w))
    above = np.sign(p[t == 1][:, None].round(10) - p[t == 0][None, :].round(10))
    assert got["logistic", "accuracy"] == (len(t), np.mean((p >= 0.5) == t))
    assert np.isclose(got["logistic", "roc_auc"][1], (above + 1).mean() / 2)


def test_out_of_bag_report_keeps_its_laws(spark, small):
    got = {(r["task"], r["metric"]): r for r in ensemble_jobs.forest_oob_report(spark, small).collect()}
    value = {k: r["value"] for k, r in got.items()}
    assert len(got) == 10 and all(len({r["n"] for (t, _), r in got.items() if t == task}) == 1 for task in ("reg", "clf"))
    assert math.isclose(value["reg", "rmse"] ** 2, value["reg", "mse"]) and value["reg", "mae"] <= value["reg", "rmse"]
    p, r = value["clf", "precision"], value["clf", "recall"]
    assert math.isclose(value["clf", "f1"], 2 * p * r / (p + r)) and value["clf", "roc_auc"] > 0.6


def test_bagged_trees_stay_between_their_members(spark, small):
    rows = clinic(spark, small)
    low, high = rows.where(~is_validation()).agg(F.min("target"), F.max("target")).first()
    got = ensemble_jobs.bagging_tree_regressor_job(spark, small).collect()
    assert len(got) == rows.where(is_validation()).count()
    assert all(low <= r["lowest"] <= r["prediction"] <= r["highest"] <= high for r in got)
    assert any(r["lowest"] < r["highest"] for r in got)


def test_bagged_neighbours_vote_in_thirds(spark, small, tmp_path):
    got = ensemble_jobs.knn_bagged_classifier(spark, small, out_dir=str(tmp_path)).collect()
    assert len(got) == usable_vectors(spark, small, need_label=True).where(is_validation()).count()
    for r in got:
        assert abs(30 * r["p_mean"] - round(30 * r["p_mean"])) < 1e-9 and 0 <= r["votes"] <= 10
        assert r["prediction"] == int(r["p_mean"] > 0.5) and (r["votes"] < 10 or r["p_mean"] > 0.66)
    assert 0.5 < spark.read.parquet(str(tmp_path / "bagging_oob_accuracy")).first()[0] <= 1


def test_bagged_logistic_regressions_stay_near_one_model_of_all_rows(spark, small, tmp_path):
    got = {r["row_id"]: r for r in ensemble_jobs.bagging_logistic_job(spark, small, out_dir=str(tmp_path)).collect()}
    rows = clipped(classification_observations(spark, small))
    train = rows.where("row_id % 5 <> 0")
    one = LogisticRegressionGD(n_iter=10, learning_rate=0.1).fit(train, OBS_FEATURES, "label")
    want = {r["row_id"]: r["p"] for r in rows.where("row_id % 5 = 0").select("row_id", one.probability().alias("p")).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[i]["p_mean"] - p) for i, p in want.items()) <= 3 / train.count() ** 0.5
    assert all(r["prediction"] == (r["p_mean"] > 0.5) and 0 <= r["votes"] <= 10 for r in got.values())
    score = spark.read.parquet(str(tmp_path / "bagging_oob_score")).first()
    assert score["metric"] == "accuracy" and 0.98 * train.count() < score["n"] <= train.count()


def test_grouped_logistic_models_count_weights_as_repeats(spark, small):
    rows = clipped(classification_observations(spark, small)).withColumn("half", (F.col("row_id") % 2).cast("int"))
    trainer, times = LogisticRegressionGD(n_iter=5, learning_rate=0.1, penalty="l2", l2_coef=0.1), F.col("row_id") % 3 + 1
    grouped = trainer.fit_groups(rows.withColumn("n", times), OBS_FEATURES, "label", "half", "n")
    for half, model in grouped.items():
        repeated = rows.where(F.col("half") == half).withColumn("i", F.explode(F.sequence(F.lit(1), times)))
        assert np.allclose(model.weights, trainer.fit(repeated, OBS_FEATURES, "label").weights)


def test_models_of_samples_equal_models_of_the_repeated_rows(spark):
    rng = np.random.default_rng(5)
    x, times = rng.normal(size=(300, 2)), rng.integers(0, 4, size=(300, 3))
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(int)
    rows = spark.createDataFrame([(*map(float, r), int(t), n.tolist()) for r, t, n in zip(x, y, times)], "a double, b double, y int, _wv array<int>")
    models = LogisticRegressionGD(n_iter=5, learning_rate=0.3).fit_samples(rows.repartition(7), ["a", "b"], "y", 3)
    for m, model in enumerate(models):
        a, b, w = np.column_stack((np.ones(300), x)).repeat(times[:, m], axis=0), y.repeat(times[:, m]), np.ones(3)
        for _ in range(5):
            w = w - 0.3 * a.T @ (1 / (1 + np.exp(-a @ w)) - b) / len(a)
        assert np.allclose(model.weights, w)

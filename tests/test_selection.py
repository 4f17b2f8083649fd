"""Model selection and customer segments against SQL, direct training and the laws of a good grouping."""

from __future__ import annotations

import numpy as np

from tabml.plans import cluster_jobs, selection
from tabml.plans.common import OBS_FEATURES, regression_observations
from tabml.plans.linear_jobs import clipped
from tests.duck import assert_matches


def test_champions_match_sql(spark, small):
    assert assert_matches(selection.champion_classifiers(spark, small), selection.CHAMPIONS_SQL, small) > 0


def test_grid_errors_equal_direct_training(spark, tiny):
    got = {(r["penalty"], r["coef"], r["learning_rate"]): r for r in selection.linreg_grid_search(spark, tiny).collect()}
    rows = clipped(regression_observations(spark, tiny)).select("row_id", *OBS_FEATURES, "y").toPandas()
    x, y, fold = np.column_stack([np.ones(len(rows)), rows[OBS_FEATURES]]), rows["y"].to_numpy(), rows["row_id"] % 5
    for penalty, coef, rate in (("none", 0.0, 0.01), ("l1", 1.0, 0.01), ("elasticnet", 0.1, 0.01)):
        errors = []
        for f in sorted(set(fold)):
            w, a, b = np.ones(x.shape[1]), x[fold != f], y[fold != f]
            for _ in range(50):
                w = w - rate * (2 / len(b) * a.T @ (a @ w - b) + (penalty != "none") * coef * np.sign(w)
                                + (penalty == "elasticnet") * 2 * coef * w)
            errors.append(np.mean((x[fold == f] @ w - y[fold == f]) ** 2))
        assert np.isclose(got[penalty, coef, rate]["mse"], np.mean(errors), rtol=1e-6)
    assert len(got) == 14
    assert [r["rank"] for r in sorted(got.values(), key=lambda r: r["mse"])] == list(range(1, 15))


def test_segments_explain_how_customers_differ(spark, small):
    found = cluster_jobs.customer_segments(spark, small).toPandas()
    assert found["custkey"].is_unique and set(found["segment"]) <= {0, 1, 2}
    measures = found[["recency_days", "n_orders", "spend"]]
    scaled = (measures - measures.mean()) / measures.std(ddof=0).replace(0, 1)
    within = ((scaled - scaled.groupby(found["segment"]).transform("mean")) ** 2).to_numpy().sum()
    assert within <= 0.75 * (scaled ** 2).to_numpy().sum()

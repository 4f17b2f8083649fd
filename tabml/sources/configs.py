"""Validation of stored training configurations before any fit starts.

Option strings are trimmed and lower-cased; an unknown string or a count
option below 1 makes the configuration invalid, and ``reason`` names the
first bad option in the order the options are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known option values, as accepted by the estimators.
SCORE_METRICS = ["mse", "rmse", "mae", "mape", "r2", "accuracy", "precision", "recall", "f1",
                 "roc_auc", "logloss"]
DISTANCE_METRICS = ["euclidean", "manhattan", "chebyshev", "cosine"]
PENALTIES = ["l1", "l2", "elasticnet"]
WEIGHTINGS = ["uniform", "rank", "distance"]
CRITERIA = ["entropy", "gini"]

DISTANCE_ESTIMATORS = ["knn_classifier", "knn_regressor", "agglomerative", "dbscan"]
COUNT_OPTIONS = ["k", "n_iter", "n_estimators", "n_clusters", "min_samples", "n_components"]
STRING_OPTIONS = ["metric", "reg", "weight", "criterion"]


def _norm(c):
    return F.lower(F.trim(c))


def normalize_configs(configs: DataFrame) -> DataFrame:
    """One row per model: model_id, estimator, metric (normalised), valid, reason."""
    est = _norm(F.col("estimator"))
    is_distance = est.isin(*DISTANCE_ESTIMATORS)
    fields = [f.name for f in configs.schema["params"].dataType.fields]
    checks = []
    for name in fields:
        v = F.col("params")[name]
        if name == "metric":
            known = F.when(is_distance, _norm(v).isin(*DISTANCE_METRICS)).otherwise(_norm(v).isin(*SCORE_METRICS))
            checks.append((name, v.isNotNull() & ~known))
        elif name == "reg":
            checks.append((name, v.isNotNull() & ~_norm(v).isin(*PENALTIES)))
        elif name == "weight":
            checks.append((name, v.isNotNull() & ~_norm(v).isin(*WEIGHTINGS)))
        elif name == "criterion":
            checks.append((name, v.isNotNull() & ~_norm(v).isin(*CRITERIA)))
        elif name in COUNT_OPTIONS:
            checks.append((name, v.isNotNull() & (v < 1)))
    reason = None
    for name, bad in checks:
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    reason = reason.otherwise(F.lit(None).cast("string"))
    return configs.select(
        F.col("model_id"),
        F.col("estimator"),
        _norm(F.col("params")["metric"]).alias("metric"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )

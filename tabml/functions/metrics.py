"""Evaluation metrics as Spark aggregate expressions.

Every metric is a partial + final aggregate, so it runs globally or under any
``groupBy`` without moving rows: regression errors, classification counts at
a probability cut, log loss, hinge loss, impurity, and ROC AUC with half
credit for tied scores.  An undefined value (zero denominator) is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.ordered import prefix_sums

LOG_EPS = 1e-15

REGRESSION_METRICS = ("mse", "rmse", "mae", "mape", "r2")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "logloss")


def _err(pred: str, target: str) -> Column:
    return F.col(pred) - F.col(target)


def mse(pred: str, target: str) -> Column:
    e = _err(pred, target)
    return F.avg(e * e)


def rmse(pred: str, target: str) -> Column:
    return F.sqrt(mse(pred, target))


def mae(pred: str, target: str) -> Column:
    return F.avg(F.abs(_err(pred, target)))


def mape(pred: str, target: str) -> Column:
    """100 * mean |e / y| in percent; NULL when any counted target is 0."""
    has_zero = F.max((F.col(target) == 0).cast("int")) > 0
    ratio = F.avg(F.abs(F.try_divide(_err(pred, target), F.col(target))))
    return F.when(has_zero, F.lit(None).cast("double")).otherwise(100.0 * ratio)


def r2(pred: str, target: str) -> Column:
    """1 - MSE / population variance of the target; NULL when that variance is 0."""
    var = F.var_pop(F.col(target))
    return F.when(var == 0, F.lit(None).cast("double")).otherwise(1.0 - F.try_divide(mse(pred, target), var))


def regression_aggs(pred: str, target: str, names: Sequence[str] = REGRESSION_METRICS) -> list[Column]:
    table = {"mse": mse, "rmse": rmse, "mae": mae, "mape": mape, "r2": r2}
    return [table[n](pred, target).alias(n) for n in names]


def predicted_class(score: str, cut: float = 0.5, inclusive: bool = False) -> Column:
    """Class 1 when the score passes the cut (``>`` by default, ``>=`` if inclusive)."""
    c = F.col(score) >= cut if inclusive else F.col(score) > cut
    return c.cast("int")


def accuracy_of(pred: Column, label: str) -> Column:
    return F.avg((pred == F.col(label)).cast("double"))


def confusion_aggs(pred: Column, label: str) -> list[Column]:
    y = F.col(label)
    return [
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
    ]


def precision_recall_f1(df: DataFrame) -> DataFrame:
    """From columns tp, fp, fn add precision, recall and f1 (NULL on a zero denominator)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    out = df.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNull() | r.isNull() | (p + r == 0), None).otherwise(F.try_divide(2 * p * r, p + r))
    return out.withColumn("f1", f1.cast("double"))


def log_loss(prob: str, label: str) -> Column:
    y, p = F.col(label), F.col(prob)
    return -F.avg(y * F.log(p + LOG_EPS) + (1 - y) * F.log(1 - p + LOG_EPS))


def hinge_loss(margin: Column, weight_sq_norm: float, c: float) -> Column:
    """||w||^2 + C * mean(max(0, 1 - margin)), the hinge taken per row."""
    return F.lit(weight_sq_norm) + F.lit(c) * F.avg(F.greatest(F.lit(0.0), 1 - margin))


def entropy_of_share(p: Column) -> Column:
    """Binary entropy in bits of a class-1 share, with 0 * log 0 = 0."""
    def term(q: Column) -> Column:
        return F.when(q <= 0, F.lit(0.0)).otherwise(-q * F.log2(q))
    return term(p) + term(1 - p)


def gini_of_share(p: Column) -> Column:
    return 1 - p * p - (1 - p) * (1 - p)


def roc_auc(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
            decimals: int = 10) -> DataFrame:
    """ROC AUC per group with ties counted as half.

    Scores are rounded half-to-even to ``decimals`` places; over equal-score
    groups, AUC = sum(neg * (positives above + pos / 2)) / (P * N).  The
    running count of positives above each score is a distributed prefix sum,
    so a group with many distinct scores is never sorted in one task.
    Returns group columns plus n_pos, n_neg and auc (NULL when P or N is 0).
    """
    group_cols = list(group_cols)
    by_score = (df.withColumn("_s", F.bround(F.col(score), decimals))
                .groupBy(*group_cols, "_s")
                .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                     F.count_if(F.col(label) == 0).alias("_neg")))
    scanned = prefix_sums(by_score, group_cols, "_s", ["_pos"], descending=True)
    term = F.col("_neg") * (F.col("before__pos") + F.col("_pos") / 2.0)
    out = scanned.groupBy(*group_cols).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(term).alias("_num"))
    auc = F.try_divide(F.col("_num"), F.col("n_pos") * F.col("n_neg"))
    return out.withColumn("auc", auc.cast("double")).drop("_num")


def _by_metric(scores: DataFrame, names: Sequence[str]) -> DataFrame:
    values = scores.select(F.col("n").cast("long"), *[F.col(m).cast("double") for m in names])
    return values.unpivot("n", list(names), "metric", "value").select("metric", "n", "value")


def regression_report(df: DataFrame, pred: str, target: str, names: Sequence[str] = REGRESSION_METRICS) -> DataFrame:
    """(metric, n, value) of the chosen metrics over all rows."""
    return _by_metric(df.agg(F.count(F.lit(1)).alias("n"), *regression_aggs(pred, target, names)), names)


def classification_report(df: DataFrame, prob: str, label: str, inclusive: bool = False) -> DataFrame:
    """(metric, n, value) for accuracy, precision, recall, f1 and roc_auc over all rows with a 0/1 label."""
    pred = predicted_class(prob, inclusive=inclusive)
    counted = df.agg(F.count(F.lit(1)).alias("n"), accuracy_of(pred, label).alias("accuracy"), *confusion_aggs(pred, label))
    ranked = roc_auc(df, [], prob, label).select((F.col("n_pos") + F.col("n_neg")).alias("n"), F.col("auc").alias("roc_auc"))
    return (_by_metric(precision_recall_f1(counted), ["accuracy", "precision", "recall", "f1"])
            .unionByName(_by_metric(ranked, ["roc_auc"])))

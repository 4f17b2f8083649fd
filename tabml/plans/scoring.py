"""Batch scoring with stored models: linear, SVM, tree and centroid models.

A stored model is a small table (terms and weights, tree nodes, or centres);
it is turned into a column expression, or a broadcast join for centres, so
scoring is a single projection with no shuffle and no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.linear import finite_all, model_from_table
from tabml.operators.svm import svm_from_table
from tabml.plans.common import BANKNOTE_FEATURES


def linear_predictions(rows: DataFrame, model_table: DataFrame) -> DataFrame:
    """row_id, day (date of observed_at) and prediction; NULL when a used feature is missing or non-finite."""
    model = model_from_table(model_table)
    ok = finite_all(model.features)
    pred = F.when(ok, model.score())
    return rows.select("row_id", utc_day("observed_at").alias("day"), pred.alias("prediction"))


def utc_day(col: str):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_seconds({col}) / 86400) AS INT))")


def write_by_day(predictions: DataFrame, path: str) -> None:
    """Write predictions partitioned by day, replacing only the days written.

    Rows are gathered by day first, large days in several parts, so that a day has few files.
    """
    (predictions.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def batch_score(current: DataFrame, model_table: DataFrame, out_path: str | None = None) -> DataFrame:
    preds = linear_predictions(current, model_table)
    if out_path is None:
        return preds
    write_by_day(preds, out_path)
    return current.sparkSession.read.parquet(out_path).select("row_id", "day", "prediction")


def svm_predictions(rows: DataFrame, model_table: DataFrame, features=BANKNOTE_FEATURES) -> DataFrame:
    """row_id, score = w.x + b (NULL with a missing feature) and class 1 when score > 0."""
    model = svm_from_table(model_table, features)
    score = model.score()
    return rows.select("row_id", score.alias("score"),
                       F.when(score.isNull(), None).otherwise((score > 0).cast("int")).alias("prediction"))


def svm_hinge(rows: DataFrame, model_table: DataFrame, c: float = 1.0,
              features=BANKNOTE_FEATURES, label: str = "target") -> DataFrame:
    """One row: n and the regularised hinge loss with labels recoded to +-1."""
    model = svm_from_table(model_table, features)
    signed = (2 * F.col(label) - 1).cast("double")
    return rows.agg(F.count(F.lit(1)).alias("n"), model.hinge(signed, c).alias("loss"))


def _spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession

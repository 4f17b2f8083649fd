"""Order value regression: the end-to-end training, scoring and evaluation slice.

How well do an order's line count, quantity, discount and tax predict its
value?  Lines are grouped per order (one shuffle on the order key), a linear
model is trained by 10 full-batch gradient steps on the training orders, and
held-out orders (order key divisible by 5) are scored and summarised.
Money and rates are summed as integer hundredths so that the features do not
depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.metrics import regression_aggs
from tabml.operators.linear import LinearRegressionGD
from tabml.plans.common import is_validation
from tabml.session import read_table

ORDER_FEATURES = ["x_lines", "x_qty", "x_disc", "x_tax"]


def _hundredths(c: str):
    return F.sum(F.round(F.col(c) * 100).cast("long")).cast("double")


def _mean_of_hundredths(c: str):
    """avg(c) over non-null lines, summed as integer hundredths."""
    return F.try_divide(_hundredths(c), F.count(c).cast("double")) / 100


def order_features(lineitem: DataFrame) -> DataFrame:
    """One row per order: row_id, x_lines, x_qty, x_disc, x_tax, y, label."""
    n = F.count(F.lit(1))
    agg = lineitem.groupBy(F.col("l_orderkey").alias("row_id")).agg(
        ((n - 4) / 2.0).alias("x_lines"),
        ((F.sum("l_quantity") - 100) / 60.0).alias("x_qty"),
        ((_mean_of_hundredths("l_discount") - 0.05) / 0.02).alias("x_disc"),
        ((_mean_of_hundredths("l_tax") - 0.04) / 0.015).alias("x_tax"),
        (_hundredths("l_extendedprice") / 100 / 100000).alias("y"),
    )
    return agg.withColumn("label", (F.col("y") > 2).cast("int"))


def order_value_regression(spark: SparkSession, base_dir: str, n_iter: int = 10,
                           learning_rate: float = 0.1) -> DataFrame:
    """One row: n_train, n_valid, mse, rmse, mae, mape, r2 on held-out orders."""
    cols = ["l_orderkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    feats = order_features(read_table(spark, base_dir, "lineitem").select(*cols))
    # An order whose lines all lack a value has no feature to train on or score.
    feats = feats.where(F.col("x_qty").isNotNull() & F.col("x_disc").isNotNull() & F.col("x_tax").isNotNull()
                        & F.col("y").isNotNull()).persist()
    train = feats.where(~is_validation())
    valid = feats.where(is_validation())
    model = LinearRegressionGD(n_iter, learning_rate).fit(train, ORDER_FEATURES, "y")
    n_train = train.count()
    scored = valid.select("y", model.score().alias("pred"))
    metrics = scored.agg(F.count(F.lit(1)).alias("n_valid"), *regression_aggs("pred", "y"))
    out = metrics.select(F.lit(n_train).cast("long").alias("n_train"),
                         F.col("n_valid").cast("long"), "mse", "rmse", "mae", "mape", "r2")
    result = spark.createDataFrame(out.collect(), out.schema)
    feats.unpersist()
    return result

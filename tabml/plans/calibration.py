"""How far stored models can be trusted: honest probabilities of classifiers and error ranges of regressors.

Both learn from the validation rows of ``scored_rows`` and are applied to its test rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.ordered import RANGE_ROWS, group_ranges, prefix_sums, value_at_ranks
from tabml.operators.linear import finite_all
from tabml.plans.evaluation import scored
from tabml.session import output_path


def prediction_intervals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(score_id, model_id, prediction, lower, upper): a range per test prediction that holds nine in ten true values.

    A model's margin is the error that at most one in ten further rows should exceed, judged by its validation errors;
    with fewer than nine of those there is none.  Also writes each model's margin and how many test targets lie within.
    """
    rows = scored(spark, base_dir).where(finite_all(["prediction"]))
    errors = (rows.where(F.col("split") == "valid").where(finite_all(["target"]))
              .select("model_id", F.abs(F.col("target") - F.col("prediction")).alias("error")))
    margins = value_at_ranks(errors, ["model_id"], "error", lambda n: [F.floor((9 * (n + 1) + 9) / 10)])
    path = output_path(spark, out_dir, "interval_margins")
    tests = rows.where(F.col("split") == "test")
    inside = F.abs(F.col("target") - F.col("prediction")) <= F.col("margin")
    margins = margins.select("model_id", F.col("n").alias("n_valid"), F.col("value").alias("margin"))
    held = (tests.where(finite_all(["target"])).join(margins, "model_id").groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg(inside.cast("int")).alias("share_within")))
    margins.join(held, "model_id", "left").write.mode("overwrite").parquet(path)
    return (tests.join(spark.read.parquet(path).select("model_id", "margin"), "model_id", "left")
            .select("score_id", "model_id", "prediction", (F.col("prediction") - F.col("margin")).alias("lower"),
                    (F.col("prediction") + F.col("margin")).alias("upper")))


def _pool(pdf: pd.DataFrame) -> pd.DataFrame:
    """Join neighbours in score order until the share of class 1 rises from pool to pool."""
    pools = []
    for score, pos, n in sorted(zip(pdf["score"], pdf["pos"].tolist(), pdf["n"].tolist())):
        while pools and pools[-1][1] * n >= pos * pools[-1][2]:
            score, more_pos, more_n = pools.pop()
            pos, n = pos + more_pos, n + more_n
        pools.append((score, pos, n))
    out = pd.DataFrame(pools, columns=["score", "pos", "n"])
    out.insert(0, "model_id", pdf["model_id"].iloc[0])
    out["step"] = range(1, len(out) + 1)
    return out


def calibration_steps(labelled: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """(model_id, score, pos, n, step): the rising step function of the score with the least squared error to the labels.

    A step begins at ``score`` and has the value pos / n.  Ranges of scores are pooled apart, then their pools are:
    pooling neighbours in any order gives the same steps.  The shares of 0/1 labels that rise from pool to pool are
    different fractions, so far fewer pools than rows reach the task that ends a model.
    """
    schema = "model_id int, score double, pos long, n long, step int"
    by_score = labelled.groupBy("model_id", "score").agg(F.sum("label").cast("long").alias("pos"),
                                                         F.count(F.lit(1)).alias("n"))
    return (group_ranges(by_score, ["model_id"], "score", range_rows, "range").groupBy("model_id", "range")
            .applyInPandas(_pool, schema).groupBy("model_id").applyInPandas(_pool, schema))


def calibrated_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(score_id, model_id, score, calibrated): how often class 1 is true at the score of each test row.

    Scores below all validation scores take the value of the least one; models without labelled validation rows give
    NULL.  Also writes the steps of every model.
    """
    rows = scored(spark, base_dir).where(finite_all(["score"])).withColumn("score", F.col("score").cast("double"))
    path = output_path(spark, out_dir, "calibration_steps")
    calibration_steps(rows.where((F.col("split") == "valid") & F.col("label").isin(0, 1))).write.mode("overwrite").parquet(path)
    steps = spark.read.parquet(path)
    tests = rows.where(F.col("split") == "test").select("score_id", "model_id", "score")
    # the number of steps that begin at or below a score tells which one holds it
    begun = (tests.select("model_id", "score", F.lit(0).alias("begins"))
             .unionByName(steps.select("model_id", "score", F.lit(1).alias("begins")))
             .groupBy("model_id", "score").agg(F.max("begins").alias("begins")))
    placed = (prefix_sums(begun, ["model_id"], "score", ["begins"])
              .select("model_id", "score", F.greatest(F.lit(1), F.col("before_begins") + F.col("begins")).alias("step")))
    values = placed.join(steps.select("model_id", "step", (F.col("pos") / F.col("n")).alias("calibrated")), ["model_id", "step"])
    return tests.join(values, ["model_id", "score"], "left").select("score_id", "model_id", "score", "calibrated")


PREDICTION_INTERVALS_SQL = """
WITH r AS (SELECT *, lower(trim(split)) AS s FROM scored_rows WHERE isfinite(prediction)),
e AS (SELECT model_id, abs(target - prediction) AS e, count(*) OVER (PARTITION BY model_id) AS n,
             row_number() OVER (PARTITION BY model_id ORDER BY abs(target - prediction)) AS k
      FROM r WHERE s = 'valid' AND isfinite(target)),
m AS (SELECT model_id, e AS margin FROM e WHERE k = (9 * (n + 1) + 9) // 10)
SELECT score_id, model_id, prediction, prediction - margin AS lower, prediction + margin AS upper
FROM r LEFT JOIN m USING (model_id) WHERE s = 'test'"""

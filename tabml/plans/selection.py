"""Choosing among models: a grid search by cross-validation, and the best stored classifier of each training table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.metrics import roc_auc
from tabml.functions.ordered import prefix_sums
from tabml.operators.linear import INTERCEPT, LinearModel, LinearRegressionGD, gram_stats
from tabml.plans.common import OBS_FEATURES, regression_observations
from tabml.plans.evaluation import classification_rows, scored
from tabml.plans.linear_jobs import clipped
from tabml.session import output_path, read_table

PENALTY_GRID = [("none", 0.0), *((penalty, coef) for penalty in ("l1", "l2", "elasticnet") for coef in (0.1, 1.0))]
RATE_GRID = (0.01, 0.1)


def linreg_grid_search(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(penalty, coef, learning_rate, mse, rank): linear regressions compared by five-fold cross-validation.

    The rows are read once: with the target as one more column, the Gram matrix of a fold gives both the gradient steps
    and the squared error of any weights.  Also writes the error of every fold and the winner's coefficients, trained on
    all rows.  Configurations whose weights overflow rank last; without rows the result is empty.
    """
    rows = clipped(regression_observations(spark, base_dir)).withColumn("fold", F.col("row_id") % 5)
    folds = {fold: (m, gram) for (fold,), (m, gram, _) in
             gram_stats(rows, [*OBS_FEATURES, "y"], "y", group_cols=["fold"]).items()}

    def train(trainer: LinearRegressionGD, parts: list) -> LinearModel:
        m, gram = sum(m for m, _ in parts), sum(gram for _, gram in parts)
        return trainer.fit_from_stats((m, gram[:-1, :-1], gram[:-1, -1]), OBS_FEATURES)

    errors, means = [], []
    for penalty, coef in PENALTY_GRID:
        for rate in RATE_GRID:
            trainer = LinearRegressionGD(50, rate, None if penalty == "none" else penalty, coef, coef, check_finite=False)
            own = []
            for fold, (m, gram) in sorted(folds.items()) if len(folds) > 1 else ():
                residual = np.append(train(trainer, [part for other, part in folds.items() if other != fold]).weights, -1.0)
                own.append(float(residual @ gram @ residual / m))
                errors.append((penalty, coef, rate, int(fold), own[-1]))
            if own:
                means.append((float(np.mean(own)), penalty, coef, rate, trainer))
    means.sort(key=lambda row: (not np.isfinite(row[0]), row[0]))
    grid = "penalty string, coef double, learning_rate double"
    spark.createDataFrame(errors, f"{grid}, fold int, mse double").write.parquet(output_path(spark, out_dir, "fold_errors"))
    if means:
        winner = train(means[0][-1], list(folds.values()))
        winner.coefficients(spark).write.parquet(output_path(spark, out_dir, "grid_winner"))
    return spark.createDataFrame([(*row[1:4], row[0], rank) for rank, row in enumerate(means, 1)],
                                 f"{grid}, mse double, rank int")


def champion_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored classifier of each training table that ranks validation rows best, with its threshold and test results.

    The threshold is the validation score with the highest F1, the higher one of equals.  Models without both classes
    among their validation rows do not compete; equal areas go to the lower model_id.
    """
    models = read_table(spark, base_dir, "run_configs").where("task = 'clf'").select("model_id", "train_table").distinct()
    rows = classification_rows(scored(spark, base_dir)).where(~F.isnan("score")).select("model_id", "split", "score", "label")
    valid = rows.where("split = 'valid'").join(models.select("model_id").distinct(), "model_id", "left_semi")
    ranked = roc_auc(valid, ["model_id"], "score", "label").where("auc is not null").select("model_id", "auc", "n_pos")
    best = (models.join(ranked, "model_id").groupBy("train_table")
            .agg(F.min(F.struct((-F.col("auc")).alias("worse"), "model_id", "n_pos")).alias("top"))
            .select("train_table", "top.model_id", (-F.col("top.worse")).alias("valid_auc"), "top.n_pos"))
    # how many rows of each class a threshold lets through: those at higher scores and those at the score itself
    by_score = valid.groupBy("model_id", "score").agg(F.sum("label").cast("long").alias("pos"), F.count("*").alias("all"))
    passed = prefix_sums(by_score, ["model_id"], "score", ["pos", "all"], descending=True)
    f1 = (2 * (F.col("before_pos") + F.col("pos"))) / (F.col("before_all") + F.col("all") + F.col("n_pos"))
    cuts = (passed.join(best.select("model_id", "n_pos").distinct(), "model_id").groupBy("model_id")
            .agg(F.max(F.struct(f1.alias("f1"), "score")).alias("cut"))
            .select("model_id", F.col("cut.score").alias("threshold"), F.col("cut.f1").alias("valid_f1")))
    chosen, hit = F.col("score") >= F.col("threshold"), F.col("label") == 1
    tests = (rows.where("split = 'test'").join(cuts, "model_id").groupBy("model_id")
             .agg(F.count("*").alias("n_test"), F.count_if(chosen & hit).alias("tp"), F.count_if(chosen).alias("taken"),
                  F.count_if(hit).alias("hits")))
    return best.join(cuts, "model_id").join(tests, "model_id", "left").select(
        "train_table", "model_id", "valid_auc", "threshold", "valid_f1", F.coalesce("n_test", F.lit(0)).alias("n_test"),
        F.try_divide("tp", "taken").alias("test_precision"), F.try_divide("tp", "hits").alias("test_recall"),
        F.try_divide(2 * F.col("tp"), F.col("taken") + F.col("hits")).alias("test_f1"))


CHAMPIONS_SQL = """
WITH r AS (SELECT model_id, lower(trim(split)) AS s, score, label FROM scored_rows
           WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)),
m AS (SELECT DISTINCT model_id, train_table FROM run_configs WHERE task = 'clf'),
v AS (SELECT * FROM r WHERE s = 'valid' AND model_id IN (SELECT model_id FROM m)),
ranks AS (SELECT model_id, label, rank() OVER w + (count(*) OVER (PARTITION BY model_id, round_even(score, 10)) - 1) / 2 AS place
          FROM v WINDOW w AS (PARTITION BY model_id ORDER BY round_even(score, 10))),
auc AS (SELECT model_id, sum(label) AS p, (sum(place) FILTER (label = 1) - p * (p + 1) / 2) / (p * (count(*) - p)) AS auc
        FROM ranks GROUP BY model_id HAVING p > 0 AND p < count(*)),
best AS (SELECT * FROM m JOIN auc USING (model_id)
         QUALIFY row_number() OVER (PARTITION BY train_table ORDER BY round(auc, 12) DESC, model_id) = 1),
f AS (SELECT v.model_id, score, 2 * sum(sum(label)) OVER w / (sum(count(*)) OVER w + any_value(p)) AS f1
      FROM v JOIN auc USING (model_id) GROUP BY v.model_id, score WINDOW w AS (PARTITION BY v.model_id ORDER BY score DESC)),
cut AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, score DESC) = 1),
t AS (SELECT model_id, count(*) AS n, count(*) FILTER (r.score >= cut.score AND label = 1) AS tp,
             count(*) FILTER (r.score >= cut.score) AS taken, count(*) FILTER (label = 1) AS hits
      FROM r JOIN cut USING (model_id) WHERE s = 'test' GROUP BY model_id)
SELECT train_table, model_id, auc AS valid_auc, score AS threshold, f1 AS valid_f1, coalesce(n, 0) AS n_test,
       tp / nullif(taken, 0) AS test_precision, tp / nullif(hits, 0) AS test_recall,
       2 * tp / nullif(taken + hits, 0) AS test_f1
FROM best JOIN cut USING (model_id) LEFT JOIN t USING (model_id)"""

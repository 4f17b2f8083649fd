"""Evaluation reports over stored predictions (``scored_rows``) and stored models.

Each report groups predictions by model and split (split names trimmed and
lower-cased) and computes one family of metrics as partial + final
aggregates, so a hot model costs no more than a cold one.  Classifier rows
need a 0/1 label and a score; regressor rows a target and a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions import metrics as M
from tabml.session import read_table

GROUP = ["model_id", "split"]


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "scored_rows")
    return df.withColumn("split", F.lower(F.trim(F.col("split"))))


def regression_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("target").isNotNull() & F.col("prediction").isNotNull())


def classification_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isin(0, 1) & F.col("score").isNotNull())


def _n():
    return F.count(F.lit(1)).alias("n")


def metric_mse_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression_rows(scored(spark, base_dir))
    return rows.groupBy(*GROUP).agg(_n(), *M.regression_aggs("prediction", "target", ["mse", "rmse"]))


def metric_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression_rows(scored(spark, base_dir))
    return rows.groupBy(*GROUP).agg(_n(), M.mae("prediction", "target").alias("mae"))


def metric_mape(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression_rows(scored(spark, base_dir))
    return rows.groupBy(*GROUP).agg(_n(), M.mape("prediction", "target").alias("mape"))


def metric_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression_rows(scored(spark, base_dir))
    return rows.groupBy(*GROUP).agg(_n(), M.r2("prediction", "target").alias("r2"))


def metric_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = classification_rows(scored(spark, base_dir))
    pred = M.predicted_class("score", 0.5)
    return rows.groupBy(*GROUP).agg(_n(), M.accuracy_of(pred, "label").alias("accuracy"))


def metric_precision_recall_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = classification_rows(scored(spark, base_dir))
    counts = rows.groupBy(*GROUP).agg(*M.confusion_aggs(M.predicted_class("score", 0.5), "label"))
    return M.precision_recall_f1(counts)


def metric_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = classification_rows(scored(spark, base_dir))
    return M.roc_auc(rows, GROUP, "score", "label")


def metric_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = classification_rows(scored(spark, base_dir))
    return rows.groupBy(*GROUP).agg(_n(), M.log_loss("score", "label").alias("log_loss"))


def grouped_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report of every model and split, with the metrics of the model's task.

    Regressors ('reg') get mse, mae and r2; classifiers ('clf') accuracy and
    auc.  Both kinds are aggregated in the same pass over the predictions;
    the 30-row configuration table is broadcast.
    """
    rows = scored(spark, base_dir)
    configs = read_table(spark, base_dir, "run_configs").select("model_id", "estimator", "task")
    tagged = rows.join(F.broadcast(configs), "model_id", "left")
    is_reg = (F.col("task") == "reg") & F.col("target").isNotNull() & F.col("prediction").isNotNull()
    is_clf = (F.col("task") == "clf") & F.col("label").isin(0, 1) & F.col("score").isNotNull()
    err = F.when(is_reg, F.col("prediction") - F.col("target"))
    tgt = F.when(is_reg, F.col("target"))
    hit = F.when(is_clf, (M.predicted_class("score") == F.col("label")).cast("double"))
    base = tagged.groupBy(*GROUP, "estimator", "task").agg(
        F.count_if(is_reg | is_clf).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(tgt).alias("_var"),
        F.avg(hit).alias("accuracy"),
    )
    base = base.withColumn("r2", F.when(F.col("_var") == 0, None).otherwise(1 - F.try_divide(F.col("mse"), F.col("_var"))))
    auc = M.roc_auc(tagged.where(is_clf), GROUP, "score", "label").select(*GROUP, "auc")
    out = base.join(auc, GROUP, "left")
    return out.select(F.col("model_id"), "split", "estimator", "task", F.col("n").cast("long"),
                      "mse", "mae", F.col("r2").cast("double"), "accuracy", "auc")


_SCORED = "SELECT *, lower(trim(split)) AS s FROM scored_rows"
_REG = f"SELECT * FROM ({_SCORED}) WHERE target IS NOT NULL AND prediction IS NOT NULL"
_CLF = f"SELECT * FROM ({_SCORED}) WHERE label IN (0, 1) AND score IS NOT NULL"

SQUARED_ERROR_BY_MODEL_SQL = f"""
SELECT model_id, s AS split, count(*) AS n, avg((prediction - target) ^ 2) AS mse,
       sqrt(avg((prediction - target) ^ 2)) AS rmse
FROM ({_REG}) GROUP BY model_id, s"""

ABSOLUTE_ERROR_BY_MODEL_SQL = f"""
SELECT model_id, s AS split, count(*) AS n, avg(abs(prediction - target)) AS mae
FROM ({_REG}) GROUP BY model_id, s"""

PERCENT_ERROR_BY_MODEL_SQL = f"""
SELECT model_id, s AS split, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE target = 0) > 0 THEN NULL
            ELSE 100 * avg(abs((prediction - target) / target)) END AS mape
FROM ({_REG}) GROUP BY model_id, s"""

DETERMINATION_BY_MODEL_SQL = f"""
SELECT model_id, s AS split, count(*) AS n,
       CASE WHEN var_pop(target) = 0 THEN NULL
            ELSE 1 - avg((prediction - target) ^ 2) / var_pop(target) END AS r2
FROM ({_REG}) GROUP BY model_id, s"""

ACCURACY_BY_MODEL_SQL = f"""
SELECT model_id, s AS split, count(*) AS n,
       avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({_CLF}) GROUP BY model_id, s"""

PRECISION_RECALL_BY_MODEL_SQL = f"""
SELECT model_id, split, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN NULL
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM (SELECT model_id, s AS split,
             count(*) FILTER (WHERE score > 0.5 AND label = 1)::BIGINT AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label = 0)::BIGINT AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1)::BIGINT AS fn
      FROM ({_CLF}) GROUP BY model_id, s)"""

ROC_AUC_BY_MODEL_SQL = f"""
WITH c AS (SELECT model_id, s AS split, round_even(score, 10) AS r, label FROM ({_CLF})),
neg AS (SELECT model_id, split, r FROM c WHERE label = 0),
pos AS (SELECT model_id, split, r FROM c WHERE label = 1),
tot AS (SELECT model_id, split, count(*) FILTER (WHERE label = 1) AS p,
               count(*) FILTER (WHERE label = 0) AS n FROM c GROUP BY ALL),
credit AS (
  SELECT neg.model_id, neg.split,
         sum(CASE WHEN pos.r > neg.r THEN 1.0 WHEN pos.r = neg.r THEN 0.5 ELSE 0 END) AS num
  FROM neg JOIN pos USING (model_id, split) GROUP BY ALL)
SELECT tot.model_id, tot.split, tot.p::BIGINT AS n_pos, tot.n::BIGINT AS n_neg,
       CASE WHEN tot.p = 0 OR tot.n = 0 THEN NULL ELSE coalesce(credit.num, 0) / (tot.p * tot.n) END AS auc
FROM tot LEFT JOIN credit USING (model_id, split)"""

LOG_LOSS_BY_MODEL_SQL = f"""
SELECT model_id, s AS split, count(*) AS n,
       -avg(label * ln(score + 1e-15) + (1 - label) * ln(1 - score + 1e-15)) AS log_loss
FROM ({_CLF}) GROUP BY model_id, s"""

_USABLE_REG = "task = 'reg' AND target IS NOT NULL AND prediction IS NOT NULL"
_USABLE_CLF = "task = 'clf' AND label IN (0, 1) AND score IS NOT NULL"

MODEL_REPORT_SQL = f"""
WITH t AS (SELECT r.*, lower(trim(r.split)) AS s2, c.estimator, c.task
           FROM scored_rows r LEFT JOIN run_configs c USING (model_id)),
g AS (SELECT model_id, s2 AS split, any_value(estimator) AS estimator, any_value(task) AS task,
             count(*) FILTER (WHERE ({_USABLE_REG}) OR ({_USABLE_CLF})) AS n,
             avg((prediction - target) ^ 2) FILTER (WHERE {_USABLE_REG}) AS mse,
             avg(abs(prediction - target)) FILTER (WHERE {_USABLE_REG}) AS mae,
             var_pop(target) FILTER (WHERE {_USABLE_REG}) AS v,
             avg(CASE WHEN (score > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE {_USABLE_CLF}) AS accuracy
      FROM t GROUP BY model_id, s2),
a AS ({ROC_AUC_BY_MODEL_SQL.replace("FROM scored_rows",
                                    "FROM scored_rows WHERE model_id IN (SELECT model_id FROM run_configs WHERE task = 'clf')")})
SELECT g.model_id, g.split, g.estimator, g.task, g.n, g.mse, g.mae,
       CASE WHEN g.v = 0 THEN NULL ELSE 1 - g.mse / g.v END AS r2, g.accuracy, a.auc
FROM g LEFT JOIN a USING (model_id, split)"""

"""Linear-model jobs over current observations.

All of them train on the current table (latest delivery per row id) with the
fixed hold-out rule (row id divisible by 5).  Least-squares jobs make one
Gram pass, however many steps, folds, sources or penalties they run;
logistic jobs make one aggregate per step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.metrics import classification_report, regression_aggs, regression_report
from tabml.operators.linear import (INTERCEPT, LinearModel, LinearRegressionGD, LogisticRegressionGD,
                                    coefficients_by_group, finite_all, gram_stats, least_squares_minibatches,
                                    least_squares_steps)
from tabml.operators.svm import LinearSVM, MiniBatchSVM
from tabml.plans.common import (OBS_FEATURES, classification_observations, current_observations, is_validation,
                                regression_observations)
from tabml.session import output_path


def _train_rows(df: DataFrame) -> DataFrame:
    return df.where(~is_validation())


def clipped(rows: DataFrame) -> DataFrame:
    """Features limited to [-10, 10]: they are near unit scale but for rare sentinel values."""
    return rows.withColumns({f: F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col(f))) for f in OBS_FEATURES})


def _limited_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return clipped(regression_observations(spark, base_dir))


def linreg_model(spark: SparkSession, base_dir: str, n_iter: int = 100, rate=0.1,
                 penalty=None, l1=0.0, l2=0.0) -> LinearModel:
    rows = _train_rows(_limited_rows(spark, base_dir))
    est = LinearRegressionGD(n_iter, rate, penalty, l1, l2, check_finite=False)
    return est.fit(rows, OBS_FEATURES, "y")


def linreg_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficient table of 100 full-batch least-squares steps at rate 0.1.

    Also writes the coefficients, the validation predictions and the training
    MSE of the final weights.
    """
    path = output_path(spark, None, "linreg_rows")
    _limited_rows(spark, base_dir).select("row_id", *OBS_FEATURES, "y").write.parquet(path)
    rows = spark.read.parquet(path)
    train = _train_rows(rows)
    model = fit_linreg_on(train, OBS_FEATURES, "y")
    coef = model.coefficients(spark)
    coef.write.mode("overwrite").parquet(output_path(spark, out_dir, "linreg_coefficients"))
    rows.where(is_validation()).select("row_id", model.score().alias("prediction")).write.mode("overwrite").parquet(
        output_path(spark, out_dir, "linreg_validation_predictions"))
    train.select("y", model.score().alias("p")).agg(*regression_aggs("p", "y", ["mse"])).write.mode("overwrite").parquet(
        output_path(spark, out_dir, "linreg_training_mse"))
    return coef


def linear_penalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic net (l1 = l2 = 0.1, intercept penalised), 50 steps at rate 0.05."""
    return linreg_model(spark, base_dir, 50, 0.05, "elasticnet", 0.1, 0.1).coefficients(spark)


def linear_rate_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 steps with rate 0.5 * 0.85^step, steps counted from 1."""
    return linreg_model(spark, base_dir, 30, lambda i: 0.5 * 0.85 ** i).coefficients(spark)


def logreg_model(spark: SparkSession, base_dir: str, limited: bool = False, **kw) -> LinearModel:
    rows = _train_rows(classification_observations(spark, base_dir))
    rows = clipped(rows) if limited else rows
    return LogisticRegressionGD(**kw).fit(rows, OBS_FEATURES, "label")


def logreg_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation rows scored by a 10-step logistic regression: probability and class.

    Also writes the coefficient table and the training log loss before every step.
    """
    model = logreg_model(spark, base_dir, n_iter=10, learning_rate=0.1, loss_every=1)
    model.coefficients(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "logreg_coefficients"))
    model.loss_history(spark).write.mode("overwrite").parquet(output_path(spark, out_dir, "logreg_loss_history"))
    valid = classification_observations(spark, base_dir).where(is_validation())
    return valid.select("row_id", model.probability().alias("probability"),
                        model.predict().alias("prediction"))


def linear_minibatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression by 50 mini-batch steps, a fresh tenth of the rows per step."""
    model = logreg_model(spark, base_dir, limited=True, n_iter=50, learning_rate=0.1, sgd_sample=0.1)
    return model.coefficients(spark)


def logreg_loss_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised training log loss before the update of every second step (L2 = 0.01)."""
    model = logreg_model(spark, base_dir, n_iter=10, learning_rate=0.1, penalty="l2",
                         l2_coef=0.01, loss_every=2)
    return model.loss_history(spark)


def linear_training_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(model, metric, n, value): training scores of linear and logistic regression under every metric."""
    path = output_path(spark, None, "training_rows")
    clipped(_train_rows(current_observations(spark, base_dir).where(finite_all(OBS_FEATURES)))).select(
        "row_id", *OBS_FEATURES, "y", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    with_y, with_label = rows.where(finite_all(["y"])), rows.where(F.col("label").isin(0, 1))
    linear = LinearRegressionGD(100, 0.1, check_finite=False).fit(with_y, OBS_FEATURES, "y")
    logistic = LogisticRegressionGD(n_iter=10, learning_rate=0.1).fit(with_label, OBS_FEATURES, "label")
    scores = regression_report(with_y.select("y", linear.score().alias("p")), "p", "y")
    classes = classification_report(with_label.select("label", logistic.probability().alias("p")), "p", "label", inclusive=True)
    return (scores.select(F.lit("linear").alias("model"), "metric", "n", "value")
            .unionByName(classes.select(F.lit("logistic").alias("model"), "metric", "n", "value")))


def svm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft-margin SVM on the observation label, features clipped: weights and bias."""
    rows = _train_rows(classification_observations(spark, base_dir))
    model = LinearSVM().fit(clipped(rows), OBS_FEATURES, "label")
    return model.coefficients(spark)


def minibatch_regression_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """(model, term, weight) of a linear regression and a linear SVM, whose 50 steps each see a fresh tenth of the rows."""
    path = output_path(spark, None, "minibatch_rows")
    clipped(_train_rows(current_observations(spark, base_dir).where(finite_all(OBS_FEATURES)))).select(
        "row_id", *OBS_FEATURES, "y", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    linear = least_squares_minibatches(rows.where(finite_all(["y"])), OBS_FEATURES, "y")
    svm = MiniBatchSVM().fit(rows.where(F.col("label").isin(0, 1)), OBS_FEATURES, "label")
    found = [("linear", term, float(w)) for term, w in zip(linear.terms, linear.weights)]
    found += [("svm", term, float(w)) for term, w in zip([INTERCEPT, *svm.features], [svm.bias, *svm.weights])]
    return spark.createDataFrame(found, "model string, term string, weight double")


def per_source_linreg(spark: SparkSession, base_dir: str, min_rows: int = 30) -> DataFrame:
    """One 20-step regression per delivering source from a single grouped Gram pass.

    The pass is a map-side-combined aggregate, so a source holding a large
    share of the rows costs one partial sum per task, not a hot reducer.
    """
    rows = _limited_rows(spark, base_dir)
    stats = gram_stats(rows, OBS_FEATURES, "y", group_cols=["source_id"])
    models = {}
    for key, (m, g, b) in stats.items():
        if m < min_rows:
            continue
        w = least_squares_steps(m, g, b, 20, 0.1, check=False)
        models[key] = LinearModel([INTERCEPT, *OBS_FEATURES], w)
    return coefficients_by_group(spark, models, ["source_id"], ["int"])


def kfold_linreg_cv(spark: SparkSession, base_dir: str, n_iter: int = 100, rate: float = 0.1) -> DataFrame:
    """Five folds by row id % 5; each fold's model trains on the other four.

    One grouped Gram pass gives per-fold statistics; a fold's training Gram
    adds up those of the others.  Scoring is one more pass.
    """
    rows = _limited_rows(spark, base_dir).withColumn("fold", (F.col("row_id") % 5).cast("int"))
    rows = rows.persist()
    stats = gram_stats(rows, OBS_FEATURES, "y", group_cols=["fold"])
    terms = [INTERCEPT, *OBS_FEATURES]
    fold_models = {}
    for (fold,) in stats:
        m, g, b = (sum(v[i] for (other,), v in stats.items() if other != fold) for i in range(3))
        w = least_squares_steps(m, g, b, n_iter, rate, check=False)
        fold_models[fold] = (int(round(m)), LinearModel(terms, w))
    pred = None
    for fold, (_, model) in fold_models.items():
        branch = F.col("fold") == fold
        pred = F.when(branch, model.score()) if pred is None else pred.when(branch, model.score())
    scored = rows.select("fold", "y", pred.alias("pred"))
    out = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"),
                                     *regression_aggs("pred", "y", ["mse", "r2"])).collect()
    rows.unpersist()
    result = [(int(r["fold"]), fold_models[r["fold"]][0], int(r["n_test"]), r["mse"], r["r2"]) for r in out]
    return spark.createDataFrame(result, "fold int, n_train bigint, n_test bigint, mse double, r2 double")


def fit_linreg_on(df: DataFrame, features, target: str, n_iter=100, rate=0.1) -> LinearModel:
    return LinearRegressionGD(n_iter, rate, check_finite=False).fit(df, features, target)


def standardized(df: DataFrame, reference: DataFrame, features) -> tuple[DataFrame, dict]:
    """Scale features by the mean and population std of ``reference`` (one aggregate)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = reference.agg(*aggs).collect()[0]
    scale = {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}
    cols = []
    for c in df.columns:
        if c in scale:
            m, s = scale[c]
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s if s else 1.0)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols), scale


def weights_of(df: DataFrame) -> np.ndarray:
    return np.array([r["weight"] for r in df.collect()])


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB SQL that trains the same models from the tables: one recursion level per
# gradient step, so the weights come from the data, never from Spark's output.

_CURRENT_SQL = """(SELECT * EXCLUDE (top, n_top) FROM (
  SELECT *, count(*) OVER (PARTITION BY row_id) AS n_top FROM (
    SELECT *, max(ingested_at) OVER (PARTITION BY row_id) AS top FROM (SELECT DISTINCT * FROM observations))
  WHERE ingested_at = top) WHERE n_top = 1)"""


def _finite_sql(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in cols)


def regression_rows_sql() -> str:
    limited = ", ".join(f"greatest(-10.0, least(10.0, {f})) AS {f}" for f in OBS_FEATURES)
    return f"(SELECT * REPLACE ({limited}) FROM {_CURRENT_SQL} WHERE {_finite_sql([*OBS_FEATURES, 'y'])})"


def classification_rows_sql() -> str:
    return f"(SELECT * FROM {_CURRENT_SQL} WHERE {_finite_sql(OBS_FEATURES)} AND label IN (0, 1))"


def gradient_descent_sql(rows: str, target: str, n_iter: int, rate: str, logistic: bool = False,
                         l1: float = 0.0, l2: float = 0.0, features=OBS_FEATURES, group: str | None = None) -> str:
    """A recursive CTE ``gd([grp,] step, w0, ..., wd)``; ``rate`` is SQL over the new step number ``k``.

    With ``group`` every value of that column of ``rows`` gets its own model.
    """
    d = len(features)
    ws = [f"w{i}" for i in range(d + 1)]
    z = " + ".join(["g.w0"] + [f"g.w{i + 1} * t.{f}" for i, f in enumerate(features)])
    resid = f"1 / (1 + exp(-({z}))) - t.{target}" if logistic else f"{z} - t.{target}"
    scale = "1" if logistic else "2"
    xs = ["1"] + list(features)
    updates = []
    for i, x in enumerate(xs):
        grad = f"{scale} * avg(r * {x if i == 0 else 'x_' + x})"
        if l1:
            grad += f" + {l1} * sign(w{i})"
        if l2:
            grad += f" + 2 * {l2} * w{i}"
        rate_k = rate.replace("k", "(step + 1)")
        updates.append(f"w{i} - ({rate_k}) * ({grad})")
    cols = ", ".join(f"t.{f} AS x_{f}" for f in features)
    ones = ", ".join("1.0::DOUBLE" for _ in ws)
    if group is None:
        return f"""gd(step, {", ".join(ws)}) AS (
  SELECT 0, {ones}
  UNION ALL
  SELECT step + 1, {", ".join(updates)}
  FROM (SELECT g.*, {cols}, {resid} AS r FROM gd g, {rows} t WHERE g.step < {n_iter}) s
  GROUP BY step, {", ".join(ws)}
)"""
    return f"""gd(grp, step, {", ".join(ws)}) AS (
  SELECT DISTINCT {group}, 0, {ones} FROM {rows} t0
  UNION ALL
  SELECT grp, step + 1, {", ".join(updates)}
  FROM (SELECT g.*, {cols}, {resid} AS r FROM gd g JOIN {rows} t ON g.grp = t.{group} WHERE g.step < {n_iter}) s
  GROUP BY grp, step, {", ".join(ws)}
)"""


def coefficients_sql(gd_cte: str, n_iter: int, features=OBS_FEATURES) -> str:
    terms = ["intercept", *features]
    unions = " UNION ALL ".join(f"SELECT '{t}' AS term, w{i} AS weight FROM gd WHERE step = {n_iter}"
                                for i, t in enumerate(terms))
    return f"WITH RECURSIVE {gd_cte} {unions}"


def _train(rows: str) -> str:
    return f"(SELECT * FROM {rows} WHERE row_id % 5 <> 0)"


LINREG_COEFFICIENTS_SQL = coefficients_sql(
    gradient_descent_sql(_train(regression_rows_sql()), "y", 100, "0.1"), 100)

ELASTIC_NET_COEFFICIENTS_SQL = coefficients_sql(
    gradient_descent_sql(_train(regression_rows_sql()), "y", 50, "0.05", l1=0.1, l2=0.1), 50)

RATE_SCHEDULE_COEFFICIENTS_SQL = coefficients_sql(
    gradient_descent_sql(_train(regression_rows_sql()), "y", 30, "0.5 * power(0.85, k)"), 30)

LOGREG_VALIDATION_SQL = (
    "WITH RECURSIVE "
    + gradient_descent_sql(_train(classification_rows_sql()), "label", 10, "0.1", logistic=True)
    + ", w AS (SELECT * FROM gd WHERE step = 10) "
    + "SELECT row_id, p AS probability, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS prediction FROM ("
    + "SELECT v.row_id, 1 / (1 + exp(-(" + " + ".join(
        ["w.w0"] + [f"w.w{i + 1} * v.{f}" for i, f in enumerate(OBS_FEATURES)])
    + f"))) AS p FROM {classification_rows_sql()} v, w WHERE v.row_id % 5 = 0)")

_Z_G = " + ".join(["g.w0"] + [f"g.w{i + 1} * t.{f}" for i, f in enumerate(OBS_FEATURES)])

LOSS_HISTORY_SQL = (
    "WITH RECURSIVE "
    + gradient_descent_sql(_train(classification_rows_sql()), "label", 10, "0.1", logistic=True, l2=0.01)
    + " SELECT (step + 1)::INT AS step, "
    + "-avg(label * ln(p + 1e-15) + (1 - label) * ln(1 - p + 1e-15)) + 0.01 * any_value(sumsq) AS loss "
    + "FROM (SELECT g.step, " + " + ".join(f"g.w{i} * g.w{i}" for i in range(15)) + " AS sumsq, "
    + f"1 / (1 + exp(-({_Z_G}))) AS p, t.label "
    + f"FROM gd g, {_train(classification_rows_sql())} t WHERE g.step IN (1, 3, 5, 7, 9)) x "
    + "GROUP BY step")

_SOURCES_WITH_ROWS = (f"(SELECT * FROM {regression_rows_sql()} WHERE source_id IN "
                      f"(SELECT source_id FROM {regression_rows_sql()} GROUP BY source_id HAVING count(*) >= 30))")

PER_SOURCE_COEFFICIENTS_SQL = ("WITH RECURSIVE " + gradient_descent_sql(_SOURCES_WITH_ROWS, "y", 20, "0.1",
                                                                        group="source_id") + " "
                               + " UNION ALL ".join(f"SELECT grp AS source_id, '{t}' AS term, w{i} AS weight "
                                                    f"FROM gd WHERE step = 20"
                                                    for i, t in enumerate(["intercept", *OBS_FEATURES])))

_OTHER_FOLDS = f"(SELECT f.fold, t.* FROM {regression_rows_sql()} t, range(0, 5) f(fold) WHERE t.row_id % 5 <> f.fold)"

_Z_W = " + ".join(["w.w0"] + [f"w.w{i + 1} * v.{f}" for i, f in enumerate(OBS_FEATURES)])

FOLD_ERRORS_SQL = ("WITH RECURSIVE " + gradient_descent_sql(_OTHER_FOLDS, "y", 100, "0.1", group="fold") + f""",
w AS (SELECT * FROM gd WHERE step = 100),
n AS (SELECT fold, count(*) AS n_train FROM {_OTHER_FOLDS} GROUP BY fold),
e AS (SELECT w.grp AS fold, v.y, {_Z_W} AS pred FROM {regression_rows_sql()} v JOIN w ON v.row_id % 5 = w.grp)
SELECT e.fold::INT AS fold, any_value(n.n_train) AS n_train, count(*) AS n_test, avg((pred - y) ^ 2) AS mse,
       1 - avg((pred - y) ^ 2) / var_pop(y) AS r2
FROM e JOIN n USING (fold) GROUP BY e.fold""")


def logreg_rate_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression of the forged-note flag: 10 full-batch steps at rate 0.5 * 0.85^step.

    Rows are the distinct complete banknote scans; the learning rate is a
    function of the step number counted from 1.  Returns the (term, weight) table.
    """
    from tabml.plans.common import BANKNOTE_FEATURES, banknotes
    rows = banknotes(spark, base_dir)
    model = LogisticRegressionGD(n_iter=10, learning_rate=lambda i: 0.5 * 0.85 ** i).fit(
        rows, BANKNOTE_FEATURES, "target")
    return model.coefficients(spark)


_BANKNOTE_ROWS_SQL = ("(SELECT DISTINCT * FROM banknote_scans WHERE row_id IS NOT NULL AND variance IS NOT NULL "
                      "AND skewness IS NOT NULL AND curtosis IS NOT NULL AND entropy IS NOT NULL "
                      "AND target IS NOT NULL)")

SCHEDULED_LOGREG_COEFFICIENTS_SQL = coefficients_sql(
    gradient_descent_sql(_BANKNOTE_ROWS_SQL, "target", 10, "0.5 * power(0.85, k)", logistic=True,
                         features=["variance", "skewness", "curtosis", "entropy"]),
    10, features=["variance", "skewness", "curtosis", "entropy"])

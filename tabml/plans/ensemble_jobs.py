"""Forest, bagging, boosting and model-comparison jobs.

Members of an ensemble are trained in shared Spark passes (see
:mod:`tabml.operators.ensembles` and :mod:`tabml.operators.boosting`).  Side
tables -- node tables with a member column, importances, out-of-bag
scores, score histories, boosting state -- go to ``out_dir`` (a fresh
folder under the checkpoint directory by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.metrics import classification_report, regression_aggs, regression_report
from tabml.operators.boosting import STOPPING_METRICS, GradientBoosting
from tabml.operators.ensembles import BaggedTrees, RandomForest
from tabml.operators.linear import LinearRegressionGD, LogisticRegressionGD, gram_stats
from tabml.operators.neighbors import knn_join
from tabml.operators.sampling import bootstrap_weight_array, bootstrap_weights
from tabml.operators.trees import TreeGrower
from tabml.plans.common import (BANKNOTE_FEATURES, CLINIC_FEATURES, OBS_FEATURES, banknotes,
                                classification_observations, clinic, is_validation, regression_observations,
                                usable_vectors, vector_cols)
from tabml.plans.linear_jobs import clipped, standardized
from tabml.plans.tree_jobs import fit_tree
from tabml.session import output_path


def _write(df: DataFrame, spark: SparkSession, out_dir: str | None, name: str) -> None:
    df.write.mode("overwrite").parquet(output_path(spark, out_dir, name))


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame(df.collect(), df.schema)


# ----------------------------------------------------------------- forests

def clinic_forest(rows: DataFrame):
    forest = RandomForest("variance", n_estimators=5, max_features=0.5, max_samples=0.5, max_depth=4,
                          max_leafs=20, bins=16, seed=42)
    model, weighted = forest.fit(rows, "row_id", CLINIC_FEATURES, "target")
    return model, weighted


def forest_regressor_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(n_trees, n_rows, oob_rows, oob_mae) of a five-tree regression forest on clinic measures."""
    model, weighted = clinic_forest(clinic(spark, base_dir))
    _write(model.nodes(spark), spark, out_dir, "forest_nodes")
    _write(model.importance(spark), spark, out_dir, "forest_importance")
    _write(model.oob_predictions(weighted, "row_id"), spark, out_dir, "forest_oob_predictions")
    scored = weighted.select(F.col("target").cast("double").alias("y"), model.oob_mean().alias("oob"))
    out = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.count("oob").alias("oob_rows"),
                     F.avg(F.when(F.col("oob").isNotNull(), F.abs(F.col("oob") - F.col("y")))).alias("oob_mae"))
    return _materialise(spark, out.select(F.lit(len(model.trees.members())).cast("int").alias("n_trees"),
                                          "n_rows", "oob_rows", "oob_mae"))


def banknote_forest(rows: DataFrame):
    forest = RandomForest("entropy", n_estimators=5, max_features=0.5, max_samples=0.5, max_depth=4,
                          max_leafs=20, bins=16, seed=42)
    return forest.fit(rows, "row_id", BANKNOTE_FEATURES, "target")


def forest_classifier_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(row_id, p_mean, pred_mean, votes, pred_vote) of a five-tree entropy forest on banknote scans."""
    rows = banknotes(spark, base_dir)
    model, weighted = banknote_forest(rows)
    _write(model.nodes(spark), spark, out_dir, "forest_nodes")
    _write(model.importance(spark), spark, out_dir, "forest_importance")
    oob = weighted.select("target", model.oob_mean().alias("p")).where(F.col("p").isNotNull())
    _write(oob.agg(F.avg(((F.col("p") > 0.5).cast("int") == F.col("target")).cast("double")).alias("oob_accuracy")),
           spark, out_dir, "forest_oob_accuracy")
    return rows.select("row_id", model.mean().alias("p_mean"), (model.mean() > 0.5).cast("int").alias("pred_mean"),
                       model.votes().cast("int").alias("votes"), model.vote_class().alias("pred_vote"))


def forest_oob_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(task, metric, n, value): out-of-bag scores of the clinic and banknote forests under every metric.

    Rows that every tree drew have no out-of-bag prediction and are left out.
    """
    reports = []
    for task, (model, weighted) in (("reg", clinic_forest(clinic(spark, base_dir))),
                                    ("clf", banknote_forest(banknotes(spark, base_dir)))):
        scored = weighted.select("target", model.oob_mean().alias("p")).where(F.col("p").isNotNull())
        report = regression_report if task == "reg" else classification_report
        reports.append(report(scored, "p", "target").select(F.lit(task).alias("task"), "metric", "n", "value"))
    return reports[0].unionByName(reports[1])


def forest_importance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(feature, importance, rank) of a ten-tree regression forest on current observations."""
    path = output_path(spark, None, "forest_rows")
    clipped(regression_observations(spark, base_dir)).select("row_id", *OBS_FEATURES, "y").write.parquet(path)
    rows = spark.read.parquet(path)
    forest = RandomForest("variance", n_estimators=10, max_features=0.5, max_samples=0.5, max_depth=5,
                          max_leafs=20, bins=16, seed=42)
    model, _ = forest.fit(rows, "row_id", OBS_FEATURES, "y")
    imp = model.trees.importance(OBS_FEATURES, n_total=float(model.n_rows))
    ranked = sorted(imp.items(), key=lambda kv: (-kv[1], OBS_FEATURES.index(kv[0])))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


# ----------------------------------------------------------------- bagging

def bagging_regressor_job(spark: SparkSession, base_dir: str, members: int = 10,
                          out_dir: str | None = None) -> DataFrame:
    """(row_id, prediction): mean of ten bootstrap linear regressions on standardised clinic features."""
    rows = clinic(spark, base_dir)
    train_raw = rows.where(~is_validation())
    scaled, _ = standardized(rows, train_raw, CLINIC_FEATURES)
    train = scaled.where(~is_validation())
    draws = bootstrap_weights(spark, train.select("row_id"), "row_id", list(range(members)), 0.5, 42,
                              purpose="bagging_rows")
    long = train.join(draws, "row_id")
    est = LinearRegressionGD(100, 0.1, check_finite=False)
    fitted = est.fit_groups(long, CLINIC_FEATURES, "target", ["member"], weight="weight")
    models = [fitted[(m,)] for m in range(members) if (m,) in fitted]
    coef = [(m, t, float(w)) for m in range(members) if (m,) in fitted
            for t, w in zip(fitted[(m,)].terms, fitted[(m,)].weights)]
    _write(spark.createDataFrame(coef, "member int, term string, weight double"), spark, out_dir,
           "bagging_coefficients")
    mean = sum((m.score() for m in models[1:]), models[0].score()) / F.lit(float(len(models)))
    # Out-of-bag R2 over training rows: each row averaged over the members that did not draw it.
    drawn = draws.groupBy("row_id").agg(F.collect_set("member").alias("_in"))
    oob_terms = [F.when(~F.array_contains(F.coalesce("_in", F.array().cast("array<int>")), F.lit(m)), s)
                 for m, s in zip(range(members), [mm.score() for mm in models])]
    oob = (train.join(drawn, "row_id", "left")
           .select("target", *[t.alias(f"_o{i}") for i, t in enumerate(oob_terms)]))
    present = F.filter(F.array(*[f"_o{i}" for i in range(len(oob_terms))]), lambda x: x.isNotNull())
    # A row that every member drew has no out-of-bag prediction (NULL) and drops out.
    oob = oob.select("target", F.try_divide(F.aggregate(present, F.lit(0.0), lambda a, x: a + x),
                                            F.size(present).cast("double")).alias("p"))
    _write(oob.where(F.col("p").isNotNull()).agg(*regression_aggs("p", "target", ["r2"])), spark, out_dir,
           "bagging_oob_r2")
    return scaled.where(is_validation()).select("row_id", mean.alias("prediction"))


def bagging_classifier_job(spark: SparkSession, base_dir: str, members: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """(row_id, p_mean, prediction, votes): ten bootstrap entropy trees scored on held-out scans."""
    rows = banknotes(spark, base_dir)
    train = rows.where(~is_validation())
    draws = bootstrap_weights(spark, train.select("row_id"), "row_id", list(range(members)), 1.0, 42,
                              purpose="bagging_rows")
    weighted = bootstrap_weight_array(train, draws, "row_id", list(range(members)))
    n = train.count()
    model = BaggedTrees("entropy", max_depth=5, max_leafs=20, bins=None).fit(
        weighted, list(range(members)), BANKNOTE_FEATURES, "target", n)
    _write(model.nodes(spark), spark, out_dir, "bagging_nodes")
    oob = weighted.select("target", model.oob_mean().alias("p")).where(F.col("p").isNotNull())
    pred = (F.col("p") > 0.5).cast("int")
    _write(oob.agg(F.try_divide(F.count_if((pred == 1) & (F.col("target") == 1)).cast("double"),
                                F.count_if(pred == 1).cast("double")).alias("oob_precision")),
           spark, out_dir, "bagging_oob_precision")
    p_mean = model.mean()
    return rows.where(is_validation()).select("row_id", p_mean.alias("p_mean"),
                                              (p_mean > 0.5).cast("int").alias("prediction"),
                                              model.votes().cast("int").alias("votes"))


def bagging_tree_regressor_job(spark: SparkSession, base_dir: str, members: int = 10, metric: str = "r2",
                               out_dir: str | None = None) -> DataFrame:
    """(row_id, prediction, lowest, highest): ten bootstrap regression trees on held-out clinic records.

    Also writes the members' node tables and the out-of-bag score under ``metric``.
    """
    rows = clinic(spark, base_dir)
    train = rows.where(~is_validation())
    draws = bootstrap_weights(spark, train.select("row_id"), "row_id", list(range(members)), 0.5, 42,
                              purpose="bagging_rows")
    weighted = bootstrap_weight_array(train, draws, "row_id", list(range(members)))
    model = BaggedTrees("variance", max_depth=5, max_leafs=20, bins=None).fit(
        weighted, list(range(members)), CLINIC_FEATURES, "target", train.count())
    _write(model.nodes(spark), spark, out_dir, "bagging_nodes")
    oob = weighted.select("target", model.oob_mean().alias("p")).where(F.col("p").isNotNull())
    _write(regression_report(oob, "p", "target", [metric]), spark, out_dir, "bagging_oob_score")
    lowest, highest = F.array_min(F.array(*model.member_values())), F.array_max(F.array(*model.member_values()))
    # The bounds keep the rounding of the mean from leaving the range of equal predictions.
    return (rows.where(is_validation())
            .select("row_id", model.mean().alias("mean"), lowest.alias("lowest"), highest.alias("highest"))
            .select("row_id", F.greatest("lowest", F.least("highest", "mean")).alias("prediction"), "lowest", "highest"))


def knn_bagged_classifier(spark: SparkSession, base_dir: str, members: int = 10, k: int = 3,
                          out_dir: str | None = None) -> DataFrame:
    """(row_id, p_mean, prediction, votes): ten bootstrap 3-NN classifiers of held-out vectors.

    Training rows are classified in the same join by the members that did not draw them; their accuracy is written.
    """
    rows = usable_vectors(spark, base_dir, need_label=True)
    train = rows.where(~is_validation())
    draws = bootstrap_weights(spark, train.select("row_id"), "row_id", list(range(members)), 1.0, 42,
                              purpose="bagging_rows")
    drawn = bootstrap_weight_array(rows, draws, "row_id", list(range(members)))
    queries = drawn.withColumn("asked", F.transform("_wv", lambda times: times == 0)).where(F.exists("asked", lambda a: a))
    near = knn_join(queries, drawn.where(~is_validation()).withColumnRenamed("row_id", "train_id"), "row_id", "train_id",
                    vector_cols(), k, train_cols=["label"], samples_col="_wv", asked_col="asked")
    ones = near.groupBy("row_id", "sample").agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n"))
    p_mean = F.sum("ones") / F.sum("n")
    path = output_path(spark, out_dir, "bagged_neighbours")
    ones.groupBy("row_id").agg(p_mean.alias("p_mean"), (p_mean > 0.5).cast("int").alias("prediction"),
                               F.count_if(2 * F.col("ones") > F.col("n")).cast("int").alias("votes")
                               ).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    right = (F.col("prediction") == F.col("label")).cast("double")
    _write(scored.join(train.select("row_id", "label"), "row_id").agg(F.avg(right).alias("oob_accuracy")), spark, out_dir,
           "bagging_oob_accuracy")
    return scored.where(is_validation())


def bagging_knn_regressor(spark: SparkSession, base_dir: str, members: int = 10, k: int = 3) -> DataFrame:
    """(row_id, prediction): mean over ten bootstrap 3-NN regressors of held-out clinic targets."""
    rows = clinic(spark, base_dir)
    train = rows.where(~is_validation())
    queries = rows.where(is_validation())
    draws = bootstrap_weights(spark, train.select("row_id"), "row_id", list(range(members)), 0.5, 42,
                              purpose="bagging_rows")
    drawn = bootstrap_weight_array(train, draws, "row_id", list(range(members))).withColumnRenamed("row_id", "train_id")
    queries = queries.withColumn("asked", F.array_repeat(F.lit(True), members))
    nb = knn_join(queries, drawn, "row_id", "train_id", CLINIC_FEATURES, k, train_cols=["target"],
                  samples_col="_wv", asked_col="asked")
    per_member = nb.groupBy("sample", "row_id").agg(F.avg("target").alias("p"))
    return per_member.groupBy("row_id").agg(F.avg("p").alias("prediction"))


def bagging_logistic_job(spark: SparkSession, base_dir: str, members: int = 10, metric: str = "accuracy",
                         out_dir: str | None = None) -> DataFrame:
    """(row_id, p_mean, prediction, votes): bagged logistic regressions of the label on held-out observations.

    Features are clipped.  Also writes the coefficients of every member and the out-of-bag score under ``metric``.
    """
    path = output_path(spark, None, "bagging_rows")
    clipped(classification_observations(spark, base_dir)).select("row_id", *OBS_FEATURES, "label").write.parquet(path)
    rows = spark.read.parquet(path)
    train = rows.where(~is_validation())
    draws = bootstrap_weights(spark, train.select("row_id"), "row_id", list(range(members)), 1.0, 42,
                              purpose="bagging_rows")
    drawn_path = output_path(spark, None, "bagging_draws")
    bootstrap_weight_array(train, draws, "row_id", list(range(members))).write.parquet(drawn_path)
    drawn = spark.read.parquet(drawn_path)
    models = LogisticRegressionGD(n_iter=10, learning_rate=0.1).fit_samples(drawn, OBS_FEATURES, "label", members)
    chances = F.array(*[models[m].probability() for m in range(members)])
    _write(spark.createDataFrame([(m, t, float(w)) for m in range(members) for t, w in zip(models[m].terms, models[m].weights)],
                                 "member int, term string, weight double"), spark, out_dir, "bagging_coefficients")
    total = lambda of: F.aggregate(of, F.lit(0.0), lambda a, b: a + b)
    missed = F.filter("p", lambda _, i: F.col("_wv")[i] == 0)
    oob = (drawn.withColumn("p", chances)
           .select("label", F.try_divide(total(missed), F.size(missed)).alias("p")).where("p is not null"))
    _write(classification_report(oob, "p", "label").where(F.col("metric") == metric), spark, out_dir, "bagging_oob_score")
    return (rows.where(is_validation()).select("row_id", chances.alias("p"))
            .select("row_id", (total(F.col("p")) / members).alias("p_mean"),
                    F.size(F.filter("p", lambda p: p > 0.5)).alias("votes"))
            .select("row_id", "p_mean", (F.col("p_mean") > 0.5).cast("int").alias("prediction"), "votes"))


# ----------------------------------------------------------------- boosting

def _state(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return output_path(spark, out_dir, name)


def boost_regressor_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(row_id, prediction): squared-loss boosting with early stopping on held-out rows, resumable."""
    rows = regression_observations(spark, base_dir)
    train, valid = rows.where(~is_validation()), rows.where(is_validation())
    gb = GradientBoosting("squared", n_estimators=10, learning_rate=0.1, max_depth=5, max_leafs=20, bins=16,
                          reg=0.1, early_stopping=3)
    model = gb.fit(train, OBS_FEATURES, "y", valid=valid, state_path=_state(spark, out_dir, "boost_state"))
    _write(model.nodes(spark), spark, out_dir, "boost_nodes")
    _write(model.history_table(spark), spark, out_dir, "boost_history")
    return valid.select("row_id", model.predict().alias("prediction"))


def boost_classifier_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(row_id, probability, prediction): logistic boosting of the observation label."""
    rows = classification_observations(spark, base_dir)
    train, valid = rows.where(~is_validation()), rows.where(is_validation())
    gb = GradientBoosting("logistic", n_estimators=10, learning_rate=0.1, max_depth=5, max_leafs=20, bins=16,
                          reg=0.1)
    model = gb.fit(train, OBS_FEATURES, "label", state_path=_state(spark, out_dir, "boost_state"))
    _write(model.nodes(spark), spark, out_dir, "boost_nodes")
    _write(model.history_table(spark), spark, out_dir, "boost_history")
    return valid.select("row_id", model.probability().alias("probability"), model.predict().alias("prediction"))


def clinic_absolute_boost(spark: SparkSession, base_dir: str):
    rows = clinic(spark, base_dir)
    gb = GradientBoosting("absolute", n_estimators=10, learning_rate=0.1, max_depth=5, max_leafs=20, bins=16,
                          reg=0.0)
    return gb.fit(rows.where(~is_validation()), CLINIC_FEATURES, "target"), rows


def boost_absolute_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """(row_id, prediction): absolute-loss boosting with median leaves on clinic measures."""
    model, rows = clinic_absolute_boost(spark, base_dir)
    return rows.where(is_validation()).select("row_id", model.predict().alias("prediction"))


def boost_subsample_fit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(row_id, prediction): boosting with a fresh half of rows and features every round."""
    rows = regression_observations(spark, base_dir)
    train, valid = rows.where(~is_validation()), rows.where(is_validation())
    gb = GradientBoosting("squared", n_estimators=10, learning_rate=0.1, max_depth=5, max_leafs=20, bins=16,
                          reg=0.1, max_samples=0.5, max_features=0.5)
    model = gb.fit(train, OBS_FEATURES, "y")
    _write(model.nodes(spark), spark, out_dir, "boost_nodes")
    _write(model.history_table(spark), spark, out_dir, "boost_history")
    return valid.select("row_id", model.predict().alias("prediction"))


def boost_metric_stopping(spark: SparkSession, base_dir: str, n_estimators: int = 30, out_dir: str | None = None) -> DataFrame:
    """(model, metric, n_trees, score): trees kept and validation score if each metric decided when boosting stops.

    One regressor and one classifier follow three metrics each.  Also writes the history of all scores.
    """
    path = output_path(spark, None, "boost_rows")
    clipped(regression_observations(spark, base_dir).where(F.col("label").isin(0, 1))).select(
        "row_id", *OBS_FEATURES, "y", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    found, history = [], []
    for name, loss, target in (("regressor", "squared", "y"), ("classifier", "logistic", "label")):
        gb = GradientBoosting(loss, n_estimators=n_estimators, reg=0.0, early_stopping=3, stop_on=STOPPING_METRICS[loss],
                              ties_by_root=True)
        model = gb.fit(rows.where(~is_validation()), OBS_FEATURES, target, valid=rows.where(is_validation()))
        scores = {(rnd, metric): value for rnd, split, metric, value in model.history if split == "valid"}
        written = {"logloss": "log_loss"}
        found += [(name, written.get(m, m), n, scores[n, m]) for m, n in model.kept.items()]
        history += [(name, rnd, split, written.get(m, m), value) for rnd, split, m, value in model.history]
    _write(spark.createDataFrame(history, "model string, round int, split string, metric string, value double"),
           spark, out_dir, "boost_history")
    return spark.createDataFrame(found, "model string, metric string, n_trees int, score double")


def boost_resume_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Node tables of a ten-round boosted regression fitted at once, and of one stopped after round 5 and resumed."""
    path = output_path(spark, None, "boost_rows")
    regression_observations(spark, base_dir).where(~is_validation()).select("row_id", *OBS_FEATURES, "y").write.parquet(path)
    rows = spark.read.parquet(path)

    def fitted(rounds: int, state: str | None = None):
        return GradientBoosting(n_estimators=rounds, ties_by_root=True).fit(rows, OBS_FEATURES, "y", state_path=state)
    state = _state(spark, out_dir, "boost_half_way")
    whole = fitted(10)
    fitted(5, state)
    runs = [model.nodes(spark).withColumn("run", F.lit(run)) for run, model in (("uninterrupted", whole), ("resumed", fitted(10, state)))]
    return runs[0].unionByName(runs[1]).select("run", "member", "path", "is_leaf", "feature", "threshold", "value", "n")


# ----------------------------------------------------------------- comparison

def model_leaderboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(model, n, mae, rmse, rank): four regressors on clinic measures ranked by held-out MAE."""
    rows = clinic(spark, base_dir)
    train_raw = rows.where(~is_validation())
    valid = rows.where(is_validation())
    scaled, _ = standardized(rows, train_raw, CLINIC_FEATURES)
    linear = LinearRegressionGD(100, 0.1, check_finite=False).fit(scaled.where(~is_validation()),
                                                                  CLINIC_FEATURES, "target")
    tree = fit_tree(train_raw, CLINIC_FEATURES, "target",
                    TreeGrower("variance", max_depth=5, min_samples_split=2, max_leafs=20, bins=None))
    forest, _ = clinic_forest(train_raw)
    boost, _ = clinic_absolute_boost(spark, base_dir)
    _write(linear.coefficients(spark), spark, out_dir, "leaderboard_coefficients")
    for name, nodes in (("tree", tree.nodes(spark)), ("forest", forest.nodes(spark)), ("boost", boost.nodes(spark))):
        _write(nodes, spark, out_dir, f"leaderboard_{name}_nodes")
    preds = (scaled.where(is_validation()).select("row_id", F.lit("linear").alias("model"),
                                                  linear.score().alias("prediction"), "target")
             .unionByName(valid.select("row_id", F.lit("tree").alias("model"), tree.value_expr(0).alias("prediction"),
                                       "target"))
             .unionByName(valid.select("row_id", F.lit("forest").alias("model"), forest.mean().alias("prediction"),
                                       "target"))
             .unionByName(valid.select("row_id", F.lit("boost").alias("model"), boost.predict().alias("prediction"),
                                       "target")))
    pred_path = output_path(spark, out_dir, "leaderboard_predictions")
    preds.write.mode("overwrite").parquet(pred_path)
    preds = spark.read.parquet(pred_path)
    scores = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n"), *regression_aggs("prediction", "target",
                                                                                        ["mae", "rmse"]))
    from pyspark.sql import Window
    return scores.withColumn("rank", F.rank().over(Window.orderBy("mae")).cast("int")).select(
        "model", "n", "mae", "rmse", "rank")

"""Data preparation jobs: validation, upserts, configuration checks, training tables.

These jobs turn raw tables into what the trainers read: a current table of
observations, quarantines with reasons, validated configurations, projected
and centred training tables, and the summary statistics (covariance,
impurity) the estimators are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.metrics import entropy_of_share, gini_of_share
from tabml.plans.common import BANKNOTE_FEATURES, CLINIC_FEATURES, complete_rows
from tabml.session import output_path, read_table
from tabml.sources import observations as obs
from tabml.sources.configs import normalize_configs


def observations_validate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected row counts per first failing reason, plus the 'ok' count.

    Writes the accepted rows and the quarantine (with a ``reason`` column).
    """
    return obs.split_valid(read_table(spark, base_dir, "observations"),
                           output_path(spark, out_dir, "observations_accepted"),
                           output_path(spark, out_dir, "observations_quarantine"))


def observations_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current table: latest delivery per row id, ties with different content left out.

    The deliveries are merged into a versioned current table keyed by row id;
    row ids whose latest deliveries conflict go to a quarantine table.
    """
    deliveries = read_table(spark, base_dir, "observations")
    return obs.upsert(spark, deliveries, output_path(spark, out_dir, "observations_current"),
                      output_path(spark, out_dir, "observations_conflicts")).select(*deliveries.columns)


def run_config_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_configs(read_table(spark, base_dir, "run_configs"))


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banknote training table: rounded features, intercept column, 0/1 and +-1 labels."""
    rows = complete_rows(read_table(spark, base_dir, "banknote_scans"), ["row_id", *BANKNOTE_FEATURES, "target"])
    return rows.select(
        "row_id", F.lit(1.0).alias("intercept"),
        *[F.bround(F.col(f).cast("double"), 2).alias(f) for f in BANKNOTE_FEATURES],
        F.col("target").cast("int").alias("label"),
        (2 * F.col("target") - 1).cast("int").alias("signed"),
    )


def _clinic_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, base_dir, "clinic_measures"), ["row_id", *CLINIC_FEATURES])


def center_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clinic features minus their means (one aggregate; the means enter as literals)."""
    rows = _clinic_feature_rows(spark, base_dir)
    means = rows.agg(*[F.avg(f).alias(f) for f in CLINIC_FEATURES]).collect()[0]
    return rows.select("row_id", *[(F.col(f) - F.lit(means[f])).alias(f) for f in CLINIC_FEATURES])


def covariance_long(rows: DataFrame, features: list[str]) -> DataFrame:
    """Sample covariance of every ordered feature pair, as (feature_a, feature_b, cov).

    One aggregate of d(d+1)/2 ``covar_samp`` terms, unpivoted in Spark.
    """
    aggs = []
    for i, a in enumerate(features):
        for b in features[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"{a}__{b}"))
    wide = rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            src = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                  F.col(src).alias("cov")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def covariance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return covariance_long(_clinic_feature_rows(spark, base_dir), CLINIC_FEATURES)


def impurity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-1 share, entropy and Gini of banknote labels; population variance of the clinic target."""
    notes = read_table(spark, base_dir, "banknote_scans").where(F.col("target").isNotNull()).distinct()
    clin = read_table(spark, base_dir, "clinic_measures").where(F.col("target").isNotNull()).distinct()
    a = notes.agg(F.avg((F.col("target") == 1).cast("double")).alias("p")).select(
        "p", entropy_of_share(F.col("p")).alias("entropy"), gini_of_share(F.col("p")).alias("gini")).collect()[0]
    b = clin.agg(F.count(F.lit(1)).alias("n"), F.var_pop("target").alias("v")).collect()[0]
    return spark.createDataFrame([(a["p"], a["entropy"], a["gini"], b["n"], b["v"])],
                                 "p double, entropy double, gini double, n_clinic bigint, variance double")


REASON_COUNTS_SQL = """
SELECT reason, count(*)::BIGINT AS n_rows FROM (
  SELECT CASE
    WHEN f_0 IS NULL OR f_1 IS NULL OR f_2 IS NULL OR f_3 IS NULL OR f_4 IS NULL OR f_5 IS NULL OR f_6 IS NULL
      OR f_7 IS NULL OR f_8 IS NULL OR f_9 IS NULL OR f_10 IS NULL OR f_11 IS NULL OR f_12 IS NULL OR f_13 IS NULL
      THEN 'null_feature'
    WHEN NOT (isfinite(f_0) AND isfinite(f_1) AND isfinite(f_2) AND isfinite(f_3) AND isfinite(f_4)
      AND isfinite(f_5) AND isfinite(f_6) AND isfinite(f_7) AND isfinite(f_8) AND isfinite(f_9)
      AND isfinite(f_10) AND isfinite(f_11) AND isfinite(f_12) AND isfinite(f_13)) THEN 'nonfinite_feature'
    WHEN y IS NULL THEN 'null_target'
    WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
    ELSE 'ok' END AS reason
  FROM observations) GROUP BY reason"""

CURRENT_OBSERVATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM observations),
t AS (SELECT *, max(ingested_at) OVER (PARTITION BY row_id) AS top FROM d),
k AS (SELECT * EXCLUDE (top), count(*) OVER (PARTITION BY row_id) AS n_top FROM t WHERE ingested_at = top)
SELECT * EXCLUDE (n_top) FROM k WHERE n_top = 1"""

TRAINING_TABLE_SQL = """
SELECT row_id, 1.0::DOUBLE AS intercept, round_even(variance, 2) AS variance, round_even(skewness, 2) AS skewness,
       round_even(curtosis, 2) AS curtosis, round_even(entropy, 2) AS entropy, target::INT AS label,
       (2 * target - 1)::INT AS signed
FROM (SELECT DISTINCT * FROM banknote_scans
      WHERE row_id IS NOT NULL AND variance IS NOT NULL AND skewness IS NOT NULL AND curtosis IS NOT NULL
        AND entropy IS NOT NULL AND target IS NOT NULL)"""

_CLINIC_ROWS = """(SELECT DISTINCT * FROM clinic_measures WHERE age IS NOT NULL AND sex IS NOT NULL
  AND bmi IS NOT NULL AND bp IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL
  AND s4 IS NOT NULL AND s5 IS NOT NULL AND s6 IS NOT NULL)"""

CENTERED_CLINIC_SQL = f"""
SELECT row_id, {", ".join(f"{c} - avg({c}) OVER () AS {c}" for c in CLINIC_FEATURES)}
FROM {_CLINIC_ROWS}"""

CLINIC_COVARIANCE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, covar_samp({a}, {b}) AS cov FROM {_CLINIC_ROWS}"
    for a in CLINIC_FEATURES for b in CLINIC_FEATURES)

LABEL_IMPURITY_SQL = """
WITH a AS (SELECT avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END) AS p
           FROM (SELECT DISTINCT * FROM banknote_scans WHERE target IS NOT NULL)),
b AS (SELECT count(*)::BIGINT AS n_clinic, var_pop(target) AS variance
      FROM (SELECT DISTINCT * FROM clinic_measures WHERE target IS NOT NULL))
SELECT p,
       (CASE WHEN p <= 0 THEN 0 ELSE -p * log2(p) END) + (CASE WHEN 1 - p <= 0 THEN 0 ELSE -(1 - p) * log2(1 - p) END) AS entropy,
       1 - p * p - (1 - p) * (1 - p) AS gini, n_clinic, variance
FROM a, b"""

_PARAM_ORDER = ["n_iter", "learning_rate", "metric", "reg", "l1_coef", "l2_coef", "sgd_sample", "c", "k", "weight",
                "max_depth", "min_samples_split", "max_leafs", "bins", "criterion", "n_estimators", "max_features",
                "max_samples", "n_clusters", "n_init", "eps", "min_samples", "n_components"]


def _config_check(name: str) -> str | None:
    v = f"params.{name}"
    norm = f"lower(trim({v}))"
    if name == "metric":
        return (f"{v} IS NOT NULL AND NOT CASE WHEN est IN ('knn_classifier', 'knn_regressor', 'agglomerative', "
                f"'dbscan') THEN {norm} IN ('euclidean', 'manhattan', 'chebyshev', 'cosine') ELSE {norm} IN "
                f"('mse', 'rmse', 'mae', 'mape', 'r2', 'accuracy', 'precision', 'recall', 'f1', 'roc_auc', 'logloss') END")
    if name == "reg":
        return f"{v} IS NOT NULL AND {norm} NOT IN ('l1', 'l2', 'elasticnet')"
    if name == "weight":
        return f"{v} IS NOT NULL AND {norm} NOT IN ('uniform', 'rank', 'distance')"
    if name == "criterion":
        return f"{v} IS NOT NULL AND {norm} NOT IN ('entropy', 'gini')"
    if name in ("k", "n_iter", "n_estimators", "n_clusters", "min_samples", "n_components"):
        return f"{v} IS NOT NULL AND {v} < 1"
    return None


CONFIG_CHECK_SQL = ("SELECT model_id, estimator, lower(trim(params.metric)) AS metric, reason IS NULL AS valid, reason "
                    "FROM (SELECT *, CASE " + " ".join(
                        f"WHEN {_config_check(n)} THEN '{n}'" for n in _PARAM_ORDER if _config_check(n)) +
                    " END AS reason FROM (SELECT *, lower(trim(estimator)) AS est FROM run_configs))")

"""Walk-forward test of the linear regression: retrained each month on what had arrived by then."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.linear import LinearRegressionGD, coefficients_by_group, finite_all, gram_stats
from tabml.plans.common import OBS_FEATURES
from tabml.plans.linear_jobs import clipped
from tabml.session import output_path, read_table

MIN_TRAIN_ROWS = 30


def _utc_month(time) -> F.Column:
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def walk_forward(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(month, n_train, n_test, mse, r2) for each month with enough rows; also writes each month's coefficients.

    A delivery is the newest one known of its row from the month after it arrived until the month after a later one
    did.  Rows are summed up once per such span of months, and a month's training statistics are the sum of the spans
    that hold it, so the table is read once however many months it covers.
    """
    newest = Window.partitionBy("row_id").orderBy(F.desc("ingested_at"))
    history = (read_table(spark, base_dir, "observations").select("row_id", "observed_at", "ingested_at", *OBS_FEATURES, "y")
               .repartition("row_id").dropDuplicates()
               .withColumn("known", F.add_months(_utc_month(F.greatest("observed_at", "ingested_at")), 1))
               .withColumn("replaced", F.min("known").over(newest.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("final", F.row_number().over(newest) == 1)
               .where(finite_all([*OBS_FEATURES, "y"])))
    path = output_path(spark, None, "backtest_rows")
    clipped(history).select(_utc_month(F.col("observed_at")).alias("month"), "known", "replaced", "final", *OBS_FEATURES,
                            "y").write.parquet(path)
    rows = spark.read.parquet(path)
    spans = gram_stats(rows.where("replaced IS NULL OR known < replaced"), OBS_FEATURES, "y", group_cols=["known", "replaced"])
    tests = gram_stats(rows.where("final"), [*OBS_FEATURES, "y"], "y", group_cols=["month"])
    spread = {r["month"]: r["v"] for r in rows.where("final").groupBy("month").agg(F.var_pop("y").alias("v")).collect()}
    models, report = {}, []
    for (month,), (n_test, gram, _) in sorted(tests.items()):
        known = [s for (start, end), s in spans.items() if start <= month and (end is None or month < end)]
        n_train = sum(s[0] for s in known)
        if n_train < MIN_TRAIN_ROWS:
            continue
        stats = n_train, sum(s[1] for s in known), sum(s[2] for s in known)
        models[month,] = LinearRegressionGD(100, 0.1, check_finite=False).fit_from_stats(stats, OBS_FEATURES)
        residual = np.append(models[month,].weights, -1.0)
        mse = float(residual @ gram @ residual / n_test)
        report.append((month, int(n_train), int(n_test), mse, 1 - mse / spread[month] if spread[month] else None))
    coefficients_by_group(spark, models, ["month"], ["date"]).write.mode("overwrite").parquet(
        output_path(spark, out_dir, "monthly_coefficients"))
    return spark.createDataFrame(report, "month date, n_train bigint, n_test bigint, mse double, r2 double")

"""Sources whose values are distributed unlike those of all other sources."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.plans.common import OBS_FEATURES, current_observations
from tabml.session import output_path

CRITICAL = 1.36  # two-sample Kolmogorov-Smirnov test at the 5% level


def _parts(rows: DataFrame, columns: list[str], n_parts: int) -> tuple[DataFrame, list[Column]]:
    """``rows`` and, per column, which of about ``n_parts`` ranges of its values holds a row's; equal values share one."""
    steps = [i / n_parts for i in range(1, n_parts)]
    found = rows.approxQuantile(columns, steps, 0.1 / n_parts) if steps else [[] for _ in columns]
    cuts = {c: sorted({q for q in quantiles if abs(q) < float("inf")}) for c, quantiles in zip(columns, found)}
    split = [c for c in columns if cuts[c]]
    if split:
        rows = Bucketizer(splitsArray=[[float("-inf"), *cuts[c], float("inf")] for c in split], inputCols=split,
                          outputCols=[f"_part_{c}" for c in split], handleInvalid="keep").transform(rows)
    return rows, [F.col(f"_part_{c}").cast("int") if cuts[c] else F.lit(0) for c in columns]


def source_drift(spark: SparkSession, base_dir: str, part_rows: int = 1_000_000) -> DataFrame:
    """(source_id, feature, n, m, ks, drifted) for the features and target of current observations.

    ``ks`` is the greatest gap between the distribution of a source's n values and that of the m values of all others.
    Null and non-finite values are left out of their own column only.  Running counts over distinct values replace a
    comparison of each source with all others: the others' counts are the total's less the source's own.  Each column is
    cut into ranges of about ``part_rows`` values; a range is counted by itself and starts from the counts of those before.
    """
    columns = [*OBS_FEATURES, "y"]
    path = output_path(spark, None, "drift_rows")
    current_observations(spark, base_dir).select("source_id", *[F.col(c).cast("double").alias(c) for c in columns]).write.parquet(path)
    rows = spark.read.parquet(path)
    rows, parts = _parts(rows, columns, max(1, -(-rows.count() // part_rows)))
    values = (rows.select("source_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).alias("value"), part.alias("part")) for i, (c, part) in enumerate(zip(columns, parts))
    ])).alias("v")).select("source_id", "v.*").where(F.abs("value") < float("inf")))

    by_source, by_column = Window.partitionBy("column", "source_id"), Window.partitionBy("column")
    earlier = Window.unboundedPreceding, -1
    starts = values.groupBy("column", "part", "source_id").agg(F.count(F.lit(1)).alias("here"))
    starts = starts.select(
        "column", "part", "source_id", F.sum("here").over(by_source).alias("n"), F.sum("here").over(by_column).alias("total"),
        F.coalesce(F.sum("here").over(by_source.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("start_own"),
        F.coalesce(F.sum("here").over(by_column.orderBy("part").rangeBetween(*earlier)), F.lit(0)).alias("start_every"))
    path = output_path(spark, None, "drift_starts")  # few rows: their known size lets Spark send them to every task
    starts.withColumn("m", F.col("total") - F.col("n")).where("m > 0").drop("total").write.parquet(path)

    part = Window.partitionBy("column", "part")
    own = (values.groupBy("source_id", "column", "part", "value").agg(F.count(F.lit(1)).alias("own")).repartition("column", "part")
           .withColumn("upto_own", F.sum("own").over(Window.partitionBy("column", "part", "source_id").orderBy("value")))
           .withColumn("upto_every", F.sum("own").over(part.orderBy("value")))
           .withColumn("every", F.sum("own").over(Window.partitionBy("column", "part", "value"))))

    def gap(mine, all_rows):
        return F.abs(mine / F.col("n") - (all_rows - mine) / F.col("m"))
    # between two values of a source the gap is greatest just before the later one or at the earlier one
    mine, all_rows = F.col("start_own") + F.col("upto_own"), F.col("start_every") + F.col("upto_every")
    widest = F.greatest(gap(mine - F.col("own"), all_rows - F.col("every")), gap(mine, all_rows))
    return (own.join(spark.read.parquet(path), ["column", "part", "source_id"])
            .groupBy("source_id", F.element_at(F.array(*map(F.lit, columns)), F.col("column") + 1).alias("feature"), "n", "m")
            .agg(F.max(widest).alias("ks"))
            .withColumn("drifted", F.col("ks") > CRITICAL * F.sqrt((F.col("n") + F.col("m")) / (F.col("n") * F.col("m")))))


SOURCE_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM observations QUALIFY rank() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) = 1),
v AS (SELECT source_id, feature, value FROM (UNPIVOT (SELECT source_id, {", ".join([*OBS_FEATURES, "y"])} FROM d)
      ON {", ".join([*OBS_FEATURES, "y"])} INTO NAME feature VALUE value) WHERE isfinite(value)),
c AS (SELECT source_id, feature, value, count(*) AS c FROM v GROUP BY ALL),
a AS (SELECT feature, value, sum(sum(c)) OVER (PARTITION BY feature ORDER BY value) AS upto, sum(c) AS here
      FROM c GROUP BY feature, value),
s AS (SELECT feature, value, source_id, c, sum(c) OVER (PARTITION BY feature, source_id ORDER BY value) AS mine,
             sum(c) OVER (PARTITION BY feature, source_id) AS n, sum(c) OVER (PARTITION BY feature) - n AS m FROM c),
k AS (SELECT source_id, feature, n::BIGINT AS n, m::BIGINT AS m,
             max(greatest(abs(mine / n - (upto - mine) / m), abs((mine - c) / n - (upto - here - mine + c) / m))) AS ks
      FROM s JOIN a USING (feature, value) WHERE m > 0 GROUP BY ALL)
SELECT source_id, feature, n, m, ks, ks > {CRITICAL} * sqrt((n + m) / (n * m)) AS drifted FROM k"""

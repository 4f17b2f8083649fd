"""Delivered observation rows: validation, and merging deliveries into a current table.

Deliveries repeat: exact re-deliveries, corrections (same row id, later
ingestion time) and late rows.  The current table keeps, per row id, the
delivery with the greatest ``ingested_at``; exact repeats count once, and a
row id whose distinct deliveries tie at the greatest time is quarantined
instead of guessed.  The merge is a pure function of the set of deliveries,
so re-applying it, or applying batches in any order, gives the same table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.sources.versioned import current_number, path_exists, read_current, write_version

FEATURES = [f"f_{i}" for i in range(14)]
KEY = "row_id"
TIME = "ingested_at"

REASONS = ("null_feature", "nonfinite_feature", "null_target", "bad_label")


def latest_candidates(deliveries: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """The distinct rows at the greatest time of each key, and their number per key as ``_n_top``.

    Rows are dealt by ``key`` first, which serves the removal of repeats and both windows: one shuffle.
    """
    w = Window.partitionBy(key)
    return (deliveries.repartition(key).dropDuplicates()
            .withColumn("_top", F.max(time).over(w))
            .where(F.col(time) == F.col("_top")).drop("_top")
            .withColumn("_n_top", F.count(F.lit(1)).over(w)))


def latest_deliveries(deliveries: DataFrame, key: str = KEY, time: str = TIME):
    """Return (current, conflicts): one row per key at its latest time, and the rows of keys that tie there."""
    top = latest_candidates(deliveries, key, time)
    return top.where(F.col("_n_top") == 1).drop("_n_top"), top.where(F.col("_n_top") > 1).drop("_n_top")


def upsert(spark: SparkSession, deliveries: DataFrame, target_path: str,
           quarantine_path: str | None = None, key: str = KEY, time: str = TIME) -> DataFrame:
    """Merge ``deliveries`` into the current table stored at ``target_path``.

    The stored table keeps every candidate at the latest time per key
    (conflicting ties included, flagged by ``_n_top``) so that later batches
    can still resolve or confirm a conflict.  The merged version is written
    next to the old one and then becomes the current table; the function
    returns the readable current rows (conflicts left out).
    """
    previous = read_current(spark, target_path)
    merged = deliveries if previous is None else deliveries.unionByName(previous.drop("_n_top"))
    stored = spark.read.parquet(write_version(latest_candidates(merged, key, time), target_path))
    if quarantine_path is not None:
        stored.where(F.col("_n_top") > 1).drop("_n_top").write.mode("overwrite").parquet(quarantine_path)
    return stored.where(F.col("_n_top") == 1).drop("_n_top")


def _finite(c: str):
    x = F.col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def rejection_reason(features=FEATURES, target: str = "y", label: str = "label"):
    """The first failing check of a delivered row, or 'ok'."""
    any_null = F.lit(False)
    any_nonfinite = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
        any_nonfinite = any_nonfinite | ~_finite(f)
    return (F.when(any_null, "null_feature")
            .when(any_nonfinite, "nonfinite_feature")
            .when(F.col(target).isNull(), "null_target")
            .when(F.col(label).isNull() | ~F.col(label).isin(0, 1), "bad_label")
            .otherwise("ok"))


def validate(deliveries: DataFrame) -> DataFrame:
    """The deliveries with a ``reason`` column ('ok' for trainable rows)."""
    return deliveries.withColumn("reason", rejection_reason())


def split_valid(deliveries: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write trainable rows and the quarantine (with reasons); return counts per reason."""
    tagged = validate(deliveries).persist()
    try:
        tagged.where(F.col("reason") == "ok").drop("reason").write.mode("overwrite").parquet(accepted_path)
        tagged.where(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine_path)
        counts = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).collect()
    finally:
        tagged.unpersist()
    return deliveries.sparkSession.createDataFrame([(r["reason"], r["n_rows"]) for r in counts],
                                                   "reason string, n_rows bigint")


def reason_counts(deliveries: DataFrame) -> DataFrame:
    return validate(deliveries).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def _appended_since(target_path: str, number: int) -> str:
    return f"{target_path.rstrip('/')}/since-{number:06d}"


def append_deliveries(spark: SparkSession, deliveries: DataFrame, target_path: str) -> None:
    """Add a micro-batch to the table at ``target_path``, at the cost of its own rows.

    Rows are only ever appended, beside the newest merged version.  Exact repeats count once when the table is
    read, so a batch that is written again after a crash, in part or in full, changes nothing.
    """
    deliveries.write.mode("append").parquet(_appended_since(target_path, current_number(spark, target_path)))


def _stored_deliveries(spark: SparkSession, target_path: str) -> DataFrame:
    number = current_number(spark, target_path)
    merged = read_current(spark, target_path)
    appended = _appended_since(target_path, number)
    if merged is None:
        return spark.read.parquet(appended)
    return merged.unionByName(spark.read.parquet(appended)) if path_exists(spark, appended) else merged


def merge_appended(spark: SparkSession, target_path: str, key: str = KEY, time: str = TIME) -> None:
    """Fold the appended micro-batches into a new version, so that readers have less to merge."""
    write_version(latest_candidates(_stored_deliveries(spark, target_path), key, time).drop("_n_top"), target_path)


def read_latest(spark: SparkSession, target_path: str, key: str = KEY, time: str = TIME) -> DataFrame:
    """The current rows of a table kept by :func:`append_deliveries`; conflicting ties are left out."""
    return latest_deliveries(_stored_deliveries(spark, target_path), key, time)[0]

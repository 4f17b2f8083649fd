"""A linear regression that stays trained while observations stream in.

The stream's state holds the newest delivery of every row.  When a later one
arrives, the row's old values are taken out of the training sums and the new ones
are added, so a micro-batch reads none of the table again.  Rows share their state in
small groups: a delivery costs its group's rows, and a call serves many deliveries.
The sums of each batch build on those of the batch before it and replace what an
interrupted attempt wrote, so a restart neither loses nor repeats a delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabml.operators.linear import LinearRegressionGD, finite_all, gram_stats
from tabml.plans.common import OBS_FEATURES, is_validation
from tabml.plans.linear_jobs import clipped
from tabml.session import scratch_path, table_path
from tabml.streaming.runner import drain, file_stream

VALUES = [*OBS_FEATURES, "y"]
_NUMBERS = ", ".join(f"{c} double" for c in VALUES)
_DELIVERY = np.dtype([("row_id", "i8"), ("arrived", "i8"), ("usable", "?"), ("values", "f8", len(VALUES))])
#: Rows share their state in so many groups, as a Python call for every row costs far more than the row.
STATE_GROUPS = 32_768


def _replace_earlier(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The newest delivery of each row with weight 1, and with weight -1 the one that it replaces."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", dtype=_DELIVERY)
    arrived = pd.concat(list(batches), ignore_index=True)
    fresh = np.empty(len(arrived), dtype=_DELIVERY)
    for column in ("row_id", "arrived", "usable"):
        fresh[column] = arrived[column]
    fresh["values"] = arrived[VALUES]
    known = np.concatenate([stored, fresh])
    order = np.lexsort((np.arange(len(known)), -known["arrived"], known["row_id"]))
    ids = known["row_id"][order]
    newest = np.zeros(len(known), dtype=bool)
    newest[order[np.r_[True, ids[1:] != ids[:-1]]]] = True
    is_stored = np.arange(len(known)) < len(stored)
    if (newest & ~is_stored).any():
        state.update((known[newest].tobytes(),))
        changed = known["usable"] & (newest != is_stored)
        changes = pd.DataFrame(known["values"][changed], columns=VALUES)
        changes.insert(0, "sign", np.where(newest[changed], 1.0, -1.0))
        yield changes


def stream_linear_training(spark: SparkSession, source: str, table: str, checkpoint: str, n_iter: int = 100,
                           rate: float = 0.1, max_files_per_trigger: int | None = None) -> DataFrame:
    """Train on the deliveries that arrived at ``source`` since the last call; return (term, weight).

    Every micro-batch writes its own coefficients to ``table``.  A row counts with its newest delivery only, and not at
    all if that one has a missing or non-finite value.  Rows held out for validation don't train.
    """
    deliveries = file_stream(spark, source, max_files_per_trigger).where(~is_validation())
    usable = deliveries.withColumn("usable", finite_all(VALUES))
    prepared = clipped(usable).select(F.pmod(F.xxhash64("row_id"), F.lit(STATE_GROUPS)).alias("part"),
                                      F.col("row_id").cast("long").alias("row_id"), F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("arrived"),
                                      "usable", *[F.when(F.col("usable"), F.col(c)).otherwise(0.0).alias(c) for c in VALUES])
    changes = prepared.groupBy("part").applyInPandasWithState(
        _replace_earlier, f"sign double, {_NUMBERS}", "deliveries binary", "update", GroupStateTimeout.NoTimeout)
    width = len(OBS_FEATURES) + 1

    def learn(batch: DataFrame, batch_id: int) -> None:
        m, gram, xty = gram_stats(batch, OBS_FEATURES, "y", weight="sign").get((), (0.0, np.zeros((width, width)), np.zeros(width)))
        if batch_id:
            before = spark.read.parquet(f"{table}/sums/{batch_id - 1}").first()
            m, gram, xty = m + before["m"], gram + np.reshape(before["gram"], (width, width)), xty + np.array(before["xty"])
        sums = spark.createDataFrame([(m, gram.ravel().tolist(), xty.tolist())], "m double, gram array<double>, xty array<double>")
        sums.write.mode("overwrite").parquet(f"{table}/sums/{batch_id}")
        trained = [] if m < 1 else LinearRegressionGD(n_iter, rate, check_finite=False).fit_from_stats(
            (m, gram, xty), OBS_FEATURES).coefficients(spark).collect()
        (spark.createDataFrame(trained, "term string, weight double").withColumn("batch", F.lit(batch_id)).coalesce(1)
         .write.mode("overwrite").parquet(f"{table}/coefficients/{batch_id}"))
    drain(changes, checkpoint, learn, output_mode="update")
    written = spark.read.schema("term string, weight double, batch long").parquet(f"{table}/coefficients/*")
    last = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == F.lit(last)).select("term", "weight")


def stream_linear_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(term, weight) of the linear regression after the whole stream of observations has arrived."""
    return stream_linear_training(spark, table_path(base_dir, "observations"), scratch_path(spark, "stream_model"),
                                  scratch_path(spark, "stream_model_checkpoint"))

"""Streaming jobs over delivery and scoring folders.

- :func:`stream_upsert_current` keeps a current table, the latest delivery
  per key winning; micro-batches are appended, now and then merged, and a
  replayed one changes nothing.
- :func:`stream_linear_scores` scores deliveries with a linear model table
  and upserts the predictions by key.
- :func:`stream_model_metrics` keeps per-model running sums in checkpointed
  aggregation state and rewrites the small result table every batch.
- :func:`stream_centre_counts` assigns points to stored centres and keeps
  running counts and squared distances per (set, cluster).
- :func:`stream_tree_scores` appends tree predictions, dropping rows a batch
  repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.linear import finite_all, model_from_table
from tabml.operators.neighbors import nearest_centre
from tabml.operators.trees import TreeEnsemble
from tabml.sources.observations import append_deliveries, merge_appended, read_latest
from tabml.streaming.runner import drain, file_stream


MERGE_EVERY = 20


def _keep_latest(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, key: str, time: str) -> DataFrame:
    """Append every micro-batch to ``table``, merge it every MERGE_EVERY batches, and return the current rows."""
    def add(batch: DataFrame, batch_id: int) -> None:
        append_deliveries(spark, batch, table)
        if (batch_id + 1) % MERGE_EVERY == 0:
            merge_appended(spark, table, key, time)
    drain(stream, checkpoint, add)
    return read_latest(spark, table, key, time)


def stream_upsert_current(spark: SparkSession, source: str, table: str, checkpoint: str,
                          key: str = "row_id", time: str = "ingested_at") -> DataFrame:
    """Merge a delivery stream into the current table at ``table``; return the current rows."""
    return _keep_latest(spark, file_stream(spark, source), table, checkpoint, key, time)


def stream_linear_scores(spark: SparkSession, source: str, model_table: DataFrame, table: str,
                         checkpoint: str, key: str = "row_id", time: str = "ingested_at") -> DataFrame:
    """Score deliveries with a (term, weight) model and upsert (key, time, prediction) by key.

    A prediction is NULL when any model feature is null or not finite.  A
    hash of the whole delivery tells exact repeats (merged) from different
    deliveries at the same time (left out of the current table).
    """
    model = model_from_table(model_table)
    deliveries = file_stream(spark, source)
    cols = deliveries.columns
    scored = deliveries.select(
        key, time,
        F.when(finite_all(model.features), model.score()).alias("prediction"),
        F.xxhash64(*cols).alias("_delivery"))
    return _keep_latest(spark, scored, table, checkpoint, key, time).select(key, time, "prediction")


def stream_model_metrics(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Running accuracy (score > 0.5) and squared / absolute error per model over a scored-row stream."""
    rows = file_stream(spark, source)
    clf = F.col("label").isin(0, 1) & F.col("score").isNotNull()
    reg = F.col("target").isNotNull() & F.col("prediction").isNotNull()
    err = F.col("prediction") - F.col("target")
    sums = rows.groupBy("model_id").agg(
        F.count_if(clf).alias("n_clf"),
        F.sum(F.when(clf, ((F.col("score") > 0.5).cast("int") == F.col("label")).cast("long"))).alias("n_correct"),
        F.count_if(reg).alias("n_reg"),
        F.sum(F.when(reg, err * err)).alias("sse"),
        F.sum(F.when(reg, F.abs(err))).alias("sae"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    drain(sums, checkpoint, publish, output_mode="complete")
    state = spark.read.parquet(table)
    return state.select(
        "model_id", F.col("n_clf").cast("long"),
        F.when(F.col("n_clf") > 0, F.col("n_correct") / F.col("n_clf")).alias("accuracy"),
        F.col("n_reg").cast("long"),
        F.when(F.col("n_reg") > 0, F.col("sse") / F.col("n_reg")).alias("mse"),
        F.when(F.col("n_reg") > 0, F.col("sae") / F.col("n_reg")).alias("mae"))


def stream_centre_counts(spark: SparkSession, source: str, centres: Sequence[Sequence[float]], table: str,
                         checkpoint: str) -> DataFrame:
    """Running (set_id, cluster, n, sq_dist_sum) of streamed points against stored (x, y, z) centres.

    A point without z is compared on x and y only.
    """
    pts = file_stream(spark, source)
    coords = [F.col("x"), F.col("y"), F.coalesce(F.col("z"), F.lit(0.0))]
    flat = [[c[0], c[1], 0.0] for c in centres]
    best = F.when(F.col("z").isNull(), nearest_centre(coords, flat)).otherwise(nearest_centre(coords, centres))
    counts = (pts.select("set_id", best.alias("_b"))
              .groupBy("set_id", F.col("_b.cluster").alias("cluster"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("_b.sq_dist").alias("sq_dist_sum")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    drain(counts, checkpoint, publish, output_mode="complete")
    return spark.read.parquet(table).select("set_id", "cluster", F.col("n").cast("long"), "sq_dist_sum")


def stream_tree_scores(spark: SparkSession, source: str, tree: TreeEnsemble, table: str, checkpoint: str,
                       key: str = "row_id") -> DataFrame:
    """Append (key, p, prediction) from a stored tree; the final table holds each distinct row once."""
    rows = file_stream(spark, source)
    p = tree.value_expr(tree.members()[0])
    scored = rows.select(key, p.alias("p"), F.when(p.isNotNull(), (p > 0.5).cast("int")).alias("prediction"))

    def append(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten on replay, so a retried batch is not appended twice.
        batch.dropDuplicates().write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    drain(scored, checkpoint, append)
    return spark.read.parquet(table).drop("batch").dropDuplicates()

"""Mixing sources to target weights by weighted fair queueing, in DataFrame operations only.

Each source is a queue of its documents in shuffled order, repeated up to
``max_repeats`` times.  A document's virtual finish time is the number of its
source's words up to and including it, divided by the source's target.  Taking
documents in the order of finish time keeps every source at its share at every
moment; the mix ends where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.ordered import prefix_sums
from tabml.llm.common import fresh_name, hash_range, positive_hash, saved, text_of
from tabml.session import read_table

WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3
FINISH_RANGES = 1024


def source_targets(sizes: DataFrame, weight_cycle=WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(queue, source_size, target) from (queue, size): shares of all words by weight, capped at ``max_repeats``
    times the source's own size, with the excess shared again by weight.

    One row per source.  In the order of cap / weight the capped sources come first, and the level
    that the others reach is the largest of the levels seen from each row.
    """
    totals = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weights = F.array(*[F.lit(float(w)) for w in weight_cycle])
    place = (F.row_number().over(Window.orderBy("queue")) - 1) % len(weight_cycle)
    ranked = totals.withColumn("weight", weights[place]).withColumn("cap", F.col("source_size") * float(max_repeats))
    order, everything = Window.orderBy(F.col("cap") / F.col("weight"), "queue"), Window.partitionBy()
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("queue", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def queue_documents(docs: DataFrame, name: str = "mix-queue") -> DataFrame:
    """(doc_id, size, body_hash, source_size, target, served): ``served`` is the source's words up to and including
    the document in shuffled order.  ``size`` counts runs of characters that are not ASCII white space."""
    words = F.regexp_count(text_of(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    queue = F.when(F.col("source").isNull(), "b").otherwise(F.concat(F.lit("a"), F.col("source").cast("string")))
    body_hash = F.xxhash64(text_of())
    sized = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), queue.alias("queue"), words.alias("size"),
                              body_hash.alias("body_hash")), name)
    turn = positive_hash("doc_id", "body_hash", "size")
    placed = sized.withColumn("turn", turn).withColumn("range", hash_range(F.col("turn"), sized.count()))
    before = prefix_sums(placed, ["queue"], "turn", ["size"], bucket_col="range")
    return (before.join(source_targets(sized), "queue")
            .select("doc_id", "size", "body_hash", "source_size", "target",
                    (F.col("before_size") + F.col("size")).alias("served")))


def finish_time(passed: Column) -> Column:
    """Virtual finish time of a document after ``passed`` whole rounds of its source."""
    return (passed * F.col("source_size") + F.col("served")) / F.col("target")


def with_finish_times(queued: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document and round of its queue, with its virtual finish time; empty documents never queue."""
    rounds = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    return queued.where("size > 0").withColumn("round", rounds).withColumn("finish", finish_time(F.col("round")))


def closing_time(queued: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row (closing): the finish time of the last document within the total budget.

    Finish times share the budget out evenly, so equal ranges of time hold about equally many words; only the
    range in which the budget runs out is looked at row by row.
    """
    times = with_finish_times(queued, max_repeats).withColumn("range", F.floor(F.col("finish") * FINISH_RANGES))
    ranges = times.where("finish <= 2").groupBy("range").agg(F.sum("size").alias("words"))
    budget = queued.agg(F.sum("size").alias("budget"))
    so_far = F.sum("words").over(Window.orderBy("range"))
    last = (ranges.withColumn("upto", so_far).join(F.broadcast(budget))
            .where("upto - words < budget").orderBy(F.desc("range")).limit(1)
            .select("range", (F.col("upto") - F.col("words")).alias("before"), "budget"))
    within = F.sum("size").over(Window.partitionBy("range").orderBy("finish")) + F.col("before")
    return (times.join(F.broadcast(last), "range").withColumn("upto", within).where("upto <= budget")
            .agg(F.max("finish").alias("closing"))
            .join(F.broadcast(last)).select(F.coalesce("closing", F.col("range") / FINISH_RANGES).alias("closing")))


def mix_plan(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: doc_id, size, body_hash, source_size, target, finishes (one time per copy taken).

    Null text and white space have size 0 and are never taken.  Null sources form one source, last in order.
    Repeated rows queue one by one.  The same rows give the same mix on any partitioning.
    """
    queued = saved(queue_documents(docs), "mix-served")
    times = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), finish_time)
    taken = F.when(F.col("size") > 0, F.filter(times, lambda t: t <= F.col("closing")))
    return (queued.join(F.broadcast(closing_time(queued, max_repeats)), how="left")
            .withColumn("finishes", F.coalesce(taken, F.array().cast("array<double>"))).drop("served", "closing"))


def mixed_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: documents in the order of their finish times, repeats included."""
    key, finish = fresh_name(docs, "mix_key"), fresh_name(docs, "mix_finish")
    taken = mix_plan(docs, max_repeats).select(F.xxhash64("doc_id", "body_hash").alias(key),
                                               F.explode("finishes").alias(finish))
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(text_of()))).dropDuplicates([key])
    return keyed.join(taken, key).repartitionByRange(F.col(finish)).sortWithinPartitions(finish).drop(key, finish)


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of ``documents`` takes from each document, beside its source's size and target."""
    return (mix_plan(read_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.size("finishes") * F.col("size")).alias("taken")))

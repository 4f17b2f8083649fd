"""Connected components of an edge table by alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each
round is a few joins and grouped minimums, the number of rounds grows with
log n rather than with the graph's diameter, and the result labels every
node with the least node id of its component.  Each round's edge table is
checkpointed to the session's checkpoint folder, so lineage stays short and
a lost executor only replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import checkpoint_dir

MAX_ROUNDS = 200


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, no self loops, no repeats."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    leaves = e.join(m, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _normalise(leaves.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    fan = e.groupBy("hi").agg(F.countDistinct("lo").alias("c"))
    if fan.where(F.col("c") > 1).limit(1).count() > 0:
        return False
    return e.select(F.col("lo").alias("hi")).distinct().join(fan.select("hi"), "hi").limit(1).count() == 0


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component is the least node id it reaches."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = _normalise(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    centres = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(centres)

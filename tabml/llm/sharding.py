"""Sharding by a weighted hash tree: region, then rack, then shard.

At every level a document draws one number per child from a hash of its id and
the child's name, scaled by the child's weight (an exponential clock), and
follows the first to ring.  A child whose weight rises only rings earlier, so
documents move into it and nowhere else; levels below other children never
notice.  Only a document's id and the tree decide.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.ordered import prefix_sums
from tabml.llm.common import hash_range, positive_hash, text_of
from tabml.session import read_table


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region."""
    return [Shard(i // (per_rack * racks_per_region), i // per_rack, i) for i in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that it only takes documents into itself."""
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1,
                         max(s.shard for s in tree) + 1, weight)]


def _first_to_ring(children: Column, level: str, doc_id: Column) -> Column:
    """Child (id, weight) with the least -ln(u) / weight; ``u`` in (0, 1] comes from a hash."""
    def ring(child):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(level), child["id"], doc_id), 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("at"), child["id"].alias("id"))
    return F.array_min(F.transform(children, ring))["id"]


def _children(weights: dict[int, float]) -> str:
    items = ", ".join(f"named_struct('id', {i}, 'weight', {float(w)}D)" for i, w in sorted(weights.items()))
    return f"array({items})"


def shard_of(tree: list[Shard], doc_id: Column) -> Column:
    """The shard of a document: a weighted draw among regions, then among its racks, then among its shards."""
    below: dict[str, dict[int, dict[int, float]]] = {"region": {0: {}}, "rack": {}, "shard": {}}
    for s in tree:
        for level, parent, child in (("region", 0, s.region), ("rack", s.region, s.rack), ("shard", s.rack, s.shard)):
            group = below[level].setdefault(parent, {})
            group[child] = group.get(child, 0.0) + s.weight
    chosen = F.lit(0)
    for level, groups in below.items():
        table = F.expr(f"map({', '.join(f'{parent}, {_children(kids)}' for parent, kids in groups.items())})")
        chosen = _first_to_ring(table[chosen], level, doc_id)
    return chosen


def assign_shards(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1); ``slot`` numbers the
    rows of a shard from 0 without gaps, in hash order.  Null ids draw like any
    other value; repeated rows share a shard and get slots of their own.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        (F.octet_length(text_of()) + 1).cast("long").alias("size"),
                        F.crc32(text_of().cast("binary")).alias("text_crc32"))
    # a projection of its own: the planner would otherwise repeat the draws in every later expression
    placed = (sized.withColumn("place", positive_hash("doc_id", "text_crc32", "size"))
              .withColumn("shard", shard_of(tree, F.coalesce("doc_id", F.lit(-1))).cast("int"))
              .withColumn("range", hash_range(F.col("place"), docs.count()))
              .withColumn("one", F.lit(1).cast("long")))
    return (prefix_sums(placed, ["shard"], "place", ["one"], bucket_col="range")
            .select("doc_id", "size", "text_crc32", "shard", F.col("before_one").alias("slot")))


def shard_report(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Places all ``documents`` in ``shards`` shards, and says where each would be with one more."""
    tree = even_tree(shards)
    grown = shard_of(with_new_region(tree), F.coalesce("doc_id", F.lit(-1)))
    return (assign_shards(read_table(spark, base_dir, "documents"), tree)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    grown.cast("int").alias("grown_shard")))

"""Packing documents into fixed-length sequences as a cutting-stock problem.

Documents longer than a sequence are cut into full pieces and a remainder.  The
histogram of piece lengths is all that the planning needs: a linear program over
patterns (which lengths share a sequence) is solved by column generation, where a
knapsack over the dual prices finds the next pattern worth having.  The rounded
pattern counts then tell each piece, by its rank within its length class, which
sequence it belongs to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.ordered import prefix_sums
from tabml.llm.common import hash_range, positive_hash, saved, text_of
from tabml.llm.tokens import default_tokenizer, encoder
from tabml.session import read_table

SEQUENCE_TOKENS = 2048
LENGTH_CLASSES = 128
END_ID = 1
TEXTS_AT_ONCE = 200
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items within ``capacity`` (unbounded knapsack), as counts."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(widths <= room)
        values = worth[room - widths[fits]] + prices[fits]
        worth[room] = worth[room - 1]
        if len(fits) and values.max() > worth[room] + 1e-12:
            worth[room], choice[room] = values.max(), fits[values.argmax()]
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= widths[choice[room]]
    return worth[capacity], pattern


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pattern, times) pairs that cover ``demand`` (pieces by width) exactly; a pattern maps widths to counts."""
    widths = np.array(sorted(w for w, n in demand.items() if n > 0), int)
    if not len(widths):
        return []
    left = np.array([demand[w] for w in widths], float)
    basis = np.diag(capacity // widths).astype(float)
    while True:
        worth, pattern = best_pattern(np.linalg.solve(basis.T, np.ones(len(widths))), widths, capacity)
        if worth <= 1 + 1e-7:
            break
        amounts, step = np.linalg.solve(basis, left), np.linalg.solve(basis, pattern)
        ratios = np.where(step > 1e-9, np.maximum(amounts, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, ratios.argmin()] = pattern
    plan = []
    for pattern, times in zip(basis.T, np.floor(np.linalg.solve(basis, left) + 1e-6)):
        times = min(times, *(left[pattern > 0] // pattern[pattern > 0]))
        if times >= 1:
            plan.append((pattern, times))
            left = left - times * pattern
    while left.any():  # what rounding left over: the widest pieces that fit, first
        pattern, room = np.zeros(len(widths)), capacity
        for i in range(len(widths) - 1, -1, -1):
            pattern[i] = min(left[i], room // widths[i])
            room -= pattern[i] * widths[i]
        times = (left[pattern > 0] // pattern[pattern > 0]).min()
        plan.append((pattern, times))
        left = left - times * pattern
    return [({int(w): int(n) for w, n in zip(widths, p) if n}, int(t)) for p, t in plan]


def _cut(batches: Iterator[pd.DataFrame], path: str, sequence: int, end_id: int) -> Iterator[pd.DataFrame]:
    encode, end = encoder(path), np.array([end_id], "<u4")
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            some, rows = batch.iloc[i:i + TEXTS_AT_ONCE], []
            for doc_id, ids in zip(some["doc_id"], encode.encode(some["text"].tolist())):
                ids = np.concatenate((ids, end)).astype("<u4")
                rows += [(doc_id, a, len(ids[a:a + sequence]), zlib.crc32(ids[a:a + sequence].tobytes()), len(ids))
                         for a in range(0, len(ids), sequence)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Null texts are empty and hold the end id alone.  Repeated rows are packed one by one.  An empty table
    gives no sequences.
    """
    spark, unit = docs.sparkSession, max(1, sequence // LENGTH_CLASSES)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    pieces = saved(plain.mapInPandas(partial(_cut, path=tokenizer, sequence=sequence, end_id=end_id), _PIECE), "pieces")
    classed = pieces.withColumn("width", F.ceil(F.col("length") / unit).cast("int"))
    demand = {r["width"]: r["count"] for r in classed.groupBy("width").count().collect()}  # LENGTH_CLASSES rows at most
    slots, ranked, sequences = [], dict.fromkeys(demand, 0), 0
    for pattern, times in cutting_plan(demand, sequence // unit):
        for width, each in pattern.items():
            slots.append((width, ranked[width], ranked[width] + each * times, each, sequences))
            ranked[width] += each * times
        sequences += times
    runs = spark.createDataFrame(slots, "width int, first long, beyond long, each long, sequence long")
    placed = (classed.withColumn("place", positive_hash("doc_id", "start", "ids_crc32"))
              .withColumn("range", hash_range(F.col("place"), sum(demand.values())))
              .withColumn("one", F.lit(1).cast("long")))
    rank = F.col("before_one")
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    before = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1))
    return (prefix_sums(placed, ["width"], "place", ["one"], bucket_col="range")
            .join(F.broadcast(runs), "width").where((rank >= F.col("first")) & (rank < F.col("beyond")))
            .withColumn("sequence_id", (F.col("sequence") + F.floor((rank - F.col("first")) / F.col("each"))).cast("long"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.coalesce(before, F.lit(0)).alias("offset")))


def packing_report(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all ``documents`` into sequences of at most 2048 tokens."""
    return pack(read_table(spark, base_dir, "documents"), tokenizer or default_tokenizer())

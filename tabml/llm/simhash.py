"""SimHash near-duplicates by anchor points of a covering code.

Fingerprints of 64 bits are split in two halves, of which one differs in at most
one bit when the whole differs in at most three.  The anchors of a half are the
codewords of the perfect Hamming code of 31 bits: every value has one within one
bit.  A fingerprint is sent to all anchors within two bits (covering radius plus
what the half may differ by), at most 16, so two linked fingerprints always meet
at an anchor.  Each anchor compares what it got and passes on a spanning forest
of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import BITS_AT_ONCE, fresh_name, runs, saved, shingle_hashes, text_of
from tabml.operators.components import connected_components
from tabml.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
CODE_BITS = 31
SYNDROME_MASKS = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> j & 1) for j in range(5)]


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set where over half the shingle hashes have it; 0 without words."""
    hashes, ones = shingle_hashes(text, words), np.zeros(64, np.int64)
    for i in range(0, len(hashes), BITS_AT_ONCE):
        some = hashes[i:i + BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "body_hash": batch["body_hash"],
                            "fp": [simhash(t, words) for t in batch["text"]]})


def anchors(values: np.ndarray) -> np.ndarray:
    """The codewords within two bits of each 31-bit value: 16 columns, repeats where there are fewer."""
    syndrome = np.zeros(len(values), np.int64)
    for j, mask in enumerate(SYNDROME_MASKS):
        syndrome |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << j
    bit = np.concatenate(([0], 1 << np.arange(CODE_BITS, dtype=np.int64)))
    nearest = values ^ bit[syndrome]
    pairs = np.array([[(p, p ^ s) for p in range(CODE_BITS + 1) if p < p ^ s and p] + [(0, s)] if s else [(0, 0)] * 16
                      for s in range(CODE_BITS + 1)])
    flips = bit[pairs[syndrome][:, :, 0]] ^ bit[pairs[syndrome][:, :, 1]]
    return np.where(syndrome[:, None] == 0, nearest[:, None], values[:, None] ^ flips)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fp = batch["fp"].to_numpy(np.int64)
        for half in (0, 1):
            found = anchors((fp >> 32 * half) & (1 << CODE_BITS) - 1)
            single = found[:, 1] == found[:, 0]
            keep = np.ones(found.shape, bool)
            keep[single, 1:] = False
            yield pd.DataFrame({"anchor": (found | half << CODE_BITS)[keep], "fp": np.repeat(fp, keep.sum(axis=1))})


def spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (at most one fewer than fingerprints) that connect whatever ``max_bits`` connects."""
    links, rest = [], fps.view(np.uint64)  # bits of a negative number are counted on its absolute value
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            fp = reached.pop()
            near = np.bitwise_count(rest ^ fp) <= max_bits
            if near.any():
                links += [(int(fp.view(np.int64)), other) for other in rest[near].view(np.int64).tolist()]
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def _compare(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each anchor; rows come sorted by anchor, the last one may go on in the next batch."""
    carried = pd.DataFrame({"anchor": np.empty(0, np.int64), "fp": np.empty(0, np.int64)})

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, fp, found = rows["anchor"].to_numpy(), rows["fp"].to_numpy(), []
        for a, b in runs(anchor):
            if b - a > 1:
                found += spanning_links(fp[a:b], max_bits)
        return pd.DataFrame(found, columns=["src", "dst"], dtype=np.int64)

    for batch in batches:
        rows = pd.concat([carried, batch], ignore_index=True)
        open_ = rows["anchor"] == rows["anchor"].iloc[-1] if len(rows) else slice(0)
        carried = rows[open_]
        yield links(rows[~open_] if len(rows) else rows)
    yield links(carried)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, body_hash, fp, component_id (the smallest doc_id that links reach), component.

    Links join fingerprints that differ in at most ``max_bits`` (0 to 3) bits.  Null, empty and white texts have
    fingerprint 0.  Null ids never name a component unless it has no other.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover links of at most three bits")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of()).alias("body_hash"),
                        text_of().alias("text"))
    marked = saved(plain.mapInPandas(partial(_fingerprints, words=words), "doc_id long, body_hash long, fp long"),
                   "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = (distinct.select("fp").mapInPandas(_to_anchors, "anchor long, fp long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(partial(_compare, max_bits=max_bits), "src long, dst long"))
    joined = (distinct.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "least", F.coalesce("component", "fp").alias("component")))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(joined.join(least, "component").select("fp", "component_id", "component"), "fp")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with the columns of ``docs``: the one that names it."""
    key = fresh_name(docs, "simhash_key")
    named = near_duplicates(docs, words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    stay = named.groupBy("component").agg(F.min(F.xxhash64("doc_id", "body_hash")).alias(key)).select(key)
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(text_of())))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of each of the ``documents`` and the smallest doc_id of its near-duplicates."""
    return (near_duplicates(read_table(spark, base_dir, "documents"))
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))

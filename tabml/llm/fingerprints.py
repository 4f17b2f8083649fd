"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; the high bits of the hash choose a bin and
each bin keeps its least hash.  An empty bin borrows from the first filled one in a
random order of its own (optimal densification).  Only the low bits of each bin are
stored, so some agree by chance; the estimated likeness corrects for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import shingle_hashes, text_of, with_id_block
from tabml.session import read_table

SHINGLE_WORDS = 5
BINS = 256
STORED_BITS = 4
#: For every bin, the order in which it looks at the others when it is empty.
LENDERS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_LIKENESS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def minhash(text: str) -> np.ndarray:
    """The stored low bits of each bin; an empty text counts as one empty shingle."""
    hashes = shingle_hashes(text, SHINGLE_WORDS)
    if not len(hashes):
        hashes = np.zeros(1, np.uint64)
    least = np.full(BINS, np.iinfo(np.uint64).max)
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    np.minimum.at(least, bins, hashes)
    filled = np.zeros(BINS, bool)
    filled[bins] = True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        lender = filled[LENDERS[empty]].argmax(axis=1)
        least[empty] = least[LENDERS[empty, lender]]
    return (least & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8)


def packed(bins: np.ndarray) -> str:
    """Two bins to a byte, as hex digits."""
    return (bins[::2] << STORED_BITS | bins[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles, without the agreements that ``STORED_BITS`` bits give by chance."""
    chance = 2.0 ** -STORED_BITS
    return float(max(0.0, (np.mean(a == b) - chance) / (1 - chance)))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in order within their blocks; each block ends with the first document of the next one."""
    before, block, ended = None, None, False
    for batch in batches:
        found = []
        for b, borrowed, doc_id, text in zip(batch["block"], batch["borrowed"], batch["doc_id"], batch["text"]):
            if b != block:
                before, block, ended = None, b, False
            if ended:
                continue
            bins = minhash(text)
            if before:
                last_id, last, last_bins = before
                mixed = edited(last, text)
                mixed_bins = minhash(mixed)
                found.append((last_id, len(last), hashlib.sha256(mixed.encode("utf-8", "replace")).hexdigest(),
                              packed(last_bins), packed(mixed_bins), likeness(last_bins, mixed_bins),
                              likeness(last_bins, bins)))
            before, ended = (doc_id, text, bins), borrowed
        rows = pd.DataFrame(found, columns=[c.split()[0] for c in _LIKENESS.split(", ")])
        yield rows.astype({"doc_id": "Int64"})


def neighbour_likeness(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of its edited text, and how near it is to that and to the next one.

    The next document is that of the next higher doc_id; the last one is followed by the first.  Null texts are empty,
    null ids come last, rows with the same id go by text.  A lone document follows itself.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    ranged = with_id_block(plain, spark)
    starts = ranged.groupBy("block").agg(F.min("doc_id").alias("first_id")).orderBy("block").collect()  # one per block
    if not starts:
        return spark.createDataFrame([], _LIKENESS)
    previous = [(r["block"], r["first_id"], starts[i - 1]["block"]) for i, r in enumerate(starts)]
    borders = spark.createDataFrame(previous, "block int, first_id long, previous int")
    own = F.struct("block", F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("previous").alias("block"), F.lit(True).alias("borrowed"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.array(own, lent)).otherwise(F.array(own))
    return (ranged.join(F.broadcast(borders), "block").select("doc_id", "text", F.inline(places))
            .repartition("block").sortWithinPartitions("block", "borrowed", F.asc_nulls_last("doc_id"), "text")
            .mapInPandas(_compare_neighbours, _LIKENESS))


def fingerprint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints all ``documents`` and compares each with its edited text and the next document."""
    return neighbour_likeness(read_table(spark, base_dir, "documents"))

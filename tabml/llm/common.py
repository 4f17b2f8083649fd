"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.ordered import range_buckets
from tabml.session import scratch_path

ROWS_PER_RANGE = 1024
BITS_AT_ONCE = 1 << 16


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet beside the shared checkpoints and read back.

    Cuts the lineage: a lost executor re-reads the files instead of repeating the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def hash_range(hashed: Column, rows: int) -> Column:
    """Number of the range that holds a non-negative 63-bit hash; ranges hold about ROWS_PER_RANGE of ``rows`` rows.

    Ranges follow the order of the hashes, so sums over earlier ranges are sums over earlier rows.
    """
    bits = max(0, (rows // ROWS_PER_RANGE).bit_length())
    return F.shiftright(hashed, 63 - bits) if bits else F.lit(0).cast("long")


def positive_hash(*columns: Column | str) -> Column:
    """A 63-bit hash, never negative."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def with_id_block(docs: DataFrame, spark: SparkSession, out: str = "block") -> DataFrame:
    """Add ``out``: ranges of ascending doc_id with about equal row counts, null ids in the last one."""
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_buckets(docs, "doc_id", blocks, rel_err=0.2 / blocks, out_col=out)
    return ranged.withColumn(out, F.when(F.col("doc_id").isNull(), blocks).otherwise(F.col(out)))


def shingle_hashes(text: str, size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words (lower-cased A-Z, split at ASCII white space), repeats included.

    Fewer words than ``size`` make one shingle of them all; no words make none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed)], np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    return np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops)), np.uint64, len(starts))


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal neighbours."""
    if len(keys):
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])

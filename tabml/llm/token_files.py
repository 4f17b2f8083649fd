"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Every token is stored as the rank of its id by corpus frequency, in one to four
bytes.  The byte counts stand apart, four to a control byte, so that a block is
decoded by one numpy table lookup.  A file holds blocks of consecutive documents
in ascending doc_id order; the ``ranks`` table beside them turns ranks back into ids.
The container is Parquet, which reaches any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.ordered import prefix_sums
from tabml.llm.common import saved, text_of, with_id_block
from tabml.llm.tokens import default_tokenizer, encoder
from tabml.session import output_path, read_table

END_ID = 2
BLOCK_TOKENS = 1 << 20
TEXTS_AT_ONCE = 200
#: The byte counts of the four tokens that a control byte stands for.
BYTES_OF = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)
_BLOCK = "block int, part int, doc_ids array<long>, lengths array<long>, control binary, data binary"


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of an array of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    fours.reshape(-1)[:len(ranks)] = extra
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The inverse of ``pack_ranks``."""
    used = np.arange(4) < BYTES_OF[np.frombuffer(control, np.uint8)].reshape(-1)[:n, None]
    out = np.zeros((n, 4), np.uint8)
    out[used] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _tokenize(batches: Iterator[pd.DataFrame], path: str, end_id: int) -> Iterator[pd.DataFrame]:
    """Ids of each document, as bytes of the narrowest type."""
    encode = encoder(path)
    end = np.array([end_id], encode.dtype).tobytes()
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            some = batch.iloc[i:i + TEXTS_AT_ONCE]
            ids = [a.tobytes() + end for a in encode.encode(some["text"].tolist())]
            yield pd.DataFrame({"doc_id": some["doc_id"], "ids": ids})


def _count_ids(batches: Iterator[pd.DataFrame], dtype: np.dtype, n_ids: int) -> Iterator[pd.DataFrame]:
    counts = np.zeros(n_ids, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            counts += np.bincount(np.frombuffer(ids, dtype), minlength=n_ids)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"id": seen, "n": counts[seen]})


def _pack_blocks(batches: Iterator[pd.DataFrame], rank_of: np.ndarray, dtype: np.dtype) -> Iterator[pd.DataFrame]:
    """Consecutive documents of a block in rows of about BLOCK_TOKENS tokens; ``part`` counts the block's earlier ones."""
    def packed(rows: list, part: int) -> pd.DataFrame:
        ids = [np.frombuffer(r.ids, dtype) for r in rows]
        control, data = pack_ranks(rank_of[np.concatenate(ids)])
        return pd.DataFrame({"block": [rows[0].block], "part": [part],
                             "doc_ids": [[None if pd.isna(r.doc_id) else int(r.doc_id) for r in rows]],
                             "lengths": [[len(a) for a in ids]], "control": [control], "data": [data]})
    rows, size, part = [], 0, 0
    for row in chain.from_iterable(batch.itertuples() for batch in batches):
        opens_block = bool(rows) and row.block != rows[0].block
        if opens_block or size > BLOCK_TOKENS:
            yield packed(rows, part)
            part = 0 if opens_block else part + len(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row.ids) // dtype.itemsize
    if rows:
        yield packed(rows, part)


def _unpack_blocks(batches: Iterator[pd.DataFrame], id_of: np.ndarray, checksums: bool) -> Iterator[pd.DataFrame]:
    found, digest = ("ids_crc32", zlib.crc32) if checksums else ("ids", np.ndarray.tobytes)
    for batch in batches:
        for row in batch.itertuples():
            lengths = np.asarray(row.lengths, np.int64)
            ids = id_of[unpack_ranks(row.control, row.data, int(lengths.sum()))]
            ends = np.cumsum(lengths)
            yield pd.DataFrame({"block": row.block, "part": row.part, "doc_id": pd.array(row.doc_ids, "Int64"),
                                "before": ends - lengths, "n_tokens": lengths,
                                found: [digest(ids[a:b]) for a, b in zip(ends - lengths, ends)]})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts, end each document with ``end_id`` and write blocks in ascending doc_id order.

    Null texts are empty, null ids come last, rows with the same id go by their tokens.  Texts are tokenized where
    they are read; only their ids, which are smaller, are sorted.
    """
    spark, encode = docs.sparkSession, encoder(tokenizer)
    dtype, n_ids = encode.dtype, max(encode.n_ids, end_id + 1)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    tokens = saved(plain.mapInPandas(partial(_tokenize, path=tokenizer, end_id=end_id), "doc_id long, ids binary"), "token-ids")
    counts = (tokens.select("ids").mapInPandas(partial(_count_ids, dtype=dtype, n_ids=n_ids), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # at most one row per id of the vocabulary
    frequency = np.zeros(n_ids, np.int64)
    frequency[counts["id"]] = counts["n"]
    id_of = np.argsort(-frequency, kind="stable").astype("<u4")
    rank_of = np.empty(n_ids, "<u4")
    rank_of[id_of] = np.arange(n_ids)
    ordered = with_id_block(tokens, spark).repartition("block").sortWithinPartitions(
        "block", F.asc_nulls_last("doc_id"), "ids")
    ordered.mapInPandas(partial(_pack_blocks, rank_of=rank_of, dtype=dtype), _BLOCK).write.option(
        "compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(id_of.tobytes(),)], "ids binary").write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """(block, part, doc_id, before, n_tokens, ids): ids as little-endian unsigned 32-bit integers, ``before`` those of the part.

    With ``checksums`` their crc32, ``ids_crc32``, stands in the place of the ids.
    """
    id_of = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    return spark.read.schema(_BLOCK).parquet(f"{path}/blocks").mapInPandas(
        partial(_unpack_blocks, id_of=id_of, checksums=checksums), "block int, part int, doc_id long, before long, "
        "n_tokens long, " + ("ids_crc32 long" if checksums else "ids binary"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files; ``start`` counts all ids before it."""
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens")
    parts = spark.read.schema(_BLOCK).parquet(f"{path}/blocks").select("block", "part", tokens)
    starts = prefix_sums(parts, [], "part", ["tokens"], bucket_col="block")
    return (read_token_files(spark, path, checksums=True).join(starts, ["block", "part"])
            .select("doc_id", (F.col("before_tokens") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      tokenizer: str | None = None) -> DataFrame:
    """Writes all ``documents`` as token files and returns the index read back from them."""
    path = output_path(spark, out_dir, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer or default_tokenizer())
    return token_index(spark, path)

"""Removing repeated passages by sorted hashes of the text at anchor positions.

A byte goes when a string of ``length`` bytes that covers it also starts earlier
in the corpus.  Sorting what starts at every byte would multiply the corpus, so
only anchors are sorted: the least hash among the openings of each
``length``-byte string.  Equal strings have equal anchors, so nothing is missed.

1.  Each document is cut into stretches of strings that share an anchor.
2.  Splitters sampled from the data deal the anchors' openings out in ranges;
    each range is sorted and neighbours are compared.  An opening never straddles
    a splitter, so ranges need no look at each other.  Whole stretches that come
    again are settled here, by hash.
3.  Where only part of a stretch comes again (the edges of a passage), it is cut
    into blocks of a few strings, placed alike around the anchor.  Blocks are
    settled as stretches are, by what all strings of a full block have in common.
4.  Of blocks that come again in part, the single strings are settled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import saved, text_of
from tabml.session import read_table

LENGTH = 100
OPENING = 24
BLOCK = 8
_STRETCH = "opening long, content long, row long, start long, strings long"


def stretches(raw: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the anchor's opening, first string, number of strings, bytes from there to the anchor) of each stretch
    of strings with one anchor."""
    if len(raw) < length:
        return (np.empty(0, np.int64),) * 4
    eights = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,)).copy()
    n = len(raw) - OPENING + 1
    hashed = (eights[:n] * np.uint64(0x9E3779B97F4A7C15) ^ eights[8:8 + n]) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashed = (hashed ^ hashed >> np.uint64(29) ^ eights[16:16 + n]) * np.uint64(0x165667B19E3779F9)
    hashed ^= hashed >> np.uint64(32)
    least, place, reach, want = hashed, np.arange(n), 1, length - OPENING + 1
    while reach < want:  # the leftmost least hash of ever longer windows
        step = min(reach, want - reach)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        reach += step
    first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    return least[first].view(np.int64), first, np.diff(np.append(first, len(place))), place[first] - first


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        parts = []
        for row, text in zip(batch["row"], batch["text"]):
            raw = text.encode("utf-8", "replace")
            opening, first, strings, lead = stretches(raw, length)
            ends = (first + strings + length - 1).tolist()
            content = np.fromiter((digest(raw[a:b]) for a, b in zip(first.tolist(), ends)), np.uint64, len(first))
            parts.append((opening, content.view(np.int64), np.full(len(first), row, np.int64), first, strings, lead))
        yield pd.DataFrame(dict(zip(("opening", "content", "row", "start", "strings", "lead"),
                                    map(np.concatenate, zip(*parts)))))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by opening, content, place.  Later copies of a stretch are repeats; the first of each of several
    stretches with one opening is an edge, still to be compared; the rest is unique and goes."""
    held = None  # the first row of the last stretch, and whether its opening had another stretch before
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held[0], batch], ignore_index=True)
        opening, content = rows["opening"].to_numpy(), rows["content"].to_numpy()
        same_opening = np.concatenate(([held is not None and held[1]], opening[1:] == opening[:-1]))
        leads = np.concatenate(([True], (opening[1:] != opening[:-1]) | (content[1:] != content[:-1])))
        heads = np.flatnonzero(leads)
        shared = same_opening[heads]
        shared[:-1] |= opening[heads[1:]] == opening[heads[:-1]]
        held = (rows.iloc[heads[-1:]], bool(shared[-1]))
        yield pd.concat([rows[~leads].assign(repeat=True), rows.iloc[heads[:-1][shared[:-1]]].assign(repeat=False)])
    if held is not None and held[1]:
        yield held[0].assign(repeat=False)


def _blocks(batches: Iterator[pd.DataFrame], length: int, block: int) -> Iterator[pd.DataFrame]:
    """Cut the strings ``start`` to ``start + strings`` of each piece into blocks of at most ``block``, counted from the
    anchor, so that equal strings are in blocks with an equal opening: the bytes that all strings of a full block share."""
    digest, shared = xxhash.xxh3_64_intdigest, length - block + 1
    for batch in batches:
        hashes, places = [], []
        for row, at, start, strings, lead, piece in zip(*(batch[c] for c in ("row", "at", "start", "strings", "lead", "piece"))):
            first, end = start - at, start - at + strings
            for full in range(first + (lead - first) % block - block + 1, end, block):
                a, b, core = max(full, first), min(full + block, end), full + block - 1
                hashes.append((digest(piece[core:core + shared]), digest(piece[a:b + length - 1])))
                places.append((row, at + a, b - a, at))
        hashed = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64)
        yield pd.DataFrame(np.hstack((hashed, np.array(places, np.int64).reshape(-1, 4))),
                           columns=["opening", "content", "row", "start", "strings", "at"])


def _settled(dealt: DataFrame) -> DataFrame:
    """The repeats and edges among stretches or blocks that are dealt out by their opening."""
    return (dealt.sortWithinPartitions("opening", "content", "row", "start")
            .mapInPandas(_settle, dealt.withColumn("repeat", F.lit(True)).schema))


def _partly_repeated(ordered: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """(row, start, strings) of the strings in ``edges`` that stand earlier in another edge."""
    kind, block = f"{_STRETCH}, at long", min(BLOCK, length)
    piece = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"),
                        (F.col("strings") + length - 1).cast("int"))
    pieces = saved(ordered.join(edges, "row").select("row", F.col("start").alias("at"), "strings", "lead", piece.alias("piece")),
                   "edge-pieces")
    blocks = saved(_settled(pieces.withColumn("start", F.col("at")).mapInPandas(partial(_blocks, length=length, block=block), kind)
                            .repartition("opening")), "settled-blocks")
    open_ = blocks.where("not repeat").select("row", "at", "start", "strings")
    singles = _settled(open_.join(pieces.drop("strings"), ["row", "at"])
                       .mapInPandas(partial(_blocks, length=length, block=1), kind).repartition("opening"))
    return blocks.where("repeat").unionByName(singles.where("repeat")).select("row", "start", "strings")


def _remove(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, found in zip(batch["text"], batch["found"]):
            raw = text.encode("utf-8", "replace")
            change = np.zeros(len(raw) + 1, np.int64)
            for r in found if found is not None else ():
                change[r["start"]] += 1
                change[r["start"] + r["strings"] + length - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        rows = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield rows.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *rows.columns]]


def in_order(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text, copies) of the distinct rows; ``row`` is unique and ascends with the order of the corpus.

    Unique ids serve as they are.  Otherwise rows are numbered by id, nulls last, then by the text's hash.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    if plain.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return plain.select(F.col("doc_id").alias("row"), "doc_id", "text", F.lit(1).cast("long").alias("copies"))
    distinct = plain.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    ordered = distinct.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "text")
    return saved(ordered.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "copies"), "ordered-rows")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the bytes that stay).

    Earlier means a smaller doc_id, or an earlier start in the same document.  Null ids come last; rows with one id
    follow the hashes of their texts, and of rows equal in both one comes first.  Null texts are empty; documents
    shorter than ``length`` bytes stay whole.
    """
    ordered = in_order(docs)
    cut = ordered.mapInPandas(partial(_cut, length=length), f"{_STRETCH}, lead long")
    settled = saved(_settled(cut.repartitionByRange("opening")), "settled-stretches")
    partly = _partly_repeated(ordered, settled.where("not repeat").select("row", "start", "strings", "lead"), length)
    found = (settled.where("repeat").select("row", "start", "strings").unionByName(partly)
             .groupBy("row").agg(F.collect_list(F.struct("start", "strings")).alias("found")))  # within one document
    strings = F.octet_length("text") - (length - 1)
    whole = F.when(strings > 0, F.array(F.struct(F.lit(0).cast("long").alias("start"), strings.cast("long").alias("strings"))))
    first = ordered.join(found, "row", "left").select("doc_id", "text", "found")
    again = (ordered.where("copies > 1").withColumn("copy", F.explode(F.sequence(F.lit(2).cast("long"), "copies")))
             .select("doc_id", "text", whole.alias("found")))  # all of a further copy stands in the first
    return first.unionByName(again).mapInPandas(
        partial(_remove, length=length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeats_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each of the ``documents`` repeats earlier text, and what is left."""
    return remove_repeats(read_table(spark, base_dir, "documents")).drop("kept")

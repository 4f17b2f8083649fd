"""Exact deduplication: compressed radix tries own the distinct texts.

Every task first merges its own copies in a trie, so a text that fills a third
of the table reaches the shuffle once per task, not once per row.  What is left
is partitioned by length and content hash, sorted, and inserted whole, byte by
byte, into one trie per partition.  A terminal node keeps the best row seen for
its text.  Because keys arrive in order, every subtree that lies behind the
current key is complete: once the trie exceeds its memory budget those subtrees
are written out and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import fresh_name, text_of
from tabml.session import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
TRIE_BYTES = 64 << 20
_ENTRY = "n_bytes long, text_sha256 string, body binary, chars long, id long, copies long"


class Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, owner=None):
        self.label, self.children, self.owner = label, {}, owner


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Radix trie over byte strings; equal strings merge into one owner.

    An owner is ``(-chars, id is None, id, copies, sha256)``: the least of the first
    three stays and copies add up.
    """

    def __init__(self):
        self.root, self.bytes = Node(b""), 0

    def insert(self, key: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = Node(key[at:], owner)
                self.bytes += len(key) - at + 200
                return
            if not key.startswith(child.label, at):
                n = shared_length(child.label, key[at:at + len(child.label)])
                fork = Node(child.label[:n])
                fork.children[child.label[n]] = child
                child.label = child.label[n:]
                node.children[key[at]] = child = fork
            node, at = child, at + len(child.label)
        old = node.owner
        node.owner = owner if old is None else (*min(old[:3], owner[:3]), old[3] + owner[3], old[4])

    def drain(self) -> Iterator[tuple[bytes, tuple]]:
        """Every (string, owner), in no fixed order; leaves the trie empty."""
        stack = [(b"", self.root)]
        self.__init__()
        while stack:
            before, node = stack.pop()
            key = before + node.label
            if node.owner is not None:
                yield key, node.owner
            stack.extend((key, child) for child in node.children.values())


def _rows(entries: list[tuple[bytes, tuple]]) -> pd.DataFrame:
    return pd.DataFrame([(len(k), o[4], k, -o[0], None if o[1] else o[2], o[3]) for k, o in entries],
                        columns=["n_bytes", "text_sha256", "body", "chars", "id", "copies"]).astype({"id": "Int64"})


def merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per distinct text of the task (more where the trie outgrew its budget and was emptied)."""
    trie, last = PatriciaTrie(), None
    for batch in batches:
        ids = batch["id"].astype(object).where(batch["id"].notna(), None)
        for sha, body, chars, key_id, copies in zip(batch["text_sha256"], batch["body"], batch["chars"], ids,
                                                    batch["copies"]):
            trie.insert(bytes(body), (-int(chars), key_id is None, int(key_id or 0), int(copies), sha))
            last = body
        if trie.bytes > TRIE_BYTES:
            done, open_ = [], None
            for key, owner in trie.drain():
                if key == last:
                    open_ = (key, owner)
                else:
                    done.append((key, owner))
            yield _rows(done)
            trie.insert(*open_)
    yield _rows(list(trie.drain()))


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, chars.

    Texts are equal when they agree after all ASCII white space is deleted; null
    counts as empty.  Of equal texts the row with the most code points stays, then
    the one with the smallest doc_id (null ids last).  ``kept`` is true for every
    row that ties with the one that stays in both.  An empty table gives an empty one.
    """
    body = F.regexp_replace(text_of(), WHITE_SPACE, "")
    keyed = docs.select(F.col("doc_id").cast("long").alias("id"), F.char_length(text_of()).cast("long").alias("chars"),
                        body.alias("body")).withColumn("text_sha256", F.sha2(F.col("body").cast("binary"), 256))
    entries = keyed.select(F.octet_length("body").cast("long").alias("n_bytes"), "text_sha256",
                           F.col("body").cast("binary").alias("body"), "chars", "id",
                           F.lit(1).cast("long").alias("copies"))
    owners = (entries.mapInPandas(merge_copies, _ENTRY)
              .repartition("n_bytes", "text_sha256").sortWithinPartitions("body")
              .mapInPandas(merge_copies, _ENTRY)
              .select("text_sha256", F.col("id").alias("keep_id"), F.col("chars").alias("keep_chars"),
                      F.col("copies").alias("group_size")))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return (keyed.select("id", "chars", "text_sha256").join(owners, "text_sha256")
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), "text_sha256", "chars"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns.  Rows that tie in id, text and length count once."""
    key = fresh_name(docs, "copy_key")

    def key_of(doc_id, chars, sha):
        return F.sha2(F.concat_ws("|", F.coalesce(doc_id.cast("string"), F.lit("-")), chars, sha), 256)

    stay = text_owners(docs).where("kept").select(key_of(F.col("doc_id"), F.col("chars"), F.col("text_sha256")).alias(key))
    sha = F.sha2(F.regexp_replace(text_of(), WHITE_SPACE, "").cast("binary"), 256)
    keyed = docs.withColumn(key, key_of(F.col("doc_id").cast("long"), F.char_length(text_of()), sha))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)


def copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each document of ``documents``, and how many share its text."""
    return text_owners(read_table(spark, base_dir, "documents")).drop("chars")

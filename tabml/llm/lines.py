"""Line deduplication with a segment-partition edit join, in DataFrame operations only.

Lines that differ in at most ``max_edits`` characters share at least one of
``max_edits + 1`` segments.  Every distinct line is indexed by its segments and
its length; every line probes the segments of lines of its own and slightly
shorter lengths, at the few positions where an alignment within the limit can
put them.  Pairs whose letter counts already differ too much go before the texts
are compared; the rest is verified by the banded edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import saved
from tabml.session import read_table

MAX_EDITS = 2
CHARS_PER_EDIT = 10
COUNTED = "etaoinshrdlucmpgfwybv"


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def split_lines(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, place, line, chars, line_key) of every line; null texts have none."""
    measured = F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        line.alias("line"), F.char_length(line).alias("chars"), F.xxhash64(line, F.char_length(line)).alias("line_key")))
    return docs.where("text is not null").select(
        _row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(measured).alias("place", "of")).select("row_key", "doc_id", "place", "of.*")


def _segment_key(line: Column, length: Column, segment: int, start: Column, n: int) -> Column:
    """What an indexed line of ``length`` and a probing line share: the number and the text of one segment.

    The segment's size follows from the length, so lines that meet have nearly the same length, and a probing line
    needs one key for all the lengths that cut a segment alike.
    """
    size = F.floor(length * (segment + 1) / n) - F.floor(length * segment / n)
    return F.xxhash64(F.lit(segment), line.substr((start + 1).cast("int"), size.cast("int")))


def _indexed(max_edits: int) -> Column:
    n, length = max_edits + 1, F.col("chars")
    return F.array(*[_segment_key(F.col("line"), length, i, F.floor(length * i / n), n) for i in range(n)])


def _probes(max_edits: int) -> Column:
    """Keys under which lines up to ``max_edits`` shorter, or as long, may be indexed."""
    n, keys = max_edits + 1, []
    for shorter in range(n):
        length = F.col("chars") - shorter
        for i in range(n):
            low, high = max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i))
            keys += [_segment_key(F.col("line"), length, i, F.floor(length * i / n) + shift, n)
                     for shift in range(low, high + 1)]
    return F.array_distinct(F.array(*keys))


def letter_counts(line: Column) -> Column:
    """How often each letter of COUNTED occurs, modulo 8, side by side in three bits each."""
    packed = F.lit(0).cast("long")
    for i, letter in enumerate(COUNTED):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter)))
        packed = packed.bitwiseOR(F.shiftleft(count.bitwiseAND(7).cast("long"), 3 * i))
    return packed


def gray_codes(counts: Column) -> Column:
    """The counts as Gray codes: one letter more or less changes one bit, so an edit changes at most two."""
    low_bits = sum(3 << 3 * i for i in range(len(COUNTED)))
    return counts.bitwiseXOR(F.shiftright(counts, 1).bitwiseAND(low_bits))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """(line_key, at, line, chars, letters) of every distinct line: its first place, text, length and letter counts."""
    return saved(lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "place")).alias("at"), F.any_value("line").alias("line"),
                                               F.any_value("chars").alias("chars"))
                 .withColumn("letters", letter_counts(F.col("line"))), "distinct-lines")


def candidate_pairs(distinct: DataFrame, edits: int, max_edits: int) -> DataFrame:
    """(line_key, other_key) of lines that share a segment and whose lengths and letters allow ``edits``.

    Only pairs whose longer line is allowed just as many: a tenth of its characters, and at most ``max_edits``.
    """
    least = edits * CHARS_PER_EDIT
    lines = distinct.where(F.col("chars") >= least - edits)
    longer = distinct.where(F.col("chars") >= least)
    if edits < max_edits:
        lines, longer = (some.where(F.col("chars") < least + CHARS_PER_EDIT) for some in (lines, longer))
    letters = gray_codes(F.col("letters"))
    left = lines.select("line_key", "chars", letters.alias("letters"), F.explode(_indexed(edits)).alias("key"))
    right = longer.select(F.col("line_key").alias("other_key"), F.col("chars").alias("other_chars"),
                          letters.alias("other_letters"), F.explode(_probes(edits)).alias("key"))
    gap = F.col("other_chars") - F.col("chars")
    meets = ((left["key"] == right["key"]) & gap.between(0, edits)
             & (F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2 * edits)
             & ((gap > 0) | (F.col("line_key") < F.col("other_key"))))
    return left.join(right, meets).select("line_key", "other_key")


def near_earlier_lines(distinct: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(line_key) of the distinct lines that a near-equal line precedes."""
    found = [candidate_pairs(distinct, edits, max_edits).withColumn("edits", F.lit(edits)) for edits in range(1, max_edits + 1)]
    pairs = saved(reduce(DataFrame.union, found).distinct(), "line-pairs")
    wanted = pairs.select("line_key").union(pairs.select("other_key")).distinct()
    texts = saved(distinct.select("line_key", "at", "line").join(wanted, "line_key", "left_semi"), "line-texts")
    other = texts.select(F.col("line_key").alias("other_key"), F.col("at").alias("other_at"), F.col("line").alias("other"))
    near = F.levenshtein("line", "other", max_edits).between(0, F.col("edits"))
    later = F.when(F.col("at") > F.col("other_at"), F.col("line_key")).otherwise(F.col("other_key"))
    return pairs.join(texts, "line_key").join(other, "other_key").where(near).select(later.alias("line_key")).distinct()


def deduplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, kept_text.

    A line goes when an equal one stands earlier (smaller doc_id, or higher up in the same document), or one
    within an edit for every ten characters of the longer line, at most ``max_edits`` (one or more).  Blank lines always stay.  Null texts have no lines and
    stay null.  Null ids come before all others; rows equal in id and text keep the same lines.
    """
    lines = split_lines(docs)
    distinct = distinct_lines(lines)
    first = distinct.select("line_key", F.col("at").alias("first"))
    near = near_earlier_lines(distinct, max_edits).withColumn("near", F.lit(True))
    placed = lines.select("row_key", "doc_id", "place", "line_key", (F.trim("line") != "").alias("filled"))
    gone = F.col("filled") & (F.col("near").isNotNull() | (F.struct("doc_id", "place") > F.col("first")))
    marks = (placed.join(first.join(near, "line_key", "left"), "line_key")
             .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("place", gone.alias("gone")))).alias("marks")))
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.col("marks")[i]["gone"])
    removed = F.size(F.filter("marks", lambda m: m["gone"]))
    plain = docs.select(_row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.join(marks, "row_key", "left").select(
        "doc_id", F.coalesce(F.size("marks"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("text").isNotNull(), F.array_join(kept, "\n")).alias("kept_text"))


def line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of each of the ``documents`` repeat earlier ones, and a hash of what is left."""
    return (deduplicate_lines(read_table(spark, base_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))

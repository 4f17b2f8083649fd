"""Headerless CSV ingest with a declared schema, a clean table and a quarantine.

Lines are read as text so that a rejected line is kept verbatim with its
reason.  A line is accepted when it has exactly one field per schema column,
no field is empty, every field parses as its type, every double feature is
finite and the label (if declared) takes an allowed value.  Exact duplicate
accepted lines count once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_lines(lines: DataFrame, schema: Sequence[tuple[str, str]], sep: str = ",",
                label: str | None = None, label_values: Sequence[int] = (0, 1)) -> DataFrame:
    """Parse a ``value`` text column; add typed columns and a ``reason`` (NULL when accepted)."""
    n = len(schema)
    parts = F.split(F.col("value"), sep, -1)
    out = lines.withColumn("_parts", parts)
    reason = F.when(F.size("_parts") != n, F.lit("field_count"))
    empty = F.lit(False)
    bad = F.lit(False)
    for i, (name, typ) in enumerate(schema):
        raw = F.trim(F.col("_parts")[i])
        out = out.withColumn(name, F.expr(f"try_cast(trim(_parts[{i}]) AS {typ})"))
        empty = empty | (raw == "")
        bad = bad | (F.col(name).isNull() & (raw != ""))
    nonfinite = F.lit(False)
    for name, typ in schema:
        if typ == "double":
            x = F.col(name)
            nonfinite = nonfinite | F.isnan(x) | (F.abs(x) == F.lit(math.inf))
    reason = reason.when(empty, "empty_field").when(bad, "unparsable").when(nonfinite, "nonfinite_feature")
    if label is not None:
        reason = reason.when(~F.col(label).isin(*label_values), "bad_label")
    return out.withColumn("reason", reason).drop("_parts")


def ingest_csv(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]],
               label: str | None = None, clean_path: str | None = None,
               quarantine_path: str | None = None, sep: str = ",") -> DataFrame:
    """Read headerless CSV text at ``path``; return (and optionally write) the clean table.

    The quarantine holds the raw ``line`` and its ``reason``.
    """
    lines = spark.read.text(path)
    parsed = parse_lines(lines, schema, sep, label)
    names = [n for n, _ in schema]
    clean = parsed.where(F.col("reason").isNull()).select(*names).distinct()
    if clean_path is not None:
        clean.write.mode("overwrite").parquet(clean_path)
    if quarantine_path is not None:
        (parsed.where(F.col("reason").isNotNull())
         .select(F.col("value").alias("line"), "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    if clean_path is not None:
        return spark.read.parquet(clean_path)
    return clean


BANKNOTE_SCHEMA = [("row_id", "bigint"), ("variance", "double"), ("skewness", "double"),
                   ("curtosis", "double"), ("entropy", "double"), ("target", "int")]

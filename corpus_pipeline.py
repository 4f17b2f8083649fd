"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir), works on all that the stage before kept, and returns
a DataFrame that is written as Parquet before the next stage reads it.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import saved
from tabml.llm.exact_dedup import drop_copies
from tabml.llm.mixing import mixed_documents
from tabml.llm.packing import pack
from tabml.llm.quality import fit_quality, held_out, quality_score
from tabml.llm.simhash import drop_near_duplicates
from tabml.llm.tokens import default_tokenizer
from tabml.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, as ``labels`` marks quality."""
    labels = read_table(spark, base_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_copies(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in training order, each source near its target share; small sources repeat."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Which tokens of which document stand where in which training sequence."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        docs = saved(stage(spark, docs, base_dir), f"corpus-stage-{number}")
    return STAGES[-1][1](spark, docs, base_dir)

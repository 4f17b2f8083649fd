"""Quality scores from compression: which of two dictionaries suits a text better.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text is compressed with both, piece by piece, so that the
dictionaries rather than the text itself decide the size.  The difference of the
two sizes per byte of text, calibrated on labelled texts outside the
dictionaries, is the score.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabml.llm.common import text_of
from tabml.session import read_table

SAMPLE_PER_CLASS = 3000
PIECE_BYTES = 256
DICTIONARY_BYTES = 110_000


class QualityModel(NamedTuple):
    """Two dictionaries and the line that turns a size difference into log-odds of being good."""
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _pieces(text: str) -> list[bytes]:
    raw = text.encode("utf-8", "replace")
    return [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    samples = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the samples themselves serve
        return b"".join(samples)[:DICTIONARY_BYTES]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: str, good: bytes, bad: bytes) -> float:
    """How many bytes the good dictionary saves over the bad one, per byte of text; 0 for an empty text."""
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    pieces = _pieces(text)
    return sum(len(with_bad(p)) - len(with_good(p)) for p in pieces) / max(1, sum(map(len, pieces)))


def _fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one variable, by Newton steps with a little shrinkage."""
    scale = x.std() or 1.0
    rows, beta = np.column_stack((x / scale, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * beta
        beta = beta + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most SAMPLE_PER_CLASS labelled documents of each class, each with its whole text.

    ``labels`` has doc_id and quality (1 good, 0 bad); other values and ids with both are left out.  Every other
    sampled text builds the dictionaries, the rest calibrates, weighted to the classes' shares of all labels.
    With only one class every score is that class; without labels it is 0.5.
    """
    clear = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most"))
    shares = {r["quality"]: r["count"] for r in clear.groupBy("quality").count().collect()}
    if len(shares) < 2:
        return QualityModel(b"", b"", 0.0, {0: -30.0, 1: 30.0}.get(next(iter(shares), None), 0.0))
    texts: dict[int, list[str]] = {}
    for quality in (0, 1):
        some = clear.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        rows = (docs.join(F.broadcast(some.select("doc_id")), "doc_id")
                .select("doc_id", text_of().alias("text"))
                .orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_PER_CLASS).collect())
        texts[quality] = [r["text"] for r in rows if r["text"]]
    if min(map(len, texts.values())) < 2:
        return QualityModel(b"", b"", 0.0, float(np.log(shares[1] / shares[0])))
    good, bad = _dictionary(texts[1][::2]), _dictionary(texts[0][::2])
    rest = [(size_difference(t, good, bad), q, shares[q] / len(texts[q][1::2])) for q in (0, 1) for t in texts[q][1::2]]
    x, y, weight = map(np.array, zip(*rest))
    return QualityModel(good, bad, *_fit_line(x, y, weight * len(x) / weight.sum()))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is good.  Whole texts are compressed; null counts as empty."""
    good, bad, slope, intercept = model

    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([intercept + (slope and slope * size_difference(t, good, bad)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return F.pandas_udf(score, DoubleType())(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all ``documents``; learns from the ``labels`` that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

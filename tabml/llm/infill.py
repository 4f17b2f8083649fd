"""Fill-in-the-middle training texts, cut at exact token boundaries by a learned rank index.

A text is cut where one of its tokens ends.  The index over a text's boundary offsets consists of
a few straight lines, each fitted so that it errs by at most MAX_ERROR, and of one small residual per
boundary: a cut is predicted from its rank and corrected exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import fresh_name, text_of
from tabml.session import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
SEED = 1
#: Of 100 texts, how many are rearranged; and of 100 of those, how many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
MAX_ERROR = 127  # so that a residual fits in one signed byte
_WINDOW = 512
_CUT = "n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex:
    """Exact ``offset(rank)`` of an increasing array, as error-bounded lines and one-byte residuals."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            end, slope = self._segment(offsets, at, max_error)
            starts.append(at)
            slopes.append(slope)
            at = end
        self.starts, self.slopes = np.array(starts), np.array(slopes)
        self.bases = offsets[self.starts]
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, start: int, max_error: int) -> tuple[int, float]:
        """The longest run from ``start`` that one line through its first point meets within the error: (end, slope).

        Each point narrows the range of slopes; the line ends where the range is empty.
        """
        low, high, at, width = -np.inf, np.inf, start + 1, _WINDOW
        while at < len(offsets):
            run = np.arange(at, min(at + width, len(offsets))) - start
            rise = offsets[at:at + width] - offsets[start]
            lows = np.maximum.accumulate(np.maximum(low, (rise - max_error + 0.5) / run))
            highs = np.minimum.accumulate(np.minimum(high, (rise + max_error - 0.5) / run))
            fits = int(np.count_nonzero(lows <= highs))  # both only narrow, so these are the first ones
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            at += fits
            if fits < len(run):
                break
            width *= 2
        return at, 0.0 if at == start + 1 else (low + high) / 2

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)

    def offset(self, *ranks: int) -> list[int]:
        wanted = np.array(ranks)
        return (self._predict(wanted) + self.residuals[wanted]).tolist()


def boundaries(text: str) -> np.ndarray:
    """Where tokens begin and end, in code points: a run of A-Z and a-z is one token, any other character another."""
    if not text:
        return np.zeros(1, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (points | 32) - 97 < 26  # unsigned, so smaller values wrap around
    cut = np.ones(len(points) + 1, bool)
    cut[1:-1] = ~(letter[1:] & letter[:-1])
    return np.flatnonzero(cut)


def rearranged(text: str, key: str, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """(tokens, form, code points of the prefix, of the middle, text to train on); ``key`` decides all draws."""
    offsets = boundaries(text)
    n = len(offsets) - 1
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= REARRANGED or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    a, b = RankIndex(offsets).offset(*sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < SUFFIX_FIRST:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: Column, form: Column) -> Column:
    """The original text, from the training text and its form alone."""
    def order(marks: tuple[str, ...], parts: str) -> Column:
        return F.regexp_replace(output, "(?s)^" + "".join(f"{mark}(.*)" for mark in marks), parts)
    return (F.when(form == "psm", order((PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
            .when(form == "spm", order((SUFFIX, PREFIX, MIDDLE), "$2$3$1")).otherwise(output))


def fill_in_middle(docs: DataFrame, out: str = "infill", seed: int = SEED) -> DataFrame:
    """Add a struct ``out`` (n, form, prefix_chars, middle_chars, output) to every document.

    The draws depend on doc_id and seed only, so reruns agree and rows with one id are cut at the same shares.
    A null text is an empty one; a null id draws as an id of its own.  Texts that are empty or hold one of the marks
    stay plain.  Whole texts are cut, however long; memory follows the longest text of a batch.  All columns stay;
    ``out`` gets underscores while it clashes with one.  An empty table stays empty.
    """
    @F.pandas_udf(_CUT)
    def cut(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [rearranged(text, key, seed) for text, key in zip(texts, keys)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    return docs.withColumn(fresh_name(docs, out), cut(text_of(), key))


def infill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each of the ``documents`` is rearranged, with checksums of its training text and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return cut.select("doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
                      F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))

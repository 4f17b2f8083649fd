"""Shared row preparation for jobs over a folder of tables.

Jobs read tables by name from a folder (``base_dir``) and start from the same
clean views: current observations (the latest delivery per row id), distinct
complete rows of the small measurement tables, and usable dense vectors.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.linear import finite_all
from tabml.session import read_table

OBS_FEATURES = [f"f_{i}" for i in range(14)]
BANKNOTE_FEATURES = ["variance", "skewness", "curtosis", "entropy"]
CLINIC_FEATURES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]
VECTOR_DIM = 16


def sql_text(name: str) -> str:
    """Reference SQL shipped beside the jobs, by file name without extension."""
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql")) as fh:
        return fh.read()


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows with none of ``cols`` null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).distinct()


def banknotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct banknote scans with no null column."""
    return complete_rows(read_table(spark, base_dir, "banknote_scans"),
                         ["row_id", *BANKNOTE_FEATURES, "target"])


def clinic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clinic records with no null column."""
    return complete_rows(read_table(spark, base_dir, "clinic_measures"),
                         ["row_id", *CLINIC_FEATURES, "target"])


def current_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of every observation (conflicting ties left out)."""
    from tabml.sources.observations import latest_deliveries
    current, _ = latest_deliveries(read_table(spark, base_dir, "observations"))
    return current


def regression_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current observations with finite features and target."""
    return current_observations(spark, base_dir).where(finite_all([*OBS_FEATURES, "y"]))


def classification_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current observations with finite features and a 0/1 label."""
    return (current_observations(spark, base_dir)
            .where(finite_all(OBS_FEATURES) & F.col("label").isin(0, 1)))


def usable_vectors(spark: SparkSession, base_dir: str, dim: int = VECTOR_DIM,
                   need_label: bool = False) -> DataFrame:
    """Vectors with exactly ``dim`` non-null values, spread into columns v_0 .. v_{dim-1}."""
    df = read_table(spark, base_dir, "vector_rows")
    ok = (F.col("features").isNotNull() & (F.size("features") == dim)
          & (F.size(F.filter("features", lambda x: x.isNull())) == 0))
    if need_label:
        ok = ok & F.col("label").isin(0, 1)
    return df.where(ok).select("row_id", *[F.col("features")[i].alias(f"v_{i}") for i in range(dim)],
                               "label")


def vector_cols(dim: int = VECTOR_DIM) -> list[str]:
    return [f"v_{i}" for i in range(dim)]


def is_validation(col: str = "row_id") -> F.Column:
    """The fixed hold-out rule: row ids divisible by 5."""
    return (F.col(col) % 5) == 0

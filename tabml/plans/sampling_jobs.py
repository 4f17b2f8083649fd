"""Sampling jobs: exact-size samples, bootstrap weights, feature subsets and out-of-bag rows.

All draws are keyed hashes of (seed, purpose, member, key), so the same seed
gives the same sample on any partitioning or row order, and no sample is
ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.sampling import (RowSample, bootstrap_weights, feature_table, sample_features as pick_features,
                                      sample_rows as draw_rows)
from tabml.session import read_table


def sample_rows(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """round(n * fraction) distinct observation ids drawn without replacement."""
    ids = read_table(spark, base_dir, "observations").select("row_id")
    return draw_rows(ids, "row_id", fraction, seed, purpose="sample_rows")


def bootstrap_rows(spark: SparkSession, base_dir: str, members: int = 10, size: float = 0.5,
                   seed: int = 42) -> DataFrame:
    """(member, row_id, weight): per member round(n * size) draws with replacement of clinic ids."""
    ids = read_table(spark, base_dir, "clinic_measures").select("row_id")
    return bootstrap_weights(spark, ids, "row_id", list(range(members)), size, seed, purpose="bootstrap_rows")


def observation_feature_names(spark: SparkSession, base_dir: str) -> list[str]:
    """The numeric feature columns f_0, f_1, ... of the observations table, in column order."""
    cols = read_table(spark, base_dir, "observations").columns
    return [c for c in cols if c.startswith("f_") and c[2:].isdigit()]


def sample_features(spark: SparkSession, base_dir: str, members: int = 10, fraction: float = 0.5,
                    seed: int = 42) -> DataFrame:
    """(member, feature, position): an ordered random half of the observation features per member."""
    picks = pick_features(observation_feature_names(spark, base_dir), list(range(members)), fraction, seed)
    return feature_table(spark, picks)


def oob_rows(spark: SparkSession, base_dir: str, members: int = 5, size: float = 0.5,
             seed: int = 42) -> DataFrame:
    """(member, row_id) of banknote ids that a member's half-size sample did not draw."""
    ids = read_table(spark, base_dir, "banknote_scans").select("row_id").distinct()
    sample = RowSample(ids, "row_id", list(range(members)), size, seed, purpose="oob_rows")
    return sample.out_of_bag(ids).select(F.col("member").cast("int"), "row_id")


# ----------------------------------------------------------------- DuckDB SQL
# The same keyed draws by sorting: a member's sample is its m smallest (hash, key) pairs.

def _hash_sql(purpose: str, member: str, key: str) -> str:
    return f"('0x' || substr(md5('42:{purpose}:' || {member} || ':' || {key}), 1, 13))::BIGINT"


DRAWN_ROWS_SQL = f"""
WITH ids AS (SELECT DISTINCT row_id FROM observations),
h AS (SELECT row_id, {_hash_sql('sample_rows', "'0'", 'row_id::VARCHAR')} AS h FROM ids)
SELECT row_id FROM (SELECT row_id, row_number() OVER (ORDER BY h, row_id) AS rk FROM h)
WHERE rk <= (SELECT round_even(count(*) * 0.1, 0) FROM ids)"""

UNDRAWN_ROWS_SQL = f"""
WITH ids AS (SELECT DISTINCT row_id FROM banknote_scans),
h AS (SELECT m.member, row_id, {_hash_sql('oob_rows', 'm.member::VARCHAR', 'row_id::VARCHAR')} AS h
      FROM ids, range(0, 5) m(member)),
r AS (SELECT *, row_number() OVER (PARTITION BY member ORDER BY h, row_id) AS rk FROM h)
SELECT member::INT AS member, row_id FROM r WHERE rk > (SELECT round_even(count(*) * 0.5, 0) FROM ids)"""

PICKED_FEATURES_SQL = f"""
WITH f AS (SELECT m.member, i, 'f_' || i AS feature FROM range(0, 10) m(member), range(0, 14) t(i)),
h AS (SELECT *, {_hash_sql('features', 'member::VARCHAR', 'feature')} AS h FROM f),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member ORDER BY h, feature) AS rk FROM h)
        WHERE rk <= 7)
SELECT member::INT AS member, feature, (row_number() OVER (PARTITION BY member ORDER BY i) - 1)::INT AS position
FROM top"""

BOOTSTRAP_WEIGHTS_SQL = f"""
WITH ids AS (SELECT DISTINCT row_id FROM clinic_measures),
ix AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM ids),
sz AS (SELECT count(*) AS n, round_even(count(*) * 0.5, 0)::BIGINT AS m FROM ids),
d AS (SELECT id // sz.m AS member, id % sz.m AS draw, sz.n FROM sz, range(0, 10 * (SELECT m FROM sz)) r(id)),
p AS (SELECT member, floor({_hash_sql('bootstrap_rows', 'member::VARCHAR', 'draw::VARCHAR')}
                             / 4503599627370496.0 * n)::BIGINT AS pos FROM d)
SELECT member::INT AS member, row_id, count(*) AS weight FROM p JOIN ix USING (pos) GROUP BY member, row_id"""

"""Samples: exact sizes, independence from partitioning, seeds, bootstrap sums and out-of-bag cover."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabml.functions.hashing import quick_hash52
from tabml.operators.sampling import RowSample, bootstrap_weights, sample_features, sample_rows


def _ids(spark, n=1003):
    return spark.range(0, n).select((F.col("id") * 7 + 3).alias("row_id"))


def test_sample_rows_exact_size_and_repeatable_across_partitioning(spark):
    ids = _ids(spark)
    a = {r[0] for r in sample_rows(ids, "row_id", 0.1, seed=42).collect()}
    b = {r[0] for r in sample_rows(ids.repartition(7).orderBy(F.rand(1)), "row_id", 0.1, seed=42).collect()}
    c = {r[0] for r in sample_rows(ids, "row_id", 0.1, seed=43).collect()}
    assert len(a) == round(1003 * 0.1) == 100
    assert a == b
    assert a != c


def test_sample_count_and_repeated_keys(spark):
    ids = _ids(spark, 50).unionByName(_ids(spark, 50))
    got = sample_rows(ids, "row_id", 7, seed=1).collect()
    assert len(got) == 7 and len({r[0] for r in got}) == 7


def test_oob_rows_are_the_complement(spark):
    ids = _ids(spark, 201)
    s = RowSample(ids, "row_id", [0, 1, 2], 0.5, seed=42, purpose="t")
    drawn = s.rows(ids).collect()
    oob = s.out_of_bag(ids).collect()
    for m in (0, 1, 2):
        d = {r["row_id"] for r in drawn if r["member"] == m}
        o = {r["row_id"] for r in oob if r["member"] == m}
        assert len(d) == round(201 * 0.5) == 100
        assert not d & o and len(d | o) == 201


def test_bootstrap_weights_sum_to_draws_and_ignore_partitioning(spark):
    ids = _ids(spark, 300)
    w = bootstrap_weights(spark, ids, "row_id", range(4), 0.5, seed=42)
    w2 = bootstrap_weights(spark, ids.repartition(5), "row_id", range(4), 0.5, seed=42)
    sums = {r["member"]: r["s"] for r in w.groupBy("member").agg(F.sum("weight").alias("s")).collect()}
    assert sums == {m: 150 for m in range(4)}
    assert sorted(map(tuple, w.collect())) == sorted(map(tuple, w2.collect()))
    assert w.where("weight < 1").count() == 0


def test_sample_features_keeps_column_order():
    feats = [f"f_{i}" for i in range(14)]
    picks = sample_features(feats, range(10), 0.5, seed=42)
    for m, fs in picks.items():
        assert len(fs) == 7 and len(set(fs)) == 7
        assert fs == [f for f in feats if f in fs]
    assert len({tuple(v) for v in picks.values()}) > 1


def test_quick_draws_are_exact_in_size_and_new_for_every_member(spark):
    rows = spark.range(5000).withColumnRenamed("id", "row_id")
    sample = RowSample(rows, "row_id", list(range(30)), 0.1, hashed=quick_hash52)
    drawn = np.array([r[0] for r in rows.orderBy("row_id").select(sample.weight_array()).collect()])
    assert (drawn.sum(axis=0) == 500).all()
    both = drawn.T @ drawn - 500 * np.eye(30)
    assert both.max() < 100 and abs(both.sum() / (30 * 29) - 50) < 3

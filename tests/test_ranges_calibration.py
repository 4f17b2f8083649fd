"""Ranks and running sums over ranges, calibrated scores, prediction ranges and drifting sources."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.functions.ordered import medians, prefix_sums
from tabml.plans import calibration, drift
from tests.duck import assert_matches


@pytest.fixture(scope="module")
def skewed():
    """One group with most rows, many ties and a huge value."""
    rng = np.random.default_rng(8)
    values = {0: np.round(rng.normal(size=901), 1), 1: np.append(rng.normal(size=9), 1e15), 2: np.array([4.0])}
    return {g: [float(v) for v in vs] for g, vs in values.items()}


def _rows(spark, groups):
    return spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double").repartition(4)


def test_medians_equal_numpy_for_any_range_size(spark, skewed):
    for range_rows in (7, 100_000):
        got = {r["g"]: (r["n"], r["value"]) for r in medians(_rows(spark, skewed), ["g"], "v", range_rows).collect()}
        assert got == {g: (len(vs), float(np.median(vs))) for g, vs in skewed.items()}


def test_running_sums_cross_the_ranges_of_a_group(spark, skewed):
    counts = _rows(spark, skewed).groupBy("g", "v").agg(F.count("*").alias("c"))
    for down in (False, True):
        for r in prefix_sums(counts, ["g"], "v", ["c"], descending=down, range_rows=7).collect():
            assert r["before_c"] == sum((x > r["v"]) if down else (x < r["v"]) for x in skewed[r["g"]])
    single = counts.where("g = 0").drop("g")
    got = prefix_sums(single, [], "v", ["c"], range_rows=7).collect()
    assert got and all(r["before_c"] == sum(x < r["v"] for x in skewed[0]) for r in got)


def test_calibration_is_the_best_rising_function(spark):
    rng = np.random.default_rng(3)
    score = np.round(rng.random(300), 2)
    label = (rng.random(300) < score).astype(int)
    df = spark.createDataFrame([(1, float(s), int(t)) for s, t in zip(score, label)], "model_id int, score double, label int")
    # at a score, the best rising function is the highest over starts of the lowest mean over ends
    known = np.unique(score)
    want = [max(min(label[(score >= a) & (score <= b)].mean() for b in known[known >= s]) for a in known[known <= s])
            for s in known]
    for range_rows in (10, 100_000):
        steps = sorted((r["score"], r["pos"] / r["n"]) for r in calibration.calibration_steps(df, range_rows).collect())
        assert np.allclose([max(v for start, v in steps if start <= s) for s in known], want)


def test_calibrated_scores_follow_the_steps_of_their_model(spark, small, tmp_path):
    found = calibration.calibrated_scores(spark, small, str(tmp_path)).toPandas()
    steps = spark.read.parquet(str(tmp_path / "calibration_steps")).toPandas()
    assert found["score_id"].is_unique and found["calibrated"].notna().any()
    for model, rows in found.groupby("model_id"):
        own = steps[steps["model_id"] == model].sort_values("score")
        if own.empty:
            assert rows["calibrated"].isna().all()
            continue
        place = np.maximum(np.searchsorted(own["score"], rows["score"], side="right") - 1, 0)
        assert np.array_equal(rows["calibrated"], (own["pos"] / own["n"]).to_numpy()[place])


def test_prediction_ranges_match_sql(spark, small, odd):
    for folder in (small, odd):
        assert_matches(calibration.prediction_intervals(spark, folder), calibration.PREDICTION_INTERVALS_SQL, folder)


def test_source_drift_matches_sql(spark, tiny, odd):
    for folder in (tiny, odd):
        assert assert_matches(drift.source_drift(spark, folder), drift.SOURCE_DRIFT_SQL, folder) > 0


def test_source_drift_counts_on_from_range_to_range(spark, tiny):
    keys = ["source_id", "feature"]
    whole, parts = (drift.source_drift(spark, tiny, n).toPandas().sort_values(keys, ignore_index=True) for n in (10**6, 50))
    assert len(whole) > 0 and whole.equals(parts)

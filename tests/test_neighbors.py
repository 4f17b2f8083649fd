"""Distance joins against brute force on small hand-built rows, including ties and repeated points."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.functions import nearest
from tabml.functions.distance import block_distances
from tabml.functions.nearest import _Bounds
from tabml.operators import neighbors
from tabml.operators.neighbors import closest_pairs, knn_join, radius_pairs, weighted_vote
from tests import brute


def _vectors(spark, n, d, seed, dup=True):
    rng = np.random.default_rng(seed)
    x = rng.integers(-3, 4, size=(n, d)).astype(float)  # small integers: many exact distance ties
    if dup:
        x[1] = x[0]
        x[5] = 0.0  # a zero vector: no cosine neighbours
    rows = [(int(i), [float(v) for v in x[i]], int(i % 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v array<double>, label int")
    return x, df.select("id", "label", *[F.col("v")[j].alias(f"c{j}") for j in range(d)])


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev", "cosine"])
def test_knn_join_equals_brute_force(spark, metric):
    x, df = _vectors(spark, 40, 3, 1)
    feats = ["c0", "c1", "c2"]
    q = df.where("id % 4 = 0")
    t = df.where("id % 4 <> 0").withColumnRenamed("id", "tid")
    got = knn_join(q, t, "id", "tid", feats, 4, metrics=[metric], block_rows=7).collect()
    qi = [i for i in range(40) if i % 4 == 0]
    ti = [i for i in range(40) if i % 4 != 0]
    want = brute.knn(qi, x[qi], ti, x[ti], 4, metric)
    got_map = {}
    for r in got:
        got_map.setdefault(r["id"], []).append((r["rank"], r["tid"], r["distance"]))
    for qid, lst in want.items():
        g = sorted(got_map.get(qid, []))
        assert [(a, b) for a, b, _ in g] == [(a, b) for a, b, _ in lst]
        assert np.allclose([c for *_, c in g], [c for *_, c in lst])


def test_knn_join_weights_fill_slots(spark):
    rows = [(0, 0.0, 1), (1, 1.0, 3), (2, 5.0, 1)]
    t = spark.createDataFrame(rows, "tid long, c0 double, w int")
    q = spark.createDataFrame([(10, 0.9)], "id long, c0 double")
    got = knn_join(q, t, "id", "tid", ["c0"], 3, weight_col="w").orderBy("rank").collect()
    assert [r["tid"] for r in got] == [1, 1, 1]


def test_distance_weighting_gives_zero_distances_all_weight(spark):
    nb = spark.createDataFrame([(1, 1, 0.0, 10.0), (1, 2, 0.0, 20.0), (1, 3, 1.0, 100.0)],
                               "q long, rank int, distance double, y double")
    assert weighted_vote(nb, ["q"], "y", "distance").collect()[0]["vote"] == 15.0
    assert weighted_vote(nb, ["q"], "y", "rank").collect()[0]["vote"] == pytest.approx(
        (10 + 20 / 2 + 100 / 3) / (1 + 1 / 2 + 1 / 3))


def _points(spark, seed=3, n=60):
    rng = np.random.default_rng(seed)
    pts = np.round(rng.uniform(0, 6, size=(n, 2)), 1)
    pts[7] = pts[3]  # a repeated point: distance 0
    rows = [(int(i), int(i % 2), float(p[0]), float(p[1])) for i, p in enumerate(pts)]
    return pts, spark.createDataFrame(rows, "id long, g int, x double, y double")


def test_radius_pairs_equal_brute_force_and_are_symmetric(spark):
    pts, df = _points(spark)
    got = {(r["src"], r["dst"]) for r in radius_pairs(df, "id", ["g"], ["x", "y"], 1.0).collect()}
    d = brute.distances(pts, pts, "euclidean")
    want = {(i, j) for i in range(len(pts)) for j in range(len(pts))
            if i != j and i % 2 == j % 2 and d[i, j] < 1.0}
    assert got == want
    assert all((b, a) in got for a, b in got)


def test_closest_pairs_equal_brute_force(spark):
    pts, df = _points(spark, seed=5)
    pts[7] = pts[3] + 0.05
    df = spark.createDataFrame([(int(i), int(i % 2), float(p[0]), float(p[1])) for i, p in enumerate(pts)],
                               "id long, g int, x double, y double")
    got = {r["g"]: (r["id_i"], r["id_j"]) for r in closest_pairs(df, "id", "g", ["x", "y"]).collect()}
    d = brute.distances(pts, pts, "euclidean")
    for g in (0, 1):
        idx = [i for i in range(len(pts)) if i % 2 == g]
        best = min((d[i, j], i, j) for i in idx for j in idx if i < j)
        assert got[g] == (best[1], best[2])


def _closest(rows):
    """Brute force: per group the least (distance, i, j) of rows with different ids."""
    best = {}
    for i, g, *p in rows:
        for j, h, *q in rows:
            if g is not None and g == h and i < j and None not in (*p, *q):
                d = math.sqrt(sum((a - b) ** 2 for a, b in zip(p, q)))
                if not math.isnan(d):
                    best[g] = min(best.get(g, (math.inf, math.inf, math.inf)), (d, i, j))
    return sorted((g, i, j, d) for g, (d, i, j) in best.items())


def test_closest_pairs_of_odd_groups(spark):
    rng = np.random.default_rng(8)

    def group(g, points, ids=None):
        return [(int(i), g, *map(float, p)) for i, p in zip(rng.permutation(len(points)) if ids is None else ids, points)]
    crowd = rng.normal(size=(150, 3)) * 1e-3
    rows = [*group(1, [*crowd, (1e9, 1e9, -1e9)]),  # crowded in one spot of a huge box
            *group(2, [*crowd[:60], *[(5, 5, 5)] * 40, *[(6, 5, 5)] * 9]),  # places with many points
            *group(3, np.repeat(crowd[:50], 2, axis=0), np.repeat(np.arange(50), 2)),  # every row twice
            *group(4, [(x, 0, 0) for x in range(40)]), *group(5, [(1, 1, 1)]),
            *group(6, [(1, 1, 1), (math.inf, 1, 1)]), *group(7, [*crowd[:20], (math.inf, 1, 1), (-math.inf, 1, 1)]),
            *group(8, [*crowd[:20], (math.nan, 0, 0), (math.nan, 0, 0)]), *group(None, crowd[:5]),
            *group(9, crowd[:5], [3] * 5), *group(10, [(0, 0, 0), (-0.0, 0, 0), (1, 0, 0)]),
            *group(11, [(0, 0, 0), (1e-170, 0, 0), (1, 0, 0)]),
            (7, 12, None, 1.0, 1.0), (8, 12, 1.0, 1.0, 1.0), (9, 12, 1.0, 1.0, 4.0), (6, 12, None, 1.0, 1.0)]
    schema = "id long, g int, x double, y double, z double"
    found = closest_pairs(spark.createDataFrame(rows, schema), "id", "g", ["x", "y", "z"])
    assert sorted(map(tuple, found.collect())) == _closest(rows)
    assert closest_pairs(spark.createDataFrame([], schema), "id", "g", ["x", "y", "z"]).collect() == []


@pytest.mark.parametrize("piled", [0, 800])
def test_closest_pairs_copy_and_compare_few_points(spark, monkeypatch, piled):
    points = np.random.default_rng(2).normal(size=(4000, 3))
    points[:piled] = 1.0
    rows = spark.createDataFrame([(i, 1, *map(float, p)) for i, p in enumerate(points)],
                                 "id long, g int, x double, y double, z double")
    joined, join = [], neighbors.radius_pairs
    monkeypatch.setattr(neighbors, "radius_pairs", lambda *a, **k: joined.append(join(*a, **k)) or joined[-1])

    def shuffled(plan):
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        own = plan.metrics().get("shuffleRecordsWritten")
        return (own.get().value() if own.isDefined() else 0) + sum(map(shuffled, below))
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        closest_pairs(rows, "id", "g", ["x", "y", "z"])
        assert sum(len(pairs.collect()) for pairs in joined) < 4000
        assert sum(shuffled(pairs._jdf.queryExecution().executedPlan()) for pairs in joined) < 4 * 4000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_radius_pairs_are_the_same_in_wider_cells(spark):
    _, df = _points(spark)
    for once in (False, True):
        near, wide = (sorted(map(tuple, radius_pairs(df, "id", ["g"], ["x", "y"], 1.0, once=once, cell=cell)
                                 .select(F.least("src", "dst"), F.greatest("src", "dst"), "distance").collect()))
                      for cell in (None, F.lit(2.5)))
        assert near == wide


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev", "cosine"])
def test_only_near_rows_are_measured_exactly(monkeypatch, metric):
    rng = np.random.default_rng(4)
    points, queries = rng.normal(size=(5000, 6)) + 40, rng.normal(size=(60, 6)) + 40
    points[100:900] = points[7]
    points[3, 2], points[4], queries[5, 1] = np.inf, 1e20, 1e17
    measured, exactly = [], nearest.pair_distances
    monkeypatch.setattr(nearest, "pair_distances", lambda a, b, m: measured.append(len(a)) or exactly(a, b, m))
    found = {}
    for part in nearest.nearest_rows(queries, points, metric, 3, np.ones((5000, 1), int), np.ones((60, 1), bool)):
        for query, point, _, slots, distance in zip(*part):
            found.setdefault(query, []).extend([(distance, point)] * slots)
    with np.errstate(all="ignore"):
        wanted = block_distances(queries, points, metric)
    for i, row in enumerate(wanted):
        assert np.allclose([d for d, _ in sorted(found[i])[:3]], np.sort(row)[:3], rtol=1e-9, atol=1e-13)
    assert sum(measured) < 60 * 5000 / 4


def test_samples_share_one_comparison(spark):
    train = spark.createDataFrame([(1, 1.0, [1, 0]), (2, 2.0, [2, 1]), (3, 3.0, [0, 1]), (4, 4.0, [1, 3]), (5, 0.0, [0, 0])],
                                  "tid long, c0 double, w array<int>")
    queries = spark.createDataFrame([(10, 0.0, [True, True]), (11, 9.0, [False, True])], "id long, c0 double, ask array<boolean>")
    got = knn_join(queries, train, "id", "tid", ["c0"], 3, samples_col="w", asked_col="ask").collect()
    assert sorted((r["id"], r["sample"], r["rank"], r["tid"]) for r in got) == [
        (10, 0, 1, 1), (10, 0, 2, 2), (10, 0, 3, 2), (10, 1, 1, 2), (10, 1, 2, 3), (10, 1, 3, 4),
        (11, 1, 1, 4), (11, 1, 2, 4), (11, 1, 3, 4)]


def test_missing_features_are_skipped(spark):
    train = spark.createDataFrame([(1, 0.0, 9.0), (2, 5.0, 1.0), (3, 6.0, 6.0)], "tid long, a double, b double")
    queries = spark.createDataFrame([(10, 0.0, None), (11, None, 2.0), (12, 6.0, 5.0)], "id long, a double, b double")
    got = knn_join(queries, train, "id", "tid", ["a", "b"], 1, skip_missing=True).collect()
    assert {r["id"]: (r["tid"], r["distance"]) for r in got} == {10: (1, 0.0), 11: (2, 1.0), 12: (3, 1.0)}


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev", "cosine"])
def test_bounds_never_hide_a_near_point(metric):
    rng = np.random.default_rng(4)
    points, queries = rng.normal(3, 2, (5000, 6)), rng.normal(3, 2, (40, 6))
    points[::500] *= 1e4  # far outside the range of the others
    bounds = _Bounds(points, metric)
    least, rest = bounds.least(queries)
    of_run = bounds.runs(np.arange(1, len(points) + 1)) - 1
    for run, members in enumerate(of_run):
        members = members[members >= 0]
        if len(members):
            nearest = block_distances(queries, points[members], metric).min(axis=1)
            assert (least[:, run] <= bounds.limit(nearest, rest)).all()
    assert sorted(of_run[of_run >= 0]) == list(range(len(points)))


def test_blocks_of_neighbours_are_not_put_together_in_one_task(spark, capsys):
    points = spark.range(60).selectExpr("id", "id % 7 * 1.0 AS x")
    knn_join(points, points.withColumnRenamed("id", "t"), "id", "t", ["x"], 2, block_rows=20).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2

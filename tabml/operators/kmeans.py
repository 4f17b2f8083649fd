"""k-means with bounding-box starts and restarts, for many groups and cluster counts at once.

Each (group, run) is an independent k-means problem: a group is a point set
(or the whole table), a run is one restart for one cluster count.  Starting
centres are drawn uniformly inside the group's bounding box from keyed
hashes, so they are repeatable under a seed.  One Lloyd iteration over every
active (group, run) is a single Spark job: points meet their group's
centres through a broadcast join of the centre table (groups x runs x k
rows, all held on the driver anyway), are assigned by ``array_min`` over
(squared distance, cluster) structs, and a partial + final aggregate returns
per (group, run, cluster) the count, coordinate sums and squared distances.

Iteration rules: at most ``max_iter`` assignments, so the centres move at
most ``max_iter - 1`` times; an empty cluster keeps its centre; a run stops
when no centre moves by more than ``tol``.  The final labels and inertia are
those of the last assignment.  Per group, the run of least inertia wins, the
first on ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.hashing import py_uniform
from tabml.operators.neighbors import nearest_centre_from_array

BROADCAST_ROW_LIMIT = 1_000_000


@dataclass
class RunState:
    k: int
    centres: np.ndarray
    active: bool = True
    inertia: float | None = None
    iterations: int = 0
    history: list | None = None


@dataclass
class KMeansModel:
    """Winning centres per (group, k); inertia of every run."""

    coords: list[str]
    group_col: str
    best: dict            # (group, k) -> (run, centres ndarray, inertia)
    runs: dict            # (group, k, run) -> RunState

    def centre_table(self, spark: SparkSession) -> DataFrame:
        rows = []
        for (g, k), (_, centres, _) in sorted(self.best.items()):
            for i, c in enumerate(centres):
                rows.append((g, int(k), i, [float(v) for v in c]))
        return spark.createDataFrame(rows, f"{self.group_col} int, k int, cluster int, center array<double>")

    def inertia_table(self, spark: SparkSession) -> DataFrame:
        rows = [(g, int(k), int(r), float(v[2])) for (g, k), v in sorted(self.best.items()) for r in [v[0]]]
        return spark.createDataFrame(rows, f"{self.group_col} int, k int, run int, inertia double")

    def assign(self, points: DataFrame, k: int) -> DataFrame:
        """Add cluster and dist (Euclidean) to the winning centres of each group for ``k``."""
        spark = points.sparkSession
        rows = [(g, [(i, [float(v) for v in c]) for i, c in enumerate(centres)])
                for (g, kk), (_, centres, _) in self.best.items() if kk == k]
        table = spark.createDataFrame(rows, f"{self.group_col} int, _centres array<struct<cluster: int, c: array<double>>>")
        joined = points.join(F.broadcast(table), on=self.group_col, how="inner")
        best = nearest_centre_from_array([F.col(c).cast("double") for c in self.coords], F.col("_centres"))
        return (joined.withColumn("_b", best)
                .withColumn("cluster", F.col("_b.cluster"))
                .withColumn("dist", F.sqrt(F.col("_b.sq_dist")))
                .drop("_b", "_centres"))


class KMeans:
    """Lloyd's k-means over groups, cluster counts and restarts in shared passes."""

    def __init__(self, ks: int | Sequence[int] = 3, max_iter: int = 10, n_init: int = 3, seed=42,
                 tol: float = 1e-12):
        self.ks = [ks] if isinstance(ks, int) else list(ks)
        if any(k < 1 for k in self.ks):
            raise ValueError("k must be at least 1")
        if max_iter < 1 or n_init < 1:
            raise ValueError("max_iter and n_init must be at least 1")
        self.max_iter = max_iter
        self.n_init = n_init
        self.seed = seed
        self.tol = tol

    def _starts(self, boxes: dict) -> dict:
        runs = {}
        for g, (lo, hi) in boxes.items():
            for k in self.ks:
                for r in range(self.n_init):
                    c = np.array([[lo[j] + py_uniform(self.seed, "kmeans_start", f"{g}:{k}:{r}:{i}", j)
                                   * (hi[j] - lo[j]) for j in range(len(lo))] for i in range(k)])
                    runs[(g, k, r)] = RunState(k, c, history=[])
        return runs

    def fit(self, points: DataFrame, coords: Sequence[str], group_col: str | None = None) -> KMeansModel:
        spark = points.sparkSession
        coords = list(coords)
        gcol = group_col or "_group"
        base = points.select((F.col(group_col) if group_col else F.lit(0)).cast("int").alias(gcol),
                             *[F.col(c).cast("double").alias(c) for c in coords])
        base = base.where(" AND ".join(f"`{c}` IS NOT NULL" for c in coords)).persist()
        try:
            box_rows = base.groupBy(gcol).agg(*[F.min(c).alias(f"_lo{j}") for j, c in enumerate(coords)],
                                              *[F.max(c).alias(f"_hi{j}") for j, c in enumerate(coords)]).collect()
            boxes = {r[gcol]: ([r[f"_lo{j}"] for j in range(len(coords))], [r[f"_hi{j}"] for j in range(len(coords))])
                     for r in box_rows}
            runs = self._starts(boxes)
            for it in range(1, self.max_iter + 1):
                active = {key: st for key, st in runs.items() if st.active}
                if not active:
                    break
                stats = self._pass(base, gcol, coords, active)
                for key, st in active.items():
                    cnt, sums, sq = stats.get(key, ({}, {}, 0.0))
                    st.inertia = float(sq)
                    st.iterations = it
                    st.history.append(st.inertia)
                    new = st.centres.copy()
                    for i, n in cnt.items():
                        if n > 0:
                            new[i] = np.asarray(sums[i]) / n
                    if it >= self.max_iter or np.max(np.abs(new - st.centres)) <= self.tol:
                        st.active = False
                    else:
                        st.centres = new
        finally:
            base.unpersist()
        best = {}
        for (g, k, r), st in sorted(runs.items()):
            cur = best.get((g, k))
            if cur is None or st.inertia < cur[2]:
                best[(g, k)] = (r, st.centres, st.inertia)
        return KMeansModel(coords, gcol if group_col else "_group", best, runs)

    @staticmethod
    def _pass(base: DataFrame, gcol: str, coords: list[str], active: dict) -> dict:
        spark = base.sparkSession
        rows = [(g, k, r, [(i, [float(v) for v in c]) for i, c in enumerate(st.centres)])
                for (g, k, r), st in active.items()]
        table = spark.createDataFrame(
            rows, f"{gcol} int, _k int, _run int, _centres array<struct<cluster: int, c: array<double>>>")
        right = F.broadcast(table) if len(rows) <= BROADCAST_ROW_LIMIT else table
        joined = base.join(right, on=gcol, how="inner")
        best = nearest_centre_from_array([F.col(c) for c in coords], F.col("_centres"))
        assigned = joined.select(gcol, "_k", "_run", *coords, best.alias("_b"))
        agg = (assigned.groupBy(gcol, "_k", "_run", F.col("_b.cluster").alias("_cl"))
               .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s{j}") for j, c in enumerate(coords)],
                    F.sum("_b.sq_dist").alias("_sq"))
               .collect())
        out: dict = {}
        for r in agg:
            key = (r[gcol], r["_k"], r["_run"])
            cnt, sums, sq = out.setdefault(key, ({}, {}, 0.0))
            cnt[r["_cl"]] = r["_n"]
            sums[r["_cl"]] = [r[f"_s{j}"] for j in range(len(coords))]
            out[key] = (cnt, sums, sq + r["_sq"])
        return out

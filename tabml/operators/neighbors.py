"""Distance joins: exact k nearest neighbours, radius pairs, closest pairs and nearest centres.

Exact kNN compares every query with every training row, so it is planned as
a blocked join: queries and training rows are hashed into blocks of about
``block_rows`` rows, each (query block, training block) pair meets in one
``cogroup().applyInPandas`` task, and the task keeps only the k best
candidates per query and metric.  A window over (metric, group, query) then
merges the per-block candidates.  No pair of rows is ever written out, and
no task holds more than two blocks.  Blocks are large, because every row is
sent once to each block of the other side; memory for distances is bounded by
itself (see :mod:`tabml.functions.nearest`).

Radius joins and closest pairs on low-dimensional points use a grid: cells
of width eps (or wider ones) on every coordinate, an equi-join between
each cell and its 3^d neighbours, and an exact distance filter.  Two points
closer than the width always sit in the same or adjacent cells, because no
coordinate gap exceeds the Euclidean distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.distance import METRICS, check_metric, distance_expr, squared_euclidean_expr
from tabml.functions.nearest import nearest_rows

BLOCK_ROWS = 131_072
LEAST_BLOCK_ROWS = 1024
TASKS = 48  # a small join is still shared among so many tasks, where it has the rows
TRAIN_BLOCKS, TRAIN_ROWS = 8, 16_384  # of them, so many divide the training rows, which else would all go to every task
MAX_PARTITIONS = 2000
BROADCAST_ROW_LIMIT = 100_000  # a few MB
CROWDED = 8  # cells are crowded when their rows meet so many times more rows than evenly spread ones would
WIDE_CELL = 8  # cells of the join for closest pairs, in multiples of the distance looked for
FINEST_CELL = 2.0 ** -50  # of the largest coordinate: doubles hardly tell narrower cells apart
LEAST_REACH = 1e-150  # squares of smaller differences lose their digits or become 0


def _nearest_fn(metrics: Sequence[str], k: int, group_cols: Sequence[str], extra_cols: Sequence[str]):
    """Per query and sample of a block pair, the training rows that fill its ``k`` slots, with how many each fills."""
    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame(columns=["_metric", *group_cols, "_sample", "_qid", "_tid", "_slots", "_dist", *extra_cols])
        t = t.sort_values("_tid", kind="mergesort").reset_index(drop=True)
        points, queries = (np.stack(side["_x"].to_numpy()).astype(float) for side in (t, q))
        draws, asked = np.stack(t["_w"].to_numpy()), np.stack(q["_asked"].to_numpy()).astype(bool)
        out = []
        for metric in metrics:
            for rows, cols, samples, slots, distances in nearest_rows(queries, points, metric, k, draws, asked):
                out.append(pd.DataFrame(
                    {"_metric": metric, **{g: q[g].to_numpy()[rows] for g in group_cols}, "_sample": samples,
                     "_qid": q["_qid"].to_numpy()[rows], "_tid": t["_tid"].to_numpy()[cols], "_slots": slots,
                     "_dist": distances, **{e: t[e].to_numpy()[cols] for e in extra_cols}}))
        return pd.concat(out, ignore_index=True)
    return run


def knn_join(queries: DataFrame, train: DataFrame, query_id: str, train_id: str,
             features: Sequence[str], k: int, metrics: Sequence[str] = ("euclidean",),
             group_cols: Sequence[str] = (), train_cols: Sequence[str] = (),
             weight_col: str | None = None, block_rows: int = BLOCK_ROWS,
             samples_col: str | None = None, asked_col: str | None = None, skip_missing: bool = False) -> DataFrame:
    """Exact k nearest training rows per query (and per metric, group and sample).

    Returns (metric, *group_cols, query_id, rank, train_id, distance, *train_cols).
    Equal distances go to the lower training id.  A query may match itself
    when it is also a training row.  ``weight_col`` (a positive integer)
    makes a training row fill that many neighbour slots, as a row drawn
    several times by a bootstrap does.  Rows with a null feature take no
    part.  Cosine neighbours of or at a zero vector do not exist.

    ``samples_col`` holds an array with such a weight for each of several
    samples of the training rows (0: not drawn).  All samples share one
    comparison, and the result tells them apart by a column ``sample``, the
    position in the array.  ``asked_col``, an array of booleans of the queries,
    says which samples a query is compared with; by default all.

    With ``skip_missing`` a query is compared by the features that it has (Euclidean distance only).
    """
    metrics = [check_metric(m) for m in metrics]
    if k < 1:
        raise ValueError("k must be at least 1")
    if skip_missing and metrics != ["euclidean"]:
        raise ValueError("missing features can only be skipped under Euclidean distance")
    group_cols = list(group_cols)
    train_cols = list(train_cols)
    feats = [F.col(f).cast("double") for f in features]
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    if samples_col:
        weights = F.col(samples_col).cast("array<int>")
    else:
        weights = F.array(F.col(weight_col).cast("int") if weight_col else F.lit(1))
    asked = F.col(asked_col) if asked_col else F.array(F.lit(True))
    known = [F.coalesce(f, F.lit(float("nan"))) for f in feats] if skip_missing else feats
    q = (queries if skip_missing else queries.where(complete)).select(
        *group_cols, F.col(query_id).alias("_qid"), F.array(*known).alias("_x"), asked.alias("_asked"))
    t = (train.where(complete).select(*group_cols, F.col(train_id).alias("_tid"), F.array(*feats).alias("_x"),
                                      weights.alias("_w"), *train_cols).where(F.exists("_w", lambda w: w > 0)))
    n_queries = q.count()
    n_train = t.count()
    nt_blocks = max(1, math.ceil(n_train / block_rows), min(TRAIN_BLOCKS, n_train // TRAIN_ROWS))
    nq_blocks = max(1, math.ceil(4 * n_queries / block_rows),
                    min(math.ceil(TASKS / nt_blocks), math.ceil(n_queries / LEAST_BLOCK_ROWS)))
    q = (q.withColumn("_qb", F.pmod(F.xxhash64("_qid"), F.lit(nq_blocks)).cast("int"))
         .withColumn("_tb", F.explode(F.sequence(F.lit(0), F.lit(nt_blocks - 1)))))
    t = (t.withColumn("_tb", F.pmod(F.xxhash64("_tid"), F.lit(nt_blocks)).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(nq_blocks - 1)))))
    keys = ["_qb", "_tb", *group_cols]
    t_schema = {f.name: f.dataType.simpleString() for f in t.schema.fields}
    q_schema = {f.name: f.dataType.simpleString() for f in q.schema.fields}
    schema = ", ".join(["_metric string"] + [f"{g} {q_schema[g]}" for g in group_cols]
                       + [f"_sample int, _qid {q_schema['_qid']}, _tid {t_schema['_tid']}, _slots int, _dist double"]
                       + [f"{c} {t_schema[c]}" for c in train_cols])
    # A given number of partitions keeps Spark from putting many blocks, small in bytes but long in work, in one task.
    n_parts = min(MAX_PARTITIONS, 4 * nq_blocks * nt_blocks)
    cand = (q.repartition(n_parts, *keys).groupBy(*keys).cogroup(t.repartition(n_parts, *keys).groupBy(*keys))
            .applyInPandas(_nearest_fn(metrics, k, group_cols, train_cols), schema))
    w = Window.partitionBy("_metric", *group_cols, "_sample", "_qid").orderBy("_dist", "_tid")
    if samples_col or weight_col:
        last = F.sum("_slots").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
        ranked = (cand.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_slots") + 1)
                  .where(F.col("_first") <= k)
                  .withColumn("rank", F.explode(F.sequence("_first", F.least("_last", F.lit(k))))))
    else:
        ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("_metric").alias("metric"), *group_cols,
                         *([F.col("_sample").alias("sample")] if samples_col else []), F.col("_qid").alias(query_id),
                         F.col("rank").cast("int"), F.col("_tid").alias(train_id),
                         F.col("_dist").alias("distance"), *train_cols)


def neighbour_weight(weight: str) -> Column:
    """Weight of a neighbour row of a knn_join result: uniform 1, rank 1/rank, distance 1/distance."""
    weight = str(weight).strip().lower()
    if weight == "uniform":
        return F.lit(1.0)
    if weight == "rank":
        return 1.0 / F.col("rank")
    if weight == "distance":
        return F.when(F.col("distance") == 0, F.lit(None).cast("double")).otherwise(1.0 / F.col("distance"))
    raise ValueError(f"unknown neighbour weight {weight!r}")


WEIGHTS = ("uniform", "rank", "distance")


def weighted_vote(neighbours: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Per key: sum(w * value) / sum(w) over the neighbours.

    Under ``distance`` weighting, neighbours at distance 0 share all the weight equally.
    """
    w = neighbour_weight(weight)
    if str(weight).strip().lower() == "distance":
        zero = (F.col("distance") == 0).cast("double")
        agg = neighbours.groupBy(*keys).agg(
            F.sum(zero).alias("_nz"), F.sum(zero * F.col(value)).alias("_sz"),
            F.sum(F.coalesce(w, F.lit(0.0))).alias("_w"),
            F.sum(F.coalesce(w * F.col(value), F.lit(0.0))).alias("_s"))
        return agg.select(*keys, F.when(F.col("_nz") > 0, F.col("_sz") / F.col("_nz"))
                          .otherwise(F.col("_s") / F.col("_w")).alias("vote"))
    return neighbours.groupBy(*keys).agg((F.sum(w * F.col(value)) / F.sum(w)).alias("vote"))


# ----------------------------------------------------------------- grid joins

def coordinate_cols(dims: int) -> list[str]:
    return ["x", "y", "z"][:dims]


def radius_pairs(points: DataFrame, id_col: str, group_cols: Sequence[str], coords: Sequence[str],
                 eps, strict: bool = True, metric: str = "euclidean", once: bool = False,
                 cell: Column | None = None) -> DataFrame:
    """Ordered pairs (src, dst) of different rows in a group closer than eps, with distance.

    ``eps`` is a number or a column of ``points`` (a per-row cell width, equal
    within a group).  Both directions appear, or with ``once`` either of them.
    Cells of width eps on every coordinate; each point meets the 3^d cells around
    its own, or with ``once`` those on one side of it.  ``cell``, a column like
    ``eps`` and at least as large, makes the cells wider: a point is then copied
    only to the cells that lie within eps of it, for most points none.
    """
    metric = check_metric(metric)
    if metric == "cosine":
        raise ValueError("grid radius joins need a coordinate metric")
    group_cols = list(group_cols)
    width = eps if isinstance(eps, Column) else F.lit(float(eps))
    side = F.col("_width" if cell is None else "_side")
    cells = [F.floor(F.col(c) / side).cast("long").alias(f"_c{i}") for i, c in enumerate(coords)]
    base = points.select(F.col(id_col).alias("_id"), *group_cols, *[F.col(c).cast("double").alias(c) for c in coords],
                         width.alias("_width"), *([] if cell is None else [cell.alias("_side")]))
    base = base.select("*", *cells)
    own = (0,) * len(coords)
    offsets = [list(o) for o in product((-1, 0, 1), repeat=len(coords)) if not once or o >= own]
    shift = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets]))
    right = base.select("*", shift.alias("_off"))
    if cell is not None:
        for i, c in enumerate(coords):
            step = F.col("_off")[i]
            right = right.where(F.floor((F.col(c) + step * F.col("_width")) / side) == F.col(f"_c{i}") + step)
    right = right.select(F.col("_id").alias("_dst"), *group_cols,
                         *[F.col(c).alias(f"_r_{c}") for c in coords], *[f"_c{i}" for i in range(len(coords))], "_off")
    right = right.select("_dst", *group_cols, *[f"_r_{c}" for c in coords],
                         (F.col("_off") == F.array(*map(F.lit, own))).alias("_same"),
                         *[(F.col(f"_c{i}") + F.col("_off")[i]).alias(f"_c{i}") for i in range(len(coords))])
    joined = base.join(right, on=[*group_cols, *[f"_c{i}" for i in range(len(coords))]], how="inner")
    dist = distance_expr([F.col(c) for c in coords], [F.col(f"_r_{c}") for c in coords], metric)
    close = (dist < F.col("_width")) if strict else (dist <= F.col("_width"))
    different = (F.col("_id") < F.col("_dst")) | ~F.col("_same") if once else F.col("_id") != F.col("_dst")
    return (joined.where(different)
            .withColumn("distance", dist).where(close)
            .select(*group_cols, F.col("_id").alias("src"), F.col("_dst").alias("dst"), "distance"))


def _even_width(extents: Sequence[float], cells: float) -> float:
    """Side of the cubes of which about ``cells`` cover a box; sides of the box thinner than a cube do not count."""
    wide = sorted((e for e in extents if e > 0), reverse=True) or [1.0]
    while (width := math.prod(e / cells ** (1 / len(wide)) for e in wide) ** (1 / len(wide))) > wide[-1] and len(wide) > 1:
        wide.pop()
    return width


def _with_group_values(points: DataFrame, group_col: str, names: Sequence[str], values: dict) -> DataFrame:
    """The points of the groups in ``values``, each with the values of its group."""
    table = points.sparkSession.createDataFrame([(g, *map(float, v)) for g, v in values.items()],
                                                ", ".join([f"{group_col} int", *[f"{n} double" for n in names]]))
    return points.join(F.broadcast(table) if len(values) <= BROADCAST_ROW_LIMIT else table, on=group_col)


def _pair_per_cell(points: DataFrame, id_col: str, group_col: str, coords: Sequence[str], widths: dict) -> DataFrame:
    """Per group, the least distance of one arbitrary pair per grid cell, and how many rows the cells' rows meet."""
    cells = [F.floor(F.col(c) / F.col("_width")).alias(f"_c{i}") for i, c in enumerate(coords)]
    drawn = F.xxhash64(id_col)
    pairs = _with_group_values(points, group_col, ["_width"], {g: [w] for g, w in widths.items()}).groupBy(
        group_col, *cells).agg(
            F.count(F.lit(1)).cast("double").alias("_n"),
            *[F.min_by(c, drawn).alias(f"_a{i}") for i, c in enumerate([id_col, *coords])],
            *[F.max_by(c, drawn).alias(f"_b{i}") for i, c in enumerate([id_col, *coords])])
    ends = [[F.col(f"_{end}{i + 1}") for i in range(len(coords))] for end in "ab"]
    equal = reduce(and_, [a == b for a, b in zip(*ends)])
    distance = F.when(equal, 0.0).otherwise(F.greatest(distance_expr(*ends), F.lit(LEAST_REACH)))
    return pairs.where("_a0 != _b0").groupBy(group_col).agg(
        F.min(distance).alias("_distance"), F.sum(F.col("_n") * F.col("_n")).alias("_meetings"))


def _coincident(points: DataFrame, id_col: str, group_col: str, coords: Sequence[str]) -> DataFrame:
    """Of the points of a group at one and the same place, those with the two lowest ids; no points that are alone."""
    place = Window.partitionBy(group_col, *coords)
    return (points.withColumn("_rank", F.dense_rank().over(place.orderBy(id_col))).where("_rank <= 2")
            .withColumn("_ids", F.max("_rank").over(place)).where("_ids = 2").drop("_rank", "_ids"))


def closest_pairs(points: DataFrame, id_col: str, group_col: str, coords: Sequence[str]) -> DataFrame:
    """Per group, the pair i < j of least Euclidean distance (ties: lowest i, then j).

    The distance of any pair is a bound for the closest one.  One arbitrary pair
    from each cell of a coarse grid gives a close bound, and needs no more than an
    aggregate.  Where points crowd in few cells, a finer grid lowers the bound
    further.  A radius join then finds the pairs within the bound; its cells are
    wider than the bound, so that few points have to be copied to other cells.
    Where the bound is 0, only points at the same place as another take part.
    """
    known = points.where(F.col(group_col).isNotNull())
    for c in coords:
        known = known.where(F.col(c).isNotNull() & ~F.isnan(c))
    stats = known.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.min(c).alias(f"_lo{i}") for i, c in enumerate(coords)],
        *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(coords)]).where("_n > 1").collect()
    bounds, widths, finest, crowded = {}, {}, {}, {}
    for r in stats:
        group, n = r[group_col], r["_n"]
        box = [(float(r[f"_lo{i}"]), float(r[f"_hi{i}"])) for i in range(len(coords))]
        extents = [hi - lo for lo, hi in box]
        bounds[group] = math.hypot(*extents)
        if not math.isfinite(bounds[group]):
            bounds[group] = widths[group] = finest[group] = math.inf
            continue
        finest[group] = max(abs(v) for side in box for v in side) * FINEST_CELL
        widths[group] = max(_even_width(extents, n ** 0.75), finest[group])
        crowded[group] = CROWDED * n ** 1.25
    refine = {g: widths[g] for g in crowded}
    while refine:
        found = _pair_per_cell(known, id_col, group_col, coords, refine).collect()
        refine = {}
        for r in found:
            group = r[group_col]
            bounds[group] = min(bounds[group], r["_distance"])
            finer = bounds[group] / (2 * math.sqrt(len(coords)))  # two points of such a cell are closer than the bound
            if r["_meetings"] > crowded[group] and finer > finest[group]:
                refine[group] = widths[group] = finer
    reach = {g: max(b * (1 + 1e-9), LEAST_REACH) for g, b in bounds.items()}
    sizes = {g: (r, max(r, min(WIDE_CELL * r, widths[g]), finest[g])) for g, r in reach.items()}
    apart, touching = ({g: s for g, s in sizes.items() if (bounds[g] == 0) == zero} for zero in (False, True))
    near = _with_group_values(known, group_col, ["_reach", "_cell"], apart)
    if touching:
        near = near.unionByName(_coincident(_with_group_values(known, group_col, ["_reach", "_cell"], touching),
                                            id_col, group_col, coords))
    pairs = radius_pairs(near, id_col, [group_col], coords, F.col("_reach"), strict=False, once=True, cell=F.col("_cell"))
    best = (pairs.where("src != dst")
            .groupBy(group_col).agg(F.min(F.struct("distance", F.least("src", "dst").alias("id_i"),
                                                   F.greatest("src", "dst").alias("id_j"))).alias("_b"))
            .select(group_col, "_b.id_i", "_b.id_j", "_b.distance").collect())
    return points.sparkSession.createDataFrame(best, f"{group_col} int, id_i bigint, id_j bigint, distance double")


# ----------------------------------------------------------------- nearest centre

def nearest_centre(coords: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """struct(sq_dist, cluster) of the nearest centre; the lower index wins ties. No shuffle."""
    options = [F.struct(squared_euclidean_expr(coords, [F.lit(float(v)) for v in c]).alias("sq_dist"),
                        F.lit(i).alias("cluster"))
               for i, c in enumerate(centres)]
    return F.array_min(F.array(*options))


def nearest_centre_from_array(coords: Sequence[Column], centres: Column) -> Column:
    """Like :func:`nearest_centre` with centres in a column array<struct<cluster, c: array<double>>>."""
    def option(c):
        sq = squared_euclidean_expr(coords, [c["c"][j] for j in range(len(coords))])
        return F.struct(sq.alias("sq_dist"), c["cluster"].alias("cluster"))
    return F.array_min(F.transform(centres, option))


__all__ = ["METRICS", "WEIGHTS", "knn_join", "weighted_vote", "radius_pairs", "closest_pairs",
           "nearest_centre", "nearest_centre_from_array", "neighbour_weight", "coordinate_cols"]

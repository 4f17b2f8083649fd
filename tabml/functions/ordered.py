"""Distributed running sums and ranks over ordered groups.

A window ``partitionBy(group).orderBy(key)`` puts a whole group into one task.
For groups that can hold a large share of the table (all distinct scores of a
model, all row ids of a table) the scan is split in two levels instead:

1. cut each group's keys into ranges at approximate quantiles, more of them the
   more rows the group has,
2. total each (group, range) -- a small table -- and run the window over those
   totals to get each range's offset,
3. run the row-level window inside each (group, range) and add the offset.

No task ever holds more than one key range of one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_scan_bucket"
RANGE_ROWS = 100_000
MAX_RANGES = 1000


def range_buckets(df: DataFrame, order_col: str, n_buckets: int = 64,
                  rel_err: float = 1e-3, out_col: str = _BUCKET) -> DataFrame:
    """Add ``out_col``: the index of the quantile range holding ``order_col``.

    Equal keys always share a range, so ties never straddle a boundary.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(order_col, probs, rel_err) if n_buckets > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None})
    if not inner:  # an empty table, or a single key
        return df.withColumn(out_col, F.lit(0))
    splits = [float("-inf")] + inner + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol=out_col,
                            handleInvalid="keep")
    return bucketizer.transform(df).withColumn(out_col, F.col(out_col).cast("int"))


def group_ranges(df: DataFrame, group_cols: Sequence[str], order_col: str, range_rows: int = RANGE_ROWS,
                 out_col: str = _BUCKET) -> DataFrame:
    """Add ``out_col``: which of its group's ranges of about ``range_rows`` rows holds ``order_col``.

    Equal keys share a range.  Rows with a null in ``group_cols`` are left out.
    """
    steps = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    sketch = [F.least(F.lit(MAX_RANGES), F.ceil(F.count(F.lit(1)) / range_rows)).cast("int").alias("_ranges"),
              F.percentile_approx(order_col, steps).alias("_quantiles")]
    chosen = F.when(F.col("_ranges") > 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.col("_ranges") - 1),
        lambda i: F.element_at("_quantiles", F.floor(i * MAX_RANGES / F.col("_ranges")).cast("int")))))
    if group_cols:
        cuts = df.groupBy(*group_cols).agg(*sketch).select(*group_cols, chosen.alias("_cuts"))
        ranged = df.join(cuts, list(group_cols))
    else:
        ranged = df.withColumn("_cuts", F.lit(df.agg(*sketch).select(chosen).first()[0]))
    place = F.coalesce(F.size(F.filter(F.col("_cuts").cast("array<double>"), lambda cut: cut < F.col(order_col))), F.lit(0))
    return ranged.withColumn(out_col, F.when(F.col("_cuts").isNull(), 0).otherwise(place)).drop("_cuts")


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_col: str,
                value_cols: Sequence[str], descending: bool = False,
                range_rows: int = RANGE_ROWS, bucket_col: str | None = None,
                with_next: bool = False) -> DataFrame:
    """Add ``before_<v>`` = sum of ``v`` over rows of the group strictly earlier in order.

    Rows must be unique per (group, order value); aggregate ties first.  With
    ``descending`` the order runs from the largest key down.  With
    ``with_next`` a ``next_<order_col>`` column holds the following key of the
    group (NULL for the last).  ``bucket_col`` may name precomputed ranges that
    respect the order; otherwise each group is cut into ranges of about
    ``range_rows`` rows.
    """
    group_cols = list(group_cols)
    key = "_scan_key"
    work = df.withColumn(key, (-F.col(order_col)) if descending else F.col(order_col))
    if bucket_col is None:
        work = group_ranges(work, group_cols, key, range_rows)
        bcol = _BUCKET
    else:
        bcol = bucket_col
    totals_aggs = [F.sum(v).alias(f"_tot_{v}") for v in value_cols]
    if with_next:
        totals_aggs.append(F.min(key).alias("_bucket_min"))
    totals = work.groupBy(*group_cols, bcol).agg(*totals_aggs)
    wb = Window.partitionBy(*group_cols).orderBy(bcol)
    offsets = totals.select(
        *group_cols, bcol,
        *[F.coalesce(F.sum(f"_tot_{v}").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *([F.min("_bucket_min").over(wb.rowsBetween(1, Window.unboundedFollowing))
           .alias("_next_bucket_min")] if with_next else []),
    )
    joined = work.join(offsets, on=[*group_cols, bcol], how="inner")
    wr = Window.partitionBy(*group_cols, bcol).orderBy(key)
    out = joined
    for v in value_cols:
        inner = F.coalesce(F.sum(v).over(wr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        out = out.withColumn(f"before_{v}", inner + F.col(f"_off_{v}"))
    if with_next:
        nxt = F.coalesce(F.lead(key).over(wr), F.col("_next_bucket_min"))
        out = out.withColumn(f"next_{order_col}", (-nxt) if descending else nxt)
    drop = [key, *[f"_off_{v}" for v in value_cols]]
    if with_next:
        drop.append("_next_bucket_min")
    if bucket_col is None:
        drop.append(_BUCKET)
    return out.drop(*drop)


def dense_index(df: DataFrame, key_col: str, out_col: str = "idx",
                group_cols: Sequence[str] = (), range_rows: int = RANGE_ROWS) -> DataFrame:
    """0-based position of each row in ``key_col`` order (keys unique per group)."""
    one = "_one"
    out = prefix_sums(df.withColumn(one, F.lit(1).cast("long")), group_cols, key_col, [one],
                      range_rows=range_rows)
    return out.withColumnRenamed(f"before_{one}", out_col).drop(one)


def value_at_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str, ranks: Callable[[Column], Sequence[Column]],
                   range_rows: int = RANGE_ROWS) -> DataFrame:
    """(group, n, value): the mean of a group's values at the 1-based ``ranks(n)`` of their order.

    Repeated values each take a place.  ``value`` is NULL where a rank lies outside the group.  Values are counted
    before they are ordered, and no task orders more than a range of one group.
    """
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    wanted = sizes.withColumn("_ranks", F.array(*[k.cast("long") for k in ranks(F.col("n"))]))
    placed = prefix_sums(counts, group_cols, "_value", ["_c"], range_rows=range_rows)
    here = F.size(F.filter("_ranks", lambda k: (k > F.col("before__c")) & (k <= F.col("before__c") + F.col("_c"))))
    picked = (placed.join(wanted, group_cols).withColumn("_here", here).where("_here > 0").groupBy(*group_cols)
              .agg(F.sum(F.col("_value") * F.col("_here")).alias("_sum"), F.sum("_here").alias("_found")))
    mean = F.when(F.col("_found") == F.size("_ranks"), F.col("_sum") / F.col("_found"))
    return wanted.join(picked, group_cols, "left").select(*group_cols, "n", mean.alias("value"))


def medians(df: DataFrame, group_cols: Sequence[str], value_col: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """(group, n, value): exact medians, the mean of the middle two for an even count."""
    return value_at_ranks(df, group_cols, value_col, lambda n: [F.floor((n + 1) / 2), F.floor(n / 2) + 1], range_rows)

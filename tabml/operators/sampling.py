"""Row and feature sampling that is exact in size and repeatable under a seed.

Every row gets a 52-bit hash per (seed, purpose, member) from
:mod:`tabml.functions.hashing`; a member's sample of size ``m`` is the ``m``
smallest rows by (hash, key).  The cut-off is found with histograms of hash
prefixes (4,096 buckets per level, collected as member x 4,096 counts at
most) and a final window over the one bucket holding the cut-off, so no task
or driver ever sees more than a bucket.  The result is the pair
(hash, key) of the m-th row: membership is then a plain filter that any later
job can evaluate without a join.

Bootstrap draws map draw ``i`` of member ``j`` to position
``floor(u * n)`` of a dense index in key order and count the repeats, giving
a (member, key, weight) table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabml.functions.hashing import HASH_BITS, half_even, hash52, py_uniform
from tabml.functions.ordered import dense_index

LEVEL_BITS = 12
MAX_EXACT_BUCKET = 200_000

ALL = "all"
NONE = "none"


def sample_size(n: int, size: int | float) -> int:
    """An int is a count; a float is a fraction rounded half to even."""
    if isinstance(size, bool):
        raise ValueError("sample size must be a number")
    if isinstance(size, int):
        m = size
    else:
        m = half_even(n * float(size))
    if m < 0:
        raise ValueError("sample size must not be negative")
    return min(m, n)


def keyed_members(df: DataFrame, key_col: str, members: Sequence, seed, purpose: str,
                  member_col: str = "member", hash_col: str = "_h", hashed: Callable = hash52) -> DataFrame:
    """One row per (member, key) with the member's hash of the key."""
    arr = F.array(*[F.lit(m) for m in members])
    return (df.select(F.col(key_col))
            .withColumn(member_col, F.explode(arr))
            .withColumn(hash_col, hashed(seed, purpose, F.col(member_col), F.col(key_col))))


def _at_prefixes(keyed: DataFrame, places: dict, shift: int, member_col: str, hash_col: str) -> DataFrame:
    """The rows whose hash starts with their member's prefix; a join costs the same for any number of members."""
    wanted = keyed.sparkSession.createDataFrame([(m, st["prefix"]) for m, st in places.items()],
                                                StructType([keyed.schema[member_col], StructField("_prefix", LongType())]))
    return (keyed.withColumn("_prefix", F.shiftright(hash_col, shift))
            .join(F.broadcast(wanted), [member_col, "_prefix"]).drop("_prefix"))


def sample_cutoffs(keyed: DataFrame, key_col: str, sizes: dict, member_col: str = "member",
                   hash_col: str = "_h", max_exact: int = MAX_EXACT_BUCKET) -> dict:
    """Per member, the (hash, key) of its m-th smallest row, or ALL / NONE.

    ``keyed`` has one row per (member, key) with distinct keys per member.
    """
    result: dict = {}
    pending = {}
    for m, size in sizes.items():
        if size <= 0:
            result[m] = NONE
        else:
            pending[m] = {"remaining": size, "prefix": None}
    level = 0
    while pending and level * LEVEL_BITS < HASH_BITS:
        level += 1
        shift = max(HASH_BITS - level * LEVEL_BITS, 0)
        prev_shift = HASH_BITS - (level - 1) * LEVEL_BITS
        looked = (keyed.where(F.col(member_col).isin(list(pending))) if level == 1
                  else _at_prefixes(keyed, pending, prev_shift, member_col, hash_col))
        counts = looked.groupBy(member_col, F.shiftright(F.col(hash_col), shift).alias("_p")).count().collect()
        by_member: dict = {}
        for row in counts:
            by_member.setdefault(row[member_col], []).append((row["_p"], row["count"]))
        done = []
        for m, st in pending.items():
            buckets = sorted(by_member.get(m, []))
            total = sum(c for _, c in buckets)
            if level == 1 and st["remaining"] >= total:
                result[m] = ALL
                done.append(m)
                continue
            before = 0
            for prefix, cnt in buckets:
                if before + cnt >= st["remaining"]:
                    st["remaining"] -= before
                    st["prefix"] = prefix
                    st["count"] = cnt
                    break
                before += cnt
        for m in done:
            pending.pop(m)
        if all(st["count"] <= max_exact for st in pending.values()):
            break
    if pending:
        w = Window.partitionBy(member_col).orderBy(hash_col, key_col)
        ranked = _at_prefixes(keyed, pending, shift, member_col, hash_col).withColumn("_rn", F.row_number().over(w))
        want = F.lit(False)
        for m, st in pending.items():
            want = want | ((F.col(member_col) == F.lit(m)) & (F.col("_rn") == F.lit(st["remaining"])))
        for row in ranked.where(want).select(member_col, hash_col, key_col).collect():
            result[row[member_col]] = (row[hash_col], row[key_col])
    return result


def in_sample(cutoffs: dict, member_col: str = "member", hash_col: str = "_h",
              key_col: str = "row_id") -> Column:
    """Boolean column: is (member, key) inside its member's sample."""
    expr = None
    for m, cut in cutoffs.items():
        if cut == ALL:
            inside = F.lit(True)
        elif cut == NONE:
            inside = F.lit(False)
        else:
            h, k = cut
            inside = (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(key_col) <= F.lit(k)))
        branch = F.col(member_col) == F.lit(m)
        expr = F.when(branch, inside) if expr is None else expr.when(branch, inside)
    return expr.otherwise(F.lit(False)) if expr is not None else F.lit(False)


class RowSample:
    """Exact-size samples without replacement, one per member, keyed by ``key_col``."""

    def __init__(self, keys: DataFrame, key_col: str, members: Sequence, size: int | float,
                 seed=42, purpose: str = "rows", n: int | None = None, hashed: Callable = hash52):
        self.hashed = hashed
        self.key_col = key_col
        self.members = list(members)
        self.seed = seed
        self.purpose = purpose
        self.n = keys.select(key_col).distinct().count() if n is None else n
        self.m = sample_size(self.n, size)
        keyed = keyed_members(keys.select(key_col).distinct(), key_col, self.members, seed, purpose, hashed=hashed)
        self.cutoffs = sample_cutoffs(keyed, key_col, {mm: self.m for mm in self.members})

    def hash_col(self, member: Column) -> Column:
        return self.hashed(self.seed, self.purpose, member, F.col(self.key_col))

    def flag(self, df: DataFrame, member_col: str = "member") -> Column:
        """Membership test for a frame that has ``member_col`` and the key."""
        return in_sample(self.cutoffs, member_col, "_h", self.key_col)

    def member_flag(self, member) -> Column:
        """Boolean column: is this row's key in ``member``'s sample (no explode needed)."""
        cut = self.cutoffs[member]
        if cut == ALL:
            return F.lit(True)
        if cut == NONE:
            return F.lit(False)
        h = self.hashed(self.seed, self.purpose, F.lit(member), F.col(self.key_col))
        return (h < F.lit(cut[0])) | ((h == F.lit(cut[0])) & (F.col(self.key_col) <= F.lit(cut[1])))

    def weight_array(self) -> Column:
        """array<double> of 1/0 sample weights, one per member in member order."""
        return F.array(*[self.member_flag(m).cast("double") for m in self.members])

    def tag(self, df: DataFrame, member_col: str = "member", out_col: str = "in_sample") -> DataFrame:
        """Explode ``df`` by member and add the membership flag."""
        arr = F.array(*[F.lit(m) for m in self.members])
        out = (df.withColumn(member_col, F.explode(arr))
               .withColumn("_h", self.hash_col(F.col(member_col))))
        return out.withColumn(out_col, in_sample(self.cutoffs, member_col, "_h", self.key_col)).drop("_h")

    def rows(self, df: DataFrame, member_col: str = "member") -> DataFrame:
        """(member, rows...) for the rows each member drew."""
        return self.tag(df, member_col).where("in_sample").drop("in_sample")

    def out_of_bag(self, df: DataFrame, member_col: str = "member") -> DataFrame:
        """(member, rows...) for the rows each member did not draw."""
        return self.tag(df, member_col).where(~F.col("in_sample")).drop("in_sample")


def sample_rows(df: DataFrame, key_col: str, size: int | float, seed=42,
                purpose: str = "rows") -> DataFrame:
    """Distinct keys of an exact-size uniform sample without replacement."""
    sample = RowSample(df, key_col, [0], size, seed, purpose)
    return sample.rows(df.select(key_col).distinct()).drop("member")


def bootstrap_weights(spark: SparkSession, keys: DataFrame, key_col: str, members: Sequence[int],
                      size: int | float, seed=42, purpose: str = "bootstrap") -> DataFrame:
    """(member, key, weight): ``size`` independent uniform draws with replacement per member.

    Draws live in ``spark.range`` and are matched to keys through a dense
    index in key order, so the table grows with the draws, never through the
    driver.  The weight is the number of times a key was drawn.
    """
    distinct = keys.select(key_col).distinct()
    n = distinct.count()
    if n == 0:
        raise ValueError("cannot bootstrap an empty table")
    m = sample_size(n, size) if not isinstance(size, int) else size
    if m <= 0:
        raise ValueError("bootstrap size must be positive")
    members = list(members)
    indexed = dense_index(distinct, key_col, "_pos")
    draws = spark.range(0, len(members) * m, numPartitions=max(1, min(4096, (len(members) * m) // 1_000_000 + 1)))
    member_arr = F.array(*[F.lit(x) for x in members])
    drawn = (draws
             .withColumn("member", F.element_at(member_arr, (F.col("id") / m).cast("int") + 1))
             .withColumn("_draw", F.col("id") % m)
             .withColumn("_pos", F.floor(
                 hash52(seed, purpose, F.col("member"), F.col("_draw")) / F.lit(float(2**HASH_BITS))
                 * F.lit(n)).cast("long"))
             .groupBy("member", "_pos").agg(F.count(F.lit(1)).alias("weight")))
    return drawn.join(indexed, on="_pos", how="inner").select(
        F.col("member").cast("int"), F.col(key_col), F.col("weight").cast("long"))


def sample_features(features: Sequence[str], members: Sequence[int], fraction: float,
                    seed=42, purpose: str = "features") -> dict[int, list[str]]:
    """Per member, round(d * fraction) distinct features kept in their original order.

    This is parameter-sized work and runs on the driver.
    """
    features = list(features)
    k = half_even(len(features) * fraction)
    if k < 1:
        raise ValueError("max_features leaves no feature to use")
    out = {}
    for m in members:
        ranked = sorted(features, key=lambda f: (py_uniform(seed, purpose, m, f), f))
        chosen = set(ranked[:k])
        out[m] = [f for f in features if f in chosen]
    return out


def feature_table(spark: SparkSession, picks: dict[int, list[str]]) -> DataFrame:
    rows = [(int(m), f, i) for m, fs in picks.items() for i, f in enumerate(fs)]
    return spark.createDataFrame(rows, "member int, feature string, position int")


def bootstrap_weight_array(rows: DataFrame, weights: DataFrame, key_col: str, members: Sequence[int],
                           out_col: str = "_wv") -> DataFrame:
    """Attach ``out_col``: per member, how many times the row's key was drawn (0 if never).

    ``weights`` is a (member, key, weight) table; it is regrouped per key into
    a member -> weight map of at most len(members) entries before one join.
    """
    per_key = weights.groupBy(key_col).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("member").cast("int"), F.col("weight").cast("double"))))
        .alias("_wmap"))
    joined = rows.join(per_key, key_col, "left")
    arr = F.array(*[F.coalesce(F.col("_wmap")[F.lit(int(m))], F.lit(0.0)) for m in members])
    return joined.withColumn(out_col, arr).drop("_wmap")

"""Random forests and bagging: many members trained in the same Spark passes.

Every member's sample is a weight per row, packed as an array column ``_wv``
(position = member).  A forest draws rows without replacement (weights 0/1)
and a feature subset once per tree; bagging draws rows with replacement
(weight = times drawn) and uses all features.  Tree members of either kind
grow together, one aggregate per tree level for all members; linear
members share one weighted Gram pass; kNN members share one blocked join.

Predictions average the members (regression values or class-1
probabilities); ``votes`` counts members with p > 0.5 and a strict majority
decides the vote.  Out-of-bag scores average, per row, only the members
that did not draw it; rows drawn by every member drop out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.sampling import RowSample, sample_features
from tabml.operators.trees import TreeEnsemble, TreeGrower


@dataclass
class TreeEnsembleModel:
    """Fitted tree members plus the weights of the training rows (for out-of-bag scoring)."""

    trees: TreeEnsemble
    features: list[str]
    n_rows: int

    def member_values(self) -> list[Column]:
        return [self.trees.value_expr(m) for m in self.trees.members()]

    def mean(self) -> Column:
        vals = self.member_values()
        return sum(vals[1:], vals[0]) / F.lit(float(len(vals)))

    def votes(self) -> Column:
        return sum([(v > 0.5).cast("int") for v in self.member_values()], F.lit(0))

    def vote_class(self) -> Column:
        return (2 * self.votes() > len(self.trees.members())).cast("int")

    def oob_mean(self, weight_col: str = "_wv") -> Column:
        """Mean over members whose weight for this row is 0; NULL when there is none."""
        vals = self.member_values()
        num = None
        den = None
        for m, v in zip(self.trees.members(), vals):
            out = (F.col(weight_col)[m] == 0).cast("double")
            num = out * v if num is None else num + out * v
            den = out if den is None else den + out
        return F.when(den > 0, num / den)

    def oob_predictions(self, rows: DataFrame, key_col: str, weight_col: str = "_wv") -> DataFrame:
        """(key, member, prediction) for every member that did not draw the row."""
        long = []
        for m, v in zip(self.trees.members(), self.member_values()):
            long.append(F.when(F.col(weight_col)[m] == 0, F.struct(F.lit(m).alias("member"), v.alias("prediction"))))
        return (rows.select(key_col, F.explode(F.filter(F.array(*long), lambda x: x.isNotNull())).alias("_p"))
                .select(key_col, "_p.member", "_p.prediction"))

    def nodes(self, spark: SparkSession) -> DataFrame:
        return self.trees.nodes(spark)

    def importance(self, spark: SparkSession) -> DataFrame:
        imp = self.trees.importance(self.features, n_total=float(self.n_rows))
        return spark.createDataFrame([(f, float(imp[f])) for f in self.features], "feature string, importance double")


def grow_members(rows: DataFrame, weights: Column, features: dict, target: str, grower: TreeGrower,
                 all_features: Sequence[str]) -> TreeEnsemble:
    """Grow one tree per member from rows weighted by the ``weights`` array column."""
    prepared = rows.select(*all_features, F.col(target).cast("double").alias("_t"), weights.alias("_wv")).persist()
    try:
        return grower.fit(prepared, features)
    finally:
        prepared.unpersist()


class RandomForest:
    """Trees on row samples without replacement and per-tree feature subsets."""

    def __init__(self, criterion: str = "variance", n_estimators: int = 10, max_features: float = 0.5,
                 max_samples: float = 0.5, max_depth: int = 5, min_samples_split: int = 2, max_leafs: int = 20,
                 bins: int | None = 16, seed=42):
        if n_estimators < 1:
            raise ValueError("n_estimators must be at least 1")
        self.grower = TreeGrower(criterion, max_depth, min_samples_split, max_leafs, bins)
        self.n_estimators = n_estimators
        self.max_features = max_features
        self.max_samples = max_samples
        self.seed = seed

    def sample(self, rows: DataFrame, key_col: str) -> RowSample:
        return RowSample(rows.select(key_col), key_col, list(range(self.n_estimators)), self.max_samples,
                         self.seed, purpose="forest_rows")

    def fit(self, rows: DataFrame, key_col: str, features: Sequence[str], target: str):
        """Return (model, rows with their ``_wv`` sample weights)."""
        features = list(features)
        sample = self.sample(rows, key_col)
        if sample.m <= 0:
            raise ValueError("max_samples leaves no rows to train on")
        picks = sample_features(features, list(range(self.n_estimators)), self.max_features, self.seed,
                                purpose="forest_features")
        weighted = rows.withColumn("_wv", sample.weight_array())
        trees = grow_members(weighted, F.col("_wv"), picks, target, self.grower, features)
        return TreeEnsembleModel(trees, features, sample.n), weighted


class BaggedTrees:
    """Trees on bootstrap weights (``_wv``) over all features."""

    def __init__(self, criterion: str = "entropy", max_depth: int = 5, min_samples_split: int = 2,
                 max_leafs: int = 20, bins: int | None = None):
        self.grower = TreeGrower(criterion, max_depth, min_samples_split, max_leafs, bins)

    def fit(self, weighted: DataFrame, members: Sequence[int], features: Sequence[str], target: str,
            n_rows: int) -> TreeEnsembleModel:
        features = list(features)
        trees = grow_members(weighted, F.col("_wv"), {m: features for m in members}, target, self.grower, features)
        return TreeEnsembleModel(trees, features, n_rows)

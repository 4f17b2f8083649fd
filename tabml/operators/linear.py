"""Gradient-trained linear models: least squares, logistic regression, SVM scoring.

Full-batch least squares never rescans the table per step: one aggregate
collects the weighted Gram matrix X'X, X'y and the row count (grouped by any
key such as an ensemble member, a source or a fold), and every gradient step
(2/m)(X'X w - X'y) then runs on the driver in O(d^2).  Logistic regression
needs one aggregate of d+1 sums per step over a persisted projection; a
mini-batch step filters that projection by an exact-size hashed sample.

Weights start at 1, the intercept comes first and is penalised like any other
weight (l1 * sign(w) + 2 * l2 * w), and the learning rate is a number or a
function of the step counted from 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.hashing import quick_hash52
from tabml.functions.metrics import LOG_EPS
from tabml.operators.sampling import RowSample

INTERCEPT = "intercept"

Rate = float | Callable[[int], float]


def rate_at(rate: Rate, step: int) -> float:
    return float(rate(step)) if callable(rate) else float(rate)


def linear_expr(terms: Sequence[str], weights: Sequence[float]) -> Column:
    """w0 + sum(w_j * x_j) with the weights as literals; terms bind by name."""
    expr = F.lit(float(weights[0]))
    for name, w in zip(terms[1:], weights[1:]):
        expr = expr + F.lit(float(w)) * F.col(name)
    return expr


def sigmoid(z: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-z))


@dataclass
class LinearModel:
    """A fitted linear model: terms (intercept first) and their weights."""

    terms: list[str]
    weights: np.ndarray
    kind: str = "linear"
    history: list[tuple[int, float]] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.terms[1:]

    def score(self) -> Column:
        return linear_expr(self.terms, self.weights)

    def probability(self) -> Column:
        return sigmoid(self.score())

    def predict(self) -> Column:
        if self.kind == "logistic":
            return (self.probability() >= 0.5).cast("int")
        return self.score()

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(t, float(w)) for t, w in zip(self.terms, self.weights)]
        return spark.createDataFrame(rows, "term string, weight double")

    def loss_history(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(int(s), float(v)) for s, v in self.history], "step int, loss double")


def model_from_table(coefficients: DataFrame, kind: str = "linear") -> LinearModel:
    """Load a (term, weight) table; the 'intercept' row comes first, others keep table order by name."""
    rows = coefficients.select("term", "weight").collect()
    table = {r["term"]: float(r["weight"]) for r in rows}
    if INTERCEPT not in table:
        raise ValueError("model table has no intercept row")
    others = [r["term"] for r in rows if r["term"] != INTERCEPT]
    terms = [INTERCEPT, *others]
    return LinearModel(terms, np.array([table[t] for t in terms]), kind)


def _check_finite(w: np.ndarray, step: int) -> None:
    if not np.all(np.isfinite(w)):
        raise FloatingPointError(f"weights stopped being finite at step {step}; scale the features")


# ---------------------------------------------------------------- least squares

def gram_stats(df: DataFrame, features: Sequence[str], target: str, weight: str | None = None,
               group_cols: Sequence[str] = ()) -> dict:
    """One pass: per group, (m, X'X, X'y) with a constant-1 intercept column.

    Returns {group_key_tuple: (m, G, b)}; the driver holds groups x (d+1)^2 numbers.
    """
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    wcol = F.col(weight).cast("double") if weight else F.lit(1.0)
    d1 = len(cols)
    aggs = [F.sum(wcol).alias("_m")]
    for i in range(d1):
        for j in range(i, d1):
            aggs.append(F.sum(wcol * cols[i] * cols[j]).alias(f"_g{i}_{j}"))
    for i in range(d1):
        aggs.append(F.sum(wcol * cols[i] * F.col(target)).alias(f"_b{i}"))
    grouped = df.groupBy(*group_cols) if group_cols else df.groupBy()
    out = {}
    for row in grouped.agg(*aggs).collect():
        if row["_m"] is None:
            continue
        g = np.zeros((d1, d1))
        for i in range(d1):
            for j in range(i, d1):
                g[i, j] = g[j, i] = row[f"_g{i}_{j}"]
        b = np.array([row[f"_b{i}"] for i in range(d1)], dtype=float)
        key = tuple(row[c] for c in group_cols)
        out[key] = (float(row["_m"]), g, b)
    return out


def least_squares_steps(m: float, gram: np.ndarray, xty: np.ndarray, n_iter: int, rate: Rate,
                        l1: float = 0.0, l2: float = 0.0, check: bool = True) -> np.ndarray:
    """Exactly ``n_iter`` gradient steps from all-ones weights on Gram statistics."""
    if m <= 0:
        raise ValueError("no training rows")
    w = np.ones(gram.shape[0])
    # Without the finiteness check, a diverging run is a legitimate result: NaN / inf weights.
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(1, n_iter + 1):
            grad = (2.0 / m) * (gram @ w - xty)
            if l1:
                grad = grad + l1 * np.sign(w)
            if l2:
                grad = grad + 2.0 * l2 * w
            w = w - rate_at(rate, step) * grad
            if check:
                _check_finite(w, step)
    return w


def least_squares_minibatches(df: DataFrame, features: Sequence[str], target: str, n_iter: int = 50, rate: Rate = 0.1,
                              batch: int | float = 0.1, seed=42, key_col: str = "row_id") -> LinearModel:
    """Gradient steps from all-ones weights, each over a fresh exact-size sample of the rows.

    All samples are known beforehand, so one pass gives the Gram statistics of every step at once.
    """
    steps = list(range(n_iter))
    sample = RowSample(df.select(key_col), key_col, steps, batch, seed, purpose="linear_batch", hashed=quick_hash52)
    drawn = df.select(*features, target, F.posexplode(sample.weight_array()).alias("_step", "_n")).where("_n > 0")
    stats = gram_stats(drawn, features, target, group_cols=["_step"])
    w = np.ones(len(features) + 1)
    for step in steps:
        m, gram, xty = stats[step,]
        w = w - rate_at(rate, step + 1) * (2.0 / m) * (gram @ w - xty)
        _check_finite(w, step + 1)
    return LinearModel([INTERCEPT, *features], w)


class LinearRegressionGD:
    """Least squares by full-batch gradient descent.

    ``penalty`` is None, 'l1', 'l2' or 'elasticnet'.  With ``group_cols`` one
    model per group is fitted from the same single pass.
    """

    def __init__(self, n_iter: int = 100, learning_rate: Rate = 0.1, penalty: str | None = None,
                 l1_coef: float = 0.0, l2_coef: float = 0.0, check_finite: bool = True):
        self.n_iter = n_iter
        self.learning_rate = learning_rate
        self.penalty = normalize_penalty(penalty)
        self.l1 = float(l1_coef) if self.penalty in ("l1", "elasticnet") else 0.0
        self.l2 = float(l2_coef) if self.penalty in ("l2", "elasticnet") else 0.0
        self.check_finite = check_finite

    def fit_from_stats(self, stats: tuple, features: Sequence[str]) -> LinearModel:
        m, g, b = stats
        w = least_squares_steps(m, g, b, self.n_iter, self.learning_rate, self.l1, self.l2,
                                self.check_finite)
        return LinearModel([INTERCEPT, *features], w, "linear")

    def fit(self, df: DataFrame, features: Sequence[str], target: str,
            weight: str | None = None) -> LinearModel:
        stats = gram_stats(df, features, target, weight)
        if not stats:
            raise ValueError("no training rows")
        return self.fit_from_stats(stats[()], features)

    def fit_groups(self, df: DataFrame, features: Sequence[str], target: str, group_cols: Sequence[str],
                   weight: str | None = None) -> dict:
        stats = gram_stats(df, features, target, weight, group_cols)
        return {k: self.fit_from_stats(v, features) for k, v in stats.items()}


def normalize_penalty(penalty: str | None) -> str | None:
    if penalty is None:
        return None
    p = str(penalty).strip().lower()
    if p not in ("l1", "l2", "elasticnet"):
        raise ValueError(f"unknown penalty {penalty!r}")
    return p


def coefficients_by_group(spark: SparkSession, models: dict, group_names: Sequence[str],
                          group_types: Sequence[str]) -> DataFrame:
    rows = []
    for key, model in sorted(models.items()):
        for t, w in zip(model.terms, model.weights):
            rows.append((*key, t, float(w)))
    schema = ", ".join(f"{n} {ty}" for n, ty in zip(group_names, group_types)) + ", term string, weight double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- logistic regression

class LogisticRegressionGD:
    """Logistic regression by (mini-)batch gradient descent, one aggregate per step.

    ``sgd_sample`` (int count or float fraction) draws a fresh exact-size
    sample without replacement per step.  ``loss_every=N`` records, before the
    update of steps N, 2N, ..., the penalised log loss of the current weights
    on all training rows.
    """

    def __init__(self, n_iter: int = 10, learning_rate: Rate = 0.1, penalty: str | None = None,
                 l1_coef: float = 0.0, l2_coef: float = 0.0, sgd_sample: int | float | None = None,
                 loss_every: int | None = None, seed=42, key_col: str = "row_id"):
        self.n_iter = n_iter
        self.learning_rate = learning_rate
        self.penalty = normalize_penalty(penalty)
        self.l1 = float(l1_coef) if self.penalty in ("l1", "elasticnet") else 0.0
        self.l2 = float(l2_coef) if self.penalty in ("l2", "elasticnet") else 0.0
        self.sgd_sample = sgd_sample
        self.loss_every = loss_every
        self.seed = seed
        self.key_col = key_col

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        features = list(features)
        terms = [INTERCEPT, *features]
        cols = [F.lit(1.0)] + [F.col(f) for f in features]
        proj = df.select(self.key_col, *[F.col(f).cast("double").alias(f) for f in features],
                         F.col(label).cast("double").alias("_y"))
        proj = proj.persist()
        try:
            sample = None
            if self.sgd_sample is not None:
                sample = RowSample(proj.select(self.key_col), self.key_col, list(range(1, self.n_iter + 1)), self.sgd_sample,
                                   self.seed, purpose="minibatch", hashed=quick_hash52)
                if sample.m <= 0:
                    raise ValueError("mini-batch sample is empty")
            w = np.ones(len(terms))
            history = []
            for step in range(1, self.n_iter + 1):
                z = linear_expr(terms, w)
                p = sigmoid(z)
                resid = p - F.col("_y")
                aggs = [F.count(F.lit(1)).alias("_m")] + [F.sum(resid * c).alias(f"_g{i}") for i, c in enumerate(cols)]
                record = bool(self.loss_every) and step % self.loss_every == 0
                if sample is None:
                    if record:
                        y = F.col("_y")
                        aggs.append(F.avg(y * F.log(p + LOG_EPS) + (1 - y) * F.log(1 - p + LOG_EPS)).alias("_ll"))
                    row = proj.agg(*aggs).collect()[0]
                else:
                    row = proj.where(sample.member_flag(step)).agg(*aggs).collect()[0]
                    if record:
                        y = F.col("_y")
                        ll = proj.agg(F.avg(y * F.log(p + LOG_EPS) + (1 - y) * F.log(1 - p + LOG_EPS))).collect()[0][0]
                        row = {**row.asDict(), "_ll": ll}
                m = row["_m"]
                if not m:
                    raise ValueError("no training rows")
                grad = np.array([row[f"_g{i}"] for i in range(len(terms))], dtype=float) / m
                if record:
                    penalty = self.l1 * float(np.abs(w).sum()) + self.l2 * float((w * w).sum())
                    history.append((step, -float(row["_ll"]) + penalty))
                if self.l1:
                    grad = grad + self.l1 * np.sign(w)
                if self.l2:
                    grad = grad + 2.0 * self.l2 * w
                w = w - rate_at(self.learning_rate, step) * grad
                _check_finite(w, step)
            return LinearModel(terms, w, "logistic", history)
        finally:
            proj.unpersist()

    def fit_groups(self, df: DataFrame, features: Sequence[str], label: str, group_col: str,
                   weight: str) -> dict[int, LinearModel]:
        """One full-batch model per value of the int ``group_col``; a row counts ``weight`` times.

        All models share one aggregate per step, which returns a gradient per group.
        """
        if self.sgd_sample is not None or self.loss_every is not None:
            raise ValueError("grouped models take full-batch steps without a loss history")
        x = [F.lit(1.0)] + [F.col(f) for f in features]
        rows = df.select(group_col, F.col(weight).cast("double").alias("_n"), F.col(label).cast("double").alias("_y"),
                         *[F.col(f).cast("double").alias(f) for f in features]).persist()
        try:
            weights = {r[0]: np.ones(len(x)) for r in rows.select(group_col).distinct().collect()}
            for step in range(1, self.n_iter + 1) if weights else ():
                table = F.create_map(*[F.lit(v) for g, w in weights.items() for v in (g, w.tolist())])
                z = sum((F.col("_w")[i] * c for i, c in enumerate(x)), F.lit(0.0))
                pulled = (rows.withColumn("_w", table[F.col(group_col)])
                          .withColumn("_r", F.col("_n") * (sigmoid(z) - F.col("_y"))))
                for r in pulled.groupBy(group_col).agg(F.sum("_n"), *[F.sum(F.col("_r") * c) for c in x]).collect():
                    w = weights[r[0]]
                    grad = np.array(r[2:], dtype=float) / r[1] + self.l1 * np.sign(w) + 2.0 * self.l2 * w
                    weights[r[0]] = w - rate_at(self.learning_rate, step) * grad
                    _check_finite(weights[r[0]], step)
            return {g: LinearModel([INTERCEPT, *features], w, "logistic") for g, w in weights.items()}
        finally:
            rows.unpersist()

    def fit_samples(self, df: DataFrame, features: Sequence[str], label: str, n_models: int,
                    weights: str = "_wv") -> list[LinearModel]:
        """One full-batch model per place of the ``weights`` array, which says how often a row counts for each.

        All models share one pass per step, in which every task adds up its rows' gradients.
        """
        if self.sgd_sample is not None or self.loss_every is not None:
            raise ValueError("models of samples take full-batch steps without a loss history")
        rows = df.select(F.col(weights).cast("array<double>").alias("n"), F.col(label).cast("double").alias("y"),
                         F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features]).alias("x")).persist()
        w = np.ones((n_models, len(features) + 1))
        try:
            for step in range(1, self.n_iter + 1):
                sums = rows.mapInArrow(_sample_gradients(w), "model int, term int, value double")
                total = np.zeros((n_models, w.shape[1] + 1))
                for r in sums.groupBy("model", "term").agg(F.sum("value").alias("value")).collect():
                    total[r["model"], r["term"]] = r["value"]
                if not total[:, -1].all():
                    raise ValueError("a sample has no rows")
                w = w - rate_at(self.learning_rate, step) * (total[:, :-1] / total[:, -1:] + self.l1 * np.sign(w) + 2.0 * self.l2 * w)
                _check_finite(w, step)
            return [LinearModel([INTERCEPT, *features], row, "logistic") for row in w]
        finally:
            rows.unpersist()


def _sample_gradients(w: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per model (a row of ``w``): the summed gradient of a task's rows, and last the number of rows."""
    def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(w), w.shape[1] + 1))
        for batch in batches:
            n, x = (batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
                    for name, width in (("n", len(w)), ("x", w.shape[1])))
            with np.errstate(over="ignore"):
                chance = 1.0 / (1.0 + np.exp(-(x @ w.T)))
            pull = n * (chance - batch.column("y").to_numpy(zero_copy_only=False)[:, None])
            total += np.column_stack((pull.T @ x, n.sum(axis=0)))
        model, term = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({"model": model.ravel(), "term": term.ravel(), "value": total.ravel()})
    return gradients


def finite_all(cols: Sequence[str]) -> Column:
    """True when every column is non-null and finite."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
    return cond

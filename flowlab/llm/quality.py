"""Quality scores: a sparse ensemble of rules over text statistics, compiled into Spark columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import learning_part, read_table
from .text_statistics import STATISTICS, with_statistics

# Labelled texts that the rules are learnt from at most, chosen by a hash of their id.
SAMPLE = 20_000
TREES = 24
DEPTH = 3
# Texts in a leaf at least.
LEAF = 10
# Strength of the lasso penalty: a rule must lower the mean log loss by more than this.
PENALTY = 0.0008

# One condition: (statistic, threshold, True if the value must be at most the threshold).
Condition = tuple[str, float, bool]


@dataclass
class RuleEnsemble:
    """A logistic model whose inputs are rules, each a conjunction of conditions."""

    rules: list[tuple[tuple[Condition, ...], float]]
    bias: float

    def score(self, prefix: str = "") -> F.Column:
        """The probability of a good text as an expression over the columns of its statistics."""
        total = F.lit(float(self.bias))
        for conditions, weight in self.rules:
            holds = reduce(lambda a, b: a & b, (
                F.col(prefix + name) <= limit if below else F.col(prefix + name) > limit for name, limit, below in conditions))
            total = total + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> RuleEnsemble:
    """Learn rules for good texts from at most `sample` labelled ones.

    Trees are grown on random halves of the sample; the path to each of their nodes
    is a rule.  A lasso logistic regression then keeps few of them.  Rows without an
    id or label are ignored.  With only one kind of label, or none, there are no
    rules, and every text gets the share of good rows (0.5 without rows).
    """
    labels = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labels), "id")
    rows = with_statistics(texts).select("id", "label", *STATISTICS).toPandas().sort_values("id")
    values, target = rows[list(STATISTICS)].to_numpy(), rows["label"].to_numpy(dtype=float)
    good = int(target.sum())
    if good in (0, len(target)):
        return RuleEnsemble([], float(np.log((good + 0.5) / (len(target) - good + 0.5))))
    random = np.random.default_rng(0)
    paths: dict[tuple[Condition, ...], None] = {}
    for _ in range(TREES):
        part = random.choice(len(target), size=max(1, len(target) // 2), replace=False)
        columns = random.choice(len(STATISTICS), size=len(STATISTICS) * 2 // 3, replace=False)
        _grow(values[part], target[part], columns, (), paths)
    holds = {}
    for path in paths:
        held = np.logical_and.reduce([
            (values[:, STATISTICS.index(name)] <= limit) == below for name, limit, below in path])
        holds.setdefault(held.tobytes(), (path, held))
    if not holds:
        return RuleEnsemble([], float(np.log(good / (len(target) - good))))
    rules, matrix = zip(*holds.values())
    weights, bias = _fit_lasso(np.column_stack(matrix).astype(np.float32), target)
    return RuleEnsemble([(rule, w) for rule, w in zip(rules, weights) if w], bias)


def _grow(values: np.ndarray, target: np.ndarray, columns: np.ndarray, path: tuple[Condition, ...], paths: dict) -> None:
    """Split by the lowest Gini impurity over quantile thresholds and note the path to every node."""
    if path:
        paths[path] = None
    if len(path) == DEPTH or len(target) < 2 * LEAF or target.min() == target.max():
        return
    best = (target.mean() * (1 - target.mean()) * len(target) - 1e-9, -1, 0.0)
    for column in columns:
        order = np.argsort(values[:, column], kind="stable")
        x, good = values[order, column], np.cumsum(target[order])
        cuts = np.unique(np.linspace(LEAF, len(x) - LEAF, 200).astype(int))
        cuts = cuts[x[cuts - 1] < x[cuts]] if len(cuts) else cuts
        if len(cuts):
            left, right = good[cuts - 1], good[-1] - good[cuts - 1]
            impurity = left * (1 - left / cuts) + right * (1 - right / (len(x) - cuts))
            at = int(np.argmin(impurity))
            best = min(best, (float(impurity[at]), int(column), float((x[cuts[at] - 1] + x[cuts[at]]) / 2)))
    _, column, limit = best
    if column >= 0:
        below = values[:, column] <= limit
        for side, rows in ((True, below), (False, ~below)):
            _grow(values[rows], target[rows], columns, (*path, (STATISTICS[column], limit, side)), paths)


def _fit_lasso(matrix: np.ndarray, target: np.ndarray, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with an L1 penalty on all weights but the bias, by accelerated proximal steps."""
    rate = 4 / (float(matrix.sum(axis=1).max()) + 1)
    w, bias = np.zeros(matrix.shape[1], dtype=np.float32), float(np.log(target.mean() / (1 - target.mean())))
    ahead, ahead_bias = w, bias
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(matrix @ ahead + ahead_bias, -500, 500))) - target).astype(np.float32)
        new = ahead - rate * (matrix.T @ error) / len(target)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * PENALTY, 0)
        new_bias = ahead_bias - rate * float(error.mean())
        momentum = step / (step + 3)
        ahead, ahead_bias = new + momentum * (new - w), new_bias + momentum * (new_bias - bias)
        w, bias = new, new_bias
    return w, bias


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """`docs` with the probability that each whole text is good; a null text counts as empty."""
    prefix = "text statistic "
    return with_statistics(docs.drop(score_col), text_col, prefix).withColumn(score_col, model.score(prefix)).drop(
        *(prefix + name for name in STATISTICS))


def quality_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; a quarter of the labelled ones is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(learning_part("doc_id")))
    return score_quality(docs, model).select(
        "doc_id", (~learning_part("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.7, 1).otherwise(0).alias("predicted"))

"""Classifiers with one interface, so that reports can compare any of them.

A classifier learns from a table and returns a function that predicts another one.
To add one, write a class with the method ``fit``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .knn import knn_predict
from .tree import with_class_labels
from .tree_table import grow_trees

# (rows, name of their id column) -> (id, prediction), one row for each row.
Predictor = Callable[[DataFrame, str], DataFrame]


class Classifier(Protocol):
    def fit(self, train: DataFrame, cols: list[str], label: str) -> Predictor:
        """Learn `label` from the numeric columns `cols`; rows have a ``row_id``."""


@dataclass(frozen=True)
class NearestNeighbours:
    """Unweighted vote of the `k` nearest training rows."""

    k: int = 5

    def fit(self, train: DataFrame, cols: list[str], label: str) -> Predictor:
        def predict(rows: DataFrame, id_col: str) -> DataFrame:
            found = knn_predict(rows, train, cols, label, self.k, query_id=id_col)
            return found.select(F.col("row_id").alias(id_col), "prediction")

        return predict


@dataclass(frozen=True)
class DecisionTree:
    """An exact CART tree, unpruned unless `max_depth` limits it."""

    max_depth: int | None = None

    def fit(self, train: DataFrame, cols: list[str], label: str) -> Predictor:
        trees = grow_trees(train, cols, label, max_depth=self.max_depth)

        def predict(rows: DataFrame, id_col: str) -> DataFrame:
            return with_class_labels(trees.predict(rows, [id_col]), trees.classes).select(id_col, "prediction")

        return predict

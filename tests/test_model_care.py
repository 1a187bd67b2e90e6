"""Model reports, ranks and holdout bits against plain calculations on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowlab.operators.classifiers import DecisionTree, NearestNeighbours
from flowlab.operators.split import holdout_split, with_holdouts
from flowlab.operators.tree_table import fit_trees
from flowlab.plans.knn_reports import decision_maps


def _route(model, x):
    at = 0
    while model.feature[at] >= 0:
        at = model.left[at] if x[model.feature[at]] <= model.threshold[at] else model.right[at]
    return int(model.prediction[at])


def test_holdout_bits_equal_single_splits(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id")
    marked = {r.row_id: r.members for r in with_holdouts(df, seeds=[0, 3, 9]).collect()}
    for bit, seed in enumerate([0, 3, 9]):
        split = {r.row_id: r.split for r in holdout_split(df, 0.2, seed).collect()}
        assert all((members >> bit & 1 == 1) == (split[i] == "train") for i, members in marked.items())
    assert with_holdouts(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def flows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 20, 240), rng.normal(size=240).round(1), rng.integers(0, 2, 240)]).astype(float)
    y = ((x[:, 0] > 9) ^ (rng.random(240) < 0.1)).astype(int)
    apps = [["pay", "Été", "mail", "chat", "Zed", "bot", "worm"][i % 7] for i in range(240)]
    rows = [(i, apps[i], int(y[i]), *map(float, x[i])) for i in range(240)]
    return spark.createDataFrame(rows, "row_id bigint, App string, Malware int, a double, b double, c double"), x, y, np.array(apps)


def test_any_classifier_fills_the_same_grid(spark, flows):
    df, x, y, _ = flows

    class LeftHalf:
        def fit(self, train, cols, label):
            return lambda rows, id_col: rows.select(id_col, (F.col(cols[0]) < 0.5).cast("int").alias("prediction"))

    scaled = df.withColumn("a", F.col("a") / 20).withColumn("b", F.col("b") / 5)
    maps = decision_maps(scaled, ["a", "b"], "Malware", {"knn": NearestNeighbours(3), "tree": DecisionTree(2), "left": LeftHalf()}, step=0.25)
    cells = {name: {(r.i, r.j): r for r in maps.where(F.col("classifier") == name).collect()} for name in ("knn", "tree", "left")}
    assert cells["knn"].keys() == cells["tree"].keys() == cells["left"].keys() and len(cells["knn"]) > 50
    model = fit_trees(scaled, ["a", "b"], "Malware", max_depth=2)[0]
    train = np.column_stack([x[:, 0] / 20, x[:, 1] / 5])
    for key, r in cells["knn"].items():
        nearest = np.lexsort((np.arange(240), np.hypot(*(train - [r.x, r.y]).T)))[:3]
        assert r.prediction == int(y[nearest].sum() > 1)
        assert cells["tree"][key].prediction == _route(model, [r.x, r.y])
        assert cells["left"][key].prediction == int(r.x < 0.5)
    with pytest.raises(ValueError, match="max_cells"):
        decision_maps(scaled, ["a", "b"], "Malware", {"left": LeftHalf()}, step=0.25, max_cells=10)

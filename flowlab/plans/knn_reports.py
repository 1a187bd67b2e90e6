"""kNN malware detection on TCP flows: the report, its building blocks and the k sweep."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.classifiers import Classifier, DecisionTree, NearestNeighbours
from ..operators.knn import knn_join, knn_predict, knn_predict_proba, k_sweep
from ..operators.metrics import binary_counts, with_rates
from ..operators.scale import apply_minmax, fit_minmax, ranges_frame
from ..operators.split import holdout_split, stratified_split, three_way_split
from ..schema import ALL_FEATURES
from ..session import work_dir
from ..sources.results import save_result
from .flows import clean_flows


class KnnSetup:
    """TCP flows, a stratified 80/20 split (seed 42) and min-max scaling fitted on train."""

    def __init__(self, spark: SparkSession, root: str, features=ALL_FEATURES, label="Malware"):
        self.features = list(features)
        self.label = label
        flows = clean_flows(spark, root, protocol="TCP")
        split = stratified_split(flows.select("row_id", label, *self.features), label, 0.2, 42)
        # Scaling and the search for neighbours read the split many times.
        path = f"{work_dir(spark, 'knn-split')}/rows"
        split.write.parquet(path)
        self.split = split = spark.read.schema(split.schema).parquet(path)
        self.ranges = fit_minmax(split.where(F.col("split") == "train"), self.features)
        self.scaled = apply_minmax(split, self.ranges)
        self.train = self.scaled.where(F.col("split") == "train")
        self.test = self.scaled.where(F.col("split") == "test")


def knn_malware_report(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """One row: n_train, n_test, confusion counts and accuracy, recall, precision of k-NN; also written as a table."""
    s = KnnSetup(spark, root)
    pred = knn_predict(s.test, s.train, s.features, s.label, k)
    scored = pred.join(s.test.select("row_id", s.label), "row_id")
    counts = with_rates(binary_counts(scored, s.label, "prediction"))
    n_train = s.train.count()
    report = counts.select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "tp", "fp", "fn", "tn",
        "accuracy", "recall", "precision",
    )
    return save_result(report, "knn_malware_report", out_dir)


def knn_join_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = KnnSetup(spark, root)
    return knn_join(s.test, s.train, s.features, k)


def knn_predict_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = KnnSetup(spark, root)
    return knn_predict(s.test, s.train, s.features, s.label, k)


def knn_proba_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = KnnSetup(spark, root)
    return knn_predict_proba(s.test, s.train, s.features, s.label, k)


def fit_minmax_report(spark: SparkSession, root: str) -> DataFrame:
    s = KnnSetup(spark, root)
    return ranges_frame(spark, s.ranges)


def apply_minmax_report(spark: SparkSession, root: str) -> DataFrame:
    s = KnnSetup(spark, root)
    return s.scaled.select("row_id", "split", *s.features)


def knn_k_tuning_report(spark: SparkSession, root: str, ks=range(1, 52, 2)) -> DataFrame:
    """Validation recall, precision and accuracy for every odd k from 1 to 51."""
    flows = clean_flows(spark, root, protocol="TCP")
    split = three_way_split(flows.select("row_id", "Malware", *ALL_FEATURES), "Malware", 0.70, 0.15, 0.15, 42).checkpoint()
    ranges = fit_minmax(split.where(F.col("split") == "train"), ALL_FEATURES)
    scaled = apply_minmax(split, ranges)
    train = scaled.where(F.col("split") == "train")
    valid = scaled.where(F.col("split") == "valid")
    return k_sweep(valid, train, ALL_FEATURES, "Malware", ks)


def _sampled_train(spark: SparkSession, root: str, n: int = 60, seed: int = 0):
    from ..operators.split import sample_rows

    s = KnnSetup(spark, root)
    unscaled_train = s.split.where(F.col("split") == "train")
    sample = sample_rows(unscaled_train, n, seed)
    # The few sampled rows are read many times; finding them takes one pass over the training rows.
    return s, unscaled_train.join(F.broadcast(sample), "row_id").checkpoint()


def neighbors_by_scaling(spark: SparkSession, root: str, n_train: int = 60, n_queries: int = 4, k: int = 5,
                         cols=("AddressANum", "AddressBNum")) -> DataFrame:
    """Nearest sampled training rows of the first test rows, with raw and with min-max scaled features."""
    cols = list(cols)
    s, sample = _sampled_train(spark, root, n_train)
    test = s.split.where(F.col("split") == "test").orderBy("row_id").limit(int(n_queries))
    ranges = fit_minmax(sample, s.features)
    out = None
    for name, cand, q in (
        ("raw", sample, test),
        ("minmax", apply_minmax(sample, ranges), apply_minmax(test, ranges)),
    ):
        nb = knn_join(q, cand, cols, k)
        xy = cand.select(F.col("row_id").alias("neighbor_id"), F.col(cols[0]).cast("double").alias("x"),
                         F.col(cols[1]).cast("double").alias("y"))
        part = nb.join(xy, "neighbor_id").select(
            F.lit(name).alias("scaling"), "query_id", "rank", "neighbor_id", "distance", "x", "y"
        )
        out = part if out is None else out.unionByName(part)
    return out


def grid_cells(rows: DataFrame, cols: list[str], step: float = 0.01, pad: float = 0.5, max_cells: int = 50_000_000) -> DataFrame:
    """(id, i, j and the two features) for a regular grid over the range of two features, `pad` wider on each side."""
    ends = rows.agg(*[f(c) for c in cols for f in (F.min, F.max)]).first()
    x_min, x_max, y_min, y_max = (end + side * pad for end, side in zip(ends, (-1, 1, -1, 1)))
    nx, ny = math.ceil((x_max - x_min) / step), math.ceil((y_max - y_min) / step)
    if nx * ny > max_cells:
        raise ValueError(f"grid of {nx} x {ny} cells exceeds max_cells={max_cells}")
    cells = rows.sparkSession.range(nx * ny).select(
        "id", (F.col("id") / ny).cast("int").alias("i"), (F.col("id") % ny).cast("int").alias("j"))
    return cells.withColumns({
        cols[0]: F.lit(x_min) + F.col("i") * F.lit(step),
        cols[1]: F.lit(y_min) + F.col("j") * F.lit(step),
    })


def decision_maps(train: DataFrame, cols: list[str], label: str, classifiers: dict[str, Classifier], **grid) -> DataFrame:
    """What each classifier predicts in every cell of one grid over two features, learnt from these alone."""
    cells = grid_cells(train, cols, **grid)
    maps = []
    for name, classifier in classifiers.items():
        predicted = classifier.fit(train.select("row_id", label, *cols), cols, label)(cells, "id")
        maps.append(cells.join(predicted, "id").select(
            F.lit(name).alias("classifier"), "i", "j", F.col(cols[0]).alias("x"), F.col(cols[1]).alias("y"),
            F.col("prediction").cast("int").alias("prediction")))
    return reduce(DataFrame.unionByName, maps)


def decision_grid(spark: SparkSession, root: str, k: int = 1, n_train: int = 60, cols=("AddressANum", "PortA"), **grid) -> DataFrame:
    """k-NN label of every cell of a regular grid over two min-max scaled features of the sample."""
    cols = list(cols)
    _, sample = _sampled_train(spark, root, n_train)
    scaled = apply_minmax(sample.select("row_id", "Malware", *cols), fit_minmax(sample, cols))
    return decision_maps(scaled, cols, "Malware", {"knn": NearestNeighbours(k)}, **grid).drop("classifier")


def classifier_decision_maps(spark: SparkSession, root: str, cols=("PortA", "PortB"), classifiers: dict[str, Classifier] | None = None) -> DataFrame:
    """Where different classifiers see malware in the plane of two flow features."""
    cols = list(cols)
    train = holdout_split(clean_flows(spark, root).select("row_id", "Malware", *cols)).where("split = 'train'")
    scaled = apply_minmax(train, fit_minmax(train, cols)).checkpoint()
    return decision_maps(scaled, cols, "Malware", classifiers or {"knn": NearestNeighbours(5), "tree": DecisionTree()})


def stratified_split_report(spark: SparkSession, root: str) -> DataFrame:
    flows = clean_flows(spark, root)
    return stratified_split(flows.select("row_id", "Malware"), "Malware", 0.2, 42).select("row_id", "split")


def three_way_split_report(spark: SparkSession, root: str) -> DataFrame:
    flows = clean_flows(spark, root, protocol="TCP")
    return three_way_split(flows.select("row_id", "Malware"), "Malware").select("row_id", "split")


def approx_knn_join_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    from ..operators.knn import approx_knn_join

    s = KnnSetup(spark, root)
    return approx_knn_join(s.test, s.train, s.features, k)

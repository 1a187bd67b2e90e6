"""Decision-tree studies on the clean flow table: malware detection and application identification.

The malware setup uses all flows, the 12 features without addresses and an
80/20 holdout (seed 0).  The application setup uses TCP flows, all 14
features and the same holdout, with the App text as a multiclass label.
Sweeps over depth limits and pruning strengths reuse one fitted tree: every
node keeps its own class counts, so a limit only decides where a row stops,
and the per-leaf counts of the scored rows are enough to score every limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import accuracy as accuracy_table
from ..operators.metrics import confusion_matrix, summarize_runs, with_overall
from ..operators.profile import take_rows
from ..operators.split import holdout_split, with_holdouts
from ..operators.tree import binned_cuts, with_class_labels
from ..operators.tree_table import TreeTable, grow_trees, trains
from ..schema import ALL_FEATURES, NO_ADDRESS_FEATURES
from ..sources.results import save_result
from .flows import clean_flows

NODE_COLUMNS = ["node_id", "parent_id", "depth", "feature", "threshold", "left_id", "right_id", "n", "n_malware", "gini", "prediction"]


def described_nodes(trees: TreeTable, nodes: DataFrame | None = None) -> DataFrame:
    """Nodes with the name of their feature, their size, Gini impurity and majority class."""
    nodes = trees.nodes() if nodes is None else nodes
    n = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, c: total + c)
    squares = F.aggregate("counts", F.lit(0.0), lambda total, c: total + (c / F.col("n")) * (c / F.col("n")))
    return nodes.withColumn("n", n).withColumns({
        "feature": F.get(F.array(*[F.lit(f) for f in trees.features]), F.when(F.col("feature") >= 0, F.col("feature"))),
        "gini": 1.0 - squares,
        "prediction": F.element_at(F.array(*[F.lit(c) for c in trees.classes]), F.array_position("counts", F.array_max("counts")).cast("int")),
    })


def malware_nodes(trees: TreeTable, nodes: DataFrame | None = None) -> DataFrame:
    """The node table of a malware tree; splits are null for leaves."""
    malware = F.element_at("counts", trees.classes.index(1) + 1) if 1 in trees.classes else F.lit(0).cast("bigint")
    return described_nodes(trees, nodes).withColumn("n_malware", malware).select(*NODE_COLUMNS)


class TreeSetup:
    """Flows, features, label and the seed-0 80/20 holdout of one tree study."""

    def __init__(self, spark: SparkSession, root: str, kind: str = "malware", seed: int = 0):
        self.spark = spark
        self.kind = kind
        if kind == "malware":
            self.flows = clean_flows(spark, root)
            self.features, self.label = list(NO_ADDRESS_FEATURES), "Malware"
        else:
            self.flows = clean_flows(spark, root, protocol="TCP")
            self.features, self.label = list(ALL_FEATURES), "App"
        self.seed = seed
        self._split = None
        self._trees = None

    @property
    def split(self) -> DataFrame:
        if self._split is None:
            cols = ["row_id", "App", self.label, *self.features] if self.label != "App" else [
                "row_id", "App", *self.features]
            self._split = holdout_split(self.flows.select(*cols), 0.2, self.seed)
        return self._split

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    @property
    def trees(self) -> TreeTable:
        """The unpruned tree of the training rows."""
        if self._trees is None:
            self._trees = grow_trees(self.train, self.features, self.label)
        return self._trees

    def predict(self, df: DataFrame) -> DataFrame:
        keep = ["row_id", self.label] + (["App"] if self.label != "App" else [])
        return with_class_labels(self.trees.predict(df, keep), self.trees.classes).drop("_run")

    def leaves_of_test(self) -> DataFrame:
        """The leaf and class index of every test row."""
        index = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in self.trees.classes]), F.col(self.label)), F.lit(0)) - 1
        return self.trees.predict(self.test, [self.label]).select("leaf_id", index.alias("y"))


# -- Malware tree -------------------------------------------------------------


def fit_tree_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Grow the unpruned malware tree and write its node table."""
    return save_result(malware_nodes(TreeSetup(spark, root).trees), "malware_tree", out_dir)


def fit_tree_binned_report(spark: SparkSession, root: str, max_bins: int = 32) -> DataFrame:
    s = TreeSetup(spark, root)
    return malware_nodes(grow_trees(s.train, s.features, s.label, cuts=binned_cuts(s.train, s.features, max_bins)))


def fit_tree_max_depth_report(spark: SparkSession, root: str, max_depth: int = 2) -> DataFrame:
    return malware_nodes(grow_trees(clean_flows(spark, root), list(NO_ADDRESS_FEATURES), "Malware", max_depth=max_depth))


def tree_predict_report(spark: SparkSession, root: str) -> DataFrame:
    s = TreeSetup(spark, root)
    return s.predict(s.test).select("row_id", "leaf_id", F.col("prediction").cast("int"))


def root_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """The root split; the tree below it isn't grown."""
    s = TreeSetup(spark, root)
    splits = grow_trees(s.train, s.features, s.label, max_depth=1).root_splits()
    return spark.createDataFrame(splits, "root_feature string, threshold double")


def tree_malware_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row: sizes of the split, shape of the unpruned tree, its root split and test accuracy."""
    s = TreeSetup(spark, root)
    t = s.trees
    acc = accuracy_table(s.predict(s.test), s.label, "prediction").first()
    report = spark.createDataFrame(
        [(t.n_rows[0], acc["n"], t.n_nodes[0], t.n_leaves[0], t.max_depth[0], t.root_splits()[0][0], acc["accuracy"])],
        "n_train bigint, n_test bigint, n_nodes bigint, n_leaves bigint, depth int, root_feature string, "
        "accuracy double",
    )
    return save_result(report, "tree_malware_report", out_dir)


def accuracy_by_app_report(spark: SparkSession, root: str) -> DataFrame:
    """Malware-tree test accuracy per App, plus one row (App null) for all test rows."""
    s = TreeSetup(spark, root)
    pred = s.predict(s.test)
    return with_overall(pred, lambda d, by: accuracy_table(d, s.label, "prediction", by), "App").select(
        "App", "n", "n_correct", "accuracy"
    )


def _repeated_trees(s: TreeSetup, seeds, **options) -> tuple[DataFrame, TreeTable]:
    """The flows with a bit for each seed that says whether they train, and the trees of all seeds."""
    rows = with_holdouts(s.flows.select("row_id", s.label, *s.features), seeds, 0.2).checkpoint()
    return rows, grow_trees(rows, s.features, s.label, members="members", runs=len(seeds), **options)


def root_stability_report(spark: SparkSession, root: str, seeds=range(20), kind: str = "malware") -> DataFrame:
    _, trees = _repeated_trees(TreeSetup(spark, root, kind), seeds, max_depth=1)
    rows = [(int(seed), *split) for seed, split in zip(seeds, trees.root_splits())]
    return spark.createDataFrame(rows, "seed int, root_feature string, threshold double")


def held_out_predictions(rows: DataFrame, trees: TreeTable, keep: list[str], members: str = "members") -> DataFrame:
    """Each row predicted by every tree that it didn't train: columns `keep`, ``_run`` and ``prediction``."""
    others = F.filter(F.sequence(F.lit(0), F.lit(trees.runs - 1)), lambda run: ~trains(members, run))
    tested = rows.withColumn("_tree", F.explode(others))
    return with_class_labels(trees.predict(tested, keep, run="_tree"), trees.classes)


def _repeated_accuracy(s: TreeSetup, seeds):
    rows, trees = _repeated_trees(s, seeds)
    pred = held_out_predictions(rows, trees, ["row_id", s.label])
    acc = accuracy_table(pred, s.label, "prediction", ["_run"])
    seed = F.element_at(F.array(*[F.lit(int(seed)) for seed in seeds]), F.col("_run") + 1)
    return acc.select(seed.cast("int").alias("seed"), "accuracy"), trees


def repeated_holdout_accuracy_report(spark: SparkSession, root: str, seeds=range(20)) -> DataFrame:
    s = TreeSetup(spark, root)
    acc, _ = _repeated_accuracy(s, seeds)
    return acc


def summarize_runs_report(spark: SparkSession, root: str, seeds=range(20)) -> DataFrame:
    return summarize_runs(repeated_holdout_accuracy_report(spark, root, seeds), "accuracy")


def probe_instances_report(spark: SparkSession, root: str, row_ids=(40, 86, 297, 135, 73)) -> DataFrame:
    s = TreeSetup(spark, root)
    probes = take_rows(s.split, row_ids)
    pred = s.predict(probes.select("row_id", s.label, "App", *s.features).dropDuplicates(["row_id"]))
    joined = probes.select("request_pos", "row_id", "split").join(pred, "row_id")
    return joined.select(
        "request_pos", "row_id", F.col(s.label).cast("int").alias("Malware"),
        F.col("prediction").cast("int"), (F.col("split") == "train").alias("in_train"),
        (F.col("prediction") == F.col(s.label)).alias("correct"),
    ).orderBy("request_pos")


def depth_sweep_report(spark: SparkSession, root: str, depths=(*range(1, 13), None), kind: str = "malware") -> DataFrame:
    """Test accuracy and leaves for each depth limit, from one unlimited tree."""
    s = TreeSetup(spark, root, kind)
    found = s.trees.sweep(depths=depths, tested=s.leaves_of_test())
    rows = [(d, f["n_leaves"], f["test_accuracy"]) for d, f in zip(depths, found)]
    return spark.createDataFrame(rows, "max_depth int, n_leaves bigint, accuracy double")


def prune_tree_report(spark: SparkSession, root: str, ccp_alpha: float = 0.01) -> DataFrame:
    trees = TreeSetup(spark, root).trees
    return malware_nodes(trees, trees.pruned_nodes(ccp_alpha))


def ccp_alphas() -> list[float]:
    """k * 0.001 for k = 0, 2, ..., 198."""
    return [k * 0.001 for k in range(0, 200, 2)]


def ccp_sweep_report(spark: SparkSession, root: str, alphas=None, kind: str = "malware") -> DataFrame:
    """Train and test accuracy of the pruned tree for each alpha, from one fit."""
    alphas = ccp_alphas() if alphas is None else list(alphas)
    s = TreeSetup(spark, root, kind)
    found = s.trees.sweep(alphas=alphas, tested=s.leaves_of_test())
    rows = [(float(a), f["n_leaves"], f["train_accuracy"], f["test_accuracy"]) for a, f in zip(alphas, found)]
    return spark.createDataFrame(rows, "alpha double, n_leaves bigint, train_accuracy double, test_accuracy double")


def table_shape_report(spark: SparkSession, root: str) -> DataFrame:
    s = TreeSetup(spark, root)
    counts = {r["split"]: r["count"] for r in s.split.groupBy("split").count().collect()}
    n_all = sum(counts.values())
    return spark.createDataFrame(
        [("all", n_all, 15), ("train", counts.get("train", 0), 12), ("test", counts.get("test", 0), 12)],
        "scope string, n_rows bigint, n_cols int",
    )


# -- Application tree ---------------------------------------------------------


def tree_app_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row: sizes of the split, number of applications, shape of the unpruned tree, its root feature and test accuracy."""
    s = TreeSetup(spark, root, kind="app")
    t = s.trees
    acc = accuracy_table(s.predict(s.test), "App", "prediction").first()
    report = spark.createDataFrame(
        [(t.n_rows[0], acc["n"], len(t.classes), t.n_nodes[0], t.n_leaves[0], t.max_depth[0], t.root_splits()[0][0], acc["accuracy"])],
        "n_train bigint, n_test bigint, n_classes bigint, n_nodes bigint, n_leaves bigint, depth int, "
        "root_feature string, accuracy double",
    )
    return save_result(report, "tree_app_report", out_dir)


def app_confusion_report(spark: SparkSession, root: str) -> DataFrame:
    s = TreeSetup(spark, root, kind="app")
    pred = s.predict(s.test)
    classes = sorted({r[0] for r in pred.select("App").distinct().collect()}
                     | {r[0] for r in pred.select("prediction").distinct().collect()})
    return confusion_matrix(pred, "App", "prediction", classes)


def tree_nodes_report(spark: SparkSession, root: str, max_depth: int = 3) -> DataFrame:
    """Nodes of the depth-limited application tree on all TCP flows, with class counts per App."""
    trees = grow_trees(clean_flows(spark, root, protocol="TCP"), list(ALL_FEATURES), "App", max_depth=max_depth)
    counts = F.map_from_entries(F.filter(
        F.arrays_zip(F.array(*[F.lit(c) for c in trees.classes]).alias("app"), F.col("counts").alias("n")), lambda e: e["n"] > 0))
    return described_nodes(trees).select(
        "node_id", "parent_id", "depth", "feature", "threshold", "n", "gini", counts.alias("class_counts"), "prediction")


def app_root_stability_report(spark: SparkSession, root: str) -> DataFrame:
    """The root split of the application tree under each of twenty holdouts."""
    return root_stability_report(spark, root, kind="app")


def app_depth_sweep_report(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy and leaves of the application tree for each depth limit."""
    return depth_sweep_report(spark, root, kind="app")


def app_ccp_sweep_report(spark: SparkSession, root: str) -> DataFrame:
    """Train and test accuracy of the application tree for each pruning strength."""
    return ccp_sweep_report(spark, root, kind="app")


# -- Whole studies --------------------------------------------------------------

STUDY_SCHEMA = "study string, param string, metric string, value double, text string"


def tree_study_suite(spark: SparkSession, root: str, kind: str = "malware", seeds=range(20),
                     row_ids=(40, 86, 297, 135, 73)) -> DataFrame:
    """The whole tree study as one long table (study, param, metric, value, text).

    Root stability and repeated-holdout accuracy share the 20 trees (one per
    seed, grown together); the probe rows, depth limits and pruning strengths
    share the seed-0 tree.
    """
    s = TreeSetup(spark, root, kind=kind)
    rows = []
    acc, trees = _repeated_accuracy(s, seeds)
    for r in acc.collect():
        rows.append(("repeated_holdout", f"seed={r['seed']}", "accuracy", r["accuracy"], None))
    for seed, (f, t) in zip(seeds, trees.root_splits()):
        rows.append(("root_stability", f"seed={seed}", "threshold", t, f))
    summary = summarize_runs(acc, "accuracy").collect()[0]
    for metric in ("runs", "mean", "std", "max", "min"):
        rows.append(("repeated_holdout_summary", "", metric, float(summary[metric]), None))
    rows.append(("tree", "", "n_nodes", float(s.trees.n_nodes[0]), None))
    rows.append(("tree", "", "n_leaves", float(s.trees.n_leaves[0]), None))
    rows.append(("tree", "", "depth", float(s.trees.max_depth[0]), None))
    probes = take_rows(s.split, row_ids)
    pred = s.predict(probes.select("row_id", *( [s.label] if s.label != "App" else []), "App", *s.features).dropDuplicates(["row_id"]))
    for r in probes.select("request_pos", "row_id", "split").join(pred, "row_id").orderBy("request_pos").collect():
        param = f"pos={r['request_pos']},row_id={r['row_id']}"
        rows.append(("probe", param, "in_train", float(r["split"] == "train"), None))
        rows.append(("probe", param, "correct", float(r["prediction"] == r[s.label]), str(r["prediction"])))
    depths, alphas = (*range(1, 13), None), ccp_alphas()
    found = s.trees.sweep(depths, alphas, s.leaves_of_test())
    for d, f in zip(depths, found):
        rows.append(("depth_sweep", f"max_depth={d}", "test_accuracy", f["test_accuracy"], None))
    for a, f in zip(alphas, found[len(depths):]):
        rows.append(("ccp_sweep", f"alpha={a:.3f}", "train_accuracy", f["train_accuracy"], None))
        rows.append(("ccp_sweep", f"alpha={a:.3f}", "test_accuracy", f["test_accuracy"], None))
    return spark.createDataFrame(rows, STUDY_SCHEMA)


def tree_malware_study_suite(spark: SparkSession, root: str) -> DataFrame:
    return tree_study_suite(spark, root, "malware")


def tree_app_study_suite(spark: SparkSession, root: str) -> DataFrame:
    return tree_study_suite(spark, root, "app")

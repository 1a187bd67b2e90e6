"""Decision trees as tables: growth, numbering, routing, depth limits and pruning at any size.

A tree of noisy rows has nearly as many nodes as rows, so it need not fit on one
machine.  It has two parts:

* Nodes with more than `local_rows` rows are split on Spark, level by level.  There
  are few of them, about the number of rows divided by `local_rows`, and only these
  reach the driver.
* Each subtree below them, a *piece*, is grown in one task and written as rows of the
  node table.

Pieces are numbered in preorder, so their sizes alone give every node its number in
the whole tree.  Rows are routed by a join with the piece they fall into.  Depth
limits and pruning need sums over subtrees, which every piece computes by itself and
hands to the part above.

Several trees grow from one copy of the rows.  The bits of a column say which of them
a row trains.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import read_text, shared_dir, ship_package, work_dir, write_text
from . import tree
from .split_search import best_splits, range_ends, store_ranged
from .tree import LOCAL_ROWS, WINDOW_ROWS, TreeModel, grow_local, node_side, predict_leaves

# Trees with at most this many nodes together are shipped to every task that predicts;
# above it, rows are routed by a join with the node table.
SHIPPED_NODES = 1_000_000
# Rows that one task routes through a piece.
ROUTED_ROWS = 200_000
# Nodes times limits that a task holds at once while it applies limits to a piece.
LIMIT_CELLS = 4_000_000

PIECES = ("run int, piece bigint, node int, parent int, depth int, feature int, threshold double, left int, right int, "
          "counts array<bigint>")
NODES = ("run int, piece bigint, node_id bigint, parent_id bigint, depth int, feature int, threshold double, left_id bigint, "
         "right_id bigint, counts array<bigint>")


def trains(members: Column | str, run: int | Column) -> Column:
    """Whether a row trains tree number `run`."""
    members = F.col(members) if isinstance(members, str) else members
    return F.getbit(members, F.lit(run) if isinstance(run, int) else run) == 1


def grow_trees(df: DataFrame, features: list[str], label: str, classes: list | None = None, members: str | None = None,
               runs: int = 1, max_depth: int | None = None, cuts: list[np.ndarray] | None = None,
               local_rows: int = LOCAL_ROWS, window_rows: int = WINDOW_ROWS) -> TreeTable:
    """Grow `runs` trees (at most 63) by the rules of :mod:`~flowlab.operators.tree`.

    A row trains the trees whose bits are set in the column `members`; without it,
    every row trains the one tree.  `cuts` restricts thresholds to given values.
    """
    spark = df.sparkSession
    ship_package(spark)
    m = len(features)
    # Every level reads the rows again, and so do the checks and counts before the first one.
    rows = df.select(F.col(label).alias("label"), *[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)],
                     (F.col(members) if members else F.lit(1)).cast("bigint").alias("members"))
    path = f"{work_dir(spark, 'trees')}/rows"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    if classes is None:
        classes = sorted(r[0] for r in rows.select("label").distinct().collect() if r[0] is not None)
    n_classes = len(classes)
    y = (F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")) - 1).cast("int").alias("y")
    rows = rows.select(y, *rows.columns[1:])
    _check(rows, features, label)

    counted = rows.groupBy("y").agg(*[F.count_if(trains("members", r)).alias(f"n{r}") for r in range(runs)]).collect()
    totals = np.zeros((runs, n_classes), dtype=np.int64)
    for r in counted:
        totals[:, r["y"]] = r[1:]
    open_nodes = {(run, 0): (0, counts) for run, counts in enumerate(totals) if counts.any()}

    splits: dict[tuple[int, int], dict] = {}
    leaves, small = [], []
    next_key = [1] * runs
    ranged, stored = None, 0
    while open_nodes:
        large = {}
        for (run, key), (depth, counts) in open_nodes.items():
            if np.count_nonzero(counts) <= 1 or (max_depth is not None and depth >= max_depth):
                leaves.append((run, key, 0, -1, depth, -1, None, -1, -1, counts.tolist()))
            elif counts.sum() <= local_rows:
                small.append((run, key, depth))
            else:
                large[run, key] = (depth, counts)
        if not large:
            break
        order = sorted(large)
        counts = [large[key][1] for key in order]
        place, n_large = _Placer(splits, runs, order), sum(int(c.sum()) for c in counts)
        # Rows that have left the large nodes aren't read again once they are as many as the others.
        if ranged is None:
            whole = cuts is None and max(c.sum() for c in counts) <= window_rows
            ends = [np.array([])] * m if whole else cuts or range_ends(rows, int(totals.sum()), m, tree.SPLIT_BUCKETS)
        if ranged is None or 2 * n_large <= stored:
            ranged, stored = store_ranged(rows if ranged is None else ranged, place, ends), n_large
        best = best_splits(ranged, place, counts, m, ends, cuts is None)
        open_nodes = {}
        for i, (run, key) in enumerate(order):
            depth, counts = large[run, key]
            if i not in best:
                leaves.append((run, key, 0, -1, depth, -1, None, -1, -1, counts.tolist()))
                continue
            feature, threshold, left_counts = best[i]
            left, right = next_key[run], next_key[run] + 1
            next_key[run] += 2
            splits[run, key] = {"depth": depth, "counts": counts, "feature": feature, "threshold": threshold,
                                "left": left, "right": right}
            open_nodes[run, left] = (depth + 1, left_counts)
            open_nodes[run, right] = (depth + 1, counts - left_counts)

    grown = spark.createDataFrame(leaves, PIECES)
    if small:
        jobs = spark.createDataFrame(small, "run int, node bigint, depth0 int")
        todo = _by_run(rows, _Placer(splits, runs)).join(node_side(jobs, len(small)), ["run", "node"])
        grower = _PieceGrower(m, n_classes, max_depth, cuts)
        grown = todo.groupBy("run", "node").applyInPandas(lambda rows: grower(rows), PIECES).unionByName(grown)
    path = f"{work_dir(spark, 'trees')}/pieces"
    grown.write.parquet(path)
    return TreeTable(features, classes, spark.read.schema(PIECES).parquet(path), splits, totals.sum(axis=1).tolist())


def _check(rows: DataFrame, features: list[str], label: str) -> None:
    bad = rows.agg(F.count_if(F.col("y").isNull()), *[F.count_if(F.col(f"f{i}").isNull() | F.isnan(f"f{i}")) for i in range(len(features))]).first()
    names = [name for name, n in zip([label, *features], bad) if n]
    if names:
        raise ValueError(f"tree input has null or NaN values in {names}")


def _by_run(rows: DataFrame, place: _Placer) -> DataFrame:
    """One row for each tree that a row trains, with the node it has reached there."""
    kept = [f for f in rows.schema.fields if f.name != "members"]
    names = [f.name for f in kept if f.name != "y"]

    def deal(batches):
        for pdf in batches:
            reached = place(pdf[names].to_numpy(np.float64), pdf["members"].to_numpy(np.int64))
            for run, node in enumerate(reached):
                yield pdf[node >= 0].drop(columns="members").assign(run=run, node=node[node >= 0])

    return rows.mapInPandas(deal, T.StructType([*kept, T.StructField("run", T.IntegerType()), T.StructField("node", T.LongType())]))


class _Placer:
    """Tells for each tree which node a row has reached, -1 if it doesn't train the tree.

    With `numbered`, a list of nodes, it gives their places in the list, and -1 for other nodes.
    """

    def __init__(self, splits: dict, runs: int, numbered: list[tuple[int, int]] | None = None):
        self.finder, self.runs, self.numbered = _PieceFinder(splits), runs, None
        if numbered is not None:
            self.numbered = {run: np.array([(key, i) for i, (of, key) in enumerate(numbered) if of == run]).T
                             for run in {run for run, _ in numbered}}

    def __call__(self, x: np.ndarray, members: np.ndarray):
        for run in range(self.runs):
            out = np.full(len(x), -1, dtype=np.int64)
            if self.numbered is None or run in self.numbered:
                rows = np.flatnonzero(members >> run & 1)
                node = self.finder.find(run, x, rows)
                if self.numbered is not None:
                    keys, places = self.numbered[run]
                    at = np.minimum(np.searchsorted(keys, node), len(keys) - 1)
                    node = np.where(keys[at] == node, places[at], -1)
                out[rows] = node
            yield out


class _PieceGrower:
    """Grows the subtree below one node from its rows."""

    def __init__(self, m: int, n_classes: int, max_depth: int | None, cuts: list[np.ndarray] | None):
        self.names, self.n_classes, self.max_depth, self.cuts = [f"f{i}" for i in range(m)], n_classes, max_depth, cuts

    def __call__(self, pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = grow_local(pdf[self.names].to_numpy(np.float64), pdf["y"].to_numpy(np.int64), self.n_classes, self.max_depth,
                           self.cuts, int(pdf["depth0"].iloc[0]))
        return pd.DataFrame(nodes | {"counts": list(nodes["counts"])}).assign(run=pdf["run"].iloc[0], piece=pdf["node"].iloc[0])


class TreeTable:
    """Fitted trees: the splits above the pieces, the stored pieces, and how many rows trained each tree."""

    def __init__(self, features: list[str], classes: list, pieces: DataFrame, splits: dict, n_rows: list[int]):
        self.features, self.classes, self.pieces, self.splits, self.n_rows = list(features), list(classes), pieces, splits, n_rows
        runs = self.runs = len(n_rows)
        sizes = {(r["run"], r["piece"]): r for r in pieces.groupBy("run", "piece").agg(
            F.count("*").alias("nodes"), F.count_if(F.col("feature") < 0).alias("leaves"), F.max("depth").alias("depth")).collect()}
        self.n_nodes = {run: sum(r["nodes"] for (of, _), r in sizes.items() if of == run) for run in range(runs)}
        self.n_leaves = {run: sum(r["leaves"] for (of, _), r in sizes.items() if of == run) for run in range(runs)}
        self.max_depth = {run: max((r["depth"] for (of, _), r in sizes.items() if of == run), default=0) for run in range(runs)}
        for run, _ in splits:
            self.n_nodes[run] += 1
        # Preorder: a node, everything below its left child, everything below its right child.
        self.first_id: dict[tuple[int, int], int] = {}
        self.above: dict[tuple[int, int], tuple[int, int] | None] = {}
        for run in range(runs):
            stack, number = [(0, None)] if self.n_nodes[run] else [], 0
            while stack:
                key, parent = stack.pop()
                self.first_id[run, key], self.above[run, key] = number, parent
                split = splits.get((run, key))
                number += 1 if split else sizes[run, key]["nodes"]
                if split:
                    stack += [(split["right"], (run, key)), (split["left"], (run, key))]

    def nodes(self) -> DataFrame:
        """All nodes: run, piece (null above the pieces), preorder ids, split and class counts; features by position."""
        spark, ids = self.pieces.sparkSession, self.first_id
        at = [(*key, ids[key], None if above is None else ids[above]) for key, above in self.above.items() if key not in self.splits]
        first = node_side(spark.createDataFrame(at, "run int, piece bigint, first bigint, above bigint"), len(at))
        placed = self.pieces.join(first, ["run", "piece"])

        def number(column: str) -> Column:
            return F.when(F.col(column) >= 0, F.col("first") + F.col(column))

        placed = placed.select(
            "run", "piece", (F.col("first") + F.col("node")).alias("node_id"), F.coalesce(number("parent"), "above").alias("parent_id"),
            "depth", "feature", "threshold", number("left").alias("left_id"), number("right").alias("right_id"), "counts")
        if not self.splits:
            return placed
        top = [(run, None, ids[run, key], ids.get(self.above[run, key]), s["depth"], s["feature"], s["threshold"],
                ids[run, s["left"]], ids[run, s["right"]], s["counts"].tolist()) for (run, key), s in self.splits.items()]
        return placed.unionByName(spark.createDataFrame(top, NODES))

    def root_splits(self) -> list[tuple[str | None, float | None]]:
        """Feature and threshold of each tree's root; nulls for a tree of one leaf."""
        found = {r["run"]: r for r in self.nodes().where("parent_id is null and feature >= 0").select("run", "feature", "threshold").collect()}
        return [(self.features[found[run]["feature"]], found[run]["threshold"]) if run in found else (None, None) for run in range(self.runs)]

    def models(self) -> dict[int, TreeModel]:
        """The trees in memory, by run; an error if they have more than SHIPPED_NODES nodes."""
        if sum(self.n_nodes.values()) > SHIPPED_NODES:
            raise ValueError(f"the trees have more than {SHIPPED_NODES} nodes; use the node table")
        table = self.nodes().drop("piece").toPandas().sort_values(["run", "node_id"])
        out = {}
        for run, part in table.groupby("run"):
            parent, left, right = (part[c].fillna(-1).to_numpy(np.int64) for c in ("parent_id", "left_id", "right_id"))
            out[int(run)] = TreeModel(
                features=self.features, classes=self.classes, parent=parent, depth=part["depth"].to_numpy(np.int64),
                feature=part["feature"].to_numpy(np.int64), threshold=part["threshold"].to_numpy(np.float64), left=left, right=right,
                counts=np.stack(part["counts"]).astype(np.int64))
        return out

    # -- Prediction -------------------------------------------------------------

    def predict(self, df: DataFrame, keep: list[str], run: str | None = None) -> DataFrame:
        """Columns `keep` of every row with ``_run``, the leaf it reaches (``leaf_id``) and its class index (``_pred``).

        `run` names the column that says which tree a row goes through.
        """
        if sum(self.n_nodes.values()) <= SHIPPED_NODES:
            return predict_leaves(self.models(), df, run, keep)
        return self._predict_by_join(df, keep, run)

    def _predict_by_join(self, df: DataFrame, keep: list[str], run: str | None) -> DataFrame:
        ship_package(df.sparkSession)
        shared_dir(df.sparkSession)
        rows = df.select(
            *keep, (F.col(run) if run else F.lit(0)).cast("int").alias("_run"),
            F.array(*[F.col(c).cast("double") for c in self.features]).alias("_x"), F.monotonically_increasing_id().alias("_row"))
        schema = T.StructType([*rows.schema.fields, T.StructField("_piece", T.LongType())])
        # The row numbers are stored with the rows, so that a recomputed task can't deal them out anew.
        rows = rows.mapInPandas(_PieceFinder(self.splits), schema).checkpoint()
        blocks = rows.groupBy("_run", "_piece").agg(F.ceil(F.count("*") / ROUTED_ROWS).alias("_blocks"))
        rows = rows.join(blocks, ["_run", "_piece"]).withColumn("_block", F.pmod("_row", "_blocks")).drop("_blocks", "_row")
        nodes = (self.nodes().select(F.col("run").alias("_run"), F.col("piece").alias("_piece"), "node_id", "feature", "threshold", "left_id", "right_id", "counts")
                 .join(blocks, ["_run", "_piece"]).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))).drop("_blocks"))
        out = T.StructType([*[df.schema[c] for c in keep], T.StructField("_run", T.IntegerType()),
                            T.StructField("leaf_id", T.LongType()), T.StructField("_pred", T.IntegerType())])
        key = ["_run", "_piece", "_block"]
        return rows.groupBy(*key).cogroup(nodes.groupBy(*key)).applyInPandas(_through_piece, out)

    # -- Depth limits and pruning -------------------------------------------------

    def sweep(self, depths: Sequence[int | None] = (), alphas: Sequence[float] = (), tested: DataFrame | None = None) -> list[dict]:
        """Leaves, training accuracy and accuracy on `tested` under each depth limit, or each pruning strength.

        `tested` holds the predicted rows of the first tree: ``leaf_id`` and their class
        index ``y``, -1 for classes that the tree doesn't know.  No tree is grown anew:
        every node keeps its class counts, so a limit only decides where rows stop.
        """
        limits = _Limits.of(depths, alphas)
        nodes = self._first_tree()
        if tested is not None:
            seen = tested.groupBy(F.col("leaf_id").alias("node_id")).agg(
                F.count("*").alias("n_tested"), F.array(*[F.count_if(F.col("y") == c) for c in range(len(self.classes))]).alias("tested"))
            nodes = nodes.join(seen, "node_id", "left")
        above, leaves_above = self._limits_above(limits)
        sweep = _PieceSweep(limits, above, self.n_rows[0])
        scored = nodes.groupBy("piece").applyInPandas(
            lambda piece: sweep(piece), "n_tested bigint, place int, leaves bigint, trained bigint, tested bigint")
        total = scored.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n_tested", "leaves", "trained", "tested")]).orderBy("place").collect()
        return [{"n_leaves": r["leaves"] + int(leaves_above[0][i]), "train_accuracy": (r["trained"] + int(leaves_above[1][i])) / self.n_rows[0],
                 "test_accuracy": r["tested"] / r["n_tested"] if r["n_tested"] else 0.0} for i, r in enumerate(total)]

    def pruned_nodes(self, alpha: float) -> DataFrame:
        """The nodes of the first tree that cost-complexity pruning keeps; new leaves have no split."""
        limits = _Limits.of((), [alpha])
        above, _ = self._limits_above(limits)
        nodes = self.nodes().where("run = 0")
        marks = "node_id bigint, ends boolean"
        sweep = _PieceSweep(limits, above, self.n_rows[0], marks=True)
        kept = self._first_tree().groupBy("piece").applyInPandas(lambda piece: sweep(piece), marks)
        top = [(self.first_id[key], bool(stops)) for key, stops in self._ends_above.items()]
        kept = kept.unionByName(self.pieces.sparkSession.createDataFrame(top, marks))
        split = {c: F.when(~F.col("ends"), F.col(c)) for c in ("threshold", "left_id", "right_id")}
        return nodes.join(kept, "node_id").withColumns(split | {"feature": F.when(F.col("ends"), -1).otherwise(F.col("feature"))}).drop("ends")

    def _first_tree(self) -> DataFrame:
        return self.nodes().where("run = 0 and piece is not null")

    def _limits_above(self, limits: _Limits) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Apply the limits to the splits above the pieces.

        Returns, for each piece, the class at which rows stop above it under each limit
        (-1 if they get into it), and the leaves and rightly classed training rows above.
        """
        self._ends_above: dict[tuple[int, int], bool] = {}
        own = [key for key in self.above if key[0] == 0]
        n, width = self.n_rows[0], len(limits.alphas)
        if (0, 0) not in self.splits:
            return {key: np.full(width, -1) for _, key in own}, np.zeros((2, width), dtype=np.int64)
        piece_costs = _PieceCosts(limits, n)
        costs = self._first_tree().groupBy("piece").applyInPandas(lambda piece: piece_costs(piece), "piece bigint, cost array<double>")
        below = {r["piece"]: np.array(r["cost"]) for r in costs.collect()} if max(limits.alphas) > 0 else {}
        place = {key: i for i, key in enumerate(own)}
        split = np.array([key in self.splits for key in own])
        counts = np.array([self.splits[key]["counts"] if key in self.splits else np.ones(len(self.classes)) for key in own])
        parent = np.array([-1 if self.above[key] is None else place[self.above[key]] for key in own])
        depth = np.zeros(len(own), dtype=np.int64)
        for i, p in enumerate(parent):
            depth[i] = depth[p] + 1 if p >= 0 else 0
        outside = np.stack([below.get(key[1], np.zeros(width)) if key not in self.splits else np.zeros(width) for key in own])
        ends, stopped = limits.apply(parent, depth, split, counts, n, np.full(width, -1), outside)
        new = ends & split[:, None]
        right = (new * counts.max(axis=1)[:, None]).sum(axis=0)
        before = np.where(parent[:, None] >= 0, stopped[parent], -1)
        self._ends_above = {key: bool(ends[i, 0]) for i, key in enumerate(own) if split[i] and before[i, 0] < 0}
        return {key: before[i] for i, (_, key) in enumerate(own) if not split[i]}, np.stack([new.sum(axis=0), right]).astype(np.int64)


class _PieceFinder:
    """Routes rows through the splits above the pieces."""

    def __init__(self, splits: dict):
        self.splits = {}
        for run in {run for run, _ in splits}:
            keys = sorted(key for of, key in splits if of == run)
            own = [splits[run, key] for key in keys]
            # By number of the node; nodes without a split have no feature.
            size = 1 + max(max(s["left"], s["right"]) for s in own)
            table = feature, threshold, left, right = np.full(size, -1), np.zeros(size), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
            for column, name in zip(table, ("feature", "threshold", "left", "right")):
                column[keys] = [s[name] for s in own]
            self.splits[run] = table

    def __call__(self, batches):
        for pdf in batches:
            piece, runs = np.zeros(len(pdf), dtype=np.int64), pdf["_run"].to_numpy()
            x = np.stack(pdf["_x"]) if len(pdf) else None
            for run in self.splits:
                rows = np.flatnonzero(runs == run)
                piece[rows] = self.find(run, x, rows)
            yield pdf.assign(_piece=piece)

    def find(self, run: int, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The node below the splits of tree `run` that each of the `rows` of `x` reaches."""
        piece, moving = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        if run not in self.splits:
            return piece
        feature, threshold, left, right = self.splits[run]
        while len(moving):
            at = piece[moving]
            piece[moving] = at = np.where(x[rows[moving], feature[at]] <= threshold[at], left[at], right[at])
            moving = moving[feature[at] >= 0]
        return piece


def _through_piece(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """The leaf of every row that falls into one piece."""
    nodes = nodes.sort_values("node_id")
    if len(rows) == 0 or len(nodes) == 0:
        return pd.DataFrame({c: [] for c in [*rows.columns.drop(["_x", "_piece", "_block", "_run"]), "_run", "leaf_id", "_pred"]})
    ids, feature, threshold = (nodes[c].to_numpy() for c in ("node_id", "feature", "threshold"))
    left, right = ((nodes[c] - ids[0]).fillna(-1).to_numpy(np.int64) for c in ("left_id", "right_id"))
    x, at = np.stack(rows["_x"]), np.zeros(len(rows), dtype=np.int64)
    moving = np.flatnonzero(feature[at] >= 0)
    while len(moving):
        node = at[moving]
        at[moving] = np.where(x[moving, feature[node]] <= threshold[node], left[node], right[node])
        moving = moving[feature[at[moving]] >= 0]
    classes = np.stack(nodes["counts"]).argmax(axis=1)
    return rows.drop(columns=["_x", "_piece", "_block"]).assign(leaf_id=ids[at], _pred=classes[at])


class _Limits:
    """Depth limits and pruning strengths, one of each at every place; no limit is a huge depth or strength 0.

    Pruning keeps the smallest subtree with the least cost: the training error by Gini
    impurity, plus `alpha` for each leaf.  A split stays only if the cost below it is
    less than the cost of a leaf in its place.
    """

    def __init__(self, depths: np.ndarray, alphas: np.ndarray):
        self.depths, self.alphas = depths, alphas

    @classmethod
    def of(cls, depths: Sequence[int | None], alphas: Sequence[float]) -> _Limits:
        deep = np.iinfo(np.int64).max
        return cls(np.array([deep if d is None else d for d in depths] + [deep] * len(alphas), dtype=np.int64),
                   np.array([0.0] * len(depths) + list(alphas), dtype=np.float64))

    def part(self, first: int, last: int) -> _Limits:
        return _Limits(self.depths[first:last], self.alphas[first:last])

    def costs(self, parent, depth, split, counts, n, outside=None) -> tuple[np.ndarray, np.ndarray]:
        """(cost below each node, whether the node becomes a leaf), nodes x limits.

        `outside` gives the cost of nodes without a split whose subtree lies elsewhere.
        """
        rows = counts.sum(axis=1)
        share = counts / rows[:, None]
        own = (rows / n * (1.0 - (share * share).sum(axis=1)))[:, None] + self.alphas
        cost, ends = (own if outside is None else outside).copy(), np.zeros(own.shape, dtype=bool)
        below = np.zeros(own.shape)
        for level in _levels(depth)[::-1]:
            inner = level[split[level]]
            ends[inner] = (own[inner] <= below[inner]) & (self.alphas > 0)
            cost[inner] = np.minimum(own[inner], below[inner])
            ends[inner] |= depth[inner][:, None] >= self.depths
            children = level[parent[level] >= 0]
            np.add.at(below, parent[children], cost[children])
        return cost, ends

    def apply(self, parent, depth, split, counts, n, above, outside=None) -> tuple[np.ndarray, np.ndarray]:
        """(whether rows stop at a node, class at which they have stopped there or above it, else -1), nodes x limits."""
        ends = self.costs(parent, depth, split, counts, n, outside)[1]
        if outside is None:
            ends |= ~split[:, None]
        classes, stopped = counts.argmax(axis=1), np.empty(ends.shape, dtype=np.int64)
        for level in _levels(depth):
            before = np.where(parent[level][:, None] >= 0, stopped[parent[level]], above)
            ends[level] &= before < 0
            stopped[level] = np.where(ends[level], classes[level][:, None], before)
        return ends, stopped


def _levels(depth: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


def _arrays(nodes: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Parent (place in the piece), depth, whether it splits, and class counts, for sorted nodes of one piece."""
    first = nodes["node_id"].iloc[0]
    parent = (nodes["parent_id"] - first).fillna(-1).to_numpy(np.int64)
    return np.maximum(parent, -1), nodes["depth"].to_numpy(), nodes["feature"].to_numpy() >= 0, np.stack(nodes["counts"])


class _PieceCosts:
    """The cost of a whole piece under each limit."""

    def __init__(self, limits: _Limits, n: int):
        self.limits, self.n = limits, n

    def __call__(self, nodes: pd.DataFrame) -> pd.DataFrame:
        arrays = _arrays(nodes.sort_values("node_id"))
        step, width = max(1, LIMIT_CELLS // len(nodes)), len(self.limits.alphas)
        cost = [c for i in range(0, width, step) for c in self.limits.part(i, i + step).costs(*arrays, self.n)[0][0]]
        return pd.DataFrame({"piece": [nodes["piece"].iloc[0]], "cost": [cost]})


class _PieceSweep:
    """Applies limits to a piece: sums for each limit or, with `marks`, the nodes kept under the first one."""

    def __init__(self, limits: _Limits, above: dict[int, np.ndarray], n: int, marks: bool = False):
        self.limits, self.above, self.n, self.marks = limits, above, n, marks

    def __call__(self, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("node_id")
        parent, depth, split, counts = _arrays(nodes)
        above, width = self.above[int(nodes["piece"].iloc[0])], len(self.limits.alphas)
        if self.marks:
            ends, stopped = self.limits.apply(parent, depth, split, counts, self.n, above)
            kept = ends[:, 0] | (stopped[:, 0] < 0)
            return pd.DataFrame({"node_id": nodes["node_id"][kept], "ends": ends[kept, 0]})
        leaves = np.flatnonzero(~split)
        seen = n_tested = None
        if "tested" in nodes:
            has = nodes["tested"].iloc[leaves].notna().to_numpy()
            seen, n_tested = leaves[has], int(nodes["n_tested"].sum())
            tested = np.stack(nodes["tested"].iloc[seen]) if len(seen) else np.zeros((0, counts.shape[1]), dtype=np.int64)
        out = []
        step = max(1, LIMIT_CELLS // len(nodes))
        for i in range(0, width, step):
            ends, stopped = self.limits.part(i, i + step).apply(parent, depth, split, counts, self.n, above[i:i + step])
            for j in range(ends.shape[1]):
                right = 0 if seen is None else int(tested[np.arange(len(seen)), stopped[seen, j]].sum())
                out.append((n_tested or 0, i + j, int(ends[:, j].sum()), int(counts[ends[:, j]].max(axis=1).sum()), right))
        return pd.DataFrame(out, columns=["n_tested", "place", "leaves", "trained", "tested"])


def save_trees(trees: TreeTable, path: str) -> None:
    """Store fitted trees as a new version at `path`; :func:`load_trees` returns the last one stored as a whole."""
    spark = trees.pieces.sparkSession
    pieces = f"{path}/pieces-{uuid.uuid4().hex[:12]}"
    trees.pieces.write.parquet(pieces)
    splits = [[*key, *[v.tolist() if isinstance(v, np.ndarray) else v for v in split.values()]] for key, split in trees.splits.items()]
    write_text(spark, f"{path}/trees.json", json.dumps({
        "features": trees.features, "classes": trees.classes, "n_rows": trees.n_rows, "splits": splits, "pieces": pieces}))


def load_trees(spark: SparkSession, path: str) -> TreeTable:
    stored = json.loads(read_text(spark, f"{path}/trees.json"))
    names = ("depth", "counts", "feature", "threshold", "left", "right")
    splits = {(run, key): dict(zip(names, values)) | {"counts": np.array(values[1])} for run, key, *values in stored["splits"]}
    pieces = spark.read.schema(PIECES).parquet(stored["pieces"])
    return TreeTable(stored["features"], stored["classes"], pieces, splits, stored["n_rows"])


def fit_trees(df: DataFrame, features: list[str], label: str, run: str | None = None, **options) -> dict[int, TreeModel]:
    """Trees that fit in memory, as {run: model}.

    With `run`, each row trains only the tree that the column names (0 to 62).  The
    other options are those of :func:`grow_trees`.
    """
    if run is None:
        return grow_trees(df, features, label, **options).models()
    runs = df.agg(F.max(run)).first()[0] + 1
    marked = df.withColumn("_members", F.expr(f"shiftleft(1L, cast(`{run}` as int))"))
    return grow_trees(marked, features, label, members="_members", runs=runs, **options).models()

"""Exact CART classification trees grown on Spark, with pruning and sweeps.

Rules (shared by both growth paths below):

* A node is a leaf when its rows share one label, no feature has two distinct
  values there, or it sits at the depth limit.  Otherwise it splits, even at
  zero gain.
* Candidates are each feature with each midpoint between consecutive distinct
  values in the node (or, with cut values, each cut that leaves both sides
  non-empty); rows with ``x <= threshold`` go left.  A midpoint that rounds up
  to the upper value is replaced by the lower value, so the split still
  separates the two.
* The split maximises ``sum(left_c^2)/n_left + sum(right_c^2)/n_right`` (the
  Gini gain up to constants); ties go to the earlier feature, then the lower
  threshold.
* Every node stores its class counts and majority label (ties to the smaller
  label), so depth limits and pruning only decide where a row's path stops.

Growth follows the PLANET design: nodes with many rows are split level by
level (:mod:`~flowlab.operators.split_search`).  The rows of a small node fit in one task,
where a NumPy learner grows its whole subtree by the same rules.
:mod:`~flowlab.operators.tree_table` puts the two together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

LOCAL_ROWS = 500_000
# If a tree starts with more rows than these, values are searched range by range, in
# about SPLIT_BUCKETS ranges of each feature; else all at once.
WINDOW_ROWS = 0
SPLIT_BUCKETS = 1024
# Per-node tables of at most this many rows are broadcast; larger ones are
# joined by shuffle (adaptive execution may still broadcast them).
BROADCAST_NODES = 200_000


# --------------------------------------------------------------------------
# Split scoring shared by both paths.


def running_scores(ys: np.ndarray, total: np.ndarray, n: np.ndarray | int = 1, before: np.ndarray | None = None) -> np.ndarray:
    """Score of a split after each row, for every column of class numbers `ys`, whose rows are in value order.

    `total` holds the class counts of the node, `n` how often each row counts, and `before`
    the class counts left of the first row.  The sums of squares change by one class a row,
    so neither time nor memory grows with the number of classes.  They are exact integers.
    """
    before = np.zeros_like(total) if before is None else before
    n = np.broadcast_to(np.asarray(n, dtype=np.int64), ys.shape)
    order = np.argsort(ys.astype(np.int16 if len(total) < 1 << 15 else np.int64), axis=0, kind="stable")
    by_class, counted = np.take_along_axis(ys, order, axis=0), np.cumsum(np.take_along_axis(n, order, axis=0), axis=0)
    own = np.zeros(len(total), dtype=np.int64)
    np.add.at(own, ys[:, 0], n[:, 0])
    upto = np.empty(ys.shape, dtype=np.int64)
    np.put_along_axis(upto, order, counted + (before - np.cumsum(own) + own)[by_class], axis=0)
    right = total[ys] - upto
    left_squares = (before * before).sum() + np.cumsum(n * (2 * upto - n), axis=0)
    right_squares = ((total - before) ** 2).sum() - np.cumsum(n * (2 * right + n), axis=0)
    left = before.sum() + np.cumsum(n, axis=0)
    return left_squares / left + right_squares / np.maximum(total.sum() - left, 1)


def midpoint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    m = (a + b) / 2.0
    return np.where(m >= b, a, m)


# --------------------------------------------------------------------------
# Local growth (one task, one subtree).


def grow_local(X: np.ndarray, y: np.ndarray, n_classes: int, max_depth: int | None,
               cuts: list[np.ndarray] | None = None, depth0: int = 0) -> dict[str, np.ndarray]:
    """Grow a subtree on in-memory rows; returns one array for each property of its nodes, which are in preorder.

    All nodes of a level are split together.  For every feature, the rows are sorted once by
    value and once by class and value; later levels only deal them out to their new nodes.
    """
    n, m = X.shape
    x = np.ascontiguousarray(X.T) if cuts is None else np.stack([np.searchsorted(c, X[:, f]) for f, c in enumerate(cuts)])
    by_value = [np.argsort(column, kind="stable").astype(np.int32) for column in x]
    by_class = [rows[np.argsort(y[rows], kind="stable")] for rows in by_value]
    # For every row: how many of its class lie before it, how many its node has, and where it goes.
    upto, own_total = np.empty(n, dtype=np.int32), np.empty(n, dtype=np.int32)
    goes_left, goes_right = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)

    counts, levels, depth = np.bincount(y, minlength=n_classes).astype(np.int64)[None], [], depth0
    splittable = _splittable(counts, depth, max_depth)
    if not splittable.any():
        by_value = [rows[:0] for rows in by_value]
    while True:
        feature, threshold = np.full(len(counts), -1), np.full(len(counts), np.nan)
        levels.append((counts, feature, threshold))
        if not len(by_value[0]):
            break
        own = counts[splittable]
        sizes, squares = own.sum(axis=1), (own * own).sum(axis=1)
        start, node = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(own), dtype=np.int32), sizes)
        of_class = own.ravel()
        rank = np.arange(1, len(node) + 1, dtype=np.int32) - np.repeat(np.cumsum(of_class) - of_class, of_class).astype(np.int32)
        own_total[by_class[0]] = np.repeat(of_class, of_class)
        score, found, low = np.full(len(own), -np.inf), np.full(len(own), -1), np.zeros(len(own), dtype=x.dtype)
        value = np.full(len(own), np.nan)
        for f in range(m):
            rows = by_value[f]
            xs = x[f][rows]
            at = np.flatnonzero((xs[:-1] < xs[1:]) & (node[:-1] == node[1:]))
            if not len(at):
                continue
            upto[by_class[f]] = rank
            # The sums of squares change by one class a row, so they take no count for each class.
            left_squares = np.cumsum(2 * upto[rows] - 1, dtype=np.int64)
            shared = np.cumsum(own_total[rows], dtype=np.int64)
            of = node[at]
            left = left_squares[at] - np.append(0, left_squares)[start][of]
            right = squares[of] - 2 * (shared[at] - np.append(0, shared)[start][of]) + left
            n_left = at + 1 - start[of]
            scores = left / n_left + right / (sizes[of] - n_left)
            # The first maximum of a node is its lowest threshold, and the first feature that reaches it stays.
            first = np.flatnonzero(np.diff(of, prepend=-1))
            top = np.maximum.reduceat(scores, first)
            best = np.flatnonzero(scores == np.repeat(top, np.diff(first, append=len(of))))
            best = at[best[np.diff(of[best], prepend=-1) > 0]]
            better = top > score[of[first]]
            nodes, best = of[first][better], best[better]
            score[nodes], found[nodes], low[nodes] = top[better], f, xs[best]
            value[nodes] = midpoint(xs[best], xs[best + 1]) if cuts is None else cuts[f][xs[best]]
        feature[splittable], threshold[splittable] = found, value

        split, rows = found >= 0, by_value[0]
        if not split.any():
            break
        depth += 1
        # The left children of all nodes come first, then the right ones.
        child = (np.cumsum(split) - 1)[node] + np.where(x[found[node], rows] <= low[node], 0, split.sum())
        moved = split[node]
        counts = np.bincount(child[moved] * n_classes + y[rows[moved]], minlength=2 * split.sum() * n_classes).reshape(-1, n_classes)
        splittable = _splittable(counts, depth, max_depth)
        stays = moved & splittable[child * moved]
        goes_left[rows], goes_right[rows] = stays & (child < split.sum()), stays & (child >= split.sum())
        for orders in (by_value, by_class):
            for f, rows in enumerate(orders):
                orders[f] = np.concatenate([rows[goes_left[rows]], rows[goes_right[rows]]])
    return _in_preorder(levels, depth0)


def _splittable(counts: np.ndarray, depth: int, max_depth: int | None) -> np.ndarray:
    """Whether nodes of one level hold several classes above the depth limit."""
    return (np.count_nonzero(counts, axis=1) > 1) & (max_depth is None or depth < max_depth)


def _in_preorder(levels: list[tuple[np.ndarray, ...]], depth0: int) -> dict[str, np.ndarray]:
    """Number nodes that are given level by level: the left children of a level's splits, then the right ones."""
    sizes = [np.ones(len(counts), dtype=np.int64) for counts, *_ in levels]
    for above, below, (_, feature, _) in zip(sizes[-2::-1], sizes[:0:-1], levels[-2::-1]):
        above[feature >= 0] += below.reshape(2, -1).sum(axis=0)
    numbers, parents, lefts, rights = [np.zeros(1, dtype=np.int64)], [np.full(1, -1)], [], []
    for i, (_, feature, _) in enumerate(levels):
        split, left, right = feature >= 0, np.full(len(feature), -1), np.full(len(feature), -1)
        if split.any():
            left[split] = numbers[i][split] + 1
            right[split] = left[split] + sizes[i + 1][:split.sum()]
            numbers.append(np.append(left[split], right[split]))
            parents.append(np.tile(numbers[i][split], 2))
        lefts.append(left)
        rights.append(right)
    order = np.argsort(np.concatenate(numbers))
    depths = np.repeat(np.arange(len(levels)) + depth0, [len(counts) for counts, *_ in levels])
    counts, feature, threshold = (np.concatenate(part)[order] for part in zip(*levels))
    return {"node": np.arange(len(order)), "parent": np.concatenate(parents)[order], "depth": depths[order], "feature": feature,
            "threshold": threshold, "left": np.concatenate(lefts)[order], "right": np.concatenate(rights)[order], "counts": counts}


# --------------------------------------------------------------------------
# The model.


@dataclass
class TreeModel:
    """A fitted tree: parallel arrays indexed by preorder node id."""

    features: list[str]
    classes: list
    parent: np.ndarray
    depth: np.ndarray
    feature: np.ndarray  # -1 for leaves
    threshold: np.ndarray  # NaN for leaves
    left: np.ndarray  # -1 for leaves
    right: np.ndarray
    counts: np.ndarray  # nodes x classes

    @property
    def n_nodes(self) -> int:
        return len(self.parent)

    @property
    def n(self) -> np.ndarray:
        return self.counts.sum(axis=1)

    @property
    def prediction(self) -> np.ndarray:
        return np.argmax(self.counts, axis=1)

    @property
    def gini(self) -> np.ndarray:
        n = self.n.astype(np.float64)
        s = np.zeros(len(n))
        for c in range(self.counts.shape[1]):
            p = self.counts[:, c] / n
            s = s + p * p
        return 1.0 - s

    @property
    def is_leaf(self) -> np.ndarray:
        return self.feature < 0

    @property
    def n_leaves(self) -> int:
        return int(self.is_leaf.sum())

    @property
    def max_depth(self) -> int:
        return int(self.depth.max())

    def root_split(self):
        if self.feature[0] < 0:
            return None, None
        return self.features[int(self.feature[0])], float(self.threshold[0])


# --------------------------------------------------------------------------
# Tables of cuts and nodes.


def binned_cuts(df: DataFrame, features: list[str], max_bins: int = 32) -> list[np.ndarray]:
    """Per feature: the distinct values v_q, q = 1/max_bins..(max_bins-1)/max_bins.

    v_q is the smallest value with at least q * n values <= v_q, i.e. the value
    at 0-based rank ceil(q * n) - 1, found by exact selection on Spark.
    """
    from .quantiles import values_at_ranks

    n = df.count()
    ranks = sorted({max(0, math.ceil((j / max_bins) * n) - 1) for j in range(1, max_bins)})
    vals = values_at_ranks(df, features, ranks)
    return [np.unique(np.array([vals[(c, r)] for r in ranks], dtype=np.float64)) for c in features]


def node_side(df: DataFrame, n_rows: int) -> DataFrame:
    """A per-node table of `n_rows` rows, marked for broadcast when that is small."""
    return F.broadcast(df) if n_rows <= BROADCAST_NODES else df


# --------------------------------------------------------------------------
# Prediction.


def predict_leaves(models: dict, df: DataFrame, run: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Route every row to its leaf: adds ``leaf_id`` and ``prediction`` (class index).

    The node arrays are model-sized and shipped with the function; rows are
    routed in Arrow batches, one vectorised step per tree level.
    """
    ship_package(df.sparkSession)
    any_model = next(iter(models.values()))
    features = any_model.features
    keep = keep or df.columns
    arrays = {rk: (mdl.feature, mdl.threshold, mdl.left, mdl.right, mdl.prediction) for rk, mdl in models.items()}
    run_expr = F.col(run).cast("int") if run else F.lit(next(iter(models))).cast("int")
    src = df.select(*keep, run_expr.alias("_run"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])
    out_schema = T.StructType(
        [f for f in src.schema.fields if not f.name.startswith("_x")]
        + [T.StructField("leaf_id", T.LongType()), T.StructField("_pred", T.IntegerType())]
    )
    m = len(features)

    def route(batches):
        for pdf in batches:
            X = pdf[[f"_x{i}" for i in range(m)]].to_numpy(np.float64)
            leaf = np.zeros(len(pdf), dtype=np.int64)
            pred = np.zeros(len(pdf), dtype=np.int32)
            runs = pdf["_run"].to_numpy()
            for rk in np.unique(runs):
                sel = np.nonzero(runs == rk)[0]
                feat, thr, left, right, prediction = arrays[int(rk)]
                node = np.zeros(len(sel), dtype=np.int64)
                active = feat[node] >= 0
                while active.any():
                    a = np.nonzero(active)[0]
                    nd = node[a]
                    go_left = X[sel[a], feat[nd]] <= thr[nd]
                    node[a] = np.where(go_left, left[nd], right[nd])
                    active = feat[node] >= 0
                leaf[sel] = node
                pred[sel] = prediction[node]
            out = pdf.drop(columns=[f"_x{i}" for i in range(m)])
            out["leaf_id"] = leaf
            out["_pred"] = pred
            yield out

    return src.mapInPandas(route, out_schema)


def with_class_labels(df: DataFrame, classes: list, index_col: str = "_pred", out: str = "prediction") -> DataFrame:
    """Replace a class index column by the class label."""
    arr = F.array(*[F.lit(c) for c in classes])
    return df.withColumn(out, F.element_at(arr, F.col(index_col) + 1)).drop(index_col)

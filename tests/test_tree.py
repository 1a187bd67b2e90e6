import os
import tempfile
import tracemalloc

import numpy as np
import pytest

from flowlab.operators import tree as tree_module
from flowlab.operators import split_search, tree_table
from flowlab.operators.tree import predict_leaves
from flowlab.operators.tree_table import fit_trees, grow_trees


def ref_cart(X, y, C, max_depth=None):
    """A plain recursive CART written from the rules, for comparison: preorder node list."""
    nodes = []

    def grow(idx, depth, parent):
        counts = np.bincount(y[idx], minlength=C)
        me = len(nodes)
        nodes.append({"parent": parent, "depth": depth, "counts": counts.tolist(), "feature": -1, "threshold": None})
        if np.count_nonzero(counts) <= 1 or (max_depth is not None and depth >= max_depth):
            return
        best = None
        for f in range(X.shape[1]):
            vals = sorted(set(X[idx, f]))
            for a, b in zip(vals, vals[1:]):
                thr = (a + b) / 2.0
                if thr >= b:
                    thr = a
                left = idx[X[idx, f] <= thr]
                right = idx[X[idx, f] > thr]
                lc = np.bincount(y[left], minlength=C).astype(float)
                rc = np.bincount(y[right], minlength=C).astype(float)
                sl = sr = 0.0
                for c in range(C):
                    sl += lc[c] * lc[c]
                    sr += rc[c] * rc[c]
                score = sl / len(left) + sr / len(right)
                if best is None or score > best[0]:
                    best = (score, f, thr, left, right)
        if best is None:
            return
        _, f, thr, left, right = best
        nodes[me]["feature"], nodes[me]["threshold"] = f, thr
        grow(left, depth + 1, me)
        grow(right, depth + 1, me)

    grow(np.arange(len(y)), 0, -1)
    return nodes


def _frame(spark, X, y):
    cols = [f"x{i}" for i in range(X.shape[1])]
    rows = [(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(X, y))]
    schema = "row_id bigint, " + ", ".join(f"{c} double" for c in cols) + ", y int"
    return spark.createDataFrame(rows, schema), cols


def _same(model, ref):
    assert model.n_nodes == len(ref)
    for i, nd in enumerate(ref):
        assert model.parent[i] == nd["parent"] and model.depth[i] == nd["depth"]
        assert model.feature[i] == nd["feature"]
        assert list(model.counts[i]) == nd["counts"]
        if nd["feature"] >= 0:
            assert model.threshold[i] == nd["threshold"]


@pytest.mark.parametrize("local_rows", [100, 2])
def test_fixture_tree_and_pruning(spark, local_rows):
    X = np.arange(1, 8, dtype=float)[:, None]
    y = np.array([0, 0, 1, 0, 0, 1, 1])
    df, cols = _frame(spark, X, y)
    trees = grow_trees(df, cols, "y", local_rows=local_rows)
    m = trees.models()[0]
    internal = [float(m.threshold[i]) for i in range(m.n_nodes) if m.feature[i] >= 0]
    assert internal == [5.5, 2.5, 3.5]
    tested = trees.predict(df, ["y"]).select("leaf_id", "y")
    cases = {4 / 35 - 1e-9: (4, 7), 4 / 35 + 1e-9: (2, 6), 64 / 245 - 1e-9: (2, 6), 64 / 245 + 1e-9: (1, 4), 0.0: (4, 7)}
    for alpha, found in zip(cases, trees.sweep(alphas=list(cases), tested=tested)):
        leaves, right = cases[alpha]
        assert found == {"n_leaves": leaves, "train_accuracy": right / 7, "test_accuracy": right / 7}
        kept = trees.pruned_nodes(alpha)
        assert kept.where("feature < 0 and threshold is null and left_id is null").count() == leaves
        assert kept.count() == 2 * leaves - 1


def _weakest_links(nodes, alpha):
    """Ids of the nodes left when the split with the smallest g is collapsed again and again while g <= alpha."""
    n = sum(nodes[0]["counts"])
    children = {i: [j for j, nd in enumerate(nodes) if nd["parent"] == i] for i in range(len(nodes))}

    def risk(i):
        size = sum(nodes[i]["counts"])
        return size / n * (1 - sum((c / size) ** 2 for c in nodes[i]["counts"]))

    def leaves(i):
        return [leaf for child in children[i] for leaf in leaves(child)] if children[i] else [i]

    def below(i):
        return [i, *(j for child in children[i] for j in below(child))]

    while alpha > 0:
        inner = [i for i in below(0) if children[i]]
        if not inner:
            break
        g, weakest = min(((risk(i) - sum(map(risk, leaves(i)))) / (len(leaves(i)) - 1), i) for i in inner)
        if g > alpha:
            break
        children[weakest] = []
    return sorted(below(0))


@pytest.mark.parametrize("local_rows, shipped", [(10**9, 10**9), (40, 0), (15, 0)])
def test_large_trees_stay_in_tables_and_equal_reference_cart(spark, monkeypatch, local_rows, shipped):
    # Small limits send rows, depth limits and pruning through the node table, several pieces a tree.
    rnd = np.random.default_rng(11)
    X = np.column_stack([rnd.integers(0, 8, 300), rnd.normal(size=300).round(1), rnd.integers(0, 3, 300)]).astype(float)
    y = ((X[:, 0] > 3) ^ (X[:, 1] > 0.2) | (rnd.random(300) < 0.15)).astype(int)
    train, test = np.arange(200), np.arange(200, 300)
    df, cols = _frame(spark, X, y)
    reference = ref_cart(X[train], y[train], 2)
    trees = grow_trees(df.where("row_id < 200"), cols, "y", local_rows=local_rows)
    _same(trees.models()[0], reference)
    nodes = {r.node_id: r for r in trees.nodes().collect()}
    assert sorted(nodes) == list(range(len(reference)))
    assert all(nodes[i].parent_id == (None if nd["parent"] < 0 else nd["parent"]) for i, nd in enumerate(reference))
    assert (trees.n_nodes[0], trees.n_rows, trees.max_depth[0]) == (len(reference), [200], max(nd["depth"] for nd in reference))

    monkeypatch.setattr(tree_table, "SHIPPED_NODES", shipped)
    monkeypatch.setattr(tree_table, "ROUTED_ROWS", 7)
    monkeypatch.setattr(tree_table, "LIMIT_CELLS", 60)
    routed = {r.row_id: (r.leaf_id, r._pred) for r in trees.predict(df, ["row_id"]).collect()}

    def leaf(i, kept=None):
        at = 0
        while reference[at]["feature"] >= 0 and (kept is None or at + 1 in kept):
            right = next(j for j in range(at + 2, len(reference)) if reference[j]["parent"] == at)
            at = at + 1 if X[i, reference[at]["feature"]] <= reference[at]["threshold"] else right
        return at

    assert routed == {i: (leaf(i), int(np.argmax(reference[leaf(i)]["counts"]))) for i in range(300)}

    tested = trees.predict(df.where("row_id >= 200"), ["y"]).select("leaf_id", "y")
    depths, alphas = [0, 1, 3, None], [0.0, 0.002, 0.0071, 0.02, 0.3]
    found = trees.sweep(depths, alphas, tested)
    keeps = [[i for i, nd in enumerate(reference) if d is None or nd["depth"] <= d] for d in depths]
    keeps += [_weakest_links(reference, alpha) for alpha in alphas]
    for kept, result in zip(keeps, found):
        kept = set(kept)

        def right(rows):
            return sum(int(np.argmax(reference[leaf(i, kept)]["counts"]) == y[i]) for i in rows) / len(rows)

        assert result["n_leaves"] == len(kept) - sum(1 for i in kept if i + 1 in kept and reference[i + 1]["parent"] == i)
        assert (result["train_accuracy"], result["test_accuracy"]) == (right(train), right(test))
    for alpha, kept in zip(alphas, keeps[len(depths):]):
        assert sorted(r.node_id for r in trees.pruned_nodes(alpha).collect()) == kept


@pytest.mark.parametrize("local_rows", [10**9, 30])
def test_trees_of_one_copy_of_the_rows_equal_single_fits(spark, local_rows):
    rnd = np.random.default_rng(12)
    X = rnd.integers(0, 12, size=(160, 2)).astype(float)
    y = ((X.sum(axis=1) > 11) ^ (rnd.random(160) < 0.1)).astype(int)
    members = rnd.integers(0, 8, 160)
    df, cols = _frame(spark, X, y)
    marked = df.join(spark.createDataFrame([(i, int(b)) for i, b in enumerate(members)], "row_id bigint, bits bigint"), "row_id")
    models = grow_trees(marked, cols, "y", members="bits", runs=3, local_rows=local_rows).models()
    for run in range(3):
        own = (members >> run) & 1 == 1
        _same(models[run], ref_cart(X[own], y[own], 2))


def test_xor_zero_gain_root_and_depth_limit(spark):
    X = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=float)
    y = np.array([0, 1, 1, 0])
    df, cols = _frame(spark, X, y)
    m = fit_trees(df, cols, "y")[0]
    assert m.n_nodes == 7 and m.n_leaves == 4
    X2 = np.arange(1, 9, dtype=float)[:, None]
    y2 = (X2[:, 0] == 6).astype(int)
    df2, cols2 = _frame(spark, X2, y2)
    m2 = fit_trees(df2, cols2, "y", max_depth=1)[0]
    assert m2.n_nodes == 3 and list(m2.prediction[m2.feature < 0]) == [0, 0]


def test_single_class_is_one_leaf(spark):
    df, cols = _frame(spark, np.arange(5, dtype=float)[:, None], np.ones(5, dtype=int))
    m = fit_trees(df, cols, "y")[0]
    assert m.n_nodes == 1 and m.root_split() == (None, None)


@pytest.mark.parametrize("local_rows", [10**9, 40])
def test_matches_reference_cart(spark, local_rows):
    rnd = np.random.default_rng(1)
    X = np.column_stack([rnd.integers(0, 6, 160), rnd.normal(size=160).round(1), rnd.integers(0, 3, 160)]).astype(float)
    y = ((X[:, 0] > 2) ^ (X[:, 1] > 0.3) | (rnd.random(160) < 0.1)).astype(int)
    df, cols = _frame(spark, X, y)
    _same(fit_trees(df, cols, "y", local_rows=local_rows)[0], ref_cart(X, y, 2))
    _same(fit_trees(df, cols, "y", max_depth=3, local_rows=local_rows)[0], ref_cart(X, y, 2, 3))


@pytest.mark.parametrize("buckets", [3, 256])
def test_ranged_running_counts_match_reference_cart(spark, monkeypatch, buckets):
    # window_rows=0 sends every large node through the ranged running sums.
    monkeypatch.setattr(tree_module, "SPLIT_BUCKETS", buckets)
    rnd = np.random.default_rng(7)
    X = np.column_stack([rnd.integers(0, 9, 200), rnd.normal(size=200).round(2), rnd.integers(0, 2, 200)]).astype(float)
    y = (rnd.random(200) < 0.2).astype(int) | ((X[:, 0] > 4) & (X[:, 1] < 0.5)).astype(int)
    df, cols = _frame(spark, X, y)
    _same(fit_trees(df, cols, "y", local_rows=30, window_rows=0)[0], ref_cart(X, y, 2))
    labels = np.array(["b", "a", "c"])[(X[:, 0].astype(int) + (X[:, 1] > 0)) % 3]
    rows = [(i, *map(float, X[i]), str(labels[i]), i % 2) for i in range(200)]
    mdf = spark.createDataFrame(rows, "row_id bigint, x0 double, x1 double, x2 double, app string, run int")
    models = fit_trees(mdf, ["x0", "x1", "x2"], "app", run="run", local_rows=20, window_rows=0)
    for run in (0, 1):
        sel = np.arange(200) % 2 == run
        _same(models[run], ref_cart(X[sel], np.searchsorted(["a", "b", "c"], labels[sel]), 3))

def test_multiclass_and_runs_together(spark):
    rnd = np.random.default_rng(2)
    X = rnd.integers(0, 5, size=(120, 2)).astype(float)
    labels = np.array(["b", "a", "c"])[(X[:, 0] + X[:, 1]).astype(int) % 3]
    rows = [(i, float(a), float(b), str(l), i % 2) for i, ((a, b), l) in enumerate(zip(X, labels))]
    df = spark.createDataFrame(rows, "row_id bigint, x0 double, x1 double, app string, run int")
    models = fit_trees(df, ["x0", "x1"], "app", run="run", local_rows=30)
    for run in (0, 1):
        sel = np.arange(120) % 2 == run
        idx = np.searchsorted(["a", "b", "c"], labels[sel])
        _same(models[run], ref_cart(X[sel], idx, 3))
    assert models[0].classes == ["a", "b", "c"]


def test_depth_limits_equal_depth_limited_fits(spark):
    rnd = np.random.default_rng(4)
    X = rnd.normal(size=(200, 3)).round(2)
    y = (X.sum(axis=1) + rnd.normal(scale=0.7, size=200) > 0).astype(int)
    df, cols = _frame(spark, X, y)
    full = grow_trees(df, cols, "y")
    depths = (1, 2, 4)
    for d, found in zip(depths, full.sweep(depths=depths)):
        limited = fit_trees(df, cols, "y", max_depth=d)[0]
        direct = predict_leaves({0: limited}, df, keep=["row_id", "y"]).toPandas()
        assert found["n_leaves"] == limited.n_leaves
        assert found["train_accuracy"] == (direct["_pred"] == direct["y"]).mean()


def test_binned_cuts_thresholds(spark):
    from flowlab.operators.tree import binned_cuts

    X = np.arange(1, 101, dtype=float)[:, None]
    y = (X[:, 0] > 37).astype(int)
    df, cols = _frame(spark, X, y)
    cuts = binned_cuts(df, cols, 4)
    assert list(cuts[0]) == [25.0, 50.0, 75.0]
    m = fit_trees(df, cols, "y", cuts=cuts)[0]
    assert set(m.threshold[m.feature >= 0]) <= {25.0, 50.0, 75.0}
    m2 = fit_trees(df, cols, "y", cuts=cuts, local_rows=10)[0]
    assert np.array_equal(m.threshold, m2.threshold, equal_nan=True) and m.n_nodes == m2.n_nodes


@pytest.mark.parametrize("ranges", [4, 64])
def test_large_nodes_with_many_classes_match_reference_cart(spark, monkeypatch, ranges):
    monkeypatch.setattr(tree_module, "SPLIT_BUCKETS", ranges)
    rng = np.random.default_rng(5)
    X = np.column_stack([rng.normal(size=600).round(2), rng.integers(0, 9, 600) * 1.0, rng.exponential(size=600)])
    y = (np.digitize(X[:, 0], [-1, 0, 1]) * 5 + rng.integers(0, 5, 600)).astype(int)
    df, cols = _frame(spark, X, y)
    ref = ref_cart(X, y, 20, 3)
    trees = grow_trees(df, cols, "y", max_depth=3, local_rows=50)
    assert len(trees.splits) > 3
    _same(trees.models()[0], ref)


def test_scores_take_no_memory_for_each_class():
    rng = np.random.default_rng(6)
    X, y = rng.normal(size=(100_000, 1)), rng.integers(0, 50, 100_000)
    tracemalloc.start()
    try:
        tree_module.grow_local(X, y, 50, 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # A count for each row and class takes 40 MB.
    assert peak < 35e6


def test_a_subtree_sorts_its_rows_once_however_many_nodes_it_has(monkeypatch):
    rng = np.random.default_rng(7)
    X, y = np.column_stack([rng.integers(0, 30, 400), rng.normal(size=400).round(1)]).astype(float), rng.integers(0, 3, 400)
    sorts, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *args, **options: sorts.append(1) or argsort(*args, **options))
    nodes = tree_module.grow_local(X, y, 3, None)
    assert len(sorts) <= 5
    reference = ref_cart(X, y, 3)
    assert len(reference) > 200
    assert nodes["counts"].tolist() == [nd["counts"] for nd in reference]
    assert nodes["parent"].tolist() == [nd["parent"] for nd in reference]
    assert [None if np.isnan(t) else t for t in nodes["threshold"]] == [nd["threshold"] for nd in reference]


def test_frequent_values_have_a_range_of_their_own(spark):
    # Half of the rows hold one value, so no split lies among them.
    rows = spark.range(1000).selectExpr("if(id % 2 = 0, 7.0D, id / 100) as f0")
    ends = split_search.range_ends(rows, 1000, 1, 16)[0]
    number = np.searchsorted(ends, 7.0)
    assert split_search._single(ends, number)
    assert np.searchsorted(ends, np.nextafter(7.0, 0)) == number - 1 and np.searchsorted(ends, np.nextafter(7.0, 8)) == number + 1


def test_rows_are_computed_once_however_often_they_are_read(spark, scratch):
    def noted(batches):
        tempfile.mkstemp(dir=scratch)
        yield from batches

    rows = spark.range(0, 40, 1, 2).selectExpr("cast(id as double) as x", "cast(id % 2 as int) as y")
    trees = grow_trees(rows.mapInPandas(noted, "x double, y int"), ["x"], "y", local_rows=10)
    assert trees.n_leaves == {0: 40}
    assert len(os.listdir(scratch)) == 2

import numpy as np
import pytest

from flowlab.operators import profile
from flowlab.operators.quantiles import exact_quantiles, values_at_ranks


def test_quartiles_of_fixture(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    r = profile.describe_features(df, ["x"]).collect()[0]
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)
    assert r["count"] == 4 and r["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_exact_quantiles_with_a_dominant_value(spark):
    rnd = np.random.default_rng(0)
    a = rnd.lognormal(size=5000)
    b = np.where(rnd.random(5000) < 0.8, 443.0, rnd.integers(0, 7, size=5000))
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = exact_quantiles(df, ["a", "b"], qs)
    for c, v in (("a", a), ("b", b)):
        s = np.sort(v)
        for q in qs:
            pos = q * (len(s) - 1)
            lo = int(np.floor(pos))
            want = s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (pos - lo) if pos != lo else s[lo]
            assert got[(c, q)] == pytest.approx(want, rel=1e-12), (c, q)
    ranks = values_at_ranks(df, ["a"], [0, 10, 4999])
    assert ranks[("a", 0)] == np.sort(a)[0] and ranks[("a", 4999)] == np.sort(a)[-1]


def test_describe_skips_nulls_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, None)], "a double, b double")
    rows = {r["feature"]: r for r in profile.describe_features(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["p50"] == 2.0
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None and rows["b"]["p50"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.feature_histograms(df, ["x"], 2).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    rnd = np.random.default_rng(1)
    v = rnd.integers(0, 100, size=1000).astype(float)
    df2 = spark.createDataFrame([(float(x),) for x in v], "x double")
    got = [r["n"] for r in profile.feature_histograms(df2, ["x"], 15).orderBy("bin").collect()]
    assert got == list(np.histogram(v, bins=15)[0])


def test_correlation_skips_nulls_pairwise(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(400, 3)) + [1e9, 0.0, -5.0]
    x[:, 1] += x[:, 2]
    x[rnd.random(x.shape) < 0.2] = np.nan
    x = np.column_stack([x, np.where(np.isnan(x[:, 0]), 1.0, 0.1)])  # constant wherever column a has a value
    cols = ["a", "b", "c", "k"]
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in x]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).repartition(5)
    got = {(r[0], r[1]): r[2] for r in profile.correlation_matrix(df, cols).collect()}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            if {a, b} == {"a", "k"}:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-9)
    empty = profile.correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(empty) == 4 and all(r["corr"] is None for r in empty)


def test_collinear_fixture(spark):
    rows = list(zip([1, 2, 3, 4, 5], [1, 2, 3, 5, 4], [2, 1, 3, 5, 4], [7, 7, 7, 7, 7]))
    df = spark.createDataFrame([tuple(map(float, r)) for r in rows], "a double, b double, c double, k double")
    corr = profile.correlation_matrix(df, ["a", "b", "c", "k"])
    m = {(r["feature_a"], r["feature_b"]): r["corr"] for r in corr.collect()}
    assert m[("a", "b")] == pytest.approx(0.9) and m[("b", "c")] == pytest.approx(0.9)
    assert m[("a", "c")] == pytest.approx(0.8) and m[("a", "k")] is None and m[("a", "a")] == 1.0
    assert m[("b", "a")] == m[("a", "b")]
    kept = {r["feature"]: r["kept"] for r in profile.remove_collinear_features(corr, ["a", "b", "c", "k"], 0.85).collect()}
    assert kept == {"a": True, "b": False, "c": False, "k": True}


def test_correlation_matches_numpy(spark):
    rnd = np.random.default_rng(2)
    X = rnd.normal(size=(400, 3))
    X[:, 2] = X[:, 0] * 3 + rnd.normal(scale=0.1, size=400)
    df = spark.createDataFrame([tuple(map(float, r)) for r in X], "a double, b double, c double")
    m = {(r["feature_a"], r["feature_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = np.corrcoef(X.T)
    for i, x in enumerate("abc"):
        for j, z in enumerate("abc"):
            assert m[(x, z)] == pytest.approx(want[i, j], abs=1e-12)


def test_top_talkers_and_rows(spark):
    rows = [("app", f"10.0.0.{i % 13}", i, i) for i in range(100)] + [("other", "1.1.1.1", 5, 1000)]
    df = spark.createDataFrame(rows, "App string, AddressA string, Bytes bigint, row_id bigint")
    top = profile.top_talkers(df, 10).where("App = 'app'").orderBy("rank").collect()
    assert len(top) == 10 and top[0]["total_bytes"] >= top[1]["total_bytes"]
    assert [r["row_id"] for r in profile.head_rows(df, 3).collect()] == [0, 1, 2]
    assert [r["row_id"] for r in profile.tail_rows(df, 2).collect()] == [99, 1000]
    taken = profile.take_rows(df, [5, 1, 5]).collect()
    assert [(r["request_pos"], r["row_id"]) for r in taken] == [(0, 5), (1, 1), (2, 5)]
    with pytest.raises(KeyError):
        profile.take_rows(df, [5, 12345])

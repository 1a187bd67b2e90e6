"""Profiling of flow tables: shapes, class counts, summaries, histograms, correlations.

Every statistic is a partial-then-final aggregation over the whole table; only
model-sized results (one row per feature, bin or feature pair) reach the
driver, where they are arranged into result tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .quantiles import exact_quantiles

STATS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def file_shapes(capture_files: DataFrame, records: DataFrame, n_cols: int = 15) -> DataFrame:
    """Distinct lines of every one-slash export, before any line is dropped; empty exports give 0."""
    paths = capture_files.select("capture_path").where(
        (F.size(F.split("capture_path", "/", -1)) == 2) & F.col("capture_path").endswith(".csv")
    )
    lines = records.select("capture_path", "line_no").distinct().groupBy("capture_path").agg(
        F.count("*").alias("n_rows")
    )
    return paths.join(lines, "capture_path", "left").select(
        "capture_path", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(int(n_cols)).alias("n_cols"),
    )


def class_counts(df: DataFrame, label: str = "Malware") -> DataFrame:
    """Rows per present value of `label`, the value as text."""
    return df.groupBy(F.col(label).cast("string").alias("label")).agg(F.count("*").cast("bigint").alias("n"))


def class_list(df: DataFrame, label: str = "App") -> DataFrame:
    """Distinct labels sorted by code point, indexed from 0."""
    distinct = df.select(F.col(label).alias("label")).distinct()
    # One row per class: the window runs over a class-sized table.
    idx = F.row_number().over(Window.orderBy("label")) - 1
    return distinct.select(idx.cast("int").alias("class_index"), "label")


def describe_features(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per feature."""
    by = by or []
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
    base = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    moments = base.collect()
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75], by=by)
    rows = []
    for m in moments:
        key = tuple(m[b] for b in by)
        for i, c in enumerate(cols):
            n = m[f"n{i}"]
            std = m[f"std{i}"] if n >= 2 else None
            vals = [qs.get((*key, c, q)) for q in (0.25, 0.5, 0.75)]
            if n == 0:
                rows.append((*key, c, 0, None, None, None, None, None, None, None))
            else:
                rows.append((*key, c, n, m[f"mean{i}"], std, m[f"min{i}"], *vals, m[f"max{i}"]))
    by_fields = [f for f in df.schema.fields if f.name in by]
    schema = T.StructType(by_fields + [
        T.StructField("feature", T.StringType()), T.StructField("count", T.LongType()),
        *[T.StructField(s, T.DoubleType()) for s in STATS[1:]],
    ])
    return spark.createDataFrame(rows, schema)


def value_ranges(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def feature_histograms(df: DataFrame, cols: list[str], bins: int = 15) -> DataFrame:
    """Equal-width bins over each feature's range; empty bins kept; the last bin closed.

    A bin index is estimated arithmetically and then corrected against the
    bin's own edges, so a value lands in bin b exactly when
    lo0 + (b-1)w <= x < lo0 + bw.
    """
    spark = df.sparkSession
    ranges = value_ranges(df, cols)
    edges = []
    for c in cols:
        lo0, hi0 = ranges[c]
        if lo0 is None:
            continue
        if lo0 == hi0:
            lo0, hi0 = lo0 - 0.5, hi0 + 0.5
        edges.append((c, float(lo0), (hi0 - lo0) / bins))
    if not edges:
        return spark.createDataFrame([], "feature string, bin int, lo double, hi double, n bigint")
    edge_df = spark.createDataFrame(edges, "feature string, lo0 double, width double")
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]))
        .alias("_kv")
    ).select("_kv.feature", "_kv.x").where(F.col("x").isNotNull())
    # One row per feature: a table of known, small size.
    long = long.join(F.broadcast(edge_df), "feature")
    lo0, w, x = F.col("lo0"), F.col("width"), F.col("x")
    est = (F.floor((x - lo0) / w) + 1).cast("int")
    est = F.least(F.greatest(est, F.lit(1)), F.lit(bins))
    long = long.withColumn("_b", est)
    b = F.col("_b")
    fixed = F.when(x < lo0 + (b - 1) * w, b - 1).when((b < bins) & (x >= lo0 + b * w), b + 1).otherwise(b)
    fixed = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    counts = long.groupBy("feature", fixed.alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.createDataFrame(
        [(c, b, lo0 + (b - 1) * wd, lo0 + b * wd) for c, lo0, wd in edges for b in range(1, bins + 1)],
        "feature string, bin int, lo double, hi double",
    )
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def label_histogram(df: DataFrame, label: str = "Malware", bins: int = 10) -> DataFrame:
    return feature_histograms(df, [label], bins).drop("feature")


def co_moments(batches, cols: list[str], shift: np.ndarray):
    """Per partition and pair (i, j): row count, sums of a, b, aa, bb and ab, and the ranges of a and b.

    Only rows with a value in both columns count.  `shift` is taken off the
    values first, which keeps the sums of squares free of cancellation.
    """
    d = len(cols)
    n, a, aa, ab = (np.zeros((d, d)) for _ in range(4))
    low, high = np.full((d, d), np.inf), np.full((d, d), -np.inf)
    for pdf in batches:
        if len(pdf) == 0:
            continue
        raw = pdf[cols].to_numpy(dtype=np.float64)
        has = ~np.isnan(raw)
        x = np.where(has, raw - shift, 0.0)
        there = has.astype(np.float64)
        n += there.T @ there
        a += x.T @ there
        aa += (x * x).T @ there
        ab += x.T @ x
        if has.all():
            low = np.minimum(low, raw.min(axis=0)[:, None])
            high = np.maximum(high, raw.max(axis=0)[:, None])
            continue
        for j in range(d):
            both = has & has[:, [j]]
            low[:, j] = np.minimum(low[:, j], np.where(both, raw, np.inf).min(axis=0))
            high[:, j] = np.maximum(high[:, j], np.where(both, raw, -np.inf).max(axis=0))
    i, j = np.triu_indices(d)
    yield pd.DataFrame({
        "i": i, "j": j, "n": n[i, j], "a": a[i, j], "b": a[j, i], "aa": aa[i, j], "bb": aa[j, i], "ab": ab[i, j],
        "low_a": low[i, j], "high_a": high[i, j], "low_b": low[j, i], "high_b": high[j, i],
    })


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise non-null rows.

    Null when fewer than two rows or a constant column; the diagonal is 1
    whenever defined and each unordered pair is computed once, so the result
    is exactly symmetric.  Every partition sends one small matrix of sums.
    """
    spark = df.sparkSession
    ship_package(spark)
    # Positions as names, since features may have any name.
    values = df.select(*[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(cols)])
    names = values.columns
    means = values.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in names]).first()
    shift = np.array([m or 0.0 for m in means])
    sums = ["n", "a", "b", "aa", "bb", "ab"]
    schema = "i int, j int, " + ", ".join(f"{c} double" for c in [*sums, "low_a", "high_a", "low_b", "high_b"])
    pairs = values.mapInPandas(lambda batches: co_moments(batches, names, shift), schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.min(c).alias(c) for c in ("low_a", "low_b")], *[F.max(c).alias(c) for c in ("high_a", "high_b")],
    )
    found = {(r["i"], r["j"]): r for r in pairs.collect()}
    out = []
    for i, j in zip(*np.triu_indices(len(cols))):
        r = found.get((i, j))
        n = r["n"] if r else 0
        if n < 2 or r["low_a"] == r["high_a"] or r["low_b"] == r["high_b"]:
            corr = None
        elif i == j:
            corr = 1.0
        else:
            spread = math.sqrt(r["aa"] - r["a"] ** 2 / n) * math.sqrt(r["bb"] - r["b"] ** 2 / n)
            corr = (r["ab"] - r["a"] * r["b"] / n) / spread
        out.append((cols[i], cols[j], corr))
        if i != j:
            out.append((cols[j], cols[i], corr))
    return spark.createDataFrame(out, "feature_a string, feature_b string, corr double")


def collinear_pairs(corr: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """(dropped, partner, abs_corr) for pairs with index(partner) < index(dropped), |corr| >= threshold."""
    spark = corr.sparkSession
    index = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, idx int")
    a = corr.join(F.broadcast(index.withColumnRenamed("feature", "feature_a").withColumnRenamed("idx", "ia")),
                  "feature_a")
    a = a.join(F.broadcast(index.withColumnRenamed("feature", "feature_b").withColumnRenamed("idx", "ib")),
               "feature_b")
    hit = a.where((F.col("ib") < F.col("ia")) & F.col("corr").isNotNull() & (F.abs("corr") >= threshold))
    return hit.select(
        F.col("feature_a").alias("dropped"), F.col("feature_b").alias("partner"), F.abs("corr").alias("abs_corr")
    )


def remove_collinear_features(corr: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """(feature, index, kept): a feature is dropped when it is the later one of any collinear pair."""
    spark = corr.sparkSession
    dropped = {r["dropped"] for r in collinear_pairs(corr, cols, threshold).collect()}
    return spark.createDataFrame(
        [(c, i, c not in dropped) for i, c in enumerate(cols)], "feature string, index int, kept boolean"
    )


def approx_feature_quantiles(df: DataFrame, cols: list[str], qs=(0.01, 0.25, 0.5, 0.75, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per feature in one pass; rank error at most n / accuracy."""
    spark = df.sparkSession
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(qs), accuracy).alias(f"p{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(cols):
        vals = row[f"p{i}"]
        for j, q in enumerate(qs):
            out.append((c, float(q), None if vals is None else vals[j]))
    return spark.createDataFrame(out, "feature string, q double, value double")


def approx_endpoint_counts(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per App: exact flow count and HyperLogLog++ estimates of distinct servers and clients."""
    return flows.groupBy("App").agg(
        F.count("*").cast("bigint").alias("n_flows"),
        F.approx_count_distinct("AddressB", rsd).cast("double").alias("approx_servers"),
        F.approx_count_distinct("AddressA", rsd).cast("double").alias("approx_clients"),
    )


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """Per App, the k clients sending the most bytes (ties by address).

    The rank filter becomes a per-partition group limit ahead of the shuffle,
    so a busy application never sends all of its clients to one task.
    """
    per_client = flows.groupBy("App", "AddressA").agg(
        F.sum("Bytes").alias("total_bytes"), F.count("*").cast("bigint").alias("n_flows")
    )
    w = Window.partitionBy("App").orderBy(F.desc("total_bytes"), F.asc("AddressA"))
    ranked = per_client.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "App", F.col("rank").cast("int"), "AddressA", F.col("total_bytes").cast("bigint"), "n_flows"
    )


def head_rows(df: DataFrame, n: int = 5, order: str = "row_id") -> DataFrame:
    """The n rows with the lowest `order`; an ordered limit keeps n rows per partition."""
    return df.orderBy(order).limit(int(n))


def tail_rows(df: DataFrame, n: int = 5, order: str = "row_id") -> DataFrame:
    """The n rows with the highest `order`, returned in ascending order."""
    return df.orderBy(F.desc(order)).limit(int(n)).orderBy(order)


def take_rows(df: DataFrame, row_ids, key: str = "row_id") -> DataFrame:
    """Rows by id in request order, one per request entry; a missing id is an error.

    The requested rows are at most one per distinct id, so the lookup table and
    the matched rows are both bounded by the length of the request.
    """
    spark = df.sparkSession
    ids = [int(r) for r in row_ids]
    req = spark.createDataFrame(list(enumerate(ids)), f"request_pos int, {key} bigint")
    hits = df.join(F.broadcast(req.select(key).distinct()), key)
    found = {r[key] for r in hits.select(key).collect()}
    missing = sorted(set(ids) - found)
    if missing:
        raise KeyError(f"no rows with {key} {missing}")
    return req.join(hits, key).orderBy("request_pos")


def assemble_features(df: DataFrame, names: list[str], label: str = "Malware") -> DataFrame:
    """(row_id, features, label): named columns that exist, in table order, as doubles."""
    wanted = set(names) - {label}
    cols = [c for c in df.columns if c in wanted]
    return df.select(
        "row_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(label).cast("string").alias("label"),
    )

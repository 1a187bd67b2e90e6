"""Seeded, exact-size train/test splits that do not depend on partitioning.

A row's key is ``md5('<seed>:<row_id>')``; the rows with the lowest
``(key, row_id)`` go to the test part.  Ranking all rows globally would need a
single-partition window, so the ranking works on key prefixes instead:

1. count rows per (group, key prefix) with partial aggregation;
2. find, per group, the prefix bucket where the running count crosses the
   quota (a table with one row per group, collected to the driver);
3. rows in lower buckets are test, rows in higher buckets train, and only the
   rows of the one boundary bucket per group are ranked exactly.

The prefix length grows with the row count so a boundary bucket holds a few
thousand rows at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import split_key


def _prefix_len(n: int) -> int:
    if n <= 4096:
        return 1
    return max(1, min(6, math.ceil(math.log(n / 4096, 16))))


def mark_lowest(
    df: DataFrame,
    groups: list[str],
    quotas: dict,
    seed,
    out: str = "split",
    low: str = "test",
    high: str = "train",
    n_hint: int | None = None,
) -> DataFrame:
    """Add column `out`: `low` for the `quotas[group]` rows of each group with the
    lowest ``(md5('<seed>:<row_id>'), row_id)``, `high` for the others.

    `seed` is an int or the name of an int column (one seed per row).
    `quotas` maps a tuple of group values to a count.
    """
    seed_col = F.col(seed) if isinstance(seed, str) else F.lit(int(seed))
    p = _prefix_len(n_hint if n_hint is not None else max(1, sum(quotas.values()) * 5))
    keyed = df.withColumn("_key", split_key(seed_col, F.col("row_id"))).withColumn(
        "_bucket", F.substring("_key", 1, p)
    )
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spark = df.sparkSession
    group_fields = [f for f in df.schema.fields if f.name in groups]
    quota_schema = T.StructType(group_fields + [T.StructField("_quota", T.LongType())])
    quota_df = spark.createDataFrame([(*g, int(q)) for g, q in quotas.items()], quota_schema)
    # The quota table has one row per group, so its size is known here.
    crossing = counts.join(F.broadcast(quota_df), groups) if groups else counts.withColumn(
        "_quota", F.lit(int(quotas[()]))
    )
    crossing = crossing.where(
        (F.col("_before") < F.col("_quota")) & (F.col("_quota") <= F.col("_before") + F.col("_n"))
    )
    boundary = {
        tuple(r[c] for c in groups): (r["_bucket"], int(r["_quota"] - r["_before"]))
        for r in crossing.select(*groups, "_bucket", "_quota", "_before").collect()
    }
    if groups:
        bt_schema = T.StructType(
            group_fields + [T.StructField("_bbucket", T.StringType()), T.StructField("_need", T.LongType())]
        )
        bt = spark.createDataFrame(
            [(*g, *boundary.get(g, ("", 0))) for g in quotas], bt_schema
        )
        marked = keyed.join(F.broadcast(bt), groups, "left")
    else:
        bucket, need = boundary.get((), ("", 0))
        marked = keyed.withColumns({"_bbucket": F.lit(bucket), "_need": F.lit(need).cast("bigint")})
    marked = marked.withColumn("_bbucket", F.coalesce(F.col("_bbucket"), F.lit("")))
    decided = marked.where(F.col("_bucket") != F.col("_bbucket")).withColumn(
        out, F.when(F.col("_bucket") < F.col("_bbucket"), F.lit(low)).otherwise(F.lit(high))
    )
    rank = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy("_key", "row_id"))
    edge = marked.where(F.col("_bucket") == F.col("_bbucket")).withColumn(
        out, F.when(rank <= F.col("_need"), F.lit(low)).otherwise(F.lit(high))
    )
    return decided.unionByName(edge).drop("_key", "_bucket", "_bbucket", "_need")


def n_test_rows(n: int, test_size: float) -> int:
    """ceil(test_size * n) in double arithmetic."""
    return int(math.ceil(float(test_size) * float(n)))


def holdout_split(df: DataFrame, test_size: float = 0.2, seed: int = 0, out: str = "split") -> DataFrame:
    """Unstratified holdout: exactly ceil(test_size * n) rows are 'test'."""
    n = df.count()
    return mark_lowest(df, [], {(): n_test_rows(n, test_size)}, seed, out=out, n_hint=n)


def stratified_quotas(class_counts: dict, n_test: int) -> dict:
    """Test rows per class: floor shares, then the largest remainders, ties to the lower label."""
    n = sum(class_counts.values())
    quotas, remainders = {}, []
    for label, n_c in class_counts.items():
        quotas[label], remainder = divmod(n_test * n_c, n)
        remainders.append((-remainder, label))
    missing = n_test - sum(quotas.values())
    for _, label in sorted(remainders, key=lambda t: (t[0], t[1]))[:missing]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str = "Malware", test_size: float = 0.2, seed: int = 42, out: str = "split"
) -> DataFrame:
    """Holdout that keeps each class's share; every class needs at least two rows."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if any(v < 2 for v in counts.values()):
        raise ValueError(f"every class of {label} needs at least 2 rows: {counts}")
    if None in counts:
        raise ValueError(f"{label} has null values")
    n = sum(counts.values())
    quotas = stratified_quotas(counts, n_test_rows(n, test_size))
    return mark_lowest(df, [label], {(k,): v for k, v in quotas.items()}, seed, out=out, n_hint=n)


def three_way_split(
    df: DataFrame,
    label: str = "Malware",
    train: float = 0.70,
    valid: float = 0.15,
    test: float = 0.15,
    seed: int = 42,
) -> DataFrame:
    """'test' by a stratified holdout, then 'valid' by a second one on the rest."""
    first = stratified_split(df, label, test_size=test, seed=seed, out="_first")
    rest = first.where(F.col("_first") == "train").drop("_first")
    tested = first.where(F.col("_first") == "test").drop("_first").withColumn("split", F.lit("test"))
    second = stratified_split(rest, label, test_size=valid / (train + valid), seed=seed, out="split")
    second = second.withColumn("split", F.when(F.col("split") == "test", F.lit("valid")).otherwise(F.lit("train")))
    return second.unionByName(tested)


def with_holdouts(df: DataFrame, seeds=range(20), test_size: float = 0.2, out: str = "members") -> DataFrame:
    """Add the column `out`: bit i is set if the row trains under the i-th seed, else it is tested.

    Each seed gives the split of :func:`holdout_split`.  The rows are neither copied nor
    moved: one row per seed, the last one that is tested, says where a split lies.
    """
    seeds = [int(s) for s in seeds]
    if len(seeds) > 63:
        raise ValueError(f"{len(seeds)} seeds don't fit into one column of bits")
    n = df.count()
    quota, p = n_test_rows(n, test_size), _prefix_len(n)
    if n == 0 or quota == 0:
        return df.withColumn(out, F.lit((1 << len(seeds)) - 1).cast("bigint"))
    keys = df.select("row_id", F.posexplode(F.array(*[split_key(s, F.col("row_id")) for s in seeds])).alias("seed", "key"))
    keys = keys.withColumn("bucket", F.substring("key", 1, p))
    upto = F.sum("n").over(Window.partitionBy("seed").orderBy("bucket"))
    crossed = keys.groupBy("seed", "bucket").agg(F.count("*").alias("n")).withColumn("upto", upto).where(
        (F.col("upto") >= quota) & (F.col("upto") - F.col("n") < quota)).select("seed", "bucket", (quota - F.col("upto") + F.col("n")).alias("need"))
    # One row per seed, and only the keys of one bucket per seed are ranked.
    rank = F.row_number().over(Window.partitionBy("seed").orderBy("key", "row_id"))
    last = keys.join(F.broadcast(crossed), ["seed", "bucket"]).withColumn("rank", rank).where("rank = need").collect()
    bits = F.lit(0).cast("bigint")
    for r in last:
        key = split_key(seeds[r["seed"]], F.col("row_id"))
        trained = (key > r["key"]) | ((key == r["key"]) & (F.col("row_id") > r["row_id"]))
        bits = bits + F.when(trained, F.lit(1 << r["seed"])).otherwise(F.lit(0)).cast("bigint")
    return df.withColumn(out, bits)


def repeated_holdout(df: DataFrame, seeds=range(20), test_size: float = 0.2) -> DataFrame:
    """One independent holdout per seed; rows carry ``seed`` and ``split``."""
    seeds = [int(s) for s in seeds]
    splits = [F.struct(F.lit(s).cast("int").alias("seed"), F.when(F.getbit("_members", F.lit(i)) == 1, "train").otherwise("test").alias("split"))
              for i, s in enumerate(seeds)]
    marked = with_holdouts(df, seeds, test_size, "_members")
    return marked.withColumn("_split", F.explode(F.array(*splits))).select(*df.columns, "_split.seed", "_split.split")


def sample_rows(df: DataFrame, n: int = 60, seed: int = 0) -> DataFrame:
    """The `n` rows with the lowest (key, row_id), with ``sample_rank`` 1..n.

    An ordered limit keeps only n rows per partition before merging, so this
    scales with the input.  Fewer than n rows is an error.
    """
    keyed = df.withColumn("_key", split_key(seed, F.col("row_id")))
    top = keyed.orderBy("_key", "row_id").limit(int(n))
    rows = top.select("row_id", "_key").collect()
    if len(rows) < n:
        raise ValueError(f"sample of {n} rows requested from {len(rows)} rows")
    ranks = df.sparkSession.createDataFrame(
        [(i + 1, r["row_id"]) for i, r in enumerate(rows)], "sample_rank int, row_id bigint"
    )
    return ranks

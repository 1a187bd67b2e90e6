"""Exact order statistics without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not scale to continuous features over billions
of rows.  Here rows are first counted per distinct value, so a very common
value is one row however often it occurs.  The counts are partitioned into
value ranges; the sizes of the ranges tell which of them hold the wanted
ranks, and running totals inside those ranges give the values.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float], by: list[str] | None = None) -> dict:
    """Linearly interpolated quantiles: position q(n - 1) of the sorted non-null values.

    Returns {(by values..., feature, q): value}; a column without values has no entry.
    """

    def around(n: int) -> set[int]:
        return {r for q in qs for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))}

    sizes, values = _select(df, cols, by or [], around)
    result = {}
    for key, n in sizes.items():
        for q in qs:
            position = q * (n - 1)
            low, high = values[(*key, math.floor(position))], values[(*key, math.ceil(position))]
            share = position - math.floor(position)
            result[(*key, float(q))] = low + (high - low) * share if share else low
    return result


def values_at_ranks(df: DataFrame, cols: list[str], ranks: list[int], by: list[str] | None = None) -> dict:
    """Exact values at 0-based ranks of each column's sorted non-null values.

    Returns {(by values..., feature, rank): value}; ranks beyond a column's
    size are clipped to its last value.
    """
    sizes, values = _select(df, cols, by or [], lambda n: {min(r, n - 1) for r in ranks})
    return {(*key, r): values[(*key, min(r, n - 1))] for key, n in sizes.items() for r in ranks}


def value_counts(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """(by..., feature, x, n): how many rows hold each distinct non-null value."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols]
    long = df.select(*by, F.explode(F.array(*pairs)).alias("_kv")).select(*by, "_kv.feature", "_kv.x")
    return long.where(F.col("x").isNotNull()).groupBy(*by, "feature", "x").agg(F.count("*").alias("n"))


def _select(df: DataFrame, cols: list[str], by: list[str], wanted_ranks) -> tuple[dict, dict]:
    """Sizes {(by..., feature): n} and values {(by..., feature, rank): x} at wanted_ranks(n)."""
    spark = df.sparkSession
    group = [*by, "feature"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # The range of a row is stored with it, so that a recomputed task can't assign another one.
    counts = (
        value_counts(df, cols, by).repartitionByRange(ranges, *group, "x")
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    # One row per group and range that holds values of it: about groups + ranges rows.
    held = defaultdict(list)
    for r in counts.groupBy(*group, "_range").agg(F.sum("n").alias("n")).orderBy("_range").collect():
        held[tuple(r[g] for g in group)].append((r["_range"], r["n"]))
    sizes = {key: sum(n for _, n in parts) for key, parts in held.items()}
    wanted = []
    for key, parts in held.items():
        ranks = wanted_ranks(sizes[key])
        before = 0
        for part, n in parts:
            wanted += [(*key, part, before, int(r)) for r in sorted(ranks) if before <= r < before + n]
            before += n
    if not wanted:
        return sizes, {}
    schema = T.StructType([
        *[f for f in df.schema.fields if f.name in by], T.StructField("feature", T.StringType()),
        T.StructField("_range", T.IntegerType()), T.StructField("_before", T.LongType()),
        T.StructField("_rank", T.LongType()),
    ])
    # As many rows as there are wanted ranks, each naming the one range to search.
    wanted = F.broadcast(spark.createDataFrame(wanted, schema))
    searched = counts.join(wanted.select(*group, "_range").distinct(), [*group, "_range"], "left_semi")
    upto = F.sum("n").over(Window.partitionBy(*group, "_range").orderBy("x"))
    found = searched.withColumn("_upto", upto).join(wanted, [*group, "_range"]).where(
        (F.col("_rank") < F.col("_before") + F.col("_upto"))
        & (F.col("_rank") >= F.col("_before") + F.col("_upto") - F.col("n"))
    )
    return sizes, {(*[r[g] for g in group], r["_rank"]): r["x"] for r in found.select(*group, "_rank", "x").collect()}

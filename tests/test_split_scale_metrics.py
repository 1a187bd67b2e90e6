import hashlib
import math

from pyspark.sql import functions as F
from flowlab.operators.split import (
    holdout_split, repeated_holdout, sample_rows, stratified_quotas, stratified_split, three_way_split,
)


def _rows(spark, n, label=None):
    data = [(i, (label(i) if label else 0)) for i in range(n)]
    return spark.createDataFrame(data, "row_id bigint, Malware int")


def test_split_key_text(spark):
    assert hashlib.md5(b"42:7").hexdigest() == "54026e1faf1ad60b28b7a5579c853425"
    got = spark.range(1).select(F.md5(F.lit("42:7"))).collect()[0][0]
    assert got == "54026e1faf1ad60b28b7a5579c853425"


def test_holdout_sizes_and_rule(spark):
    df = _rows(spark, 569)
    out = holdout_split(df, 0.2, 0).toPandas()
    assert (out.split == "test").sum() == 114 and (out.split == "train").sum() == 455
    keys = sorted((hashlib.md5(f"0:{i}".encode()).hexdigest(), i) for i in range(569))
    expected = {i for _, i in keys[:114]}
    assert set(out[out.split == "test"].row_id) == expected


def test_holdout_independent_of_partitioning(spark):
    df = _rows(spark, 5000)
    a = holdout_split(df.repartition(13), 0.2, 3).where("split = 'test'").select("row_id").collect()
    b = holdout_split(df.coalesce(1), 0.2, 3).where("split = 'test'").select("row_id").collect()
    assert sorted(a) == sorted(b) and len(a) == 1000


def test_stratified_quotas_and_sizes(spark):
    df = _rows(spark, 10, label=lambda i: 1 if i < 3 else 0)
    out = stratified_split(df, "Malware", 0.2, 42).toPandas()
    test = out[out.split == "test"]
    assert sorted(test.Malware) == [0, 1]
    assert stratified_quotas({0: 7, 1: 3}, 2) == {0: 1, 1: 1}
    assert stratified_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert stratified_quotas({0: 37, 1: 8, 2: 13}, 12) == {0: 8, 1: 1, 2: 3}


def test_stratified_needs_two_rows_per_class(spark):
    df = _rows(spark, 5, label=lambda i: 1 if i == 0 else 0)
    try:
        stratified_split(df, "Malware", 0.2, 42)
    except ValueError:
        return
    raise AssertionError("a class with one row must be rejected")


def test_three_way_sizes(spark):
    out = three_way_split(_rows(spark, 100), "Malware").toPandas()
    assert out.split.value_counts().to_dict() == {"train": 69, "valid": 16, "test": 15}


def test_repeated_holdout_each_seed_exact(spark):
    out = repeated_holdout(_rows(spark, 101), range(5), 0.2).toPandas()
    sizes = out[out.split == "test"].groupby("seed").size().to_dict()
    assert sizes == {s: math.ceil(0.2 * 101) for s in range(5)}
    tests = [frozenset(out[(out.seed == s) & (out.split == "test")].row_id) for s in range(5)]
    assert len(set(tests)) == 5


def test_sample_rows_exact_and_seeded(spark):
    df = _rows(spark, 200)
    got = [r["row_id"] for r in sample_rows(df, 60, 0).orderBy("sample_rank").collect()]
    keys = sorted((hashlib.md5(f"0:{i}".encode()).hexdigest(), i) for i in range(200))
    assert got == [i for _, i in keys[:60]]
    try:
        sample_rows(_rows(spark, 10), 60, 0)
    except ValueError:
        return
    raise AssertionError("too few rows must be an error")

import pytest

from flowlab.operators.columns import binarize_label, drop_columns, normalize_column_names, select_features


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Rel Start", "Bytes A → B", "Port A"])
    assert normalize_column_names(df).columns == ["RelStart", "BytesA→B", "PortA"]
    assert normalize_column_names(df, ascii_names=True).columns == ["RelStart", "BytesAB", "PortA"]


def test_drop_and_select(spark):
    df = spark.createDataFrame([(0, 1, 2, 3)], ["row_id", "a", "b", "c"])
    assert drop_columns(df, ["b"]).columns == ["row_id", "a", "c"]
    with pytest.raises(ValueError, match="zz"):
        drop_columns(df, ["b", "zz"])
    # Table order wins over request order, and unknown names are ignored.
    assert select_features(df, ["c", "a", "nope"]).columns == ["row_id", "a", "c"]


def test_binarize_label(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (-1.0,), (None,), (0.5,)], "y double")
    assert [r.y for r in binarize_label(df, "y").collect()] == [0, 1, 1, None, 1]

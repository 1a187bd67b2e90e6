"""Split assignments of the clean flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.split import holdout_split, repeated_holdout
from .flows import clean_flows


def holdout_split_report(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    flows = clean_flows(spark, root).select("row_id")
    return holdout_split(flows, test_size, seed).select("row_id", "split")


def repeated_holdout_report(spark: SparkSession, root: str, seeds=range(20), test_size: float = 0.2) -> DataFrame:
    flows = clean_flows(spark, root).select("row_id")
    return repeated_holdout(flows, seeds, test_size).select("seed", "row_id", "split")

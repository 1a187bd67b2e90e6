"""Landed tables stored as Parquet below one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["capture_files", "flow_records", "live_flows", "flow_verdicts"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))

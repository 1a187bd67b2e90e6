"""Ingestion jobs and reports over the landed capture lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import encode_addresses
from ..operators import ingest
from ..operators.profile import file_shapes
from ..sources.tables import load_table
from .flows import read_flow_table, run_flow_ingest


# Reference SQL (DuckDB dialect, tables as views under their own names) for the
# reports below whose result plain SQL can state; tests compare each job with it.

# Distinct lines of paths with exactly one slash, labelled by their directory.
LABEL_FROM_DIRECTORY_SQL = """
SELECT DISTINCT capture_path, line_no,
       split_part(capture_path, '/', 1) AS directory,
       CAST(CASE WHEN starts_with(split_part(capture_path, '/', 1), 'M') THEN 1 ELSE 0 END AS INTEGER) AS Malware
FROM flow_records
WHERE length(capture_path) - length(replace(capture_path, '/', '')) = 1
"""

# Distinct lines of paths with exactly one slash, named by their application.
LABEL_FROM_FILENAME_SQL = """
SELECT DISTINCT capture_path, line_no,
       replace(replace(replace(replace(capture_path, 'Malware/', ''), 'Benign/', ''), '_TCP.csv', ''), '_UDP.csv', '') AS App
FROM flow_records
WHERE length(capture_path) - length(replace(capture_path, '/', '')) = 1
"""

# Every distinct line except the lowest line_no of its export.
SKIP_FIRST_ROW_SQL = """
WITH lines AS (SELECT DISTINCT * FROM flow_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_path ORDER BY line_no) AS pos FROM lines
)
SELECT capture_path, line_no, AddressA, PortA, AddressB, PortB, Packets, Bytes, PacketsAB, BytesAB,
       PacketsBA, BytesBA, RelStart, Duration, BitsPerSecAB, BitsPerSecBA, landed_at
FROM ranked WHERE pos > 1
"""

# Distinct lines per one-slash '.csv' export listed in capture_files, 0 when none.
FILE_SHAPES_SQL = """
SELECT f.capture_path, CAST(coalesce(l.n_rows, 0) AS BIGINT) AS n_rows, CAST(15 AS INTEGER) AS n_cols
FROM capture_files f
LEFT JOIN (
  SELECT capture_path, count(DISTINCT line_no) AS n_rows FROM flow_records GROUP BY capture_path
) l USING (capture_path)
WHERE length(f.capture_path) - length(replace(f.capture_path, '/', '')) = 1
  AND ends_with(f.capture_path, '.csv')
"""

# Per export: rows, distinct lines, repeats, lines landing over an hour after
# the conversation ended, and the worst such delay.
LANDING_DELAY_SQL = """
WITH lines AS (
  SELECT capture_path, line_no, count(*) AS n, min(landed_at) AS first_landed,
         any_value(RelStart) AS RelStart, any_value(Duration) AS Duration
  FROM flow_records GROUP BY capture_path, line_no
),
delays AS (
  SELECT l.*,
         (epoch_us(l.first_landed) - epoch_us(f.started_at)) / 1e6 - l.RelStart - l.Duration AS delay
  FROM lines l LEFT JOIN capture_files f USING (capture_path)
)
SELECT capture_path,
       CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeated,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS n_late,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY capture_path
"""


def flow_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion (flows partitioned by directory, rejects, report) and return the flow table."""
    paths = run_flow_ingest(spark, root)
    return read_flow_table(spark, paths["flows"])


def flow_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines left out of the clean table per export and reason."""
    paths = run_flow_ingest(spark, root)
    return spark.read.parquet(paths["report"]).select("capture_path", "reason", "n_lines")


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landing_delay_report(load_table(spark, root, "flow_records"), load_table(spark, root, "capture_files"))


def label_from_directory(spark: SparkSession, root: str, prefix: str = "M") -> DataFrame:
    return ingest.label_from_directory(load_table(spark, root, "flow_records"), prefix)


def label_from_filename(spark: SparkSession, root: str) -> DataFrame:
    return ingest.label_from_filename(load_table(spark, root, "flow_records"))


def skip_first_row(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return ingest.skip_first_row(load_table(spark, root, "flow_records"), n)


def with_row_id(spark: SparkSession, root: str) -> DataFrame:
    return ingest.with_row_id(load_table(spark, root, "flow_records"))


def union_flows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.union_flows(load_table(spark, root, "flow_records"), load_table(spark, root, "live_flows"))


def encode_addresses_report(spark: SparkSession, root: str) -> DataFrame:
    return encode_addresses(load_table(spark, root, "flow_records"), load_table(spark, root, "live_flows"))


def file_shapes_report(spark: SparkSession, root: str) -> DataFrame:
    return file_shapes(load_table(spark, root, "capture_files"), load_table(spark, root, "flow_records"))

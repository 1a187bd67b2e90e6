"""The clean flow table as every model and profile job reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ingest import IngestResult, flow_ingest
from ..schema import FLOW_COLUMNS
from ..session import work_dir
from ..sources.tables import load_table, table_path

PARTITION_COLUMNS = ["protocol", "directory"]


def run_flow_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> dict[str, str]:
    """Ingest ``<root>/flow_records.parquet`` and write the results below `out_dir`.

    Writes the clean flow table partitioned by protocol and directory
    (``flows``), so that TCP-only jobs read only TCP files, the
    dropped and quarantined lines with their reason (``rejects``) and the
    per-export counts of left-out lines (``report``).  Returns their paths.
    All three come from the parsed lines, which are written once (``lines``), and from
    their counts per block (``blocks``).
    """
    out_dir = out_dir or work_dir(spark, "flow-ingest")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")

    result: IngestResult = flow_ingest(load_table(spark, root, "flow_records"), keep=keep)
    paths = {name: f"{out_dir}/{name}" for name in ("flows", "rejects", "report")}
    # The stored lines lie together by export, so every task writes to few folders.
    result.flows.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(paths["flows"])
    result.rejects.write.mode("overwrite").parquet(paths["rejects"])
    result.report.write.mode("overwrite").parquet(paths["report"])
    return paths


def read_flow_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written flow table back with its columns in their usual order.

    The partition columns are read as text, so a directory named '007' keeps
    its name instead of being inferred as a number.
    """
    found = spark.read.parquet(path).schema
    schema = T.StructType([
        T.StructField(f.name, T.StringType(), True) if f.name in PARTITION_COLUMNS else f for f in found.fields
    ])
    return spark.read.schema(schema).parquet(path).select(*FLOW_COLUMNS)


_WRITTEN: dict[tuple, str] = {}


def _input_stamp(spark: SparkSession, root: str) -> tuple:
    """Identity of the landed lines: path, size and modification time of the table."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, "flow_records"))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    st = fs.getContentSummary(path)
    return (spark.sparkContext.applicationId, root, st.getLength(), st.getFileCount(),
            fs.getFileStatus(path).getModificationTime())


def clean_flows(spark: SparkSession, root: str, protocol: str | None = None) -> DataFrame:
    """The clean flow table of `root`, written to the shared folder and read back.

    Writing cuts the lineage, so later jobs that scan the table several times
    (splits, tree levels, sweeps) neither recompute the ingestion nor lose it
    with an executor.  Within one application the table is written once per
    input (same path, size and modification time) and shared by all jobs, as a
    data team would keep one clean table for every model and profile.  With
    `protocol`, only rows of that protocol are returned; row ids stay those of
    the whole table.
    """
    stamp = _input_stamp(spark, root)
    if stamp not in _WRITTEN:
        _WRITTEN[stamp] = run_flow_ingest(spark, root)["flows"]
    flows = read_flow_table(spark, _WRITTEN[stamp])
    if protocol is not None:
        flows = flows.where(F.col("protocol") == protocol)
    return flows

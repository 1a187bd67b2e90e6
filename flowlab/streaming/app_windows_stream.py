"""Five-minute traffic per application from capture lines as they land.

The stream runs the continuous ingestion merge and then adds, for every line
that became 'kept' in the batch, its contribution to the window holding its
event time (capture start + RelStart).  A line becomes kept exactly once, so
counts and byte sums add up without double counting, and late lines update
old windows whenever they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import DEFAULT_BLOCK_SIZE
from ..session import shared_dir
from ..sources.tables import load_table
from .ingest_stream import FLOW_RECORDS_SCHEMA, LineState, landing_place, read_stream
from .live_stream import WindowTable


def start_app_windows_stream(
    spark: SparkSession, source_dir: str, capture_files: DataFrame, out_dir: str, checkpoint_dir: str,
    glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> StreamingQuery:
    shared_dir(spark)
    state = LineState(spark, f"{out_dir}/state", block_size)
    starts = capture_files.select("capture_path", "started_at")
    table = WindowTable(spark, out_dir, ["App", "window_start"], [
        F.count("*").cast("bigint").alias("n_lines"),
        F.sum("Bytes").cast("bigint").alias("total_bytes"),
    ])
    stream = read_stream(spark, source_dir, FLOW_RECORDS_SCHEMA, glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        kept = state.kept_in_batch(batch_id)
        if kept is None:
            return
        # One row per export; adaptive execution broadcasts it when it is small.
        timed = kept.join(starts, "capture_path")
        event = F.timestamp_micros(F.unix_micros("started_at") + (F.col("RelStart") * 1e6).cast("bigint"))
        contrib = timed.select(
            "App", F.window(event, "5 minutes").start.alias("window_start"), "capture_path", "line_no", "Bytes"
        )
        table.add(contrib, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_app_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return WindowTable(spark, out_dir, [], []).read().select("App", "window_start", "n_lines", "total_bytes")


def run_app_windows(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    source, glob = landing_place(spark, root, "flow_records")
    q = start_app_windows_stream(spark, source, load_table(spark, root, "capture_files"), out_dir, checkpoint_dir, glob=glob)
    q.awaitTermination()
    return read_app_windows(spark, out_dir)

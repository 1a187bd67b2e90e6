import os
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowlab.operators import tree_table
from flowlab.operators.ingest import flow_ingest
from flowlab.plans.live_reports import malware_model, score_live
from flowlab.schema import LIVE_FEATURES
from flowlab.streaming.app_windows_stream import read_app_windows, start_app_windows_stream


def _land(table: pa.Table, folder: str, parts: list[pd.DataFrame], start: int = 0):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False),
                       os.path.join(folder, f"part-{i:03d}.parquet"))


def _landing_parts(data_dir):
    """Landed lines split into 4 files in landing order, each export's first line landing last."""
    table = pq.read_table(f"{data_dir}/odd/flow_records.parquet")
    pdf = table.to_pandas().sort_values("landed_at", kind="stable")
    first = pdf.line_no == pdf.groupby("capture_path").line_no.transform("min")
    late, rest = pdf[first], pdf[~first]
    chunks = np.array_split(rest, 3)
    return table, [*chunks, late]


def _rows(df):
    cols = ["capture_path", "line_no", "App", "Malware", "AddressANum", "Bytes", "BitsPerSecAB"]
    return sorted(tuple(r) for r in df.select(*cols).fillna(-1.0).collect())


def test_app_windows_stream_counts_kept_lines_once(spark, data_dir, scratch):
    table, parts = _landing_parts(data_dir)
    landing = os.path.join(scratch, "landing")
    _land(table, landing, parts)
    files = spark.read.parquet(f"{data_dir}/odd/capture_files.parquet")
    start_app_windows_stream(spark, landing, files, f"{scratch}/out", f"{scratch}/ckpt",
                             max_files_per_trigger=1, block_size=64).awaitTermination()
    got = {(r["App"], r["window_start"]): (r["n_lines"], r["total_bytes"])
           for r in read_app_windows(spark, f"{scratch}/out").collect()}
    kept = flow_ingest(spark.read.parquet(f"{data_dir}/odd/flow_records.parquet")).flows
    timed = kept.join(files.select("capture_path", "started_at"), "capture_path")
    event = F.timestamp_micros(F.unix_micros("started_at") + (F.col("RelStart") * 1e6).cast("bigint"))
    want = timed.groupBy("App", F.window(event, "5 minutes").start.alias("w")).agg(
        F.count("*").alias("n"), F.sum("Bytes").alias("b"))
    assert got == {(r["App"], r["w"]): (r["n"], r["b"]) for r in want.collect()}


def test_live_flows_are_scored_by_trees_too_large_to_ship(spark, monkeypatch):
    start = datetime(2026, 1, 5, 8)
    rows = [(i, "gate", start, i % 2, *[float(i * (j + 1) % 11) for j in range(len(LIVE_FEATURES))]) for i in range(50)]
    schema = "flow_id bigint, sensor string, observed_at timestamp, Malware int, " + ", ".join(f"{c} double" for c in LIVE_FEATURES)
    flows = spark.createDataFrame(rows, schema)
    shipped = sorted(score_live(malware_model(flows), flows).collect())
    monkeypatch.setattr(tree_table, "SHIPPED_NODES", 0)
    assert sorted(score_live(malware_model(flows), flows).collect()) == shipped

import ipaddress
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlab.operators import ingest
from flowlab.schema import FIELDS, INTEGER_FIELDS


def _valid(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    try:
        return float(int(ipaddress.ip_address(text)))
    except ValueError:
        return None


def reference_ingest(pdf: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    """The ingestion rules written out in pandas, line by line."""
    reasons = {}
    one_slash = pdf.capture_path.str.count("/").eq(1) & pdf.capture_path.str.endswith(".csv")
    for p, n in pdf[~one_slash].groupby("capture_path").size().items():
        reasons[(p, "outside_root")] = n
    df = pdf[one_slash]
    dedup = df.drop_duplicates(["capture_path", "line_no"])
    for p, n in (df.groupby("capture_path").size() - dedup.groupby("capture_path").size()).items():
        if n:
            reasons[(p, "repeated")] = n
    first = dedup.groupby("capture_path").line_no.transform("min")
    df = dedup.assign(_first=dedup.line_no == first)
    df = df.assign(AddressANum=df.AddressA.map(_valid), AddressBNum=df.AddressB.map(_valid))

    def reason(r):
        if r._first:
            return "first_line"
        if any(pd.isna(r[c]) for c in INTEGER_FIELDS):
            return "missing_integer"
        if any(pd.isna(r[c]) for c in ("RelStart", "Duration")):
            return "missing_float"
        for c in ("BitsPerSecAB", "BitsPerSecBA"):
            if pd.isna(r[c]) and r.Duration > 0:
                return "missing_float"
        if pd.isna(r.AddressANum) or pd.isna(r.AddressBNum):
            return "bad_address"
        return None

    df = df.assign(reason=df.apply(reason, axis=1))
    for (p, why), n in df[df.reason.notna()].groupby(["capture_path", "reason"]).size().items():
        reasons[(p, why)] = n
    kept = df[df.reason.isna()].copy()
    for c in ("BitsPerSecAB", "BitsPerSecBA"):
        kept[c] = np.where(kept[c].isna() & (kept.Duration == 0), 0.0, kept[c])
    kept["_key"] = kept.capture_path.map(lambda s: s.encode("utf-8"))
    kept = kept.sort_values(["_key", "line_no"]).reset_index(drop=True)
    kept["row_id"] = np.arange(len(kept))
    kept["directory"] = kept.capture_path.str.split("/").str[0]
    kept["Malware"] = kept.directory.str.startswith("M").astype(int)
    app = kept.capture_path
    for t in ("Malware/", "Benign/", "_TCP.csv", "_UDP.csv"):
        app = app.str.replace(t, "", regex=False)
    kept["App"] = app
    return kept, reasons


@pytest.fixture(scope="module")
def odd_records(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/flow_records.parquet")


def test_flow_ingest_matches_reference_on_odd_tables(spark, odd_records):
    pdf = odd_records.toPandas()
    ref, ref_reasons = reference_ingest(pdf)
    res = ingest.flow_ingest(odd_records, block_size=32)
    got = res.flows.toPandas().sort_values("row_id").reset_index(drop=True)
    assert len(got) == len(ref)
    assert list(got.row_id) == list(range(len(got)))
    for c in ["capture_path", "line_no", "directory", "App", "Malware", "AddressA", "AddressB", *INTEGER_FIELDS]:
        assert list(got[c]) == list(ref[c]), c
    for c in ["AddressANum", "AddressBNum", "RelStart", "Duration", "BitsPerSecAB", "BitsPerSecBA"]:
        assert np.array_equal(got[c].to_numpy(float), ref[c].to_numpy(float), equal_nan=True), c
    report = {(r["capture_path"], r["reason"]): r["n_lines"] for r in res.report.collect()}
    assert report == ref_reasons
    assert sum(report.values()) + len(got) == len(pdf)


def test_row_ids_do_not_depend_on_block_size_or_partitioning(spark, odd_records):
    a = ingest.flow_ingest(odd_records.repartition(7), block_size=8).flows.select("capture_path", "line_no", "row_id")
    b = ingest.flow_ingest(odd_records.coalesce(1)).flows.select("capture_path", "line_no", "row_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_stored_lines_are_not_shuffled_again(spark, odd_records, scratch):
    def keep(table, name="lines"):
        table.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    res = ingest.flow_ingest(odd_records, block_size=32, keep=keep)
    for table in (res.flows, res.rejects):
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
    ids = sorted(r["row_id"] for r in res.flows.select("row_id").collect())
    assert ids == list(range(len(ids))) and ids


def _records(spark, rows):
    base = {c: 1 for c in INTEGER_FIELDS}
    base.update({"AddressA": "10.0.0.1", "AddressB": "10.0.0.2", "RelStart": 0.5, "Duration": 1.0,
                 "BitsPerSecAB": 8.0, "BitsPerSecBA": 8.0})
    out = []
    for path, line, over in rows:
        r = dict(base)
        r.update(over)
        out.append((path, line, *[r[c] for c in FIELDS]))
    schema = "capture_path string, line_no bigint, AddressA string, PortA bigint, AddressB string, PortB bigint, " \
             "Packets bigint, Bytes bigint, PacketsAB bigint, BytesAB bigint, PacketsBA bigint, BytesBA bigint, " \
             "RelStart double, Duration double, BitsPerSecAB double, BitsPerSecBA double"
    return spark.createDataFrame(out, schema)


def test_first_line_labels_and_zero_rates(spark):
    # Made-up capture lines for the test.
    recs = _records(spark, [
        ("Malware/a_TCP.csv", 1, {}), ("Malware/a_TCP.csv", 2, {}), ("Malware/a_TCP.csv", 3, {}),
        ("Malware/a_TCP.csv", 3, {}),
        ("Benign/a_TCP.csv", 5, {}), ("Benign/a_TCP.csv", 9, {"Duration": 0.0, "BitsPerSecAB": None}),
        ("Misc/b_TCP.csv", 1, {}), ("Misc/b_TCP.csv", 2, {"BitsPerSecBA": float("nan")}),
        ("malware/c_TCP.csv", 1, {}), ("malware/c_TCP.csv", 2, {"PortA": None}),
        ("Benign/e f+g_UDP.csv", 1, {}), ("Benign/e f+g_UDP.csv", 2, {"AddressA": "256.1.1.1"}),
        ("Benign/one_TCP.csv", 1, {}),
        ("stray_TCP.csv", 1, {}), ("Benign/deep/x_TCP.csv", 1, {}), ("Benign/x_TCP.CSV", 1, {}),
    ])
    res = ingest.flow_ingest(recs)
    rows = {(r["capture_path"], r["line_no"]): r for r in res.flows.collect()}
    assert set(rows) == {("Malware/a_TCP.csv", 2), ("Malware/a_TCP.csv", 3), ("Benign/a_TCP.csv", 9)}
    assert rows[("Malware/a_TCP.csv", 2)]["Malware"] == 1 and rows[("Malware/a_TCP.csv", 2)]["App"] == "a"
    assert rows[("Benign/a_TCP.csv", 9)]["BitsPerSecAB"] == 0.0
    assert rows[("Benign/a_TCP.csv", 9)]["row_id"] == 0
    report = {(r["capture_path"], r["reason"]): r["n_lines"] for r in res.report.collect()}
    assert report[("Malware/a_TCP.csv", "repeated")] == 1
    assert report[("Misc/b_TCP.csv", "missing_float")] == 1
    assert report[("malware/c_TCP.csv", "missing_integer")] == 1
    assert report[("Benign/e f+g_UDP.csv", "bad_address")] == 1
    assert report[("Benign/one_TCP.csv", "first_line")] == 1
    for p in ("stray_TCP.csv", "Benign/deep/x_TCP.csv", "Benign/x_TCP.CSV"):
        assert report[(p, "outside_root")] == 1


def test_labels_from_paths(spark):
    recs = _records(spark, [("Misc/x_TCP.csv", 1, {}), ("malware/y_TCP.csv", 1, {}), ("Benign/e f+g_TCP.csv", 1, {}),
                            ("Benign/café_UDP.csv", 1, {}), ("Benign/café_UDP.csv", 1, {}), ("root.csv", 1, {})])
    d = {r["capture_path"]: r["Malware"] for r in ingest.label_from_directory(recs).collect()}
    assert d == {"Misc/x_TCP.csv": 1, "malware/y_TCP.csv": 0, "Benign/e f+g_TCP.csv": 0, "Benign/café_UDP.csv": 0}
    a = {r["capture_path"]: r["App"] for r in ingest.label_from_filename(recs).collect()}
    assert a["Misc/x_TCP.csv"] == "Misc/x" and a["Benign/e f+g_TCP.csv"] == "e f+g" and a["Benign/café_UDP.csv"] == "café"
    assert ingest.label_from_filename(recs).count() == 4


def test_skip_first_rows_and_row_ids(spark):
    recs = _records(spark, [("A/a.csv", i, {}) for i in (5, 3, 9, 3, 11)] + [("B/b.csv", 1, {})])
    kept = sorted((r["capture_path"], r["line_no"]) for r in ingest.skip_first_row(recs, 2, block_size=2).collect())
    assert kept == [("A/a.csv", 9), ("A/a.csv", 11)]
    ids = sorted((r["row_id"], r["capture_path"], r["line_no"]) for r in ingest.with_row_id(recs, block_size=2).collect())
    assert ids == [(0, "A/a.csv", 3), (1, "A/a.csv", 5), (2, "A/a.csv", 9), (3, "A/a.csv", 11), (4, "B/b.csv", 1)]


def test_union_flows_keeps_everything(spark, data_dir):
    rec = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet")
    live = spark.read.parquet(f"{data_dir}/sf0.001/live_flows.parquet")
    out = ingest.union_flows(rec, live)
    assert out.count() == rec.count() + live.count()
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"capture": rec.count(), "live": live.count()}
    assert out.where((F.col("source") == "live") & F.col("capture_path").isNotNull()).count() == 0

"""Reports that plain SQL can state, compared with DuckDB running that SQL over the same tables."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from flowlab.plans import ingest_reports, live_reports

CASES = {
    "label_from_directory": (ingest_reports.label_from_directory, ingest_reports.LABEL_FROM_DIRECTORY_SQL,
                             ["capture_path", "line_no"]),
    "label_from_filename": (ingest_reports.label_from_filename, ingest_reports.LABEL_FROM_FILENAME_SQL,
                            ["capture_path", "line_no"]),
    "skip_first_row": (ingest_reports.skip_first_row, ingest_reports.SKIP_FIRST_ROW_SQL,
                       ["capture_path", "line_no"]),
    "file_shapes": (ingest_reports.file_shapes_report, ingest_reports.FILE_SHAPES_SQL, ["capture_path"]),
    "landing_delay_report": (ingest_reports.landing_delay_report, ingest_reports.LANDING_DELAY_SQL,
                             ["capture_path"]),
    "verdict_merge": (live_reports.verdict_merge_job, live_reports.VERDICT_MERGE_SQL, ["flow_id"]),
}


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("flow_records", "capture_files", "live_flows", "flow_verdicts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def normal(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("int64")
    return out.sort_values(key).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql, key = CASES[name]
    root = os.path.join(data_dir, folder)
    got = normal(job(spark, root).toPandas(), key)
    want = normal(duck(root, sql), key)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            np.testing.assert_allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-6, err_msg=c)
        else:
            assert a.isna().tolist() == b.isna().tolist(), c
            assert [x for x in a if not pd.isna(x)] == [x for x in b if not pd.isna(x)], c

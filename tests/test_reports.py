"""Registered jobs on landed tables, against plain calculations on the collected rows."""

from collections import Counter

import pytest

from flowlab.plans import  profile_reports, tree_reports
from flowlab.plans.flows import clean_flows
from flowlab.schema import NO_ADDRESS_FEATURES


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def flows(spark, root):
    return clean_flows(spark, root).collect()


def test_class_jobs_count_the_flows(spark, root, flows):
    assert {r[0]: r[1] for r in profile_reports.class_counts(spark, root).collect()} == Counter(str(r.Malware) for r in flows)
    apps = sorted({r.App for r in flows if r.protocol == "TCP"})
    assert sorted(map(tuple, profile_reports.class_list(spark, root).collect())) == list(enumerate(apps))
    shape = {r.scope: r.n_rows for r in tree_reports.table_shape_report(spark, root).collect()}
    assert shape == {"all": len(flows), "test": -(-len(flows) // 5), "train": len(flows) - -(-len(flows) // 5)}


def test_model_table_from_export_headers(spark, root, flows):
    table = profile_reports.prepared_model_table(spark, root)
    assert set(table.columns) == {"row_id", "Malware", *NO_ADDRESS_FEATURES}
    known = {r.row_id: r for r in flows}
    for r in table.collect():
        assert all(r[c] == known[r.row_id][c] for c in table.columns)
    raw = spark.createDataFrame([(1, "10.0.0.1", 5, 0.0, "x"), (2, "10.0.0.2", 6, 2.0, "y")],
                                ["row_id", "Address A", "Packets A → B", "Malware", "note"])
    assert [r.asDict() for r in profile_reports.model_table(raw).orderBy("row_id").collect()] == [
        {"row_id": 1, "PacketsAB": 5, "Malware": 0}, {"row_id": 2, "PacketsAB": 6, "Malware": 1}]

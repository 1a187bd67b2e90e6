import numpy as np
import pytest
from flowlab.plans.knn_reports import KnnSetup, _sampled_train


def _train(spark):
    return spark.createDataFrame([(0, 0.0, 1), (1, 2.0, 0), (2, 3.0, 0), (3, 10.0, 1)], "row_id bigint, x double, y int")


def _brute(Q, qids, C, cids, k):
    out = {}
    for i, q in enumerate(Q):
        acc = np.zeros(len(C))
        for f in range(Q.shape[1]):
            acc = acc + (q[f] - C[:, f]) ** 2
        d = np.sqrt(acc)
        order = sorted(range(len(C)), key=lambda j: (d[j], cids[j]))[:k]
        out[qids[i]] = [(int(cids[j]), float(d[j])) for j in order]
    return out


def test_the_split_is_stored_for_the_search(spark, data_dir):
    setup = KnnSetup(spark, f"{data_dir}/sf0.001")
    for part in (setup.train, setup.test):
        assert part.count() and "Window" not in part._jdf.queryExecution().executedPlan().toString()


def test_sampled_rows_are_found_once(spark, data_dir):
    _, sample = _sampled_train(spark, f"{data_dir}/sf0.001", 20)
    assert sample.count() == 20 and "Join" not in sample._jdf.queryExecution().executedPlan().toString()

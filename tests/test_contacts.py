from datetime import datetime, timedelta

import numpy as np
import pytest

from flowlab.operators.contacts import contact_rhythm, watchlist_hits

START = datetime(2026, 4, 6, 12, 0)
LIVE = "flow_id bigint, sensor string, observed_at timestamp, AddressA string, AddressB string"


def test_contact_rhythm_equals_plain_gaps(spark):
    rnd = np.random.default_rng(2)
    seconds = {
        "10.0.0.1": [i * 0.1 for i in range(2000)],  # perfectly regular, over several minutes
        "10.0.0.2": sorted(rnd.integers(0, 400_000, size=300).tolist()),
        "10.0.0.3": [5, 5, 5],
        "10.0.0.4": [1, 2],  # too few
        "10.0.0": [1, 2, 3],  # not an address
    }
    rows = [(client, START + timedelta(seconds=s)) for client, at in seconds.items() for s in at]
    rows = [(i, "s", at, client, "2001:DB8::1" if i % 2 else "2001:db8:0::1") for i, (client, at) in enumerate(rows)]
    live = spark.createDataFrame([*rows[::-1], *rows[:50]], LIVE)
    got = {r["client_hex"][-1]: r for r in contact_rhythm(live).collect()}
    assert sorted(got) == ["1", "2", "3"]
    for last, client in (("1", "10.0.0.1"), ("2", "10.0.0.2")):
        gaps = np.diff(np.round(np.array(seconds[client]) * 1e6))
        assert got[last]["n_flows"] == len(gaps) + 1
        assert got[last]["mean_gap"] == pytest.approx(gaps.mean() / 1e6)
        assert got[last]["gap_variation"] == pytest.approx(gaps.std() / gaps.mean())
    assert got["1"]["gap_variation"] == 0 and got["1"]["first_at"] == START
    assert got["3"]["mean_gap"] == 0 and got["3"]["gap_variation"] is None


def test_watchlist_holds_servers_of_malware_alone(spark):
    flows = spark.createDataFrame(
        [("2001:db8::1", "zed", 1), ("2001:DB8:0::1", "Abe", 1), ("2001:db8::1", "zed", 1),
         ("10.0.0.1", "zed", 1), ("10.0.0.1", "mail", 0), ("10.0.0.2", "mail", 0)],
        "AddressB string, App string, Malware int",
    )
    servers = ["2001:db8:0:0::1", "10.0.0.1", "10.0.0.2", None, "N/A", "2001:db8::1"]
    rows = [(i, "s", START, None, server) for i, server in enumerate(servers)]
    hits = watchlist_hits(flows, spark.createDataFrame([*rows, rows[0]], LIVE)).orderBy("flow_id").collect()
    assert [(r["flow_id"], r["AddressB"], r["n_capture_flows"], r["apps"]) for r in hits] == [
        (0, "2001:db8:0:0::1", 3, ["Abe", "zed"]), (5, "2001:db8::1", 3, ["Abe", "zed"]),
    ]

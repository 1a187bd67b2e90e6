import ipaddress
import random

import pyarrow.parquet as pq

from flowlab.functions.address import encode_addresses, with_address_encoding


def _expected(text):
    try:
        ip = ipaddress.ip_address(text) if text is not None else None
    except ValueError:
        ip = None
    if ip is None:
        return (None, None, None)
    return (ip.version, format(int(ip), "032x"), float(int(ip)))


def _check(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    rows = with_address_encoding(df, "a", "x").collect()
    bad = [(r["a"], _expected(r["a"]), (r["xVersion"], r["xHex"], r["xNum"]))
           for r in rows if _expected(r["a"]) != (r["xVersion"], r["xHex"], r["xNum"])]
    assert not bad, bad[:5]


def test_known_values(spark):
    df = spark.createDataFrame([(t,) for t in [
        "192.168.1.1", "::1", "::ffff:1.2.3.4", "2001:db8::1", "fe80::1%eth0"]], "a string")
    got = {r["a"]: r["xHex"] for r in with_address_encoding(df, "a", "x").collect()}
    assert int(got["192.168.1.1"], 16) == 3232235777
    assert int(got["::1"], 16) == 1
    assert int(got["::ffff:1.2.3.4"], 16) == 281470698652420
    assert int(got["2001:db8::1"], 16) == 42540766411282592856903984951653826561
    assert int(got["fe80::1%eth0"], 16) == 338288524927261089654018896841347694593


def test_malformed_text_is_rejected(spark):
    _check(spark, ["01.2.3.4", "256.1.1.1", "1::2::3", ":::", "N/A", " 1.2.3.4", "1.2.3", "", "fe80::1%",
                   "1.2.3.4%eth0", "12345::", "1:2:3:4:5:6:7:8::", "::ffff:01.2.3.4", "0:0:0:0:0:0:0:1%x%y", None])


def test_edge_forms_match_standard_library(spark):
    _check(spark, ["0.0.0.0", "255.255.255.255", "::", "1:2:3:4:5:6:7::", "::1:2:3:4:5:6:7", "FE80::ABCD",
                   "1:2:3:4:5:6:1.2.3.4", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
                   "8000:0000:0000:0000:0020:0000:0000:0001"])


def test_random_ipv6_round_trip(spark):
    rnd = random.Random(7)
    texts = []
    for _ in range(300):
        v = rnd.getrandbits(rnd.choice([8, 32, 64, 100, 127, 128]))
        texts += [str(ipaddress.IPv6Address(v)), ipaddress.IPv6Address(v).exploded.upper()]
    _check(spark, texts)


def test_every_address_of_the_odd_tables(spark, data_dir):
    texts = set()
    for table in ("flow_records", "live_flows"):
        t = pq.read_table(f"{data_dir}/odd/{table}.parquet", columns=["AddressA", "AddressB"])
        for c in ("AddressA", "AddressB"):
            texts.update(t.column(c).to_pylist())
    _check(spark, sorted(texts, key=lambda x: (x is None, x)))


def test_encode_addresses_table(spark):
    recs = spark.createDataFrame([("1.2.3.4", "::1"), ("1.2.3.4", None), ("bad", "::1")],
                                 "AddressA string, AddressB string")
    out = {r["address"]: r for r in encode_addresses(recs).collect()}
    assert set(out) == {"1.2.3.4", "::1", "bad"}
    assert out["bad"]["version"] is None and out["bad"]["value"] is None
    assert out["::1"]["value"] == 1.0 and out["1.2.3.4"]["version"] == 4


def test_a_line_break_is_no_part_of_an_address(spark):
    _check(spark, ["1.2.3.4\n", "::1\n", "::ffff:1.2.3.4\n", "1.2.3.4"])

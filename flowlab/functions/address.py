"""IPv4 and IPv6 address text to integer, as JVM-side column expressions.

The parser is a short chain of projections built from regular expressions and
array functions, so it runs inside whole-stage code generation and needs no
Python worker.  Accepted text:

* IPv4: four dot-separated decimal octets 0-255, no leading zeros ('0' itself
  is fine).
* IPv6: eight colon-separated groups of 1-4 hex digits (any case); one '::'
  may stand for one or more zero groups; the last 32 bits may be written as
  IPv4; an optional '%zone' suffix with a non-empty zone (itself without '%')
  is ignored.

Everything else, including surrounding spaces, is invalid and gives nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = "^" + _OCTET + r"(?:[.]" + _OCTET + r"){3}\z"
_TAIL_PATTERN = "^(.*:)(" + _OCTET + r"(?:[.]" + _OCTET + r"){3})\z"
_GROUP_PATTERN = r"^[0-9a-fA-F]{1,4}\z"


def _v4_value(c):
    """The number that dotted IPv4 text, already known to be valid, stands for.

    The octets are cut out with `substring_index` and combined arithmetically,
    which stays inside generated code (no regex split, no lambda).
    """
    octets = [
        F.substring_index(c, ".", 1),
        F.substring_index(F.substring_index(c, ".", 2), ".", -1),
        F.substring_index(F.substring_index(c, ".", 3), ".", -1),
        F.substring_index(c, ".", -1),
    ]
    value = F.lit(0).cast("bigint")
    for o in octets:
        value = value * 256 + o.cast("bigint")
    return value


def _v4_hex(c, width: int):
    """Zero-padded lower-case hex of dotted IPv4 text already known to be valid."""
    return F.lpad(F.lower(F.hex(_v4_value(c))), width, "0")


def _double_of_hex(h):
    """The double nearest to the unsigned 128-bit value whose 32 hex digits are `h`.

    The 15 hex digits from the first non-zero one hold 57 to 60 significant bits.
    Doubling them and adding a sticky bit for any non-zero digit further right
    gives an integer whose rounding to 53 bits equals the rounding of the whole
    value; a power of two then restores the scale exactly.
    """
    p = F.least(F.lit(32) - F.length(F.ltrim(h, F.lit("0"))), F.lit(17))
    window = F.conv(F.substring(h, p + 1, F.lit(15)), 16, 10).cast("bigint")
    rest = F.substring(h, p + 16, F.lit(17) - p)
    sticky = F.when(rest.rlike("[1-9a-f]"), 1).otherwise(0)
    return (window * 2 + sticky).cast("double") * F.pow(F.lit(2.0), F.lit(4) * (F.lit(17) - p) - 1)


def with_address_encoding(df: DataFrame, col: str, out_prefix: str) -> DataFrame:
    """Add `<out_prefix>Version`, `<out_prefix>Hex` and `<out_prefix>Num` for address column `col`.

    Version is 4 or 6, Hex the unsigned value as 32 lower-case hex digits and
    Num the nearest double (exact for IPv4).  All three are null for null or
    malformed text.
    """
    t = f"__{out_prefix}_"
    a = F.col(col)
    has_zone = F.instr(a, "%") > 0
    df = df.withColumn(t + "v4", a.rlike(IPV4_PATTERN))
    df = df.withColumns({
        # IPv4 text skips the IPv6 steps below: they all see null for it.
        t + "base": F.when(F.col(t + "v4"), F.lit(None).cast("string"))
        .when(has_zone, F.substring_index(a, "%", 1)).otherwise(a),
        t + "zone_ok": (~has_zone) | ((F.length(a) > F.instr(a, "%")) & (F.size(F.split(a, "%", -1)) == 2)),
    })
    base = F.col(t + "base")
    tail_hex = _v4_hex(F.regexp_extract(base, _TAIL_PATTERN, 2), 8)
    df = df.withColumn(
        t + "base2",
        F.when(
            base.rlike(_TAIL_PATTERN),
            F.concat(F.regexp_extract(base, _TAIL_PATTERN, 1), F.substring(tail_hex, 1, 4), F.lit(":"),
                     F.substring(tail_hex, 5, 4)),
        ).otherwise(base),
    )
    base2 = F.col(t + "base2")
    df = df.withColumn(t + "parts", F.split(base2, "::", -1))
    parts = F.col(t + "parts")
    empty = F.array().cast("array<string>")

    def side(i):
        e = F.try_element_at(parts, F.lit(i))
        return F.when(e == "", empty).otherwise(F.split(e, ":", -1))

    df = df.withColumns({t + "left": side(1), t + "right": side(2), t + "plain": F.split(base2, ":", -1)})
    left, right, plain = F.col(t + "left"), F.col(t + "right"), F.col(t + "plain")
    n_side = F.size(left) + F.size(right)
    groups = (
        F.when((F.size(parts) == 1) & (F.size(plain) == 8), plain)
        .when((F.size(parts) == 2) & (n_side <= 7),
              F.concat(left, F.array_repeat(F.lit("0"), F.lit(8) - n_side), right))
    )
    df = df.withColumn(t + "groups", groups)
    g = F.col(t + "groups")
    v6_ok = F.col(t + "zone_ok") & F.forall(g, lambda x: x.rlike(_GROUP_PATTERN))
    v6_hex = F.lower(F.concat_ws("", F.transform(g, lambda x: F.lpad(x, 4, "0"))))
    df = df.withColumn(
        t + "hex",
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(F.col(t + "v4"), _v4_hex(a, 32))
        .when(v6_ok, v6_hex),
    )
    h = F.col(t + "hex")
    df = df.withColumns({
        out_prefix + "Version": F.when(h.isNull(), F.lit(None)).when(F.col(t + "v4"), 4).otherwise(6).cast("int"),
        out_prefix + "Hex": h,
        out_prefix + "Num": F.when(F.col(t + "v4"), _v4_value(a).cast("double")).when(h.isNotNull(), _double_of_hex(h)),
    })
    return df.drop(*[c for c in df.columns if c.startswith(t)])


def encode_addresses(flow_records: DataFrame, live_flows: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-null address text in the given tables, with its encoding.

    Columns: address, version, value_hex, value.  Malformed text keeps its row
    with nulls, so the table doubles as the list of rejected addresses.
    """
    frames = [flow_records] + ([live_flows] if live_flows is not None else [])
    texts = None
    for frame in frames:
        for c in ("AddressA", "AddressB"):
            part = frame.select(F.col(c).alias("address"))
            texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("address").isNotNull()).distinct()
    out = with_address_encoding(texts, "address", "enc")
    return out.select(
        "address",
        F.col("encVersion").alias("version"),
        F.col("encHex").alias("value_hex"),
        F.col("encNum").alias("value"),
    )

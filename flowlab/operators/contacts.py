"""Who contacts whom in live traffic: servers known from malware captures, and contact at fixed intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import with_address_encoding
from ..session import shared_dir


def with_address_hex(df: DataFrame, **columns: str) -> DataFrame:
    """Add a column `name` with the hex value of address column `columns[name]`.

    The rows are checkpointed: a filter or join on the new column would
    otherwise be pushed into the parser, which would then run many times a row.
    """
    shared_dir(df.sparkSession)
    kept = [*df.columns, *columns]
    for name, address in columns.items():
        df = with_address_encoding(df, address, "_enc").withColumnRenamed("_encHex", name).drop("_encVersion", "_encNum")
    return df.select(*kept).checkpoint()


def malware_servers(flows: DataFrame) -> DataFrame:
    """(server_hex, n_capture_flows, apps): servers that only malware flows of the clean table contact.

    Flows are counted per address text first, so that each text is parsed once.
    """
    texts = flows.groupBy("AddressB", "App", "Malware").agg(F.count("*").alias("n"))
    servers = with_address_hex(texts, server_hex="AddressB").groupBy("server_hex").agg(
        F.sum("n").alias("n_capture_flows"), F.min("Malware").alias("_least"),
        F.array_sort(F.collect_set("App")).alias("apps"),
    )
    return servers.where(F.col("server_hex").isNotNull() & (F.col("_least") == 1)).drop("_least")


def watchlist_hits(flows: DataFrame, live: DataFrame) -> DataFrame:
    """Live flows whose server is one of `malware_servers`, one row per flow_id."""
    one = live.select("flow_id", "sensor", "observed_at", "AddressA", "AddressB").dropDuplicates(["flow_id"])
    return with_address_hex(one, server_hex="AddressB").join(malware_servers(flows), "server_hex").select(
        "flow_id", "sensor", "observed_at", "AddressA", "AddressB", "n_capture_flows", "apps"
    )


def contact_rhythm(live: DataFrame, least_flows: int = 3) -> DataFrame:
    """How regularly each client contacts each server: mean gap in seconds and its variation.

    gap_variation is the population standard deviation of the gaps over their
    mean: 0 for perfectly regular contact, null when all flows start together.
    Gaps are summed per minute first and then across minutes, so that a busy
    pair is never sorted in one task.  The sums are whole microseconds and exact.
    """
    one = live.select("flow_id", "observed_at", "AddressA", "AddressB").dropDuplicates(["flow_id"])
    pair = ["client_hex", "server_hex"]
    at = with_address_hex(one, client_hex="AddressA", server_hex="AddressB").dropna(subset=pair).select(
        *pair, "observed_at",
        F.unix_micros("observed_at").alias("_at"), F.date_trunc("minute", "observed_at").alias("_minute"),
    )

    def squared(gap):
        return gap.cast("decimal(19,0)") * gap.cast("decimal(19,0)")

    within = F.col("_at") - F.lag("_at").over(Window.partitionBy(*pair, "_minute").orderBy("_at"))
    minutes = at.withColumn("_gap", within).groupBy(*pair, "_minute").agg(
        F.count("*").alias("n"), F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at"),
        F.coalesce(F.sum(squared(F.col("_gap"))), F.lit(0).cast("decimal(38,0)")).alias("_squares"),
    )
    before = F.lag("last_at").over(Window.partitionBy(*pair).orderBy("_minute"))
    between = F.coalesce(F.unix_micros("first_at") - F.unix_micros(before), F.lit(0).cast("bigint"))
    pairs = minutes.withColumn("_between", between).groupBy(*pair).agg(
        F.sum("n").alias("n_flows"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        (F.sum("_squares") + F.sum(squared(F.col("_between")))).cast("decimal(38,0)").alias("_squares"),
    ).where(F.col("n_flows") >= max(2, least_flows))
    span = F.unix_micros("last_at") - F.unix_micros("first_at")
    gaps = F.col("n_flows") - 1
    spread = F.sqrt((F.col("_squares") * gaps - squared(span)).cast("double"))
    return pairs.select(
        *pair, "n_flows", (span / gaps / 1e6).alias("mean_gap"),
        F.when(span > 0, spread / span).alias("gap_variation"), "first_at", "last_at",
    )

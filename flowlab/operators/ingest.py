"""From landed capture lines to the clean, labelled flow table.

Landed lines arrive with repeats (identical rows for the same
``(capture_path, line_no)``) and dirt.  The clean table keeps one row per line
of every export directly below the capture root, drops each export's first
line (the original loader discards it when appending files), quarantines lines
whose fields cannot feed a model, and numbers the kept lines 0..n-1 in
``(capture_path, line_no)`` order.

Scale notes.  One export can hold a large share of all lines, so nothing here
groups or windows by export alone.  Lines are shuffled once, by export and
*block* of line numbers (``line_no div block_size``), which bounds every
partition and sort.  Per-block counts form a small table whose running totals
give each block its offset; a position inside the block finishes the
numbering.  The clean table takes that position while the lines still lie together
by block, so its outputs need no further shuffle: they only look up the per-block table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import with_address_encoding
from ..functions.labels import (
    app_from_path,
    directory_of,
    has_one_slash,
    is_rooted_export,
    malware_from_directory,
    protocol_of,
)
from ..schema import FIELDS, FLOW_COLUMNS, INTEGER_FIELDS, RATE_FIELDS

DEFAULT_BLOCK_SIZE = 1 << 18

REASONS = ["outside_root", "repeated", "first_line", "missing_integer", "missing_float", "bad_address"]

_BLK = "_blk"


def _with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLK, F.expr(f"`{order}` div {int(block_size)}"))


def distinct_lines(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per (capture_path, line_no), shuffled by export and line block.

    Rows equal in the key are copies, so any one of them stands for the line.
    The result carries the helper column ``_blk`` and keeps its partitioning,
    which the numbering below reuses without another shuffle.
    """
    d = _with_block(records, "line_no", block_size).repartition("capture_path", _BLK)
    return d.dropDuplicates(["capture_path", _BLK, "line_no"])


def _block_offsets(lines: DataFrame, group: str, counted=None) -> DataFrame:
    """Per (group, block): rows before it in the group and in the whole table.

    `counted` is an optional boolean column; only rows where it holds are
    counted (default all).
    """
    n = F.count("*") if counted is None else F.count_if(counted)
    blocks = lines.groupBy(group, _BLK).agg(n.alias("_n"))
    in_group = Window.partitionBy(group).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    # The block table has one row per block of lines, so its global running
    # total is cheap even though it runs in one task.
    overall = Window.orderBy(group, _BLK).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        group, _BLK,
        F.coalesce(F.sum("_n").over(in_group), F.lit(0)).alias("_group_start"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_global_start"),
    )


def number_lines(lines: DataFrame, group: str = "capture_path", order: str = "line_no") -> DataFrame:
    """Add ``_pos`` (1-based position in its group) and ``_global_pos`` (0-based overall).

    `lines` must be distinct on (group, order) and carry ``_blk`` as made by
    :func:`distinct_lines`.
    """
    offsets = _block_offsets(lines, group)
    joined = lines.join(offsets, [group, _BLK])
    rn = F.row_number().over(Window.partitionBy(group, _BLK).orderBy(order))
    return (
        joined.withColumn("_rn", rn)
        .withColumn("_pos", F.col("_group_start") + F.col("_rn"))
        .withColumn("_global_pos", F.col("_global_start") + F.col("_rn") - 1)
        .drop("_rn", "_group_start", "_global_start")
    )


def with_row_id(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Number all distinct capture lines 0..n-1 by (capture_path byte order, line_no)."""
    lines = distinct_lines(records.select("capture_path", "line_no"), block_size)
    out = number_lines(lines)
    return out.select("capture_path", "line_no", F.col("_global_pos").alias("row_id"))


def skip_first_row(records: DataFrame, n: int = 1, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Drop the `n` lowest line numbers of every export, counting repeated lines once."""
    cols = records.columns
    lines = distinct_lines(records, block_size)
    out = number_lines(lines)
    return out.where(F.col("_pos") > int(n)).select(*cols)


def _zero_rate(rate: str):
    """A null or NaN rate of a zero-length conversation is 0; other rates are unchanged."""
    r = F.col(rate)
    return F.when((F.col("Duration") == 0) & (r.isNull() | F.isnan(r)), F.lit(0.0)).otherwise(r)


def field_reason(relstart: bool = True):
    """The first data-quality reason that applies to a line's fields, or null.

    Needs ``AddressANum`` and ``AddressBNum`` from the address encoder.  With
    `relstart` False (live flows have no RelStart) that field is not checked.
    """
    missing_int = None
    for c in INTEGER_FIELDS:
        cond = F.col(c).isNull()
        missing_int = cond if missing_int is None else (missing_int | cond)
    floats = ["RelStart", "Duration"] if relstart else ["Duration"]
    missing_float = None
    for c in floats:
        cond = F.col(c).isNull() | F.isnan(F.col(c))
        missing_float = cond if missing_float is None else (missing_float | cond)
    for c in RATE_FIELDS:
        r = F.col(c)
        cond = (r.isNull() | F.isnan(r)) & (F.col("Duration") > 0)
        missing_float = missing_float | cond
    bad_address = F.col("AddressANum").isNull() | F.col("AddressBNum").isNull()
    return (
        F.when(missing_int, F.lit("missing_integer"))
        .when(missing_float, F.lit("missing_float"))
        .when(bad_address, F.lit("bad_address"))
    )


def encode_flow_addresses(df: DataFrame) -> DataFrame:
    df = with_address_encoding(df, "AddressA", "AddressA")
    df = with_address_encoding(df, "AddressB", "AddressB")
    return df.drop("AddressAVersion", "AddressAHex", "AddressBVersion", "AddressBHex")


def clean_fields(df: DataFrame) -> DataFrame:
    """Apply the zero-rate rule to both rates."""
    return df.withColumns({c: _zero_rate(c) for c in RATE_FIELDS})


@dataclass
class IngestResult:
    """The outputs of one ingestion run.

    flows: the clean flow table (columns of ``FLOW_COLUMNS``).
    rejects: dropped and quarantined lines with their ``reason``.
    report: lines left out per (capture_path, reason), for every reason.
    """

    flows: DataFrame
    rejects: DataFrame
    report: DataFrame


def flow_ingest(
    records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> IngestResult:
    """Clean, label and number landed capture lines (see the module docstring).

    `keep` may store the tables from which all outputs are derived, and return them
    read back: the distinct ``lines`` with their parsed addresses, and the ``blocks``
    with their counts.  Otherwise each output parses the lines again.
    """
    base = records.select("capture_path", "line_no", *FIELDS)
    rooted = base.where(is_rooted_export(F.col("capture_path")))
    lines = distinct_lines(rooted, block_size)
    lines = encode_flow_addresses(lines).withColumn("_field_reason", field_reason())
    in_block = Window.partitionBy("capture_path", _BLK).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = keep(lines.withColumn("_nth_clean", F.count_if(F.col("_field_reason").isNull()).over(in_block)), "lines")

    # Per block: count of lines without a field problem, the lowest line and
    # whether that lowest line is free of field problems.
    blocks = lines.groupBy("capture_path", _BLK).agg(
        F.count("*").alias("_lines"),
        F.count_if(F.col("_field_reason").isNull()).alias("_clean"),
        F.min("line_no").alias("_min_line"),
        F.min_by(F.col("_field_reason").isNull(), F.col("line_no")).alias("_min_clean"),
    )
    by_path = Window.partitionBy("capture_path").orderBy(_BLK)
    blocks = blocks.withColumn("_first_block", F.row_number().over(by_path) == 1)
    blocks = blocks.withColumn(
        "_first_line", F.first("_min_line").over(by_path.rowsBetween(Window.unboundedPreceding, 0))
    )
    # A clean first line is dropped too, so the lines after it move up by one.
    blocks = blocks.withColumn("_dropped", F.when(F.col("_first_block") & F.col("_min_clean"), 1).otherwise(0))
    overall = Window.orderBy("capture_path", _BLK).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("_clean") - F.col("_dropped")).over(overall), F.lit(0))
    blocks = keep(blocks.withColumn("_first_id", before - F.col("_dropped")), "blocks")

    joined = lines.join(
        blocks.select("capture_path", _BLK, "_first_line", "_first_id"), ["capture_path", _BLK]
    )
    joined = joined.withColumn(
        "reason",
        F.when(F.col("line_no") == F.col("_first_line"), F.lit("first_line")).otherwise(F.col("_field_reason")),
    )
    kept = joined.where(F.col("reason").isNull())
    path = F.col("capture_path")
    flows = clean_fields(kept).withColumns({
        "row_id": F.col("_first_id") + F.col("_nth_clean") - 1,
        "directory": directory_of(path),
        "App": app_from_path(path),
        "protocol": protocol_of(path),
    })
    flows = flows.withColumn("Malware", malware_from_directory(F.col("directory")))
    flows = flows.select(*FLOW_COLUMNS)

    rejects = joined.where(F.col("reason").isNotNull()).select("capture_path", "line_no", "reason", *FIELDS)

    # Lines left out, by reason.  Repeats and paths outside the root are counted
    # from the raw rows with partial aggregation, the rest from the line table.
    outside = (
        base.where(~is_rooted_export(path)).groupBy("capture_path").agg(F.count("*").alias("n_lines"))
        .withColumn("reason", F.lit("outside_root"))
    )
    raw_counts = rooted.groupBy("capture_path").agg(F.count("*").alias("_rows"))
    line_counts = blocks.groupBy("capture_path").agg(F.sum("_lines").alias("_distinct"))
    repeated = (
        raw_counts.join(line_counts, "capture_path")
        .select("capture_path", (F.col("_rows") - F.col("_distinct")).alias("n_lines"))
        .withColumn("reason", F.lit("repeated"))
    )
    dropped = rejects.groupBy("capture_path", "reason").agg(F.count("*").alias("n_lines"))
    report = (
        outside.unionByName(repeated).unionByName(dropped)
        .where(F.col("n_lines") > 0)
        .select("capture_path", "reason", F.col("n_lines").cast("bigint"))
    )
    return IngestResult(flows=flows, rejects=rejects, report=report)


def label_from_directory(records: DataFrame, prefix: str = "M") -> DataFrame:
    """One row per distinct line of a one-slash path, with its directory and Malware label."""
    path = F.col("capture_path")
    d = records.where(has_one_slash(path)).select("capture_path", "line_no").distinct()
    d = d.withColumn("directory", directory_of(path))
    return d.withColumn("Malware", malware_from_directory(F.col("directory"), prefix))


def label_from_filename(records: DataFrame) -> DataFrame:
    """One row per distinct line of a one-slash path, with the application its path names."""
    path = F.col("capture_path")
    d = records.where(has_one_slash(path)).select("capture_path", "line_no").distinct()
    return d.withColumn("App", app_from_path(path))


def union_flows(capture: DataFrame, live: DataFrame) -> DataFrame:
    """UNION ALL of lab capture lines and live sensor flows by column name, tagged by source."""
    out = capture.withColumn("source", F.lit("capture")).unionByName(
        live.withColumn("source", F.lit("live")), allowMissingColumns=True
    )
    cols = [
        "source", "capture_path", "line_no", "flow_id", "sensor", "observed_at", "received_at", "landed_at",
        *FIELDS,
    ]
    return out.select(*cols)


def landing_delay_report(records: DataFrame, capture_files: DataFrame) -> DataFrame:
    """Per export: rows, distinct lines, repeats, late lines and the worst landing delay.

    A line's delay is its first landing time minus the end of the conversation
    (capture start + RelStart + Duration).  Lines are first reduced to one row
    each (a shuffle by line, never by export alone), then summed per export
    with partial aggregation.
    """
    per_line = records.groupBy("capture_path", "line_no").agg(
        F.count("*").alias("_rows"),
        F.min("landed_at").alias("_first_landed"),
        F.first("RelStart", ignorenulls=True).alias("RelStart"),
        F.first("Duration", ignorenulls=True).alias("Duration"),
    )
    starts = capture_files.select("capture_path", "started_at")
    with_start = per_line.join(starts, "capture_path", "left")
    elapsed = (F.unix_micros(F.col("_first_landed")) - F.unix_micros(F.col("started_at"))) / 1e6
    delay = elapsed - F.col("RelStart") - F.col("Duration")
    usable = F.col("started_at").isNotNull() & F.col("RelStart").isNotNull() & F.col("Duration").isNotNull()
    with_start = with_start.withColumn("_delay", F.when(usable, delay))
    return with_start.groupBy("capture_path").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_lines"),
        (F.sum("_rows") - F.count("*")).cast("bigint").alias("n_repeated"),
        F.count_if(F.col("_delay") > 3600).cast("bigint").alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"),
    )

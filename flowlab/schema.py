"""Column names, declared types and feature lists shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a conversation-list export, in export order: the header text
# written by the exporter and the ASCII column name the library uses for it.
EXPORT_HEADERS = [
    ("Address A", "AddressA"),
    ("Port A", "PortA"),
    ("Address B", "AddressB"),
    ("Port B", "PortB"),
    ("Packets", "Packets"),
    ("Bytes", "Bytes"),
    ("Packets A → B", "PacketsAB"),
    ("Bytes A → B", "BytesAB"),
    ("Packets B → A", "PacketsBA"),
    ("Bytes B → A", "BytesBA"),
    ("Rel Start", "RelStart"),
    ("Duration", "Duration"),
    ("Bits/s A → B", "BitsPerSecAB"),
    ("Bits/s B → A", "BitsPerSecBA"),
]

FIELDS = [name for _, name in EXPORT_HEADERS]
ADDRESS_FIELDS = ["AddressA", "AddressB"]
INTEGER_FIELDS = ["PortA", "PortB", "Packets", "Bytes", "PacketsAB", "BytesAB", "PacketsBA", "BytesBA"]
FLOAT_FIELDS = ["RelStart", "Duration", "BitsPerSecAB", "BitsPerSecBA"]
RATE_FIELDS = ["BitsPerSecAB", "BitsPerSecBA"]

FIELD_TYPES = {
    **{c: T.StringType() for c in ADDRESS_FIELDS},
    **{c: T.LongType() for c in INTEGER_FIELDS},
    **{c: T.DoubleType() for c in FLOAT_FIELDS},
}

EXPORT_SCHEMA = T.StructType([T.StructField(name, FIELD_TYPES[name], True) for name in FIELDS])

# Model inputs.  Addresses enter the models as their integer value.
ALL_FEATURES = [
    "AddressANum", "PortA", "AddressBNum", "PortB", "Packets", "Bytes", "PacketsAB",
    "BytesAB", "PacketsBA", "BytesBA", "RelStart", "Duration", "BitsPerSecAB", "BitsPerSecBA",
]
NO_ADDRESS_FEATURES = [
    "PortA", "PortB", "Packets", "Bytes", "PacketsAB", "BytesAB", "PacketsBA", "BytesBA",
    "RelStart", "Duration", "BitsPerSecAB", "BitsPerSecBA",
]
# Live sensor flows carry no RelStart, so live models use the remaining 11 fields.
LIVE_FEATURES = [
    "PortA", "PortB", "Packets", "Bytes", "PacketsAB", "BytesAB", "PacketsBA", "BytesBA",
    "Duration", "BitsPerSecAB", "BitsPerSecBA",
]

# Columns of the clean flow table, in order.
FLOW_COLUMNS = [
    "row_id", "capture_path", "line_no", "directory", "App", "Malware", "protocol",
    "AddressA", "AddressANum", "PortA", "AddressB", "AddressBNum", "PortB", "Packets", "Bytes",
    "PacketsAB", "BytesAB", "PacketsBA", "BytesBA", "RelStart", "Duration", "BitsPerSecAB",
    "BitsPerSecBA",
]

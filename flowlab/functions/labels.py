"""Labels and attributes that a capture export's relative path implies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_rooted_export(path: Column) -> Column:
    """True for '<directory>/<name>.csv': exactly one slash and a case-sensitive '.csv' suffix."""
    return (F.size(F.split(path, "/", -1)) == 2) & path.endswith(".csv")


def has_one_slash(path: Column) -> Column:
    return F.size(F.split(path, "/", -1)) == 2


def directory_of(path: Column) -> Column:
    """The folder below the capture root: the text before the first slash."""
    return F.substring_index(path, "/", 1)


def malware_from_directory(directory: Column, prefix: str = "M") -> Column:
    """1 when the directory name starts with `prefix` (case-sensitive), else 0."""
    return F.when(directory.startswith(prefix), 1).otherwise(0).cast("int")


# Literal texts removed from an export path, in this order, to name its application.
APP_PATH_REMOVALS = ["Malware/", "Benign/", "_TCP.csv", "_UDP.csv"]


def app_from_path(path: Column) -> Column:
    """The application an export path names: the path with every removal text deleted in order."""
    out = path
    for text in APP_PATH_REMOVALS:
        out = F.replace(out, F.lit(text), F.lit(""))
    return out


def protocol_of(path: Column) -> Column:
    """'TCP' or 'UDP' from the export's file suffix, else null."""
    return F.when(path.endswith("_TCP.csv"), F.lit("TCP")).when(path.endswith("_UDP.csv"), F.lit("UDP"))

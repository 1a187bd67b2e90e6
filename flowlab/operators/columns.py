"""Column-level preparation: header names, feature selection and label coding.

These are projections only, so they stay inside the scan's generated code and
let column pruning reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import EXPORT_HEADERS

_ASCII_NAMES = dict(EXPORT_HEADERS)


def normalize_column_names(df: DataFrame, ascii_names: bool = False) -> DataFrame:
    """Remove spaces from column names ('Rel Start' -> 'RelStart').

    With `ascii_names`, the export headers that carry arrows or slashes
    ('Bytes A → B', 'Bits/s A → B') take the library's ASCII names instead.
    """
    def rename(name: str) -> str:
        if ascii_names and name in _ASCII_NAMES:
            return _ASCII_NAMES[name]
        return name.replace(" ", "")

    return df.select(*[F.col(f"`{c}`").alias(rename(c)) for c in df.columns])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove the named columns; a name that the table lacks is an error."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    return df.drop(*cols)


def binarize_label(df: DataFrame, label: str = "Malware") -> DataFrame:
    """Code the label as 0 when it equals zero and 1 otherwise (null stays null)."""
    c = F.col(label).cast("double")
    return df.withColumn(label, F.when(c.isNull(), F.lit(None)).when(c == 0, 0).otherwise(1).cast("int"))


def select_features(df: DataFrame, names: list[str], keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Keep `keep` plus the named features, features in table order; unknown names are ignored."""
    wanted = set(names)
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, *[c for c in df.columns if c in wanted and c not in kept])

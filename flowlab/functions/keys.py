"""Seeded, partition-independent row keys for splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_key(seed, row_id: Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<row_id>'; the same text in any engine gives the same key."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), row_id.cast("string")))

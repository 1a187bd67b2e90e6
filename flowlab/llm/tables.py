"""Reading, storing and mapping tables: small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_dir

# Rows that a table of ids may have to be broadcast; beyond that, the texts are shuffled.
BROADCAST_ROWS = 500_000
# Texts handled together inside a task.  It bounds the memory of the arrays that
# are built for them, whatever the size of the Arrow batches is.
TEXTS_AT_ONCE = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back.

    It cuts the lineage: a lost executor costs the stage that was running, not
    everything before it, and later readers don't compute the rows again.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(table: DataFrame) -> DataFrame:
    """A stored table of ids for a join with texts or sets, which then stay where they are if it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def map_chunks(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply `function` to the columns (as lists) of at most TEXTS_AT_ONCE rows at a time."""
    ship_package(df.sparkSession)
    return df.mapInArrow(ChunkMapper(function, arrow_schema(df.sparkSession, schema)), schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


class ChunkMapper:
    """The task side of `map_chunks`."""

    def __init__(self, function: Callable[[dict[str, list]], dict[str, list]], schema: pa.Schema):
        self.function = function
        self.schema = schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = self.function(part.to_pydict())
                yield pa.RecordBatch.from_pydict(columns, schema=self.schema)


def learning_part(doc_id: F.Column | str, parts: int = 4, held_out: int = 2) -> F.Column:
    """True for rows whose labels may be learnt from; the other quarter is held out for evaluation."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % parts != held_out

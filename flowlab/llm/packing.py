"""Batches of documents of similar length: optimal length buckets and a token budget per batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ship_package
from .tables import read_table, stored
from .tokens import with_token_counts

BUCKETS = 16
TOKENS_PER_BATCH = 65_536


def rounded_length(tokens: F.Column) -> F.Column:
    """Lengths are padded to a multiple of 8 tokens, or of 1/512 of the next power of two if that is more.

    So there are at most a few thousand different lengths, however long a document is.
    """
    step = F.greatest(F.lit(8.0), F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(tokens, F.lit(1)))) - 9))
    return (F.ceil(F.greatest(tokens, F.lit(1)) / step) * step).cast("bigint")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper ends of at most `buckets` buckets that minimise the padded total, by dynamic programming.

    `lengths` ascend; each of `counts` documents is padded to the end of its bucket.
    """
    n = len(lengths)
    upto = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    cost = lengths * upto[1:]
    choices = []
    for _ in range(min(buckets, n) - 1):
        new, choice = np.empty(n), np.zeros(n, dtype=np.int64)
        for end in range(n):
            # The last bucket starts after `start`; position 0 stands for no bucket before it.
            before = np.concatenate(([0.0], cost[:end])) + lengths[end] * (upto[end + 1] - upto[:end + 1])
            choice[end] = np.argmin(before)
            new[end] = before[choice[end]]
        choices.append(choice)
        cost = new
    ends, at = [], n
    for choice in [*reversed(choices), np.zeros(n, dtype=np.int64)]:
        if at:
            ends.append(int(lengths[at - 1]))
            at = int(choice[at - 1])
    return ends[::-1]


def pack_documents(docs: DataFrame, length_col: str = "n_tokens", id_col: str = "doc_id", buckets: int = BUCKETS,
                   tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """Give every document a length bucket and a batch within it.

    The columns of `docs` stay; these are added (and replace columns with the same
    names): ``padded_length`` (the end of its bucket), ``batch_id`` (bucket and number)
    and ``batch_slot``.  A batch holds as many documents of one bucket as fit
    `tokens_per_batch` when padded, or a single longer one; only the last batch of a
    bucket may hold fewer.  Documents of null or no length count as one token; none
    is left out, and repeated rows get slots of their own.
    """
    kept = docs.drop("padded_length", "batch_id", "batch_slot").withColumn("own length", rounded_length(F.coalesce(length_col, F.lit(0))))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    ship_package(docs.sparkSession)
    # Texts stay where they are: each partition numbers its own documents of a length.
    rows = stored(kept.mapInArrow(_number_by_length, f"{schema}, `own number` bigint").withColumn("own part", F.spark_partition_id()), "packing-input")

    # One row for each length and partition.
    sizes = rows.groupBy("own length", "own part").count()
    histogram = sizes.groupBy("own length").agg(F.sum("count").alias("count")).orderBy("own length").toPandas()
    ends = best_boundaries(histogram["own length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    padded = F.coalesce(*(F.when(F.col("own length") <= end, F.lit(end).cast("bigint")) for end in ends), F.lit(0).cast("bigint"))
    upto = F.sum("count").over(Window.partitionBy("padded_length").orderBy("own part", "own length"))
    starts = sizes.withColumn("padded_length", padded).select("own length", "own part", "padded_length", (upto - F.col("count")).alias("own start"))

    fits = F.greatest(F.lit(1), F.floor(F.lit(tokens_per_batch) / F.col("padded_length")))
    place = F.col("own start") + F.col("own number")
    return (rows.join(starts, ["own length", "own part"])
            .withColumn("batch_id", F.concat_ws("-", "padded_length", F.floor(place / fits)))
            .withColumn("batch_slot", (place % fits).cast("int"))
            .drop("own length", "own part", "own number", "own start"))


def _number_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds how many earlier rows of the partition have the same ``own length``."""
    seen: dict[int, int] = {}
    for batch in batches:
        numbers = []
        for length in batch.column("own length").to_pylist():
            numbers.append(seen.get(length, 0))
            seen[length] = numbers[-1] + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], names=[*batch.schema.names, "own number"])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The bucket, batch and slot of every document."""
    docs = with_token_counts(read_table(spark, root, "documents").select("doc_id", "text"))
    return pack_documents(docs.drop("text"))

"""Token totals of a changing corpus, kept up to date from its changes alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .tables import read_table
from .tokens import default_vocabulary, with_token_counts

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]
# What each kind of change adds to the totals, as change data feeds name them.
SIGNS = {"insert": 1, "update_postimage": 1, "delete": -1, "update_preimage": -1}


class TokenRollup:
    """Additive totals by source, language and tokenizer version, in a folder that all executors reach.

    Every batch of changes is one folder ``batch=<id>`` with its signed sums.  It is
    written elsewhere first and then renamed, so it is there as a whole or not at
    all.  Committing a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._fs_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._fs_path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame, vocabulary: str | None = None) -> bool:
        """Add a batch of changed documents; False if it was committed before.

        `changes` has ``text``, ``source``, ``lang`` and, unless all rows are inserts,
        ``_change_type``: insert, delete, or update_preimage and update_postimage for
        the row before and after a revision.  Deleted and old rows carry the text that
        was counted, so the same tokens are taken off again.  A null source or language
        is a group of its own, a null text has no tokens, and a repeated row counts as
        often as it comes.  An unknown kind of change is an error.
        """
        target = self._fs_path(f"{self.path}/batch={batch}")
        if self._fs.exists(target):
            return False
        version = os.path.basename(vocabulary or default_vocabulary())
        kind = F.col("_change_type") if "_change_type" in changes.columns else F.lit("insert")
        sign = F.coalesce(*(F.when(kind == name, value) for name, value in SIGNS.items()),
                          F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce(kind, F.lit("null")))).cast("int"))
        rows = changes.select("text", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                              sign.alias("sign"))
        sums = (with_token_counts(rows, vocabulary).groupBy("source", "lang")
                .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
                .select("source", "lang", F.lit(version).alias("tokenizer"), *SUMS))
        written = f"{work_dir(self.spark, 'token-batch')}/sums"
        sums.coalesce(1).write.parquet(written)
        self._fs.mkdirs(self._fs_path(self.path))
        return self._fs.rename(self._fs_path(written), target)

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        if not self._fs.exists(self._fs_path(self.path)):
            return self.spark.createDataFrame([], schema)
        batches = self.spark.read.schema(schema).parquet(f"{self.path}/batch=*")
        return batches.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)).where("documents <> 0 or tokens <> 0")


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents, loaded as the first batch of a new rollup."""
    rollup = TokenRollup(spark, f"{work_dir(spark, 'token-rollup')}/batches")
    rollup.commit("first-load", read_table(spark, root, "documents"))
    return rollup.totals()

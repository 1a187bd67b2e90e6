"""From raw documents to training batches: clean, deduplicate, decontaminate, pseudonymise and pack.

``run(spark, root)`` applies STAGES in order to the table ``documents`` below `root`.
Each stage is a function (spark, docs, root) that returns a DataFrame, which is
written to the shared folder and read again as the documents of the next stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.decontamination import benchmark_passages, remove_passages
from flowlab.llm.packing import pack_documents
from flowlab.llm.pseudonyms import pseudonymize
from flowlab.llm.quality import fit_quality, score_quality
from flowlab.llm.shingle_join import near_duplicates
from flowlab.llm.tables import learning_part, lookup, read_table, stored
from flowlab.llm.tokens import with_token_counts

# Documents with a lower probability of being good are left out.
LEAST_QUALITY = 0.7
# Rows that Spark hands to a Python worker at a time.  Documents are large rows, and every
# worker of an executor holds a batch of them beside the executor's own memory.
TEXTS_IN_BATCH = 500


def _small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size if it is above TEXTS_IN_BATCH; results don't depend on it."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_IN_BATCH:
        spark.conf.set(name, str(TEXTS_IN_BATCH))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    _small_batches(spark)
    labels = read_table(spark, root, "labels").where(learning_part("doc_id"))
    scored = score_quality(docs, fit_quality(docs, labels), score_col="quality score")
    return scored.where(F.col("quality score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows with the same id and text count as one document.  Documents without an id
    are compared for equal texts only.
    """
    _small_batches(spark)
    groups = near_duplicates(docs.where("doc_id is not null"))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    # Few documents are copies, so the ids of these are looked up, not of those that stay.
    special = stored(ids.where("rows > 1 or not first"), "copied-ids")
    repeated = lookup(special.where("first").select("doc_id"))
    once = docs.where("doc_id is not null").join(lookup(special.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    again = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.unionByName(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out; a document that consists mostly of them goes."""
    _small_batches(spark)
    found = benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return _recounted(remove_passages(found), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str, key: str = "change this key") -> DataFrame:
    """Replace personal data with pseudonyms that stay the same across documents."""
    _small_batches(spark)
    return _recounted(pseudonymize(docs, key, count_col=None), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put documents of similar length into batches."""
    _small_batches(spark)
    return pack_documents(with_token_counts(docs))


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

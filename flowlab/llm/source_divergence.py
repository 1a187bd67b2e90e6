"""How far the sources of a language differ in their vocabulary, and in which terms.

Every source of a language, and the language as a whole, gives each kept term a
smoothed share of its words, in billionths.  Two shares p and q differ by
``(p - q)^2 / (p + q)``, rounded down.

The sum of these differences over all terms is needed for every pair of sources.
It depends only on how often each source has a term, so terms with equal counts
are handled together: for each source and count, a bitmap marks the terms that
occur so often.  The AND of two bitmaps, counted, says how many terms have one
count in one source and another count in the other, and their difference is
computed once.  Terms that a source lacks are the complement of its bitmaps.
Terms are numbered by frequency, so that the terms of a bitmap have few different
counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import arrow_schema, read_table, stored

# Different (source, term) pairs that a task counts before it passes them on (some 100 MB).
COUNTED_AT_ONCE = 400_000
# Shares are whole numbers of this part.
PARTS = 1_000_000_000

# A-Z in lower case, a-z and everything beyond ASCII belong to terms; other bytes separate them.
_TERM_BYTES = bytes(
    b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII; only A-Z are put into lower case."""
    return text.encode("utf-8").translate(_TERM_BYTES).split()


class _TermCounter:
    """Counts terms by language and source; a source without terms is passed on with the term ''."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, docs = defaultdict(Counter), defaultdict(Counter)
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms, key = terms_of(text), (lang, source)
                held -= len(words[key])
                words[key].update(terms)
                docs[key].update({b"", *terms})
                held += len(words[key])
                if held > COUNTED_AT_ONCE:
                    yield from self._counted(words, docs)
                    words.clear()
                    docs.clear()
                    held = 0
        yield from self._counted(words, docs)

    def _counted(self, words: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in docs.items():
            n = words[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(found), "source": [source] * len(found), "term": [t.decode("utf-8") for t in found],
                "n": [n[t] for t in found], "docs": list(found.values())}, schema=self.schema)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term; '' stands for no term at all."""
    ship_package(docs.sparkSession)
    schema = "lang string, source string, term string, n bigint, docs bigint"
    found = docs.mapInArrow(_TermCounter(arrow_schema(docs.sparkSession, schema)), schema)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> F.Column:
    """The smoothed share of a term; the product needs more than 64 bits in a large corpus."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * {PARTS}) div ({total} + 2 * n_terms)")


def _difference(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


class _PairSums:
    """Sums the differences of all pairs of sources over rows of 64 terms."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                lang, terms, absent, levels = (batch.column(name)[row] for name in ("lang", "terms", "absent", "levels"))
                absent = absent.values.to_numpy(zero_copy_only=False)
                total = sums.setdefault(lang.as_py(), np.zeros((len(absent), len(absent)), dtype=np.int64))
                number, share, bits = (levels.values.field(name).to_numpy(zero_copy_only=False) for name in ("number", "share", "bits"))
                add_differences(total, np.uint64(terms.as_py() % (1 << 64)), absent, number, share, bits.view(np.uint64))
        for lang, total in sums.items():
            a, b = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(a), "a": a, "b": b, "value": total[a, b]}, schema=self.schema)


def add_differences(total: np.ndarray, terms: np.uint64, absent: np.ndarray, number: np.ndarray, share: np.ndarray,
                    bits: np.ndarray) -> None:
    """Add the differences of up to 64 terms to `total[a, b]` for all sources a < b.

    `terms` marks the terms, and `absent` has each source's share of a term that it
    lacks.  `number`, `share` and `bits` describe the bitmaps: whose it is, the share
    that belongs to its count, and the terms with that count.
    """
    present = np.zeros(len(absent), dtype=np.uint64)
    np.bitwise_or.at(present, number, bits)
    number = np.concatenate([number, np.arange(len(absent))])
    order = np.argsort(number, kind="stable")
    number, share, bits = number[order], np.concatenate([share, absent])[order], np.concatenate([bits, terms & ~present])[order]
    starts = np.searchsorted(number, np.arange(len(absent) + 1))
    for a in range(len(absent) - 1):
        own, others = slice(starts[a], starts[a + 1]), slice(starts[a + 1], None)
        joint = np.bitwise_count(bits[own][:, None] & bits[others])
        i, j = np.nonzero(joint)
        p, q = share[own][i], share[others][j]
        np.add.at(total[a], number[others][j], (p - q) ** 2 // (p + q) * joint[i, j])


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rank, for every source, the other sources of its language by difference, and its most typical terms.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has all other
    sources of the language, the most different first.  Part ``term`` has the
    `top_terms` terms that the source uses more than the language as a whole, by
    difference.  Only terms in at least `least_docs` documents of the language
    count; ties go to the item that is first in byte order.

    A null text, language or source counts as empty.  A source without terms takes
    part like any other, and a language with no kept terms has differences of 0.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = stored(term_counts(docs), "term-counts")
    kept = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    # The numbers leave gaps between partitions, which cost nothing: 64 neighbours share a bitmap.
    kept = stored(kept.orderBy("lang", F.desc("in_lang"), "term").withColumn("id", F.monotonically_increasing_id()), "kept-terms")
    used = stored(counts.join(kept, ["lang", "term"]).drop("docs"), "used-terms")

    # One row for each source of a language: the square root of what is returned.
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_words"))
    groups = (counts.where("term = ''").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
              .join(languages, "lang", "left").na.fill(0, ["words", "n_terms", "lang_words"])
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = stored(groups, "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "words"))
    typical = shares.withColumn("q", _share("in_lang", "lang_words")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    low, high = F.least("number", "other"), F.greatest("number", "other")
    pairs = (groups.join(others, "lang").where("number != other").select("lang", "source", "item", low.alias("a"), high.alias("b"))
             .join(_pair_sums(spark, kept, shares, groups), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranked).unionByName(typical.select("*", ranked).where(F.col("rank") <= top_terms))


def _pair_sums(spark: SparkSession, kept: DataFrame, shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value): the summed differences of the sources with numbers a < b; missing if 0."""
    block, bit = F.shiftright("id", 6).alias("block"), F.expr("shiftleft(1L, cast(id & 63 as int))")
    bitmaps = (shares.groupBy("lang", block, "number", "n", F.col("p").alias("share")).agg(F.bit_or(bit).alias("bits"))
               .groupBy("lang", "block").agg(F.collect_list(F.struct("number", "share", "bits")).alias("levels")))
    absent = (groups.where("n_terms > 0").withColumn("n", F.lit(0)).select("lang", "number", _share("n", "words").alias("share"))
              .groupBy("lang").agg(F.expr("transform(array_sort(collect_list(struct(number, share))), s -> s.share)").alias("absent")))
    blocks = kept.groupBy("lang", block).agg(F.bit_or(bit).alias("terms")).join(bitmaps, ["lang", "block"]).join(absent, "lang")
    schema = "lang string, a int, b int, value bigint"
    sums = blocks.mapInArrow(_PairSums(arrow_schema(spark, schema)), schema)
    return sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that mark each source."""
    return source_divergence(read_table(spark, root, "documents"))

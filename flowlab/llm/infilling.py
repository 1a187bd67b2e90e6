"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut at two line ends into prefix, middle and suffix, and the middle is
moved to the end behind markers.  Where it is cut follows from the document's id,
so the same corpus always gives the same examples.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .boundary_set import line_ends
from .tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# What `fill_in_middle` adds.
ADDED = ["n_lines", "form", "prefix_chars", "middle_chars", "example"]


def cut_offsets(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of lines, and the offsets of two cuts after `first` and `second` modulo (lines + 1) lines, in order."""
    ends = line_ends(text)
    n = len(ends)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, ends.select(low - 1) + 1 if low else 0, ends.select(high - 1) + 1 if high else 0


def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(cut_offsets, texts, first, second)), columns=["n", "low", "high"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Add to every document its rearranged text and how it was made.

    The columns of `docs` stay; these are added and replace columns with the same
    names: ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``example``.
    About `percent` percent of the texts are rearranged.  Of these, about
    `suffix_first` percent have the suffix first (form ``spm``), the others the
    prefix (``psm``).  The rest keep their text (``plain``, lengths null), and so do
    empty texts and texts that contain a marker, as they could not be restored.

    A null text counts as empty and a null id as ''.  Rows with the same id and text
    give the same example.  Lengths are in code points.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = F.pandas_udf(_cuts, "n int, low int, high int")(text, draws[0], draws[1])

    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED]
    given = docs.select(*own, text.alias("given text"), form.alias("form"), cuts.alias("line cuts"))

    low, high = F.col("line cuts.low"), F.col("line cuts.high")
    prefix = F.substring("given text", F.lit(1), low)
    middle = F.substring("given text", low + 1, high - low)
    suffix = F.substring("given text", high + 1, F.length("given text"))
    example = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
               .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
               .otherwise(F.col("given text")))
    cut = F.col("form") != "plain"
    return given.select(
        *own, F.col("line cuts.n").cast("long").alias("n_lines"), "form", F.when(cut, low.cast("long")).alias("prefix_chars"),
        F.when(cut, (high - low).cast("long")).alias("middle_chars"), example.alias("example"))


def restored_text(example: Column | str, form: Column | str) -> Column:
    """The original text, from an example and its form alone."""
    example, form = (F.col(c) if isinstance(c, str) else c for c in (example, form))
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first))
            .otherwise(example))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """The cuts of every document, with digests of its example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("example", 256).alias("output_sha256"), F.sha2(restored_text("example", "form"), 256).alias("restored_sha256"))

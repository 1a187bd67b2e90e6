"""Benchmark decontamination: find and remove passages of test items in documents."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffix_automaton import SuffixAutomaton
from .tables import map_chunks, read_table

# Words of test items in one automaton (some 60 MB in a task).  A larger benchmark
# is searched with several automata, one after the other.
AUTOMATON_WORDS = 100_000

# Letters and digits stay, A-Z in lower case; other ASCII characters separate words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and any character beyond ASCII; A-Z count as lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add to every document the passages that it shares with test items.

    A passage is `window` consecutive words of an item, or a whole item of fewer
    words.  The columns of `docs` stay; these are added (and replace columns with
    the same names): ``n_words``, ``hit_spans`` (ranges of word positions, end
    excluded, merged where they overlap), ``n_hit`` (words inside them) and
    ``hit_items`` (the item ids as text, sorted).

    Null and empty texts have no words and no passages.  Items without words match
    nothing; an item without an id marks words but isn't listed.  Repeated rows are
    judged one by one.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    sized = items.select("item_id", "text", (F.length("text") / 5 + 1).cast("long").alias("about"))
    shards = int((sized.agg(F.sum("about")).first()[0] or 0) // AUTOMATON_WORDS + 1)
    out = docs.withColumns({"hit_spans": F.lit(None).cast("array<array<int>>"), "hit_items": F.lit(None).cast("array<string>")})
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).collect() if shards > 1 else items.collect()
        automaton = SuffixAutomaton([(r["item_id"], words_of(r["text"])) for r in part], window)
        finder = _Finder(docs.sparkSession.sparkContext.broadcast(automaton), text_col)
        plain = out.drop("n_words", "n_hit")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
        out = map_chunks(plain, finder, f"{schema}, n_words bigint, n_hit bigint")
    return out


class _Finder:
    def __init__(self, automaton, text_col: str):
        self.automaton, self.text_col = automaton, text_col

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        automaton: SuffixAutomaton = self.automaton.value
        words, ends = [], []
        for text in rows[self.text_col]:
            words += words_of(text)
            ends.append(len(words))
            words.append(b"")
        ids = np.fromiter(map(automaton.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        starts = [0, *(e + 1 for e in ends[:-1])]
        spans = [[tuple(s) for s in known or ()] for known in rows["hit_spans"]]
        items = [set(known or ()) for known in rows["hit_items"]]
        for start, end in automaton.possible_runs(ids):
            matches = automaton.matches(ids[start:end].tolist())
            if matches:
                doc = int(np.searchsorted(ends, start))
                offset = start - starts[doc]
                spans[doc] += [(a + offset, b + offset) for a, b, _ in matches]
                items[doc].update(*(found for _, _, found in matches))
        merged = [_merged(s) for s in spans]
        return rows | {
            "hit_spans": merged,
            "hit_items": [sorted(found - {None}) for found in items],
            "n_words": [end - start for start, end in zip(starts, ends)],
            "n_hit": [sum(b - a for a, b in s) for s in merged],
        }


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def remove_passages(found: DataFrame, text_col: str = "text", max_share: float = 0.5) -> DataFrame:
    """Cut the passages that `benchmark_passages` found out of the texts.

    A document goes as a whole when more than `max_share` of its words lie in
    passages.  Documents without passages keep their text as it is.
    """
    kept = found.where((F.col("n_hit") == 0) | (F.col("n_hit") <= max_share * F.col("n_words")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_chunks(kept, _Cutter(text_col), schema)


class _Cutter:
    def __init__(self, text_col: str):
        self.text_col = text_col

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        texts = [_without(text, spans) if spans else text for text, spans in zip(rows[self.text_col], rows["hit_spans"])]
        return rows | {self.text_col: texts}


def _without(text: str, spans: list[list[int]]) -> str:
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, how many words, and which items."""
    found = benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "hit_spans")

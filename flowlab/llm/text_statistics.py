"""Statistics of a text that tell prose from junk."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .tables import map_chunks

STATISTICS = ("n_words", "word_length", "distinct_words", "commonest_word", "repeated_pairs", "letters", "capitals",
              "digits", "symbols", "stops", "line_words")

_SYMBOLS = np.frombuffer(b"|#$%&*!<>{}[]\\^~_=+/@", dtype=np.uint8)
_STOPS = np.frombuffer(b".,;:?", dtype=np.uint8)


def statistics_of(text: str | None) -> tuple[float, ...]:
    """The numbers named in STATISTICS, as shares of bytes or words; all are 0 for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    inked = max(1, len(raw) - int(seen[[9, 10, 11, 12, 13, 32]].sum()))
    capitals = int(seen[65:91].sum())
    letters = capitals + int(seen[97:123].sum() + seen[128:].sum())
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    return (
        float(len(words)),
        inked / len(words),
        len(numbers) / len(words),
        int(np.bincount(ids).max()) / len(words),
        float((ids[1:] == ids[:-1]).mean()) if len(ids) > 1 else 0.0,
        letters / inked,
        capitals / max(1, letters),
        int(seen[48:58].sum()) / inked,
        int(seen[_SYMBOLS].sum()) / inked,
        int(seen[_STOPS].sum()) / len(words),
        len(words) / (1 + int(seen[10])),
    )


def with_statistics(docs: DataFrame, text_col: str = "text", prefix: str = "") -> DataFrame:
    """`docs` with the STATISTICS of `text_col` as columns; they replace columns with the same names."""
    names = [prefix + name for name in STATISTICS]
    kept = docs.drop(*names)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{n}` double" for n in names])

    def add(rows: dict[str, list]) -> dict[str, list]:
        values = zip(*map(statistics_of, rows[text_col])) if rows[text_col] else [[]] * len(names)
        return rows | dict(zip(names, map(list, values)))

    return map_chunks(kept, add, schema)

"""Token counts of texts with a byte-pair vocabulary given as a rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import DataFrame

from .tables import map_chunks

# How these vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space that are split off beforehand: the look-ahead above can't take a million of them.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")


def default_vocabulary() -> str:
    """The rank file for byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encodings(path: str):
    """The vocabulary with its own split, and with none for white space."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return [tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (SPLIT_PATTERN, r"\s+")]


def count_tokens(text: str | None, path: str) -> int:
    """The number of tokens of a whole text with the vocabulary in a rank file."""
    text = text or ""
    words, spaces = _encodings(path)
    total = at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last space belongs to the word after it
        total += len(words.encode_ordinary(text[at:run.start()])) + len(spaces.encode_ordinary(text[run.start():end]))
        at = end
    return total + len(words.encode_ordinary(text[at:]))


class _Counter:
    def __init__(self, name: str, text_col: str, count_col: str):
        self.name, self.text_col, self.count_col = name, text_col, count_col

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        path = SparkFiles.get(self.name)
        return rows | {self.count_col: [count_tokens(text, path) for text in rows[self.text_col]]}


def with_token_counts(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text",
                      count_col: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text; a null text has 0.

    `vocabulary` is the path of a rank file; Spark sends it to the executors.
    """
    path = vocabulary or default_vocabulary()
    docs.sparkSession.sparkContext.addFile(path)
    kept = docs.drop(count_col)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{count_col}` bigint"])
    return map_chunks(kept, _Counter(os.path.basename(path), text_col, count_col), schema)

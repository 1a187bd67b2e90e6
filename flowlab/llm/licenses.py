"""License notices in documents: each known wording compresses the text around a cue, and word differences confirm the best."""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_chunks, read_table

# Known wordings by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                         "or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-proprietary", "All rights reserved."),
]

# Every wording has more of these than words may differ; a line may break inside them.
CUE = re.compile(r"licen[cs]e|copyright|©|all[\W_]+rights[\W_]+reserved|permi[ts]|redistribut|public[\W_]+domain|creative[\W_]+commons"
                 r"|following[\W_]+conditions", re.I)
# A text without any of these has no cue; plain searches are much faster than the pattern.
_CUE_PARTS = ("licen", "copyright", "©", "reserved", "permi", "redistribut", "domain", "commons", "conditions")
_WORD = re.compile(r"[^\W_]+(?:\.(?=\d)[^\W_]+)*")
# One word in so many may differ from a wording, so short ones must stand word for word.
WORDS_PER_CHANGE = 20
# Words that make another license, or none, of a wording when they are added, left out or replaced; so do numbers.
_TELLING = {"affero", "apache", "free", "general", "gnu", "lesser", "library", "mozilla", "no", "non", "not", "noncommercial",
            "only", "public", "without"}


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


_KNOWN = [_words(wording) for _, wording in TEMPLATES]
ALLOWED = [len(known) // WORDS_PER_CHANGE for known in _KNOWN]
_REACH = max(map(len, _KNOWN)) + max(ALLOWED)


@lru_cache(maxsize=1)
def _compressors() -> list[zstandard.ZstdCompressor]:
    """One without a dictionary, then one for each wording."""
    dictionaries = [zstandard.ZstdCompressionDict((" ".join(known) + " " * 8).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                    for known in _KNOWN]
    for one in dictionaries:
        one.precompute_compress(level=3)
    return [zstandard.ZstdCompressor(level=3), *(zstandard.ZstdCompressor(level=3, dict_data=one) for one in dictionaries)]


def candidate_blocks(text: str) -> list[list[re.Match]]:
    """The words of `text` that stand near enough to a cue to be part of a wording, in separate stretches."""
    lowered = text.lower()
    cues = [cue.start() for cue in CUE.finditer(text)] if any(part in lowered for part in _CUE_PARTS) else []
    if not cues:
        return []
    words = list(_WORD.finditer(text))
    starts, blocks, end = [word.start() for word in words], [], 0
    for cue in cues:
        place = bisect_right(starts, cue)
        first = max(end, place - _REACH)
        if not blocks or first > end:
            blocks.append([])
        end = min(len(words), place + _REACH)
        blocks[-1] += words[first:end]
    return [block for block in blocks if block]


@lru_cache(maxsize=10_000)
def differences(index: int, words: tuple[str, ...]) -> tuple[int, int, tuple[str, ...]]:
    """Where `words` come nearest to wording `index`, and how they differ there: "-word" is missing, "+word" is added."""
    known = _KNOWN[index]
    costs = [[0] * (len(words) + 1)]
    for i, own in enumerate(known):
        above, row = costs[-1], [i + 1]
        for j, word in enumerate(words):
            row.append(min(above[j] + 2 * (own != word), above[j + 1] + 1, row[j] + 1))
        costs.append(row)
    end = j = min(range(len(words), -1, -1), key=costs[-1].__getitem__)  # the longest of the nearest
    i, changes = len(known), []
    while i:
        if j and known[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
        elif j and costs[i][j] == costs[i][j - 1] + 1:
            j -= 1
            changes.append("+" + words[j])
        else:
            i -= 1
            changes.append("-" + known[i])
    return j, end, tuple(reversed(changes))


def _confirmed(index: int, words: list[str], joined: str, places: list[int]) -> list[tuple[int, int, tuple[str, ...]]]:
    """All stretches of a block that have wording `index` with at most the allowed changes, as (start, end, changes).

    A stretch with n changed words has one of any n + 1 parts of the wording word for
    word, so only the surroundings of such parts are compared.
    """
    known, allowed = _KNOWN[index], ALLOWED[index]
    cuts = [len(known) * part // (allowed + 1) for part in range(allowed + 2)]
    found, seen = [], set()
    for a, b in zip(cuts, cuts[1:]):
        part = f" {' '.join(known[a:b])} "
        at = joined.find(part)
        while at >= 0:
            start = bisect_right(places, at) - 1 - a
            at = joined.find(part, at + 1)
            if start in seen:
                continue
            seen.add(start)
            if start >= 0 and words[start:start + len(known)] == known:
                found.append((start, start + len(known), ()))
            elif allowed:
                first = max(0, start - allowed)
                s, e, changes = differences(index, tuple(words[first:max(0, start) + len(known) + allowed]))
                changed = {change[1:] for change in changes}
                most = max(sum(c[0] == sign for c in changes) for sign in "+-")
                if most <= allowed and not changed & _TELLING and not any(c.isdigit() for word in changed for c in word):
                    found.append((first + s, first + e, changes))
    return found


def notices_in(text: str | None) -> list[dict]:
    """The license notices of a text in text order.

    Every stretch around a cue is compressed alone and with each known wording as a
    raw dictionary.  The wordings are ranked by how much smaller they make it, and
    confirmed in that order by comparing words: a wording of less than
    WORDS_PER_CHANGE words must be there word for word, in longer ones a few words may
    differ, but none that makes it another license.  Of notices that overlap, the one
    with the best wording is reported.  Case, punctuation, line breaks and comment signs
    don't count.
    """
    out = []
    for block in candidate_blocks(text or ""):
        words = [word[0].lower() for word in block]
        joined, places, at = f" {' '.join(words)} ", [], 0
        for word in words:
            places.append(at)
            at += len(word) + 1
        alone, *sizes = (len(c.compress(joined.encode("utf-8", "surrogatepass"))) for c in _compressors())
        taken = bytearray(len(words))
        for size, _, index in sorted((size, -len(_KNOWN[i]), i) for i, size in enumerate(sizes)):
            for start, end, changes in sorted(_confirmed(index, words, joined, places), key=lambda hit: (len(hit[2]), hit)):
                if not any(taken[start:end]):
                    taken[start:end] = b"\1" * (end - start)
                    out.append({"license": TEMPLATES[index][0], "saved_percent": 100.0 * (alone - size) / alone,
                                "differences": " ".join(changes), "start": block[start].start(), "end": block[end - 1].end()})
    return [hit | {"notice": text[hit["start"]:hit["end"]]} for hit in sorted(out, key=lambda hit: hit["start"])]


def _scan(rows: dict[str, list]) -> dict[str, list]:
    found = [(doc_id, hit) for doc_id, text in zip(rows["id"], rows["text"]) for hit in notices_in(text)]
    return {"id": [i for i, _ in found]} | {c: [h[c] for _, h in found] for c in ("license", "saved_percent", "differences", "notice")}


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each license notice of a document: `id_col`, ``license``, ``saved_percent``, ``differences``, ``notice``.

    ``saved_percent`` is how much smaller the wording makes the text around the notice,
    and ``differences`` names the words that the notice lacks (-) or adds (+).

    Documents without a known notice, null and empty texts have no row.  A notice
    that a document repeats is returned as often.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_chunks(rows, _scan, "id long, license string, saved_percent double, differences string, notice string").withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, root, "documents"))

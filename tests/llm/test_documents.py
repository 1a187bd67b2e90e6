"""Operators on documents, on small rows that each test makes up."""

import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import shingle_join
from flowlab.llm.decontamination import benchmark_passages, remove_passages, words_of
from flowlab.llm.licenses import TEMPLATES, license_notices
from flowlab.llm.packing import best_boundaries, pack_documents
from flowlab.llm.prefix_tree import linked_labels
from flowlab.llm.quality import fit_quality, score_quality
from flowlab.llm.shingle_join import near_duplicates, ngram_hashes
from flowlab.llm.suffix_automaton import SuffixAutomaton
from flowlab.llm.token_rollup import TokenRollup
from flowlab.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string"


def _components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """Smallest id reachable by links, from all pairs."""
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_prefix_tree_finds_the_links_of_all_pairs():
    rng = random.Random(1)
    for _ in range(60):
        base = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(4)]
        sets = {i: frozenset({*rng.choice(base)} ^ {rng.randrange(60) for _ in range(rng.randint(0, 4))}) for i in range(25)}
        found = linked_labels([np.array(sorted(s), dtype=np.uint64) for s in sets.values()], np.arange(25), 75)
        assert dict(enumerate(found.tolist())) == _components(sets, 75)


@pytest.mark.parametrize("block", [2000, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 90))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "two words"), (4, "Two  WORDS"), (5, "É two"), (6, "é two")]
    for i in range(7, 120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", component_id string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    assert found == {i: (len(sets[i]), c) for i, c in _components(sets, 75).items()}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert len(ngram_hashes("a " * 100_000, 5)) == 1


def test_automaton_equals_a_search_for_every_window():
    rng = random.Random(3)
    for _ in range(200):
        items = [(str(i), [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 7))]) for i in range(5)]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        automaton = SuffixAutomaton(items, 4)
        ids = np.array([automaton.vocabulary.get(w, -1) for w in text])
        hit, found = set(), set()
        for start, end in automaton.possible_runs(ids):
            for a, b, names in automaton.matches(ids[start:end].tolist()):
                hit.update(range(start + a, start + b))
                found |= names
        expected, names = set(), set()
        for name, words in items:
            for k in range(max(1, len(words) - 3)) if words else ():
                window = words[k:k + 4]
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        expected.update(range(at, at + len(window)))
                        names.add(name)
        assert (hit, found) == (expected, names)


def test_passages_are_found_and_removed(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(7, passage + " eleven"), (8, "short item"), (9, None), (None, "nameless")], "item_id long, text string")
    long = "filler " * 30_000
    docs = spark.createDataFrame(
        [(1, f"Before it, ONE-two {passage[8:]}! After it come more words, éa and so on, up to the end."), (2, None), (3, ""),
         (4, "clean text"), (5, "a short item"), (6, long + passage), (6, long + passage)], DOCS).withColumn("n_hit", F.lit("old"))
    found = benchmark_passages(docs, items)
    rows = {r["doc_id"]: (r["n_hit"], r["hit_items"]) for r in found.collect()}
    assert rows == {1: (10, ["7"]), 2: (0, []), 3: (0, []), 4: (0, []), 5: (2, ["8"]), 6: (10, ["7"])}
    left = {r["doc_id"]: r["text"] for r in remove_passages(found).collect()}
    assert left[1] == "Before it, ! After it come more words, éa and so on, up to the end."
    assert 5 not in left and left[2] is None and left[4] == "clean text" and left[6] == long
    assert benchmark_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert words_of("A_b É2") == [b"a", b"b", "É2".encode()]


def test_boundaries_pad_least():
    from itertools import combinations

    rng = np.random.default_rng(4)
    for _ in range(100):
        lengths = np.sort(rng.choice(50, rng.integers(1, 8), replace=False) + 1)
        counts, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))
        cost = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
        best = min(cost([*inner, lengths[-1]]) for k in range(buckets) for inner in combinations(lengths[:-1], k))
        ends = best_boundaries(lengths, counts, buckets)
        assert len(ends) <= buckets and cost(ends) == best


def test_every_document_is_packed_within_the_budget(spark):
    rows = [(i, (i * 37) % 900) for i in range(500)] + [(500, None), (501, 0), (502, 50_000), (3, 5), (3, 5)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, n_tokens long, batch_id string")
    packed = pack_documents(docs, tokens_per_batch=4_000).toPandas()
    assert len(packed) == len(rows)
    assert (packed.n_tokens.fillna(0) <= packed.padded_length).all()
    batches = packed.groupby("batch_id").agg(size=("doc_id", "size"), length=("padded_length", "first"), last=("batch_slot", "max"))
    assert ((batches["size"] * batches.length <= 4_000) | (batches["size"] == 1)).all()
    assert (batches["last"] + 1 == batches["size"]).all()
    assert pack_documents(docs.limit(0)).count() == 0
    clashing = docs.withColumns({"block": F.lit("own"), "offset": F.lit(1), "place": F.lit(2), "batch_id": F.lit("old")})
    packed = pack_documents(clashing.repartition(5), tokens_per_batch=4_000).toPandas()
    assert set(packed.block) == {"own"} and set(packed.offset) == {1} and "old" not in set(packed.batch_id)
    assert not packed.duplicated(["batch_id", "batch_slot"]).any()


def test_rollup_equals_a_recount_after_changes(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    schema = "text string, source string, lang string, _change_type string"
    rollup.commit("1", spark.createDataFrame([("one two", "a", "en"), ("three", "a", "en"), (None, None, "en")], "text string, source string, lang string"))
    changes = spark.createDataFrame([
        ("three", "a", "en", "delete"), ("one two", "a", "en", "update_preimage"), ("one two three four", "b", "en", "update_postimage")], schema)
    assert rollup.commit("2", changes) and not rollup.commit("2", changes)
    assert {(r["source"], r["documents"], r["tokens"]) for r in rollup.totals().collect()} == {(None, 1, 0), ("b", 1, 4)}
    with pytest.raises(Exception, match="unknown kind of change"):
        rollup.commit("3", spark.createDataFrame([("x", "a", "en", "moved")], schema))


def _labelled(spark, bad_words: list[str]):
    """Made-up texts; those with label 1 hold one of `bad_words`."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(800):
        words = [word() for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad_words)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, DOCS + ", label int")


def test_toxicity_on_held_out_texts(spark):
    rows = _labelled(spark, ["blockhead", "nitwit"])
    model = fit_toxicity(rows.select("doc_id", "text"), rows.where("doc_id < 600").select("doc_id", "label"), label_col="label")
    more = spark.createDataFrame([(1000, None), (1001, ""), (1002, "NITWIT!"), (1003, "mira " * 50_000)], DOCS)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(rows.select("doc_id", "text").unionByName(more), model).collect()}
    held_out = rows.where("doc_id >= 600").collect()
    assert np.mean([(scores[r["doc_id"]] >= 0.3) == r["label"] for r in held_out]) > 0.97
    assert scores[1000] == scores[1001] < 0.3 and scores[1002] > scores[1001] and scores[1003] < 0.3
    nothing = fit_toxicity(rows, rows.limit(0), label_col="label")
    assert {r["score"] for r in score_toxicity(more, nothing).collect()} == {0.5}


def test_quality_on_held_out_texts(spark):
    rows = _labelled(spark, ["x"]).withColumn(
        "text", F.when(F.col("label") == 0, F.regexp_replace("text", " ", " |% ")).otherwise(F.col("text")))
    model = fit_quality(rows.select("doc_id", "text"), rows.where("doc_id < 600"), label_col="label")
    assert model.rules
    more = spark.createDataFrame([(1000, None), (1001, ""), (1002, "word " * 100_000)], DOCS)
    scored = score_quality(rows.select("doc_id", "text").unionByName(more), model)
    scores = {r["doc_id"]: r["quality_score"] for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "quality_score"]
    assert np.mean([(scores[r["doc_id"]] >= 0.7) == r["label"] for r in rows.where("doc_id >= 600").collect()]) > 0.97
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values())
    assert {r["quality_score"] for r in score_quality(more, fit_quality(rows, rows.limit(0), label_col="label")).collect()} == {0.5}


def test_license_notices(spark):
    docs = spark.createDataFrame([
        (1, "Text.\nLicensed under the Apache License, Version 2.0.\nMore text."), (2, "licensed under CC  BY-NC 4.0"),
        (3, "A driving license costs money."), (4, None), (5, ""), (6, "Licensed under CC BY-NC 3.0."),
        (7, "word " * 50_000 + "\nReleased under the MIT License.")], DOCS)
    found = {(r["doc_id"], r["license"]) for r in license_notices(docs).collect()}
    assert found == {(1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (7, "MIT")}
    assert license_notices(docs.limit(0)).count() == 0


def test_every_notice_of_a_long_line_is_found(spark):
    # Made-up text: the long wordings, each with a word changed, beside a short notice.
    near = " ".join(wording.replace(" the ", " any ").replace(" and ", " or ") for _, wording in TEMPLATES if len(wording) > 100)
    docs = spark.createDataFrame([(1, f"{near} All rights reserved. {near}")], DOCS)
    assert [r["license"] for r in license_notices(docs).collect()] == ["LicenseRef-proprietary"]


@pytest.mark.parametrize("width, sign", [(72, ""), (60, " * "), (20, "# ")])
def test_wrapped_notices_are_found(spark, width, sign):
    wrapped = ["Code.\n\n" + textwrap.indent(textwrap.fill("Some words. " + wording, width), sign) + "\n\nMore." for _, wording in TEMPLATES]
    found = license_notices(spark.createDataFrame(list(enumerate(wrapped)), DOCS)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, license_id) for i, (license_id, _) in enumerate(TEMPLATES)]

"""License wordings with changed words, token counts of long runs, and pseudonyms of every date; all rows are made up."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from flowlab.llm.licenses import ALLOWED, CUE, TEMPLATES, differences, license_notices, notices_in
from flowlab.llm.pseudonyms import pseudonymize
from flowlab.llm.shingle_join import near_duplicates
from flowlab.llm.tokens import _encodings, count_tokens, default_vocabulary

MIT = next(i for i, (name, wording) in enumerate(TEMPLATES) if name == "MIT" and len(wording) > 100)


def test_every_wording_has_more_cues_than_words_may_differ():
    assert all(len(CUE.findall(wording)) > allowed for (_, wording), allowed in zip(TEMPLATES, ALLOWED))


def test_notice_with_changed_words_is_reported_with_them(spark):
    changed = TEMPLATES[MIT][1].replace("free of charge", "free of any charge").replace("associated", "related")
    docs = spark.createDataFrame([(1, f"{'word ' * 500}{changed}{' word' * 500}"), (2, changed.replace("without limitation", "")
                                  .replace("to deal in", "to trade with")), (3, None)], "doc_id long, text string")
    rows = license_notices(docs).collect()
    assert [(r["doc_id"], r["license"]) for r in rows] == [(1, "MIT")]
    assert sorted(rows[0]["differences"].split()) == ["+any", "+related", "-associated"]
    assert rows[0]["notice"].startswith("Permission is") and rows[0]["notice"].endswith("following conditions")
    assert rows[0]["saved_percent"] > 50


@pytest.mark.parametrize("old, new", [("GNU General", "GNU Lesser General"), ("version 3", "version 2"), ("you can", "you can not")])
def test_changed_words_that_make_another_license(old, new):
    wording = next(w for name, w in TEMPLATES if name == "GPL-3.0-or-later")
    assert notices_in(wording) and old in wording and not notices_in(wording.replace(old, new))


def test_differences_are_no_more_than_the_changes_made():
    known = [word.strip('.,:"()').lower() for word in TEMPLATES[MIT][1].replace("/", " ").split()]
    rng = random.Random(8)
    for _ in range(30):
        words, made = list(known), rng.randrange(4)
        for place in rng.sample(range(1, len(known) - 1), made):
            words[place] = "other"
        start, end, changes = differences(MIT, ("before", "it", *words, "after"))
        assert (start, end) == (2, 2 + len(words)) and len(changes) == 2 * made


def test_tokens_of_long_runs():
    path = default_vocabulary()
    plain = lambda text: len(_encodings(path)[0].encode_ordinary(text))
    for run in (" " * 150_000, "\n" * 120_001, "  " * 60_000, "ab" * 60_000):
        for text in (run, f"one two{run}three four", f"{run}9{run}", f"a, {run}, b"):
            assert count_tokens(text, path) == plain(text)
    assert count_tokens("a" + " " * 3_000_000 + "b", path) > 1000
    assert count_tokens(None, path) == count_tokens("", path) == 0


def test_different_dates_get_different_pseudonyms(spark):
    days = [date(1800, 1, 1) + timedelta(days=n) for n in [*range(1500), *range(80_000, 81_500), *range(144_597, 146_097)]]
    values = sorted({d.strftime("%d/%m/") + str(d.year) for d in days} | {d.strftime("%m/%d/") + str(d.year) for d in days})
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    found = pseudonymize(docs, "key").agg(F.count_distinct("text"), F.min("n_pseudonyms"), F.min(F.length("text"))).first()
    # A pseudonym can be the value itself, as in any permutation.
    assert found[0] == len(values) and found[2] == 10
    assert pseudonymize(docs, "key").where("n_pseudonyms = 0").count() < 5


def test_different_texts_with_one_id_stay_apart(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (1, text("b")), (2, text("a") + " more"), (3, text("b") + " more"), (4, text("c"))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [
        (1, 56, 1), (1, 56, 1), (2, 57, 1), (3, 57, 1), (4, 56, 4)]

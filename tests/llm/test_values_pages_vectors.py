"""Pseudonyms, page texts, vector links and the corpus pipeline, on small made-up rows."""

import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import pivot_index
from flowlab.llm.components import connected_components
from flowlab.llm.main_text import extract_main_text, main_text
from flowlab.llm.pivot_index import near_duplicate_vectors
from flowlab.llm.pseudonyms import permuted, pseudonymize
from flowlab.llm.shingle_join import near_duplicates

DOCS = "doc_id long, text string"


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_permutation_hits_every_pair_once(spark):
    pairs = spark.range(7 * 11).select(permuted(F.floor(F.col("id") / 11), F.col("id") % 11, 7, 11, "test", "key").alias("p"))
    assert sorted((r["p"]["l"], r["p"]["r"]) for r in pairs.collect()) == [(a, b) for a in range(7) for b in range(11)]


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal data.
    values = {
        "4111111111111111": r"\d{16}", "4012-8888-8888-1881": r"\d{4}-\d{4}-\d{4}-\d{4}", "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "123-45-6789": r"\d{3}-\d{2}-\d{4}", "97.51.17.173": r"\d+\.\d+\.\d+\.\d+", "2024-02-29": r"\d{4}-\d\d-\d\d",
        "31/12/1999": r"\d\d/\d\d/\d{4}", "ré.30@mail1.example.com": r"[\w.]+@[\w.]+", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B": r"[0-9A-F]{40}",
    }
    ordinary = "4111111111111112 300.1.1.1 000-12-3456 2023-02-30 version 3.14 in 1999"
    docs = spark.createDataFrame(
        [(i, f"{v} twice: {v}.") for i, v in enumerate(values)] + [(90, ordinary), (91, None), (92, ""), (93, "no data " * 50_000 + "97.51.17.173")],
        DOCS).withColumn("n_pseudonyms", F.lit("old"))
    rows = {r["doc_id"]: r for r in pseudonymize(docs, "key").collect()}
    for i, (value, form) in enumerate(values.items()):
        new = re.fullmatch(rf"({form}) twice: \1\.", rows[i]["text"])
        assert new and new[1] != value and rows[i]["n_pseudonyms"] == 2
        if i < 2:
            assert _luhn(re.sub(r"\D", "", new[1]))
    assert (rows[90]["text"], rows[90]["n_pseudonyms"]) == (ordinary, 0)
    assert (rows[91]["text"], rows[91]["n_pseudonyms"], rows[92]["text"]) == (None, 0, "")
    assert rows[93]["text"].endswith(rows[4]["text"].split()[0])
    assert pseudonymize(docs, "other key").where("doc_id = 0").first()["text"] != rows[0]["text"]


def test_international_phone_numbers(spark):
    # Invented phone numbers.
    values = ["+12125551234", "+44 20 7946 0958", "+49 30 901820", "+33 1 42 68 53 00", "+33 1.42.68.53.00", "+44 (0)20 7946 0958", "+358 9 1234567",
              "+1 (017) 555-7713"]
    after = " 190.137.223.204"
    ordinary = "1+12345678 +1234567 +1234567890123456 a+b"
    docs = spark.createDataFrame([*enumerate(v + end for v in values for end in (".", after)), (90, ordinary), (91, "+1 212 555 1234")], DOCS)
    rows = {r["doc_id"]: r for r in pseudonymize(docs, "key").collect()}
    for i, value in enumerate(values):
        code = re.match(r"\+(1|44|49|33|358)", value)[0]
        new = rows[2 * i]["text"][:-1]
        assert new != value and new.startswith(code) and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
        assert rows[2 * i + 1]["text"].startswith(new + " ") and after not in rows[2 * i + 1]["text"]
        assert (rows[2 * i]["n_pseudonyms"], rows[2 * i + 1]["n_pseudonyms"]) == (1, 2)
    assert rows[90]["text"] == ordinary
    assert re.sub(r"\D", "", rows[91]["text"]) == re.sub(r"\D", "", rows[0]["text"])


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
      <script>var t="</p>";</script><div class="cookie-notice">We use cookies, as all do.</div>
      <article><h1>Heading</h1><p>First &amp; <b>bold</b>
      text, with more words.<p>Second one.</p><ul><li>A point<li>Another</ul></article>
      <div class="comments"><p>I, too, have something to say about this, and it is long.</p></div><footer>&copy; x</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>Menu</nav>"), (5, page[:page.index("Second one") + 6]), (6, "<p>" + "word, " * 50_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, html string, text string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert texts[1] == "Heading\nFirst & bold text, with more words.\nSecond one.\nA point\nAnother"
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[5] == "Heading\nFirst & bold text, with more words.\nSecond"
    assert len(texts[6]) == 6 * 50_000 - 1


def test_main_text_keeps_title_and_lead():
    long = "A long sentence, with commas, and a stop. " * 20
    for body in (f"<div><p>{long}</p><p>{long}</p></div>", f"<ul><li>{long}<li>{long}</ul>", f"<blockquote><p>{long}</p></blockquote>"):
        for holder in ("article", "main", "div"):
            text = main_text(f"<body><nav>Menu</nav><{holder}><h1>Title</h1><p>Lead.</p>{body}</{holder}><footer>End</footer></body>")
            assert text.startswith("Title\nLead.\nA long") and text.endswith("stop.")


def test_main_text_inside_wrappers_named_like_surroundings():
    text = "A long sentence, with commas, and a stop. " * 5
    around = f'<div class="widget">Short.</div><div class="comments-area"><p>{text * 3}</p></div><div class="site-footer">End.</div>'
    for wrapper in ('div class="no-sidebar"', 'div id="page" class="has-sidebar"', 'div class="elementor-widget"', 'div class="right-sidebar"', "form"):
        page = f"<body><{wrapper}><h1>Title</h1><p>{text}</p>{around}</{wrapper.split()[0]}></body>"
        assert main_text(page) == "Title\n" + text.strip()


@pytest.mark.parametrize("page, rest", [
    ("<article><h1>T</h1><p>{0}</p><p>{0}</p></article><article><h2>Buy</h2><p>Cheap, good, new things.</p></article>", "T|{0}|{0}"),
    ("<div><h1>T</h1><p>{0}</p><p>{0}</p></div><div><p>Cheap, good, new things.</p></div>", "T|{0}|{0}"),
    ("<article><h1><a href=x>T</a></h1><p>{0}</p><ul><li><a href=1>Source one</a><li><a href=2>Two</a></ul></article>", "T|{0}|Source one|Two"),
    ("<main><h1>T</h1><article><p>{0}</p><ul><li><a href=1>One</a></ul></article><article><p>Cheap, good things.</p></article></main>", "T|{0}|One"),
    ("<article><p>{0} So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "{0} So x=2 holds."),
    ("<article><table><tr><td><p>{0}<td>Two<tr><td>Three</table></article>", "{0}|Two|Three"),
])
def test_main_text_drops_other_articles_and_nothing_else(page, rest):
    long = ("A long sentence, with commas, and a stop. " * 8).strip()
    assert main_text(f"<body><nav>Menu</nav>{page.format(long)}</body>") == rest.format(long).replace("|", "\n")


def test_deep_pages_take_time_in_proportion_to_their_length():
    for part in ("<div>", "<div class=widget>text, more", "<main></main><div>", "<ul><li>"):
        start = time.process_time()
        assert main_text(part * 50_000 + "<p>last, word.")
        assert time.process_time() - start < 20


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(150, 24))
    vectors = [centres[rng.integers(150)] + rng.normal(size=24) * 0.05 for _ in range(600)]
    vectors += [vectors[0]] * 5
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, [float("nan")] * 24, 1), (1003, [None] * 24, 1), (1004, vectors[0].tolist(), None),
           (1005, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(605)[:, None] % 2 == np.arange(605) % 2)
    links = near.sum(axis=1) - 1
    counted = np.array([found[i]["n_links"] for i in range(605)])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum()
    for i, _, _ in odd:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vector_links_where_all_vectors_point_one_way(spark):
    rng = np.random.default_rng(7)
    shared = np.full(24, 1.0)
    centres = shared + rng.normal(size=(100, 24)) * 0.4
    cone = [centres[i % 100] + rng.normal(size=24) * 0.05 for i in range(400)]
    copies = [shared + rng.normal(size=24) * 0.08 for _ in range(300)]
    for vectors in (cone, copies, copies[:2], [np.array([1.0]), np.array([2.0])]):
        table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
        unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.98).sum() - len(vectors)
        found = near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0]
        assert links > 0 and 0.99 * links <= found <= links


def test_long_lists_are_split_without_losing_a_link(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[i % 12 if i % 3 else 0] + rng.normal(size=16) * 0.06 for i in range(700)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    whole = sorted(near_duplicate_vectors(table).collect())
    assert sum(r["n_links"] for r in whole) > 10_000
    monkeypatch.setattr(pivot_index, "BLOCK", 25)
    monkeypatch.setattr(pivot_index, "MOST_PIVOTS", 128)
    for pieces in (1, 1000):
        monkeypatch.setattr(pivot_index, "MOST_PIECES", pieces)
        assert sorted(near_duplicate_vectors(table).collect()) == whole


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    rows = {r["id"]: r["component"] for r in found.collect()}
    assert rows == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)}


def test_pipeline_applies_every_stage(spark, tmp_path):
    import corpus_pipeline

    prose = lambda k: " ".join(f"word{(i * k) % 97}" for i in range(60))
    passage = "these ten words stand in an item of the benchmark"
    docs = [(i, prose(i + 2), "en", "s", 0) for i in range(40)] + [
        (50, prose(3), "en", "s", 0), (51, "$$ || %% " * 40, "en", "s", 0), (52, prose(60) + " " + passage + " call 212-555-1234", "en", "s", 0)]
    docs += [(100 + i, "$$ || %% " * (5 + i), "en", "s", 0) for i in range(40)]
    labels = [(d[0], int("$" not in d[1]), 0) for d in docs]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [(1, passage)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(40), 52}
    assert passage not in out[52]["text"] and "212-555-1234" not in out[52]["text"]
    assert out[52]["n_chars"] == len(out[52]["text"]) and out[0]["text"] == prose(2)


def test_documents_without_an_id_and_rows_loaded_twice(spark):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "other words"), (None, "no id"), (None, "no id"), (None, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r["doc_id"] is None and r["component_id"] is None for r in found) == 3
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (3, "other words"), (None, "no id"), (None, None), (4, None), (5, "")], key=str)


def test_many_pivots_are_chosen_in_little_memory(spark):
    parts = F.transform(F.sequence(F.lit(1), F.lit(16)), lambda i: F.xxhash64("id", i) / 2.0**63)
    vectors = spark.range(8000).withColumn("vector", parts)
    tracemalloc.start()
    try:
        _, pivots = pivot_index.choose_pivots(vectors, 1000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pivots.shape == (1000, 16)
    # All vectors against all pivots at once would take 64 MB, and as much again for their order.
    assert peak < 40e6

"""Learned operators: exact parts against direct counts, the rest on held-out rows."""

from __future__ import annotations

import html
import math
import re
import string
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunelog.llm import language_model
from tunelog.llm.language_mix import document_languages
from tunelog.llm.language_model import text_scores
from tunelog.llm.main_text import main_texts, page_vectors
from tunelog.llm.page_blocks import Block, blocks
from tunelog.llm.sampling import check_sample, share
from tunelog.llm.toxicity import toxicity_scores, without_toxic

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, data_root, name):
    return spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))


def test_base_scores_equal_direct_counts_and_the_model_beats_them(spark, data_root, odd_docs):
    docs = table(spark, data_root, "documents").select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 10**6, "text"))
    tokens = {r[0]: [*re.findall("[^\x20\x09-\x0d]+", (r[1] or "").translate(LOWER)), None] for r in docs.collect()}
    counts = Counter(w for i, x in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in x)
    size = counts.total() + len(counts) + 1
    rows = text_scores(docs).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / size) for w in words), rel_tol=1e-9)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_context_is_learned_from_all_training_texts(spark, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 60)
    # Made-up texts in which the second word follows from the first; each pair is rare in any 60 of them.
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('left', id % 40, ' right', id % 40) AS text")
    held = text_scores(docs).where("held_out").collect()
    assert sum(r["score"] - r["base_score"] for r in held) > len(held)
    assert text_scores(no_docs).count() == 0


def test_scores_depend_on_texts_and_not_on_how_documents_are_numbered(spark):
    """The same made-up texts under other ids, with as many of each text learned from."""
    numbers = [i for i in range(40_000) if zlib.crc32(str(i).encode()) % 7 != 2]
    texts = [f"w{i % 50} w{i * 7 % 50} v{i * i % 300} w{i * 3 % 50}" for i in range(6000)]
    found = []
    for ids in (numbers[:6000], numbers[-6000:]):
        docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
        scores = {r["doc_id"]: r["score"] for r in text_scores(docs).collect()}
        found.append([scores[i] for i in ids])
    assert all(math.isclose(a, b, rel_tol=1e-4) for a, b in zip(*found, strict=True))


def test_toxic_texts_are_found_and_clean_ones_stay(spark, data_root, odd_docs, no_docs):
    docs, labels = (table(spark, data_root, x) for x in ("documents", "labels"))
    rows = toxicity_scores(docs, labels).join(labels, "doc_id").where("lang is null or true" if "lang" in labels.columns else "true").collect()
    held = [r for r in rows if r["held_out"]]
    clean = [r for r in held if r["toxic"] == 0]
    assert sum(r["predicted"] for r in clean) <= 0.02 * len(clean)
    assert sum(r["predicted"] for r in held if r["toxic"]) >= 0.5 * sum(r["toxic"] for r in held)
    assert toxicity_scores(odd_docs, labels.where("false")).where("score = 0").count() == odd_docs.count()
    assert without_toxic(odd_docs, labels.where("false")).columns == odd_docs.columns
    assert toxicity_scores(no_docs, labels).count() == 0


def test_samples_of_huge_tables_are_not_empty():
    for rows in (10**3, 10**9, 10**10, 10**14):
        assert min(rows, 300) * 0.99 < rows * share(rows, 300) / 2**62 < min(rows, 300) * 1.01
    check_sample(0, 0, 300)
    with pytest.raises(ValueError):
        check_sample(0, 10**10, 300)


def test_languages_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    docs = table(spark, data_root, "documents")
    rows = document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    odd = {r["doc_id"]: r["lang_pred"] for r in document_languages(odd_docs).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] == "en"
    assert document_languages(no_docs).count() == 0


def test_a_short_foreign_passage_in_a_long_text_is_found(spark, data_root):
    docs = table(spark, data_root, "documents").select("doc_id", "text", "lang")
    words = {x: " ".join(r["text"] for r in docs.where((F.col("lang") == x) & F.col("text").isNotNull()).orderBy("doc_id").limit(60).collect()).split() for x in ("de", "en")}
    # A made-up text: 200 English words after 15,000 German ones; and the German ones alone.
    german = " ".join(words["de"][:15_000])
    made = spark.createDataFrame([(-1, german + " " + " ".join(words["en"][:200]), None), (-2, german, None)], docs.schema)
    found = {r["doc_id"]: r["languages"] for r in document_languages(docs.union(made)).where("doc_id < 0").collect()}
    assert found == {-1: ["de", "en"], -2: ["de"]}


def test_all_words_of_a_block_count():
    early, late = (page_vectors([Block(("p",), "word " * 200 + end, 0.0)]) for end in ("other", "thing"))
    assert (early != late).any()


@pytest.mark.parametrize("part", ["<div ", "<div class=a>", "<p>x", '<a href="', "</b", "<li><a>"])
def test_a_megabyte_of_unclosed_tags_takes_seconds(part):
    start = time.process_time()
    found = blocks(part * (1_000_000 // len(part)) + "<p>end")
    assert time.process_time() - start < 20 and found[-1].text.endswith("end")


def test_attributes_and_nesting_are_read():
    page = "<div class='a b'><p title=\"x > y <b>\">One <b>two</b><p>Three</div>Four<a href=x>five</a>"
    assert [(set(b.path), b.path[-1:], b.text) for b in blocks(page)] == [
        ({"div", "a", "b", "p"}, ("p",), "One two"), ({"div", "a", "b", "p"}, ("p",), "Three"), (set(), (), "Fourfive"),
    ]


def test_main_text_is_the_article(spark, data_root):
    pages = table(spark, data_root, "pages")
    # A made-up page without telling elements, and pages without any text.
    plain = "<body><div class=menu><a href=x>Home</a></div><div class='post-body'><p>A long&nbsp;story &amp; more<p>that goes on.</div><div class=comments><p>Nice!</div>"
    extra = spark.createDataFrame([(-1, "u", plain), (-2, None, None), (-3, "u", "<script>x"), (-4, "u", "")], pages.schema)
    rows = {r["page_id"]: r for r in main_texts(pages.union(extra)).collect()}
    assert rows[-1]["text"] == "A long story & more that goes on."
    assert [rows[i]["text"] for i in (-2, -3, -4)] == ["", "", ""]
    for page in pages.limit(50).collect():
        article = re.search("<article>(.*?)</article>", page["html"], re.S)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", re.sub("<(aside|nav|form|script|style).*?</\\1>", " ", article, flags=re.S)))
        assert "".join(rows[page["page_id"]]["text"].split()) == "".join(words.split())
    assert main_texts(pages.where("false")).count() == 0

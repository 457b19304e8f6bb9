"""Rearranged texts against slicing in Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tunelog.llm.fill_middle import fill_in_middle, restored


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    before, middle, after = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{after}<P>{before}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{before}<S>{after}<M>{middle}"


def test_rearranged_texts_equal_slices_and_go_back(spark, odd_docs):
    # Texts made up for the test: line ends, astral characters, parts of marks and of replacement syntax.
    made_up = ["a", "<P", "x<S>y", "😀" * 3000, "a\r\nb \x85c", "$1\\$2 \\Q.*\\E", "<" * 50 + ">", "end<S" * 9, "é" * 1024, "z" * 2048]
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    texts |= {100 + i: made_up[i % len(made_up)] for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    result = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r["doc_id"]: r for r in result.collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: expected(i, text) for i, text in texts.items()}
    assert {i: r["back"] for i, r in rows.items()} == {i: text or "" for i, text in texts.items()}
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_words_as_units(spark):
    docs = spark.createDataFrame([(i, "one two  three four") for i in range(40)], "doc_id long, text string")
    rows = fill_in_middle(docs, unit=r"(?:\s*+\S++)", plain_percent=0).collect()
    assert {r["n"] for r in rows} == {4}
    for r in rows:
        middle = r["output"].split("<M>")[1]
        assert len(middle.split()) == r["middle"] and middle in "one two  three four"


def test_no_documents(no_docs):
    assert fill_in_middle(no_docs).count() == 0

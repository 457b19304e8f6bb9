"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tunelog.llm.repeated_passages import lengths, without_repeated_passages


def kept(texts, width):
    words = {i: re.findall("[^\x20\x09-\x0d]+", text or "") for i, text in texts.items()}
    windows = {i: [tuple(w[k : k + width]) for k in range(len(w) - width + 1)] for i, w in words.items()}
    counts = Counter(window for found in windows.values() for window in found)
    out = {}
    for i, w in words.items():
        gone = {k + j for k, window in enumerate(windows[i]) if counts[window] > 1 for j in range(width)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.fixture()
def shared_passages(spark):
    """Made-up texts that share passages of about the width, some in other letters or twice in one text."""
    pick = random.Random(11)
    def word():
        return f"w{pick.randrange(3000)}"

    passages = [[word() for _ in range(n)] for n in (33, 34, 35, 36, 52, 70, 200)]
    texts = {}
    for i in range(80):
        parts = [[word() for _ in range(pick.randrange(60))] for _ in range(3)]
        parts[1:1] = [pick.choice(passages)]
        if i % 9 == 0:
            parts.append(parts[1])
        if i % 7 == 0:
            parts[1] = [w.upper() for w in parts[1]]
        texts[i] = "\t\n".join("  ".join(p) for p in parts)
    texts[80] = texts[81] = texts[5]
    return texts


@pytest.mark.parametrize(("width", "shortest"), [(35, 16), (35, 4), (7, 16), (80, 16)])
def test_kept_words_equal_brute_force(spark, shared_passages, odd_docs, width, shortest):
    texts = shared_passages | {1000 + r["doc_id"]: r["text"] for r in odd_docs.collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: tuple(r)[1:] for r in without_repeated_passages(docs, width, shortest).collect()}
    assert rows == kept(texts, width)


def test_lengths_at_most_double():
    assert lengths(35) == [18, 35] and lengths(35, 4) == [5, 9, 18, 35] and lengths(7) == [7]


def test_no_documents_and_no_ids(spark, no_docs):
    assert without_repeated_passages(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b " * 40), (None, "a b " * 40)], "doc_id long, text string")
    assert [r["n_removed"] for r in without_repeated_passages(docs).collect()] == [0, 0]

"""Piece codec round trips, vector links against brute force, and mixing rates."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from tunelog.llm.piece_codec import BYTE_COST, MARK, Pieces, best_cuts, decode, default_model, encode, encode_texts, long_cuts
from tunelog.llm.source_mix import mixing_rates, with_members, word_buckets
from tunelog.llm.vector_links import filters_of, near_duplicate_vectors


def test_every_text_is_read_back(odd_docs, no_docs):
    rows = encode_texts(odd_docs, default_model()).join(odd_docs, "doc_id").collect()
    assert len(rows) == odd_docs.count() and all(r["decoded"] == r["text"] for r in rows)
    assert encode_texts(no_docs, default_model()).count() == 0


def test_long_words_are_cut_as_well_as_short_ones():
    """Cuts may differ where two are equally good."""
    pieces = Pieces(default_model())
    scores = dict(zip(pieces.ids.tolist(), pieces.scores.tolist(), strict=True))
    words = sorted({"then", "▁then", "日本語のテキスト", "Donaudampfschiff" * 9, "https://example.test/a?b=c&d=é", "😀" * 50, "a" * 70})
    results = []
    for ids, sizes in (best_cuts(words, pieces), long_cuts(words, pieces)):
        cuts = np.split(ids, np.cumsum(sizes)[:-1])
        assert [decode(x, pieces) for x in cuts] == words
        results.append([sum(scores.get(i, -BYTE_COST) for i in x.tolist()) for x in cuts])
    assert np.allclose(*results, atol=1e-3)


def test_text_without_spaces_takes_seconds():
    pieces, pick = Pieces(default_model()), np.random.default_rng(1)
    text = "".join(chr(0x4E00 + x) for x in pick.integers(0, 3000, 200_000))
    start = time.process_time()
    ids = encode([text, "a b"], pieces)
    assert time.process_time() - start < 10 and [decode(x, pieces) for x in ids] == [text, "a b"]


def test_cuts_have_the_best_score():
    pieces = Pieces(default_model())
    scores = {pieces.names[i]: s for i, s in zip(pieces.ids, pieces.scores, strict=True)}
    words = sorted({"", "then", "thence", "the", "unbelievable", "Donaudampfschiff", "a" * 30})
    ids, sizes = best_cuts(words, pieces)
    for word, cut in zip(words, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        marked, best = MARK + word, [0.0]
        for end in range(1, len(marked) + 1):
            options = [best[start] + scores.get(marked[start:end], -np.inf) for start in range(end)]
            best.append(max(*options, best[-1] - BYTE_COST * len(marked[end - 1].encode())))
        assert abs(sum(scores[pieces.names[i]] for i in cut) - best[-1]) < 1e-6


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    base = np.repeat(random.standard_normal((30, 64)), 4, axis=0)
    vectors = base + random.standard_normal(base.shape) * np.tile([0, 0, 0.05, 0.2], 30)[:, None]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 64, 0), (903, [float("nan")] * 64, 0), (904, [None] + [1.0] * 63, 0), (905, [1.0, 2.0], 0)]
    schema = "vec_id long, embedding array<double>, key int"
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i]["n_links"] for i in range(len(rows))] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_expected_tokens_meet_the_weights(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    weights = {"src0": 1.0, "src1": 2.0, "src2": 1.0}
    rows = mixing_rates(docs.where("source in ('src0', 'src1', 'src2')"), weights).collect()
    totals = {k: sum(r["rate"] * r["n_tokens"] for r in rows if r["source"] == k) for k in weights}
    assert all(r["rate"] >= 0 for r in rows)
    assert abs(totals["src1"] / sum(totals.values()) - 0.5) < 0.03
    assert mixing_rates(odd_docs).count() == odd_docs.count() and mixing_rates(no_docs).count() == 0


def test_words_tell_sources_apart_and_change_the_rates(spark):
    """Made-up sources about the sea and about law; some documents of the first hold texts of the second."""
    pick = random.Random(3)
    sea, law = ("wave reef tide harbour sail anchor gull".split(), "court statute appeal clause verdict jury writ".split())
    text = lambda words: " ".join(pick.choices([*words, "the", "and"], k=40))
    rows = [(i, text(sea), "sea") for i in range(300)] + [(i, text(law), "law") for i in range(300, 400)]
    misfiled, unnamed = range(400, 420), range(420, 440)
    rows += [(i, text(law), "sea") for i in misfiled] + [(i, text(law), None) for i in unnamed] + [(440, None, None), (441, "", "sea")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in mixing_rates(docs, {"sea": 1.0, "law": 1.0}, budget=0.6).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["n_tokens"] == len(re.findall("[^\x20\x09-\x0d]+", x or "")) for i, x, _ in rows)
    members = {r["doc_id"]: r["members"] for r in with_members(word_buckets(docs), {"sea": 12800.0, "law": 4000.0}).collect()}
    assert all(members[i][0] > 0.9 for i in range(300)) and all(members[i][1] > 0.9 for i in (*range(300, 400), *misfiled, *unnamed))
    thinned = max(found[i]["rate"] for i in range(300))
    assert min(found[i]["rate"] for i in (*misfiled, *unnamed)) > thinned + 0.2


def test_a_small_source_is_kept_whole_and_does_not_shrink_the_others(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text", "source")
    # A made-up source of five documents.
    small = docs.orderBy("doc_id").limit(5).selectExpr("doc_id + 1000000 AS doc_id", "text", "'small' AS source")
    for weights in (None, {"src0": 1.0, "src1": 1.0, "src2": 1.0, "small": 1.0}):
        chosen = docs if weights is None else docs.where("source in ('src0', 'src1', 'src2')")
        rows = mixing_rates(chosen.union(small), weights).collect()
        assert all(r["kept"] for r in rows if r["source"] == "small")
        assert sum(r["n_tokens"] for r in rows if r["kept"]) > 0.8 * sum(r["n_tokens"] for r in rows)


def test_every_source_reaches_its_weight_however_small_it_is(spark):
    """A made-up corpus of which one source holds nine tenths."""
    pick = random.Random(5)
    words = {"web": "click page link menu login".split(), "books": "chapter prose verse author plot".split()}
    rows = [(i, " ".join(pick.choices(words[k], k=30)), k) for i in range(4000) for k in ["books" if i % 10 == 0 else "web"]]
    found = mixing_rates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    drawn = {k: sum(r["copies"] * r["n_tokens"] for r in found if r["source"] == k) for k in words}
    assert abs(drawn["books"] / sum(drawn.values()) - 0.25) < 0.02
    assert all(r["kept"] == (r["copies"] > 0) for r in found) and all(r["kept"] for r in found if r["source"] == "books")


def test_vectors_at_the_threshold_share_a_filter():
    random = np.random.default_rng(6)
    a, b = random.standard_normal((2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = [len(np.intersect1d(x, y)) > 0 for x, y in zip(filters_of(a), filters_of(b), strict=True)]
    assert np.mean(met) >= 0.98

"""Groups of equal and of similar texts against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tunelog.llm.exact_dedup import equal_texts
from tunelog.llm.groups import components
from tunelog.llm.ngram_join import SUBTREE, deal_apart, deal_blocks, similar_documents, subtree_links

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def grouped(texts):
    sets = {i: shingles(x) for i, x in texts.items()}
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.fixture()
def edited(spark):
    """Made-up texts and copies of them with a few words changed, some near the threshold."""
    pick = random.Random(4)
    texts = {}
    for base in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(pick.choice((5, 6, 8, 9, 12, 40, 200)))]
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[pick.randrange(len(words))] = f"x{pick.randrange(9)}"
            texts[base * 8 + copy] = " ".join(changed)
    return texts


def test_similar_documents_equal_brute_force(spark, edited, odd_docs):
    texts = edited | {1000 + r["doc_id"]: r["text"] for r in odd_docs.collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in similar_documents(docs).collect()}
    assert {i: r["component_id"] for i, r in rows.items()} == grouped(texts)
    assert {i: r["n_shingles"] for i, r in rows.items()} == {i: len(shingles(x)) for i, x in texts.items()}


def connected(pairs, members):
    root = {i: i for i in members}
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("seed", range(12))
def test_tree_walk_connects_what_all_pairs_connect(seed):
    random = np.random.default_rng(seed)
    bases = [random.choice(5000, random.choice((1, 4, 8, 30, 120)), replace=False) for _ in range(6)]
    sets = []
    for _ in range(60):
        base = bases[random.integers(6)]
        kept = base[random.random(len(base)) > random.choice((0, 0.1, 0.2))]
        new = random.integers(0, 9000, random.integers(0, 1 + len(base) // 8 + seed % 2))
        members = np.unique(np.concatenate([kept, new])).astype(np.uint64)
        sets.append(members if len(members) else base.astype(np.uint64))
    ids = np.arange(60) + 100
    overlap = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    close = [
        (100 + i, 100 + j) for i, j in combinations(range(60), 2) if 100 * overlap[i][j] >= 75 * (len(sets[i]) + len(sets[j]) - overlap[i][j])
    ]
    links = subtree_links(ids, sets, ids.copy(), 75)
    assert {tuple(sorted(x)) for x in links} <= set(close)
    assert connected(links, ids) == connected(close, ids) and len(links) == 60 - len(set(connected(close, ids).values()))


def test_large_groups_are_dealt_in_step_with_their_size(spark):
    count = 64_000
    one = spark.range(count).selectExpr("id as doc_id", "7L as key", "1L as weight", f"{count}L as members", f"{count}L as load")
    assert deal_blocks(one.withColumn("root", one["doc_id"])).count() < 1.1 * count
    mostly_settled = one.selectExpr("*", "if(doc_id % 100 = 0, doc_id, 1) as root")
    assert deal_apart(mostly_settled).count() < 2 * count


def test_members_of_different_components_meet(spark):
    count = 3 * SUBTREE
    members = spark.range(count).selectExpr(
        "id as doc_id", "7L as key", "1L as weight", f"{count}L as members", f"{count}L as load", "if(id % 2 = 0, id, 1) as root"
    )
    tasks = defaultdict(list)
    for r in deal_apart(members).collect():
        tasks[r["task"]].append(r["doc_id"])
    met = np.eye(count, dtype=bool)
    for ids in tasks.values():
        met[np.ix_(ids, ids)] = True
    met[1::2, 1::2] = True
    assert met.all() and max(map(len, tasks.values())) < 2.5 * SUBTREE


def test_equal_texts_keep_the_largest_id(odd_docs):
    rows = {r["doc_id"]: r for r in equal_texts(odd_docs).collect()}
    keep = {i: r["keep_id"] for i, r in rows.items()}
    assert keep == {1: 2, 2: 2, 3: 3, 4: 5, 5: 5, 6: 7, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}
    assert rows[1]["group_size"] == 2 and rows[5]["kept"] and not rows[4]["kept"]


def test_equal_texts_equal_brute_force(spark, odd_docs):
    """Texts made up for the test: one very frequent, and many with a common beginning longer than the splitters."""
    pick = random.Random(8)
    licence = "Permission is hereby granted, free of charge, to any person obtaining a copy of this text. "
    texts = {i: pick.choice(("Same", "same", "SAME")) for i in range(1000, 2500)}
    texts |= {i: licence + str(pick.randrange(300)) + "É"[: i % 2] for i in range(3000, 3900)}
    texts |= {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(LOWER)].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = equal_texts(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == expected


def test_empty_tables_give_empty_results(no_docs):
    assert similar_documents(no_docs).count() == equal_texts(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    found = {r["member"]: r["root"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90}

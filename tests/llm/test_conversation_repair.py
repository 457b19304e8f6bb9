"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tunelog.llm.conversation_repair import digests, repair

GOOD = re.compile("(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least cost, then least audit, over all ways to edit turns and to insert up to two around each."""
    found = faults(turns)
    best = None
    for edits in product(("K", "U", "A", "D"), repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, found, strict=True)):
            continue
        cost = sum({"K": 0, "D": 2}.get(e, 1) + 5 * (e != "D" and f == "truncated") for e, f in zip(edits, found, strict=True))
        if best and cost > best[0]:
            continue
        for inserted in product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1):
            total = cost + 5 * len("".join(inserted))
            if best and total > best[0]:
                continue
            out, audit = [], ""
            for (role, text), edit, new in zip([*turns, ("", "")], [*edits, ""], inserted, strict=True):
                out += [({"u": "user", "a": "assistant"}[x], "") for x in new]
                audit += "I" * len(new) + {"U": "R", "A": "R"}.get(edit, edit)
                if edit in ("K", "U", "A"):
                    out.append(({"K": role, "U": "user", "A": "assistant"}[edit], text))
            if GOOD.fullmatch("".join(role[:1] or "-" for role, _ in out)):
                best = min(best or (total + 1,), (total, audit, "\n".join(f"{r}:{t}" for r, t in out)))
    return best


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats with blank, repeated and cut turns and odd roles."""
    pick = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why", " ", "", "Ok?\n", "So. "]
    return {i: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 5))] for i in range(150)}


def test_cheapest_repairs_equal_a_full_search(spark, conversations):
    rows = [(i, turn * 2, role, text, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    report, turns = repair(table.repartition(7))
    hashes = {r["conv_id"]: r["sha256"] for r in digests(turns).collect()}
    for r in report.collect():
        given = conversations[r["conv_id"]]
        found, roles = faults(given), "".join(role[:1] or "-" for role, _ in given)
        cost, audit, text = cheapest(given)
        assert (r["cost"], r["audit"]) == (cost, audit), given
        assert hashes.get(r["conv_id"], hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest(), given
        assert [r[x] for x in ("blank", "duplicate", "truncated")] == [found.count(x) for x in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        assert r["gaps"] == len(given) - 1


def test_one_long_conversation_is_cut_into_parts(spark):
    """A chat made up for the test, longer than one batch, with a turn lost in the middle."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(6000) if i != 3001]
        report, turns = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
        found = report.first()
        assert (found["gaps"], found["illegal"], found["cost"], len(found["audit"])) == (1, 1, 2, 5999)
        assert found["audit"].count("D") == 1 and turns.count() == 5998
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_nulls_ties_and_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "assistant", "Yes."), (2, None, "user", None), (2, None, "user", None)]
    report, turns = repair(spark.createDataFrame(rows, schema))
    found = {r["conv_id"]: r for r in report.collect()}
    # Of the two turns numbered 1, the assistant's comes first.
    assert found[None]["audit"] == "DRR" and found[None]["gaps"] == 0
    assert (found[2]["blank"], found[2]["gaps"], found[2]["audit"]) == (2, 0, "DD")
    assert [(r["role"], r["text"]) for r in turns.collect()] == [("user", "Yes."), ("assistant", "Hi.")]
    report, turns = repair(spark.createDataFrame([], schema))
    assert report.count() == turns.count() == 0

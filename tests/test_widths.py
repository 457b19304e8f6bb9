"""Width checks of the history table's text columns."""

from __future__ import annotations

import json

from tunelog.operators.messages import check_widths, enriched_messages
from tunelog.plans.loader import prepare_batch


def rows(spark, song_names):
    values = [None if n is None else json.dumps({"song_name": n, "song_id": "s"}).encode() for n in song_names]
    data = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "partition int, offset long, value binary")


def test_width_rules(spark):
    names = ["é😀" * 50, "x" * 101, "y" * 100 + "   ", "z" * 99 + " ", None]
    checked = {r["offset"]: r for r in check_widths(enriched_messages(rows(spark, names))).collect()}
    assert checked[0]["ok"] and checked[0]["song_name"] == "é😀" * 50
    assert not checked[1]["ok"] and checked[1]["failing"] == ["song_name"]
    assert checked[2]["ok"] and checked[2]["song_name"] == "y" * 100
    assert checked[3]["ok"] and checked[3]["song_name"] == "z" * 99 + " "
    assert checked[4]["ok"] and checked[4]["failing"] == []


def test_failing_columns_are_sorted(spark):
    value = json.dumps({"url": "u" * 201, "song_id": "i" * 26, "playing_type": "tracks"}).encode()
    df = spark.createDataFrame([(0, 0, value)], "partition int, offset long, value binary")
    row = check_widths(enriched_messages(df)).first()
    assert row["failing"] == ["playing_type", "song_id", "url"]


def test_all_null_row_is_stored_with_an_id(spark):
    accepted, refused = prepare_batch(rows(spark, [None, "ok"]), 41)
    got = {r["id"]: r for r in accepted.collect()}
    assert refused.count() == 0
    assert len(got) == 2 and min(got) > 41
    null_row = got[min(got)]
    assert all(null_row[c] is None for c in null_row.asDict() if c != "id")

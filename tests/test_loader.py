"""Batch loads of clean, refused and repeated batches into any folder."""

from __future__ import annotations

import json

import pytest

from tunelog.plans.loader import load_messages
from tunelog.schema import ENVELOPE_SCHEMA


def messages(spark, song_names):
    rows = []
    for offset, name in enumerate(song_names):
        # A made-up play record.
        record = {"song_id": "s", "song_name": name, "timestamp": 1739786400999, "playing_type": "track"}
        rows.append((None, bytearray(json.dumps(record).encode()), "plays", 0, offset, None, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("names,appended,refused", [(["a", "b"], 2, 0), (["x" * 101], 0, 1), (["a", "x" * 101], 1, 1)])
def test_every_message_is_appended_or_refused(spark, scratch, names, appended, refused):
    result = load_messages(spark, messages(spark, names), str(scratch / "hist"), str(scratch / "refused"), "b1")
    assert (result.appended.count(), result.refused.count()) == (appended, refused)


def test_same_batch_twice_keeps_its_ids_in_a_folder_named_like_a_file(spark, scratch):
    path = str(scratch / "x.parquet")
    for _ in range(2):
        result = load_messages(spark, messages(spark, ["a", "b"]), path, str(scratch / "refused"), "b1")
        assert sorted(r["id"] for r in result.appended.collect()) == [1, 2]

"""The JDBC history sink, against an in-memory embedded Derby database."""

from __future__ import annotations

import json

import pytest

from tunelog.plans.loader import prepare_batch
from tunelog.sinks.history import JdbcTarget, append_jdbc, read_jdbc


def messages(spark):
    # Made-up play records, one with nulls and one too wide for the table.
    values = [
        {"song_id": "s1", "timestamp": 1739786400999, "song_name": "Café", "artists_name": ["A"], "artists_id": ["a"]},
        {"song_id": None, "timestamp": None},
        {"song_id": "s3", "timestamp": 1739786400999, "song_name": "x" * 101},
    ]
    rows = [(0, i, json.dumps(v).encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_missing_settings_are_refused():
    with pytest.raises(ValueError):
        JdbcTarget(url=None, table="t", user="u", password=None).validate()


def test_append_to_derby(spark):
    target = JdbcTarget(url="jdbc:derby:memory:tunelog_history;create=true", table="play_history",
                        user="app", password="app", driver="org.apache.derby.jdbc.EmbeddedDriver")
    accepted, refused = prepare_batch(messages(spark), 0)
    append_jdbc(accepted, target, arrays_as_json=True, widths=False)
    stored = read_jdbc(spark, target)
    assert stored.count() == 2
    assert refused.count() == 1
    row = next(r for r in stored.collect() if r["song_id"] == "s1")
    assert row["song_name"] == "Café" and json.loads(row["artists_id"]) == ["a"]

"""Repeated topic messages, and repair of a history table that lost loads."""

from __future__ import annotations

import datetime as dt
import json

from tunelog.operators import messages as ops
from tunelog.plans.loader import load_messages, recover_lost_loads, replayed_messages
from tunelog.plans.tables import PLAY_HISTORY, TOPIC_MESSAGES, table_path
from tunelog.schema import ENRICHED_COLUMNS, ENVELOPE_SCHEMA, PLAY_COLUMNS
from tunelog.sinks.history import read_history

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def messages(spark, sent):
    """Made-up messages from (partition, offset, seconds after T0, song, text of the value or None)."""
    rows = []
    for partition, offset, seconds, song, text in sent:
        value = text or json.dumps({"song_id": song, "timestamp": 1739786400999})
        rows.append((None, bytearray(value.encode()), "plays", partition, offset, T0 + dt.timedelta(seconds=seconds), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_replay_is_measured_from_the_last_message_of_the_same_play(spark):
    spaced = '{ "timestamp": 1739786400999, "extra": 1, "song_id": "\\u0061" }'
    sent = [(0, 0, 0, "a", None), (1, 0, 599, "a", spaced), (0, 1, 1198, "a", None), (0, 2, 1798, "a", None),
            (2, 0, 1798, "a", None), (0, 3, 10, "b", None), (0, 4, 11, None, "{}"), (0, 5, 12, None, "{}")]
    got = ops.replayed_messages(ops.play_values(messages(spark, sent))).collect()
    pairs = sorted((r["partition"], r["offset"], r["earlier_partition"], r["earlier_offset"]) for r in got)
    assert pairs == [(0, 1, 1, 0), (1, 0, 0, 0), (2, 0, 0, 2)]


def test_replays_equal_a_plain_pass_over_the_topic(spark, data_root):
    tables = str(data_root / "sf0.01")
    sent = spark.read.parquet(table_path(tables, TOPIC_MESSAGES))
    decoded = ops.decode_messages(sent.withColumnRenamed("timestamp", "created"), ("created", "partition", "offset"))
    last, expected = {}, set()
    for r in sorted(decoded.where("timestamp IS NOT NULL").collect(), key=lambda r: tuple(r[:3])):
        play = repr([r[c] for c in PLAY_COLUMNS])
        if play in last and (r[0] - last[play][0]).total_seconds() < 600:
            expected.add((r[1], r[2], r["song_id"], r[0], last[play][1], last[play][2], last[play][0]))
        last[play] = tuple(r[:3])
    got = [tuple(r) for r in replayed_messages(spark, tables).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_repair_appends_what_the_table_lacks_and_nothing_twice(spark, scratch):
    path = str(scratch / "history")
    # Song a was sent three times and stored once, b never; the last song's id is too wide for the table.
    sent = [(0, 0, 0, "a", None), (1, 0, 1, "a", None), (1, 1, 2, "a", None), (1, 2, 3, "b", None),
            (1, 3, 4, "x" * 26, None), (1, 4, 5, None, "null"), (1, 5, 6, None, "broken")]
    sent = messages(spark, sent)
    load_messages(spark, sent.where("partition = 0"), path, str(scratch / "refused"), "first")
    stored = set(map(repr, read_history(spark, path).collect()))
    repair = recover_lost_loads(spark, sent, path, str(scratch / "refused"), "repair")
    assert sorted(str(r["song_id"]) for r in repair.appended.collect()) == ["None", "None", "a", "a", "b"]
    assert repair.refused.count() == 1
    once = sorted(map(tuple, read_history(spark, path).collect()), key=repr)
    assert len({r[0] for r in once}) == 6
    assert stored <= set(map(repr, read_history(spark, path).collect()))
    recover_lost_loads(spark, sent, path, str(scratch / "refused"), "repair")
    assert recover_lost_loads(spark, sent, path, str(scratch / "refused"), "later").appended.isEmpty()
    assert sorted(map(tuple, read_history(spark, path).collect()), key=repr) == once


def test_copies_of_a_frequent_row_are_all_restored(spark, data_root, monkeypatch):
    monkeypatch.setattr(ops, "COPIES_PER_TASK", 3)
    stored = read_history(spark, table_path(str(data_root / "sf0.001"), PLAY_HISTORY)).select(*ENRICHED_COLUMNS)
    one = stored.limit(1)
    eight = one.crossJoin(spark.range(8)).drop("id")
    assert ops.rows_lacking(eight, one).count() == 7

"""Recovered plays, rebuilt topics and the profile of snapshots, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from tunelog.operators.listening import songs_played_next
from tunelog.operators.messages import enriched_messages, messages_from_history
from tunelog.operators.snapshot_profile import _shapes, profile_snapshot_paths
from tunelog.operators.snapshots import complete_snapshots, track_polls
from tunelog.plans import history, producer
from tunelog.schema import PLAY_COLUMNS, POLL_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def polls(spark, payloads, step=60):
    """Made-up polls, a minute apart, of one account."""
    times = [T0 + dt.timedelta(seconds=i * step) for i in range(len(payloads))]
    texts = [p if p is None or isinstance(p, str) else json.dumps(p) for p in payloads]
    return spark.createDataFrame([(i, 1, t, t, p) for i, (t, p) in enumerate(zip(times, texts, strict=True))], POLL_LOG_SCHEMA)


def track(song, ts, **item):
    return {"currently_playing_type": "track", "timestamp": ts, "item": {"id": song, **item}}


def test_followers_at_the_gap_across_slots_and_ties(spark):
    minutes = [("a", 0), ("b", 29), ("a", 59), ("b", 90), ("b", 91), ("c", 121), ("c", 121), ("d", 121)]
    rows = songs_played_next(polls(spark, [track(s, m * 60_000) for s, m in minutes])).collect()
    # a-b after 29 minutes and b-a after 30; a-b after 31 is too late, and b-b is no other song.
    assert {(r["song_id"], r["next_song_id"]): (r["times"], r["share"], r["rank"]) for r in rows} == {
        ("a", "b"): (1, 1.0, 1), ("b", "a"): (1, 0.5, 1), ("b", "c"): (1, 0.5, 2), ("c", "d"): (1, 1.0, 1),
    }


def test_profile_counts_paths_types_and_copies(spark):
    given = polls(spark, [' {"a": [1, 2.0, {"b c": null}], "d": true} ', '{"a": "x"}', "{", None, "[1e3, NaN]", '{"\\u0061": 1}'])
    rows = {(r["path"], r["type"]): r["polls"] for r in profile_snapshot_paths(given.union(given)).collect()}
    assert rows == {
        ("$", "object"): 3, ("$", "malformed"): 2, ("$.a", "array"): 1, ("$.a", "string"): 1, ("$.a", "integer"): 1,
        ("$.a[*]", "integer"): 1, ("$.a[*]", "number"): 1, ("$.a[*]", "object"): 1, ("$.a[*].b c", "null"): 1,
        ("$.d", "boolean"): 1,
    }


def test_refused_plays_are_recovered_once(spark, data_root):
    folder = str(data_root / "sf0.01")
    given = producer.polls(spark, folder)
    rows = producer.republish_refused_plays(spark, folder).collect()
    refused = {r["poll_id"]: json.loads(r["payload"]) for r in track_polls(given).join(
        complete_snapshots(given)[0].select("poll_id"), "poll_id", "left_anti").collect()}
    times = {r["poll_id"]: r["t"] for r in given.select("poll_id", F.unix_seconds("polled_at").alias("t")).collect()}
    published = {(r["song_id"], r["timestamp"]) for r in producer.keyed_plays(spark, folder).collect()}
    by_play = defaultdict(list)
    for poll, snapshot in refused.items():
        item, ts = snapshot.get("item"), snapshot.get("timestamp")
        if isinstance(item, dict) and type(ts) is int and (item.get("id"), ts) not in published:
            by_play[item.get("id"), ts].append((times[poll], poll))
    expected = set()
    for plays in by_play.values():
        last = None
        for time, poll in sorted(plays):
            if last is None or time - last >= 600:
                expected.add(poll)
                last = time
    assert {r["poll_id"] for r in rows} == expected and len(rows) == len(expected) > 0
    for r in rows:
        item, artists = refused[r["poll_id"]]["item"], refused[r["poll_id"]]["item"].get("artists")
        names = [a.get("name") if isinstance(a, dict) else None for a in artists] if isinstance(artists, list) else None
        assert (r["song_name"], r["artists_name"], r["playing_type"]) == (item.get("name"), names, "track")


def epoch_ms(text):
    try:
        time = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except (TypeError, ValueError):
        return None
    return int(time.timestamp()) * 1000


def test_rebuilt_topic_gives_back_the_history(spark, data_root):
    folder = str(data_root / "odd")
    rebuilt = history.rebuild_topic_from_history(spark, folder)
    stored = {r["id"]: r for r in history.history(spark, folder).collect()}
    rows = rebuilt.collect()
    assert len(rows) == len(stored)
    for r in rows:
        given = stored[r["id"]]
        assert [r[c] for c in PLAY_COLUMNS if c != "timestamp"] == [given[c] for c in PLAY_COLUMNS if c != "timestamp"]
        assert r["timestamp"] == epoch_ms(given["timestamp"])
    again = enriched_messages(rebuilt.select(F.lit(0).alias("partition"), F.col("id").alias("offset"), "value"))
    assert all(r["timestamp"] in (stored[r["offset"]]["timestamp"], None) for r in again.collect())


def test_time_text_of_another_zone(spark):
    schema = "id long, timestamp string, " + ", ".join(f"{c} string" for c in PLAY_COLUMNS if c != "timestamp")
    stored = spark.createDataFrame([(1, "2025-07-01 12:00:00") + (None,) * 10], schema)
    assert messages_from_history(stored, "Europe/Berlin").first()["timestamp"] == epoch_ms("2025-07-01 10:00:00")


def test_paths_of_a_shape_are_listed_once_per_task():
    times = pa.array([0, 0], pa.timestamp("us", tz="UTC"))
    batches = [pa.RecordBatch.from_arrays([pa.array([i, i + 1]), times, pa.array(['{"a": 1}', '{"a": 2}'])], ["poll_id", "polled_at", "payload"]) for i in (0, 2)]
    rows = [r for batch in _shapes(iter(batches)) for r in batch.to_pylist()]
    assert len({r["shape"] for r in rows}) == 1 and [r["steps"] is None for r in rows] == [False, True, True, True]

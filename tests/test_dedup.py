"""Repeat suppression: the hand-worked cases, and agreement with a plain fold."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunelog.operators.dedup import ttl_dedup
from tunelog.operators.snapshots import keyed_plays
from tunelog.schema import POLL_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
SCHEMA = "poll_id long, polled_at timestamp, song_id string, timestamp long, device_name string"


def run(spark, polls, **kw):
    """``polls``: (seconds after T0, song_id, timestamp[, device]) per poll."""
    rows = []
    for i, p in enumerate(polls):
        secs, song, ts = p[:3]
        device = p[3] if len(p) > 3 else "d"
        rows.append((i, T0 + dt.timedelta(seconds=secs), song, ts, device))
    df = spark.createDataFrame(rows, SCHEMA)
    kept = ttl_dedup(df, **kw).select("poll_id").collect()
    return sorted(polls[r[0]][0] for r in kept)


CASES = [
    ("a hit does not extend", [(s, "a", 1) for s in (0, 60, 540, 600, 660, 1200, 1260, 1320, 1380)], [0, 600, 1200]),
    ("just under one ttl", [(0, "a", 1), (599.999, "a", 1)], [0]),
    ("suppressed rows never extend", [(0, "a", 1), (400, "a", 1), (800, "a", 1)], [0, 800]),
    ("not a tumbling bucket", [(590, "a", 1), (610, "a", 1)], [590]),
    ("devices share a key", [(0, "a", 1, "x"), (60, "a", 1, "y")], [0]),
    ("timestamps 1 ms apart", [(0, "a", 1), (60, "a", 2)], [0, 60]),
    ("null song ids share a key", [(0, None, 1), (60, None, 1)], [0]),
    ("null differs from text", [(0, None, 1), (60, "None", 1)], [0, 60]),
    ("ids compare exactly", [(0, "A", 1), (60, "a", 1)], [0, 60]),
]


@pytest.mark.parametrize("rows_per_batch", [10_000, 2])
@pytest.mark.parametrize("name,polls,expected", CASES, ids=[c[0] for c in CASES])
def test_hand_worked_cases(spark, name, polls, expected, rows_per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        assert run(spark, polls) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_exact_copies_give_one_row(spark):
    rows = [(7, T0, "a", 1, "d"), (7, T0, "a", 1, "d"), (8, T0 + dt.timedelta(seconds=700), "a", 1, "d")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r[0] for r in ttl_dedup(df).select("poll_id").collect()) == [7, 8]


def plain_fold(rows, ttl_us=600_000_000):
    by_key = collections.defaultdict(list)
    for poll_id, t, song, ts in rows:
        by_key[(song, ts)].append((t, poll_id))
    kept = set()
    for polls in by_key.values():
        last = None
        for t, poll_id in sorted(set(polls)):
            if last is None or t - last >= ttl_us:
                kept.add(poll_id)
                last = t
    return kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_fold_on_tables(spark, data_root, folder):
    path = data_root / folder / "poll_log.parquet"
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    keyed = keyed_plays(spark.read.schema(POLL_LOG_SCHEMA).parquet(str(path)))
    rows = keyed.select("poll_id", F.unix_micros("polled_at"), "song_id", "timestamp").collect()
    expected = plain_fold([tuple(r) for r in rows])
    grouped = [r[0] for r in ttl_dedup(keyed).select("poll_id").collect()]
    assert len(grouped) == len(set(grouped)) and set(grouped) == expected


def test_kept_rows_of_a_key_are_a_ttl_apart(spark, data_root):
    keyed = keyed_plays(spark.read.schema(POLL_LOG_SCHEMA).parquet(str(data_root / "sf0.01" / "poll_log.parquet")))
    kept = ttl_dedup(keyed).select("song_id", "timestamp", F.unix_micros("polled_at").alias("t")).collect()
    by_key = collections.defaultdict(list)
    for song, ts, t in kept:
        by_key[(song, ts)].append(t)
    for times in by_key.values():
        times.sort()
        assert all(b - a >= 600_000_000 for a, b in zip(times, times[1:]))

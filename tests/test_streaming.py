"""Streaming jobs: state across micro-batches and restarts, replay-safe appends."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from tunelog.operators.dedup import ttl_dedup
from tunelog.operators.messages import max_id
from tunelog.operators.snapshots import keyed_plays, track_polls
from tunelog.plans.loader import prepare_batch
from tunelog.schema import HISTORY_COLUMNS, POLL_LOG_SCHEMA
from tunelog.sinks import history as table
from tunelog.sources.poll_log import read_poll_log
from tunelog.sources.topic import FolderTopic, read_topic
from tunelog.session import checkpoint_root
from tunelog.streaming.loader import batch_label, history_batch_writer, loader_writer
from tunelog.streaming.producer import (
    ProducerTargets,
    daily_fates,
    kept_plays_stream,
    producer_writer,
    published_messages,
    refused_snapshots,
)
from tunelog.streaming.runs import each_batch, run_available, to_files

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def snapshot(song: str, ts: int) -> str:
    # A made-up complete track snapshot.
    return json.dumps({
        "currently_playing_type": "track", "timestamp": ts,
        "device": {"name": "dev", "type": "TV"}, "context": {"external_urls": {"web": "u"}},
        "item": {"id": song, "name": "n", "artists": [], "album": {"name": "a", "images": [{"url": "p"}]}},
    })


def polls_at(spark, seconds, song="s", ts=1, first_id=0, landed_delay=0):
    rows = []
    for i, s in enumerate(seconds):
        t = T0 + dt.timedelta(seconds=s)
        rows.append((first_id + i, 1, t, t + dt.timedelta(seconds=landed_delay), snapshot(song, ts)))
    return spark.createDataFrame(rows, POLL_LOG_SCHEMA)


def run_stream(spark, landing, out, checkpoint):
    stream = read_poll_log(spark, str(landing), streaming=True, max_files_per_trigger=1)
    run_available(to_files(kept_plays_stream(stream), str(out), str(checkpoint)))
    return sorted(r[0] for r in spark.read.parquet(str(out)).select("poll_id").collect())


def test_stream_state_survives_restart(spark, scratch):
    landing, out, ckpt = scratch / "landing", scratch / "out", scratch / "ckpt"
    seconds = [0, 60, 540, 600, 660, 1200, 1260, 1320, 1380]
    parts = [seconds[:3], seconds[3:6], seconds[6:]]
    offset = 0
    polls_at(spark, parts[0], first_id=offset).coalesce(1).write.mode("append").parquet(str(landing))
    first = run_stream(spark, landing, out, ckpt)
    assert first == [0]
    for part in parts[1:]:
        offset += 3
        polls_at(spark, part, first_id=offset).coalesce(1).write.mode("append").parquet(str(landing))
    kept_ids = run_stream(spark, landing, out, ckpt)
    assert [seconds[i] for i in kept_ids] == [0, 600, 1200]


def test_late_row_polled_before_the_ttl_is_suppressed(spark, scratch):
    landing, out, ckpt = scratch / "landing", scratch / "out", scratch / "ckpt"
    polls_at(spark, [1000], first_id=0).coalesce(1).write.mode("append").parquet(str(landing))
    polls_at(spark, [500], first_id=1, landed_delay=3600).coalesce(1).write.mode("append").parquet(str(landing))
    assert run_stream(spark, landing, out, ckpt) == [0]


def test_stream_decides_in_arrival_order_on_tables(spark, data_root, scratch):
    path = str(data_root / "sf0.01" / "poll_log.parquet")
    keyed = keyed_plays(spark.read.schema(POLL_LOG_SCHEMA).parquet(path))
    rows = keyed.join(spark.read.parquet(path).select("poll_id", "landed_at").distinct(), "poll_id").select(
        "poll_id", F.unix_micros("polled_at"), F.unix_micros("landed_at"), "song_id", "timestamp"
    ).collect()
    by_key = {}
    for poll_id, t, landed, song, ts in rows:
        by_key.setdefault((song, ts), []).append((landed, poll_id, t))
    expected = set()
    for arrivals in by_key.values():
        last = None
        for _, poll_id, t in sorted(set(arrivals)):
            if last is None or t - last >= 600_000_000:
                expected.add(poll_id)
                last = t
    stream = read_poll_log(spark, path, streaming=True)
    run_available(to_files(kept_plays_stream(stream), str(scratch / "out"), str(scratch / "ckpt")))
    streamed = [r[0] for r in spark.read.parquet(str(scratch / "out")).select("poll_id").collect()]
    assert len(streamed) == len(set(streamed)) and set(streamed) == expected


def test_stream_equals_batch_when_arrival_follows_poll_time(spark, data_root, scratch):
    path = str(data_root / "sf0.01" / "poll_log.parquet")
    in_order = spark.read.schema(POLL_LOG_SCHEMA).parquet(path).withColumn("landed_at", F.col("polled_at"))
    in_order.write.parquet(str(scratch / "landing"))
    batch = ttl_dedup(keyed_plays(in_order))
    stream = read_poll_log(spark, str(scratch / "landing"), streaming=True)
    run_available(to_files(kept_plays_stream(stream), str(scratch / "out"), str(scratch / "ckpt")))
    streamed = spark.read.parquet(str(scratch / "out"))
    assert sorted(r[0] for r in streamed.select("poll_id").collect()) == sorted(
        r[0] for r in batch.select("poll_id").collect()
    )


def message_rows(spark, offsets, partition=0):
    value = json.dumps({"song_id": "s", "timestamp": 1739786400999, "song_name": "x" * 101}).encode()
    ok = json.dumps({"song_id": "s", "timestamp": 1739786400999, "song_name": "ok   "}).encode()
    rows = [(None, value if o % 5 == 0 else ok, "t", partition, o, T0, 0) for o in offsets]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")


def test_loader_stream_replay_adds_nothing(spark, scratch):
    landing, hist, refused, ckpt = (str(scratch / n) for n in ("landing", "hist", "refused", "ckpt"))
    message_rows(spark, range(0, 10)).coalesce(1).write.mode("append").parquet(landing)
    message_rows(spark, range(10, 20)).coalesce(1).write.mode("append").parquet(landing)
    table.ensure_history_table(spark, hist)
    writer = history_batch_writer(spark, hist, refused, ckpt)
    stream = read_topic(spark, FolderTopic(landing), streaming=True, max_per_trigger=1)
    run_available(each_batch(stream, writer, ckpt))
    stored = table.read_history(spark, hist)
    assert stored.count() == 16
    # The last micro-batch, written again after a failure, replaces itself.
    again = read_topic(spark, FolderTopic(landing), streaming=False).where(F.col("offset") >= 10)
    above = max_id(table.rows_outside(spark, hist, batch_label(ckpt, 1)))
    accepted, _ = prepare_batch(again, above)
    before = sorted(tuple(r) for r in stored.collect())
    table.write_batch(accepted, hist, batch_label(ckpt, 1))
    after = sorted(tuple(r) for r in table.read_history(spark, hist).collect())
    assert before == after
    ids = sorted(r[0] for r in table.read_history(spark, hist).select("id").collect())
    assert len(ids) == len(set(ids)) and ids[0] > 0
    refused_rows = spark.read.parquet(refused)
    assert refused_rows.count() == 4
    assert {tuple(r[0]) for r in refused_rows.select("failing").collect()} == {("song_name",)}
    cut = {r[0] for r in table.read_history(spark, hist).select("song_name").collect()}
    assert cut == {"ok   "}


def test_ten_micro_batches_leave_one_merged_load_and_no_copies(spark, scratch):
    landing, hist, refused, ckpt = (str(scratch / n) for n in ("landing", "hist", "refused", "ckpt"))
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    for i in range(10):
        message_rows(spark, range(i * 3, i * 3 + 3)).coalesce(1).write.mode("append").parquet(landing)
    stream = read_topic(spark, FolderTopic(landing), streaming=True, max_per_trigger=1)
    run_available(loader_writer(spark, stream, hist, refused, ckpt, merge_every=5))
    stored = table.read_history(spark, hist)
    assert stored.count() == stored.select("id").distinct().count() == 24
    assert len(stored.inputFiles()) == 2
    assert set(root.iterdir()) == before


def test_ensure_twice_keeps_rows(spark, scratch):
    hist = str(scratch / "hist")
    assert table.ensure_history_table(spark, hist).count() == 0
    rows = message_rows(spark, range(1, 4))
    accepted, _ = prepare_batch(rows, 0)
    table.write_batch(accepted, hist, "b1")
    assert table.ensure_history_table(spark, hist).count() == 3
    assert table.read_history(spark, hist).columns == list(HISTORY_COLUMNS)


def test_poll_log_stream_reads_the_same_rows(spark, data_root, scratch):
    path = str(data_root / "sf0.001" / "poll_log.parquet")
    stream = read_poll_log(spark, path, streaming=True)
    run_available(to_files(stream, str(scratch / "out"), str(scratch / "ckpt")))
    streamed = sorted((tuple(r) for r in spark.read.parquet(str(scratch / "out")).collect()), key=repr)
    batch = sorted((tuple(r) for r in read_poll_log(spark, path).collect()), key=repr)
    assert streamed == batch


def test_running_counts_across_batches_and_restart(spark, data_root, scratch):
    from tunelog.operators.messages import enriched_messages
    from tunelog.streaming import aggregates

    path = str(data_root / "sf0.01" / "topic_messages.parquet")
    messages = read_topic(spark, FolderTopic(path), streaming=False)
    landing, out, ckpt = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ckpt")
    parts = [messages.where(F.col("partition") % 3 == i) for i in range(3)]

    def run():
        stream = read_topic(spark, FolderTopic(landing), streaming=True, max_per_trigger=1)
        counts = aggregates.daily_song_counts(stream)
        run_available(aggregates.counts_writer(counts, out, ckpt, merge_every=2))
        return aggregates.read_counts(spark, out, counts.schema)

    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(landing)
    run()
    parts[2].coalesce(1).write.mode("append").parquet(landing)
    got = sorted(tuple(r) for r in run().collect())
    keys = ["song_id", "day", "month", "year"]
    enriched = enriched_messages(messages)
    for k in keys:
        enriched = enriched.where(F.col(k).isNotNull())
    expected = sorted(tuple(r) for r in enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays")).collect())
    assert got == expected


def test_new_song_landing_a_month_late_is_published(spark, scratch):
    landing, out, ckpt = scratch / "landing", scratch / "out", scratch / "ckpt"
    month = 30 * 86_400
    polls_at(spark, [month], first_id=0).coalesce(1).write.mode("append").parquet(str(landing))
    assert run_stream(spark, landing, out, ckpt) == [0]
    polls_at(spark, [0, 60], song="late", first_id=1, landed_delay=month).coalesce(1).write.mode("append").parquet(str(landing))
    assert run_stream(spark, landing, out, ckpt) == [0, 1]


def test_messages_fates_and_quarantine_of_a_stream_in_parts(spark, scratch):
    landing, fates, refused, ckpt = (str(scratch / n) for n in ("polls", "fates", "refused", "ckpt"))
    topic = FolderTopic(str(scratch / "topic"))
    # A made-up snapshot without a song name.
    lacking = snapshot("s", 1).replace('"name": "n", ', "")
    odd = [(90 + i, 1, T0, T0, text) for i, text in enumerate([None, '{"currently_playing_type": "ad"}', lacking])]
    odd = spark.createDataFrame(odd, POLL_LOG_SCHEMA)
    first = polls_at(spark, [0, 60, 600]).unionByName(odd)
    # The second part repeats the first polls, a month late, and adds one of the same play.
    second = polls_at(spark, [0, 60, 600, 660], landed_delay=30 * 86400).unionByName(odd)
    for part in (first, second, odd.limit(0)):
        part.write.mode("append").parquet(landing)
        stream = read_poll_log(spark, landing, streaming=True)
        run_available(producer_writer(spark, stream, ProducerTargets(topic, refused, fates), ckpt, merge_every=2))
    got = {r["fate"]: r["polls"] for r in daily_fates(spark, fates).collect()}
    assert got == {"inactive": 1, "not_track": 1, "incomplete": 1, "emitted": 2, "repeat": 2}
    assert [tuple(r) for r in refused_snapshots(spark, refused).collect()] == [(92, "item.name", lacking)] * 2
    assert sorted(r["poll_id"] for r in published_messages(spark, topic).collect()) == [0, 2]
    assert sorted(r["offset"] for r in read_topic(spark, topic, streaming=False).collect()) == [0, 2]
    assert track_polls(spark.read.parquet(landing)).count() == 9


def test_targets_before_the_first_micro_batch_are_empty(spark, scratch):
    assert daily_fates(spark, str(scratch / "fates")).count() == refused_snapshots(spark, str(scratch / "refused")).count() == 0

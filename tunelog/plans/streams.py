"""Streaming forms of the jobs over a folder of tables.

Each function reads a table as a stream, runs the streaming job with a
checkpoint in the session's checkpoint folder until everything available
has been processed, and returns the rows the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelog.operators.messages import decode_messages, enriched_messages
from tunelog.plans.tables import POLL_LOG, TOPIC_MESSAGES, table_path
from tunelog.schema import DEFAULT_TTL_SECONDS, DEFAULT_ZONE, FLAT_COLUMNS, PLAY_COLUMNS, PLAY_FIELDS, PlayField
from tunelog.session import fresh_path
from tunelog.sources.files import spread_small_scan
from tunelog.sources.poll_log import read_poll_log
from tunelog.sources.topic import FolderTopic, read_topic
from tunelog.streaming import aggregates
from tunelog.streaming.producer import (
    ProducerTargets,
    daily_fates,
    kept_plays_stream,
    producer_writer,
    published_messages,
    refused_snapshots,
)
from tunelog.streaming.runs import run_available, to_files


def poll_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(data_dir, POLL_LOG)
    stream = read_poll_log(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return spread_small_scan(read_poll_log(spark, path), stream)


def topic_stream(spark: SparkSession, data_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    return read_topic(spark, FolderTopic(table_path(data_dir, TOPIC_MESSAGES)), streaming=True,
                      max_per_trigger=max_per_trigger)


def _run_to_files(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    out = fresh_path(spark, name)
    run_available(to_files(stream, out, fresh_path(spark, f"{name}-checkpoint")))
    return spark.read.schema(stream.schema).parquet(out)


def scan_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic with its envelope, read as a stream from the earliest offsets."""
    return _run_to_files(spark, topic_stream(spark, data_dir), "scanned-topic")


def stream_enriched_messages(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Decode and calendar enrichment run over the topic stream."""
    return _run_to_files(spark, enriched_messages(topic_stream(spark, data_dir), zone), "enriched")


def stream_ttl_dedup_polls(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Repeat suppression on the poll log read as a stream."""
    kept = kept_plays_stream(poll_stream(spark, data_dir), ttl_seconds)
    return _run_to_files(spark, kept, "kept-plays").select(*FLAT_COLUMNS)


def _run_producer(spark: SparkSession, data_dir: str, ttl_seconds: float) -> ProducerTargets:
    """Run the streaming producer over the poll log into new targets."""
    targets = ProducerTargets(
        FolderTopic(fresh_path(spark, "topic")), fresh_path(spark, "refused-snapshots"), fresh_path(spark, "poll-fates")
    )
    checkpoint = fresh_path(spark, "producer-checkpoint")
    run_available(producer_writer(spark, poll_stream(spark, data_dir), targets, checkpoint, ttl_seconds))
    return targets


def stream_rejected_snapshots(
    spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Quarantine of the streaming producer: refused track snapshots, kept for repair beside the messages."""
    return refused_snapshots(spark, _run_producer(spark, data_dir, ttl_seconds).refused)


def stream_poll_fates_daily(
    spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Live daily account of what happened to every poll, readable while the stream runs."""
    return daily_fates(spark, _run_producer(spark, data_dir, ttl_seconds).fates)


def run_stream_producer(
    spark: SparkSession,
    polls: DataFrame,
    targets: ProducerTargets,
    checkpoint: str,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    fields: tuple[PlayField, ...] = PLAY_FIELDS,
) -> DataFrame:
    """Run the streaming producer into a folder topic; return everything published there."""
    run_available(producer_writer(spark, polls, targets, checkpoint, ttl_seconds, fields))
    return published_plays(spark, targets.topic)


def published_plays(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Messages of a folder topic as the streaming producer wrote them: poll id, the eleven fields, value."""
    decoded = decode_messages(published_messages(spark, topic), carry=("poll_id", "value"))
    return decoded.select("poll_id", *PLAY_COLUMNS, "value")


def stream_ingest_polls_to_topic(
    spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Whole producer job as a stream: the messages it published."""
    return published_plays(spark, _run_producer(spark, data_dir, ttl_seconds).topic)


def _run_counts(spark: SparkSession, counts: DataFrame, name: str) -> DataFrame:
    out = fresh_path(spark, name)
    run_available(aggregates.counts_writer(counts, out, fresh_path(spark, f"{name}-checkpoint")))
    return aggregates.read_counts(spark, out, counts.schema)


def stream_daily_song_counts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Running plays per song and day from the topic stream."""
    return _run_counts(spark, aggregates.daily_song_counts(topic_stream(spark, data_dir), zone), "daily-song-counts")


def stream_hourly_plays(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Live plays and distinct songs per date and hour from the topic stream."""
    song_hours = _run_counts(spark, aggregates.hourly_plays(topic_stream(spark, data_dir), zone), "song-hours")
    return aggregates.hourly_from_song_hours(song_hours)

"""Named reports over the stored history table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog.operators import reports
from tunelog.operators.messages import decode_messages, messages_from_history
from tunelog.plans.tables import PLAY_HISTORY, materialize, table_path
from tunelog.schema import DEFAULT_ZONE, PLAY_COLUMNS
from tunelog.session import fresh_path
from tunelog.sinks.history import read_history
from tunelog.sinks.topic import as_envelope, publish
from tunelog.sources.topic import FolderTopic, read_topic


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, PLAY_HISTORY))


def daily_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per song and calendar day."""
    return reports.daily_play_counts(history(spark, data_dir))


def first_play_per_song_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative stored play per song and calendar day."""
    return reports.first_play_per_song_day(history(spark, data_dir))


def daily_song_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song and day: times played and one play's details."""
    return reports.daily_song_rollup(history(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening heat map by weekday and hour."""
    return reports.plays_by_weekday_hour(history(spark, data_dir))


def hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and devices per date and hour."""
    return reports.hourly_plays(history(spark, data_dir))


def daily_device_type_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and devices per day and device type."""
    return reports.daily_device_type_plays(history(spark, data_dir))


def daily_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist and day."""
    return reports.daily_artist_plays(history(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs of each day, ties kept."""
    return reports.top_songs_per_day(history(spark, data_dir), k)


def daily_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: plays, distinct songs and distinct devices."""
    return reports.daily_distinct_songs(history(spark, data_dir))


def song_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per song."""
    return reports.song_play_totals(history(spark, data_dir))


def history_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copy of the history, written as a table of its own, in which each play stands once."""
    return materialize(spark, reports.history_without_repeats(history(spark, data_dir)), "clean-history")


def rebuild_topic_from_history(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The stored history published to a new topic, as read back from there."""
    topic = FolderTopic(fresh_path(spark, "topic"))
    messages = messages_from_history(history(spark, data_dir), zone)
    created = F.timestamp_millis(F.col("timestamp"))
    publish(as_envelope(messages.withColumn("created", created), offset_col="id", created_col="created"), topic)
    published = read_topic(spark, topic, streaming=False).withColumnRenamed("offset", "id")
    return decode_messages(published, carry=("id", "value")).select("id", *PLAY_COLUMNS, "value")


def device_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Listening sessions per device, with their length and number of songs."""
    return reports.device_sessions(history(spark, data_dir), gap_seconds)


def latest_play_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each device played last."""
    return reports.latest_play_per_device(history(spark, data_dir))


def history_calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose calendar parts disagree with their time text."""
    return reports.history_calendar_mismatches(history(spark, data_dir))


def daily_context_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and songs per day and listening context."""
    return reports.daily_context_plays(history(spark, data_dir))


def approx_daily_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct songs per day."""
    return reports.approx_daily_distinct(history(spark, data_dir), "song_id", "songs_approx")


def approx_daily_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per day."""
    return reports.approx_daily_distinct(history(spark, data_dir), "device_name", "devices_approx")


def approx_daily_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists heard per day."""
    return reports.approx_daily_distinct_artists(history(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Songs holding the largest shares of all stored plays."""
    return reports.heavy_hitter_songs(history(spark, data_dir), k)

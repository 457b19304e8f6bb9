"""The producer job in batch: landed player snapshots to published play messages.

Each function takes a Spark session and a folder of tables, reads the poll
log from it, and returns one named result. The steps build on each other:
active polls, track polls, complete snapshots, flattened plays, keyed plays,
repeat suppression, then encoding and publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog.functions.timeparts import utc_date
from tunelog.operators import listening, snapshot_profile, snapshots
from tunelog.operators.dedup import ttl_dedup
from tunelog.operators.messages import decode_messages, encode_messages, enrich
from tunelog.plans.tables import POLL_LOG, intermediate_tables, materialize, table_path
from tunelog.schema import (
    DEFAULT_TTL_SECONDS,
    DEFAULT_ZONE,
    ENRICHED_COLUMNS,
    FLAT_COLUMNS,
    PLAY_FIELDS,
    PLAY_KEY,
    PlayField,
)
from tunelog.session import fresh_path
from tunelog.sinks.topic import as_envelope, publish
from tunelog.sources.files import spread_small_scan
from tunelog.sources.poll_log import read_poll_log
from tunelog.sources.topic import BrokerTopic, FolderTopic, read_topic


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll log, spread over all cores when its files give fewer tasks, for parsing."""
    return spread_small_scan(read_poll_log(spark, table_path(data_dir, POLL_LOG)))


def scan_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll log as stored, read with its declared schema."""
    return read_poll_log(spark, table_path(data_dir, POLL_LOG))


def active_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that returned an answer."""
    return snapshots.active_polls(polls(spark, data_dir))


def track_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active polls of a music track."""
    return snapshots.track_polls(polls(spark, data_dir))


def complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track polls holding every field the play record needs."""
    return snapshots.complete_snapshots(polls(spark, data_dir))[0]


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track polls refused as incomplete, with poll id and the first required path that they lack."""
    return snapshots.complete_snapshots(polls(spark, data_dir))[1]


def listening_minutes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes listened and distinct songs per account and UTC date."""
    return snapshots.listening_minutes_daily(polls(spark, data_dir))


def song_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each minute of a song was heard, and by how many listeners."""
    return listening.song_dropoff(polls(spark, data_dir))


def songs_played_next(spark: SparkSession, data_dir: str, k: int = 10, gap_seconds: int = 1800) -> DataFrame:
    """The most frequent followers of each song."""
    return listening.songs_played_next(polls(spark, data_dir), k, gap_seconds)


def profile_snapshot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON path and type in the snapshots, how often and when it was seen."""
    return snapshot_profile.profile_snapshot_paths(polls(spark, data_dir))


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete snapshots as flat play records."""
    return snapshots.flatten_snapshots(polls(spark, data_dir))


def keyed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat plays with a usable play key."""
    return snapshots.keyed_plays(polls(spark, data_dir))


def dedup_polls(poll_log: DataFrame, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Kept plays of a poll log after repeat suppression."""
    return ttl_dedup(snapshots.keyed_plays(poll_log), ttl_seconds=ttl_seconds).select(*FLAT_COLUMNS)


def ttl_dedup_polls(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Plays kept by repeat suppression: one per play key and TTL."""
    return dedup_polls(polls(spark, data_dir), ttl_seconds)


def ttl_reemissions(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Play keys kept more than once, which reveals paused or stuck players."""
    kept = dedup_polls(polls(spark, data_dir), ttl_seconds)
    return (
        kept.groupBy("song_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("times_kept"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .where(F.col("times_kept") >= 2)
    )


def poll_fates(poll_log: DataFrame, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """One row per distinct poll: its UTC poll date and the first fate that applies.

    Fates: inactive, not_track, incomplete, no_key, repeat (suppressed) and
    emitted.
    """
    # Classified once, without the payload text: both the fate of every poll
    # and the suppression read it.
    classified = materialize(
        poll_log.sparkSession, snapshots.classify_polls(poll_log).select("stage", *FLAT_COLUMNS), "classified"
    )
    distinct = classified.select("poll_id", "polled_at", "stage").dropDuplicates(["poll_id"])
    keyed = classified.where(F.col("stage") == snapshots.KEYED).select(*FLAT_COLUMNS)
    kept = ttl_dedup(keyed, ttl_seconds=ttl_seconds).select("poll_id", F.lit(True).alias("_kept"))
    fate = (
        F.when(F.col("stage") != snapshots.KEYED, F.col("stage"))
        .when(F.col("_kept"), F.lit("emitted"))
        .otherwise(F.lit("repeat"))
    )
    return distinct.join(kept, "poll_id", "left").select("poll_id", utc_date(F.col("polled_at")).alias("poll_date"), fate.alias("fate"))


def poll_fates_daily(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Per UTC poll date and fate: the number of distinct polls."""
    fates = poll_fates(polls(spark, data_dir), ttl_seconds)
    return fates.groupBy("poll_date", "fate").agg(F.count(F.lit(1)).alias("polls"))


def produce_messages(
    poll_log: DataFrame, ttl_seconds: float = DEFAULT_TTL_SECONDS, fields: tuple[PlayField, ...] = PLAY_FIELDS
) -> DataFrame:
    """Kept plays with their message value: poll id, the eleven fields, value."""
    classified = snapshots.classify_polls(poll_log, fields)
    kept = ttl_dedup(classified.where(F.col("stage") == snapshots.KEYED).select(*FLAT_COLUMNS), ttl_seconds=ttl_seconds)
    return encode_messages(kept.select(*FLAT_COLUMNS), carry=("poll_id", "polled_at"))


def run_producer(
    spark: SparkSession,
    poll_log: DataFrame,
    topic: FolderTopic,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    rejected_path: str | None = None,
    fields: tuple[PlayField, ...] = PLAY_FIELDS,
) -> DataFrame:
    """Publish one message per kept play to ``topic`` and return what was published.

    Polls are classified once. Track polls refused as incomplete are kept with
    the path they lack at ``rejected_path`` (a new folder in the checkpoint folder
    when not given). Publishing happens only after extraction and
    suppression; the published rows are kept as a table so the suppression
    runs once.
    """
    with intermediate_tables(spark) as keep:
        classified = keep(
            snapshots.classify_polls(poll_log, fields).select("stage", "missing_path", *FLAT_COLUMNS), "classified"
        )
        rejected = classified.where(F.col("stage") == snapshots.INCOMPLETE).select("poll_id", "missing_path")
        rejected.write.parquet(rejected_path or fresh_path(spark, "rejected-snapshots"))
        keyed = classified.where(F.col("stage") == snapshots.KEYED).select(*FLAT_COLUMNS)
        kept = ttl_dedup(keyed, ttl_seconds=ttl_seconds)
        encoded = encode_messages(kept.select(*FLAT_COLUMNS), carry=("poll_id", "polled_at"))
        published = materialize(spark, encoded, "published")
    publish(as_envelope(published), topic)
    return published


def ingest_polls_to_topic(spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Whole producer job: the published messages, one per kept play."""
    topic = FolderTopic(fresh_path(spark, "topic"))
    published = run_producer(spark, polls(spark, data_dir), topic, ttl_seconds)
    return published.drop("polled_at")


def publish_refused_plays(
    spark: SparkSession,
    poll_log: DataFrame,
    topic: FolderTopic | BrokerTopic,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    fields: tuple[PlayField, ...] = PLAY_FIELDS,
) -> None:
    """Publish plays that were lost because their snapshots lacked a detail, with nulls for what is missing.

    Plays that a complete snapshot has shown are in the topic already and are left out.
    Repeats are suppressed as in :func:`run_producer`.
    """
    refused = F.when(F.col("stage") == snapshots.INCOMPLETE, F.col("payload")).alias("payload")
    with intermediate_tables(spark) as keep:
        columns = ("stage", "poll_id", "polled_at", *PLAY_KEY, refused)
        classified = keep(snapshots.classify_polls(poll_log, fields).select(*columns), "classified")
        partial = snapshots.partial_plays(classified.where(F.col("stage") == snapshots.INCOMPLETE), fields).alias("a")
        known = classified.where(F.col("stage") == snapshots.KEYED).select(*PLAY_KEY).distinct().alias("b")
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in PLAY_KEY]
        kept = ttl_dedup(partial.join(known, same, "left_anti"), ttl_seconds=ttl_seconds)
        publish(as_envelope(encode_messages(kept, carry=("poll_id", "polled_at"))), topic)


def republish_refused_plays(
    spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Plays recovered from refused snapshots, as read back from the topic."""
    topic = FolderTopic(fresh_path(spark, "topic"))
    publish_refused_plays(spark, polls(spark, data_dir), topic, ttl_seconds)
    published = read_topic(spark, topic, streaming=False).withColumnRenamed("offset", "poll_id")
    return decode_messages(published, carry=("poll_id",))


def enriched_plays(published: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Published messages decoded and given time text and calendar parts."""
    decoded = decode_messages(published, carry=("poll_id",))
    return enrich(decoded, zone).select("poll_id", *ENRICHED_COLUMNS)


def enriched_plays_from_polls(
    spark: SparkSession, data_dir: str, ttl_seconds: float = DEFAULT_TTL_SECONDS, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """What was played, on which device and when: kept plays through the message round trip."""
    published = produce_messages(polls(spark, data_dir), ttl_seconds)
    return enriched_plays(published, zone)

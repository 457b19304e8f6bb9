"""The producer job as a stream: snapshots in, one published message per kept play out.

Every snapshot is parsed once. The same micro-batch then gives the messages of
kept plays, the quarantine of refused snapshots and the account of what happened
to the polls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tunelog.functions.timeparts import utc_date
from tunelog.operators.messages import encode_messages
from tunelog.operators.snapshots import INCOMPLETE, KEYED, classify_polls
from tunelog.plans.tables import intermediate_tables
from tunelog.schema import DEFAULT_TTL_SECONDS, ENVELOPE_SCHEMA, FLAT_COLUMNS, PLAY_FIELDS, PlayField
from tunelog.sinks.parts import PartTable
from tunelog.sinks.topic import as_envelope, publish
from tunelog.sources.topic import BrokerTopic, FolderTopic
from tunelog.streaming.runs import batch_label, each_batch
from tunelog.streaming.ttl_state import FIRST_COPY, KEPT, stream_decisions, stream_ttl_dedup

EMITTED, REPEAT = "emitted", "repeat"

MESSAGES = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("poll_id", T.LongType(), True)])
REFUSED = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), True),
        T.StructField("missing_path", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)
FATES = T.StructType(
    [
        T.StructField("poll_date", T.DateType(), True),
        T.StructField("fate", T.StringType(), True),
        T.StructField("polls", T.LongType(), True),
    ]
)


def kept_plays_stream(
    polls: DataFrame,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    fields: tuple[PlayField, ...] = PLAY_FIELDS,
    buckets_per_hour: int = 1,
) -> DataFrame:
    """Kept plays of a streaming poll log: poll id, poll time, the eleven fields."""
    keyed = classify_polls(polls, fields).where(F.col("stage") == KEYED).select(*FLAT_COLUMNS, "landed_at")
    return stream_ttl_dedup(keyed, ttl_seconds, buckets_per_hour).select(*FLAT_COLUMNS)


def decided_polls(
    polls: DataFrame,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    fields: tuple[PlayField, ...] = PLAY_FIELDS,
    buckets_per_hour: int = 1,
) -> DataFrame:
    """Every row of a streaming poll log with its fate and whether it is the first copy of its poll.

    Fates: inactive, not_track, incomplete, no_key, repeat (suppressed) and emitted. Payloads stay
    with incomplete snapshots only.
    """
    classified = classify_polls(polls, fields).select(
        *FLAT_COLUMNS,
        "landed_at",
        "stage",
        "missing_path",
        F.when(F.col("stage") == INCOMPLETE, F.col("payload")).alias("payload"),
    )
    decided = stream_decisions(
        classified, F.col("stage") == KEYED, ttl_seconds=ttl_seconds, buckets_per_hour=buckets_per_hour
    )
    fate = F.when(F.col("stage") != KEYED, F.col("stage")).when(F.col(KEPT), EMITTED).otherwise(REPEAT)
    return decided.select(*FLAT_COLUMNS, fate.alias("fate"), "missing_path", "payload", FIRST_COPY)


@dataclass(frozen=True)
class ProducerTargets:
    """Where the streaming producer writes. The last two are folders, left out when not given."""

    topic: BrokerTopic | FolderTopic
    refused: str | None = None
    fates: str | None = None


def published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Messages that the streaming producer has put into a folder topic, with the poll each came from."""
    return PartTable(spark, topic.path, MESSAGES).read()


def refused_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Track snapshots refused as incomplete so far, with the first required path they lack and their payload."""
    return PartTable(spark, path, REFUSED).read()


def daily_fates(spark: SparkSession, path: str) -> DataFrame:
    """Distinct polls per UTC poll date and fate, as far as the stream has come.

    Each micro-batch has left one row per date and fate, which are added up.
    """
    return _added_up(PartTable(spark, path, FATES).read())


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("poll_date", "fate").agg(F.sum("polls").alias("polls"))


def targets_writer(spark: SparkSession, targets: ProducerTargets, checkpoint: str, merge_every: int = 0):
    """The ``foreachBatch`` handler that writes a micro-batch of decided polls to all targets.

    Each folder gets the micro-batch as one part, which a repeated micro-batch leaves as it is.
    The topic's parts are never merged, since loaders read its files as a stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch_label(checkpoint, batch_id)
        with intermediate_tables(spark) as keep:
            decided = keep(batch, "decided-polls")
            if targets.refused:
                refused = PartTable(spark, targets.refused, REFUSED)
                refused.write(decided.where(F.col("fate") == INCOMPLETE), part, replace=False)
            if targets.fates:
                fates = PartTable(spark, targets.fates, FATES)
                dated = decided.where(FIRST_COPY).withColumn("poll_date", utc_date(F.col("polled_at")))
                fates.write(_added_up(dated.withColumn("polls", F.lit(1))), part, replace=False)
            plays = decided.where(F.col("fate") == EMITTED)
            messages = as_envelope(encode_messages(plays, carry=("poll_id", "polled_at"))).withColumn("poll_id", F.col("offset"))
            if isinstance(targets.topic, BrokerTopic):
                publish(messages, targets.topic)
            else:
                PartTable(spark, targets.topic.path, MESSAGES).write(messages, part, replace=False)
        if merge_every and (batch_id + 1) % merge_every == 0:
            if targets.refused:
                refused.merge()
            if targets.fates:
                fates.merge(_added_up)

    return write


def producer_writer(
    spark: SparkSession,
    polls: DataFrame,
    targets: ProducerTargets,
    checkpoint: str,
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    fields: tuple[PlayField, ...] = PLAY_FIELDS,
    buckets_per_hour: int = 1,
    merge_every: int = 100,
) -> DataStreamWriter:
    """Writer of the streaming producer; the checkpoint holds offsets and key state.

    Folder targets get each row once. A broker gets each message at least once: a
    micro-batch repeated after a failure is sent again. With ``merge_every``, the refused
    snapshots and the fates are merged into few files after every so many micro-batches.
    """
    decided = decided_polls(polls, ttl_seconds, fields, buckets_per_hour)
    return each_batch(decided, targets_writer(spark, targets, checkpoint, merge_every), checkpoint)

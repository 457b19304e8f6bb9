"""Running counts kept from the topic stream.

The counts are aggregate state in the checkpoint. Late messages count in
their own date and hour however late they come, so no watermark evicts a
group. Each micro-batch writes only the groups that it changed, as a part of the
result table. Counts only grow, so a group's largest one is the latest, and a
micro-batch written again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tunelog.operators.messages import enriched_messages
from tunelog.schema import DEFAULT_ZONE
from tunelog.sinks.parts import PART_COLUMN, PartTable
from tunelog.streaming.runs import batch_label, each_batch


def _present(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def daily_song_counts(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Plays per song and date, over messages with a song id and a date."""
    keys = ("song_id", "day", "month", "year")
    enriched = enriched_messages(messages, zone).where(_present(*keys))
    return enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))


def hourly_plays(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Plays and distinct songs per date and hour.

    Distinct songs are counted as the number of (hour, song) groups, which a
    streaming aggregation can keep, rather than with a distinct aggregate.
    """
    keys = ("year", "month", "day", "hour")
    enriched = enriched_messages(messages, zone).where(_present("song_id", *keys))
    return enriched.groupBy(*keys, "song_id").agg(F.count(F.lit(1)).alias("plays"))


def latest_counts(written: DataFrame) -> DataFrame:
    """One row per group with its latest count, from all that were written."""
    groups = [c for c in written.columns if c not in ("plays", PART_COLUMN)]
    return written.groupBy(*groups).agg(F.max("plays").alias("plays"))


def read_counts(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The counts at ``path`` as far as the stream has come; none before its first micro-batch."""
    return latest_counts(PartTable(spark, path, columns).read()).select(*columns.names)


def counts_writer(counts: DataFrame, path: str, checkpoint: str, merge_every: int = 100) -> DataStreamWriter:
    """Writer adding the changed counts of every micro-batch to the table at ``path``.

    After every ``merge_every`` micro-batches, what was written is merged to one row per group.
    """
    table = PartTable(counts.sparkSession, path, counts.schema)

    def write(changed: DataFrame, batch_id: int) -> None:
        table.write(changed, batch_label(checkpoint, batch_id), replace=False)
        if merge_every and (batch_id + 1) % merge_every == 0:
            table.merge(latest_counts)

    return each_batch(counts, write, checkpoint, mode="update")


def hourly_from_song_hours(song_hours: DataFrame) -> DataFrame:
    """Roll (hour, song) counts up to plays and distinct songs per hour."""
    return song_hours.groupBy("year", "month", "day", "hour").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("songs")
    )

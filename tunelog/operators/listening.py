"""What listeners do with songs, read from the polls of their players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelog.functions.json_values import get, integer_value, parse_json_text, variant_kind
from tunelog.functions.plan_shapes import evaluate_once
from tunelog.operators.snapshots import is_track

MINUTE_MS = 60_000


def heard_songs(polls: DataFrame) -> DataFrame:
    """Polls of a track with a text id: who heard which song, since when, how far in, and whether it was playing.

    Snapshots that lack details of the play record are kept as well. ``timestamp`` and
    ``progress_ms`` are NULL unless they are JSON integers.
    """
    parsed = polls.withColumn("_snapshot", parse_json_text(F.col("payload")))
    v = F.col("_snapshot")
    song, playing = get(v, "item.id"), get(v, "is_playing")
    read = parsed.select(
        "account_id",
        "poll_id",
        F.when(is_track(v) & (variant_kind(song) == "STRING"), F.try_variant_get(song, "$", "string")).alias("song_id"),
        integer_value(get(v, "timestamp")).alias("timestamp"),
        integer_value(get(v, "progress_ms")).alias("progress_ms"),
        F.when(variant_kind(playing) == "BOOLEAN", F.try_variant_get(playing, "$", "boolean")).alias("is_playing"),
    )
    return evaluate_once(read).where("song_id is not null")


def song_dropoff(polls: DataFrame) -> DataFrame:
    """Per song and minute of it: polls that found it playing there, and their listeners.

    Players are polled once a minute, so a song heard to its end is found about once in
    each of its minutes, and the counts fall where listeners stop. Copies of a poll count once.
    """
    heard = heard_songs(polls).where("is_playing and progress_ms >= 0")
    minute = F.floor(F.col("progress_ms") / MINUTE_MS).alias("song_minute")
    # One row per listener first, so that a song's polls are combined before they meet.
    by_listener = heard.groupBy("song_id", minute, "account_id").agg(F.count_distinct("poll_id").alias("polls"))
    return by_listener.groupBy("song_id", "song_minute").agg(
        F.sum("polls").alias("polls"), F.count(F.lit(1)).alias("listeners")
    )


def songs_played_next(polls: DataFrame, k: int = 10, gap_seconds: int = 1800) -> DataFrame:
    """The ``k`` songs that most often follow each song within ``gap_seconds``.

    A play is an account's song and snapshot time, however often it was polled. Plays are
    ordered within slots as long as the gap, and the last of a slot is followed by the first
    of the next slot, so that a very busy account is spread over tasks. ``share`` is out of all
    times the song was followed by another. Ties rank by song id.
    """
    gap = gap_seconds * 1000
    plays = heard_songs(polls).where("timestamp is not null").select("account_id", "song_id", "timestamp").distinct()
    slotted = plays.withColumn("slot", F.floor(F.col("timestamp") / gap))
    play = F.struct("timestamp", "song_id")
    order = Window.partitionBy("account_id", "slot").orderBy("timestamp", "song_id")
    later = slotted.groupBy("account_id", (F.col("slot") - 1).alias("slot")).agg(F.min(play).alias("later"))
    followed = (
        slotted.withColumn("next", F.lead(play).over(order))
        .join(later, ["account_id", "slot"], "left")
        .withColumn("next", F.coalesce("next", "later"))
        .where((F.col("next.song_id") != F.col("song_id")) & (F.col("next.timestamp") - F.col("timestamp") <= gap))
    )
    times = followed.groupBy("song_id", F.col("next.song_id").alias("next_song_id")).agg(F.count(F.lit(1)).alias("times"))
    song = Window.partitionBy("song_id")
    ranked = times.select(
        "*",
        (F.col("times") / F.sum("times").over(song)).alias("share"),
        F.row_number().over(song.orderBy(F.desc("times"), "next_song_id")).alias("rank"),
    )
    return ranked.where(F.col("rank") <= k)

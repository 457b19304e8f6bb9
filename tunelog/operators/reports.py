"""Reports over the stored listening history.

Each report is one aggregation, so Spark combines partial results on the map
side before the shuffle: a song, device or date that holds a large share of
all plays adds one partial row per task, not its rows. Where a report carries
the details of one stored row of a group, that row is picked with ``min`` of
a struct, which also combines partially and never collects a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelog.functions.timeparts import calendar_parts, epoch_ms_to_local, local_seconds, text_to_local, time_text
from tunelog.schema import ENRICHED_COLUMNS

DAY_KEY = ("song_id", "day", "month", "year")
DATE = ("year", "month", "day")

# Columns of one representative row in the daily song roll-up.
ROLLUP_DETAIL = tuple(c for c in ENRICHED_COLUMNS if c not in DAY_KEY)


def _all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _one_row(df: DataFrame, cols: tuple[str, ...] | list[str]) -> Column:
    """Struct of ``cols`` from the group's row that is first by time text, then id."""
    order = [c for c in ("timestamp", "id", "poll_id") if c in df.columns]
    return F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *cols))


def daily_play_counts(history: DataFrame) -> DataFrame:
    """Per (song_id, day, month, year), nulls being groups: rows with a song id."""
    return history.groupBy(*DAY_KEY).agg(F.count("song_id").alias("times_played"))


def first_play_per_song_day(history: DataFrame) -> DataFrame:
    """One stored row per (song_id, day, month, year): the earliest, then lowest id."""
    picked = history.groupBy(*DAY_KEY).agg(_one_row(history, ENRICHED_COLUMNS).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in ENRICHED_COLUMNS])


def daily_song_rollup(history: DataFrame) -> DataFrame:
    """Per song and date: ``times_played`` and one representative row's details.

    Rows with a NULL song id or date part are left out. One aggregation does
    the work of counting, picking a row and joining the two.
    """
    kept = history.where(_all_present(*DAY_KEY))
    agg = kept.groupBy(*DAY_KEY).agg(
        _one_row(kept, ROLLUP_DETAIL).alias("_row"), F.count(F.lit(1)).alias("times_played")
    )
    return agg.select(*DAY_KEY, *[F.col(f"_row.{c}").alias(c) for c in ROLLUP_DETAIL], "times_played")


def plays_by_weekday_hour(history: DataFrame) -> DataFrame:
    """Heat map: plays and distinct songs by weekday (1 = Sunday) and hour."""
    return (
        history.where(_all_present("weekday", "hour"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs"))
    )


def hourly_plays(history: DataFrame) -> DataFrame:
    """Plays and distinct devices per calendar date and hour."""
    return (
        history.where(_all_present(*DATE, "hour"))
        .groupBy(*DATE, "hour")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("device_name").alias("devices"))
    )


def daily_device_type_plays(history: DataFrame) -> DataFrame:
    """Plays and distinct devices per date and device type, NULL type a group of its own."""
    return (
        history.where(_all_present(*DATE))
        .groupBy(*DATE, "device_type")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("device_name").alias("devices"))
    )


def daily_context_plays(history: DataFrame) -> DataFrame:
    """Plays and distinct songs per date and listening context URL."""
    return (
        history.where(_all_present(*DATE))
        .groupBy(*DATE, "url")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs"))
    )


def daily_distinct_songs(history: DataFrame) -> DataFrame:
    """Per date: plays, distinct songs and distinct devices."""
    return (
        history.where(_all_present(*DATE))
        .groupBy(*DATE)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("song_id").alias("songs"),
            F.count_distinct("device_name").alias("devices"),
        )
    )


def artist_credits(history: DataFrame) -> DataFrame:
    """One row per stored row and distinct non-null artist id in it, with its name.

    The name is the one at the id's first position, so the two arrays stay
    aligned; an id repeated within a row is credited once.
    """
    ids = F.col("artists_id")
    distinct_ids = F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
    credits = F.transform(
        distinct_ids,
        lambda a: F.struct(
            a.alias("artist_id"),
            F.get(F.col("artists_name"), F.array_position(ids, a) - 1).alias("artist_name"),
        ),
    )
    return history.select("id", *DATE, F.explode(credits).alias("_c")).select(
        "id", *DATE, "_c.artist_id", "_c.artist_name"
    )


def daily_artist_plays(history: DataFrame) -> DataFrame:
    """Plays per artist and date, every artist of a play credited once."""
    credits = artist_credits(history.where(_all_present(*DATE)))
    agg = credits.groupBy(*DATE, "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min(F.struct("id", "artist_name")).alias("_n")
    )
    return agg.select(*DATE, "artist_id", F.col("_n.artist_name").alias("artist_name"), "plays")


def top_songs_per_day(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each date; ties share a rank and all are kept.

    The ranking window runs over per-song daily counts, one row per song that
    was played that day, never over the plays themselves.
    """
    counts = (
        history.where(_all_present("song_id", *DATE))
        .groupBy(*DATE, "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy(*DATE).orderBy(F.col("plays").desc())))
    return ranked.where(F.col("rank") <= F.lit(k)).select(*DATE, "song_id", "plays", F.col("rank").cast("int"))


def song_play_totals(history: DataFrame) -> DataFrame:
    """All-time totals per song: plays, distinct days, first and last play time text."""
    return (
        history.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.min(F.struct(F.col("song_name").isNull(), "id", "song_name")).getField("song_name").alias("song_name"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(*DATE).alias("days"),
            F.min("timestamp").alias("first_played"),
            F.max("timestamp").alias("last_played"),
        )
    )


def latest_play_per_device(history: DataFrame) -> DataFrame:
    """Each device's row with the largest time text, ties going to the largest id."""
    latest = (
        history.where(_all_present("device_name", "timestamp"))
        .groupBy("device_name")
        .agg(F.max(F.struct("timestamp", "id", "song_id", "song_name")).alias("_r"))
    )
    return latest.select("device_name", "_r.id", "_r.song_id", "_r.song_name", "_r.timestamp")


def history_calendar_mismatches(history: DataFrame) -> DataFrame:
    """Stored rows whose calendar columns disagree with their time text.

    Time text must read ``yyyy-MM-dd HH:mm:ss`` and name a real time; every
    part must then be present and equal that time's; a row without time text
    must have no parts.
    """
    ts = F.col("timestamp")
    local = text_to_local(ts)
    expected = calendar_parts(local)
    parts = ("year", "month", "day", "weekday", "hour", "minute")
    differs = F.lit(False)
    for p in parts:
        differs = differs | ~F.coalesce(F.col(p) == expected[p], F.lit(False))
    any_part = F.lit(False)
    for p in parts:
        any_part = any_part | F.col(p).isNotNull()
    bad = F.when(ts.isNull(), any_part).otherwise(local.isNull() | differs)
    return history.where(bad).select("id", "timestamp", *parts)


def history_without_repeats(history: DataFrame) -> DataFrame:
    """Each play once: rows equal in all columns but ``id`` become the one with the smallest id.

    ``times_stored`` tells how many rows it stands for. Nulls are equal, and text
    and arrays compare exactly.
    """
    plays = history.groupBy(*ENRICHED_COLUMNS).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("times_stored"))
    return plays.select("id", *ENRICHED_COLUMNS, "times_stored")


def device_sessions(history: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Listening sessions per device: plays without a pause longer than ``gap_seconds``.

    Rows without a device name or a real time are left out. Plays are first split
    into runs within each device's day, so that a device with very many plays is
    spread over tasks; the runs, a few per day, are then joined across midnight.
    """
    plays = (
        history.where(F.col("device_name").isNotNull())
        .select("device_name", "song_id", local_seconds(text_to_local(F.col("timestamp"))).alias("_time"))
        .where(F.col("_time").isNotNull())
        .groupBy("device_name", "song_id", "_time")
        .agg(F.count(F.lit(1)).alias("_plays"))
        .withColumn("_day", F.floor(F.col("_time") / 86400))
    )

    def numbered(df: DataFrame, name: str, start: str, end: str, *within: str) -> DataFrame:
        """Add a number that grows by one after each pause longer than the gap."""
        order = Window.partitionBy(*within).orderBy(start)
        paused = F.coalesce(F.col(start) - F.lag(end).over(order) > gap_seconds, F.lit(False))
        return df.withColumn("_paused", paused.cast("int")).withColumn(name, F.sum("_paused").over(order))

    run = ["device_name", "_day", "_run"]
    span = [F.min("_time").alias("_start"), F.max("_time").alias("_end")]
    in_runs = numbered(plays, "_run", "_time", "_time", "device_name", "_day")
    runs = numbered(in_runs.groupBy(*run).agg(*span), "_session", "_start", "_end", "device_name")
    sessions = (
        in_runs.join(runs.select(*run, "_session"), run)
        .groupBy("device_name", "_session")
        .agg(*span, F.sum("_plays").alias("plays"), F.count_distinct("song_id").alias("songs"))
    )
    return sessions.select(
        "device_name",
        time_text(epoch_ms_to_local(F.col("_start") * 1000)).alias("started"),
        time_text(epoch_ms_to_local(F.col("_end") * 1000)).alias("ended"),
        (F.col("_end") - F.col("_start")).alias("length_seconds"),
        "plays",
        "songs",
    )


def approx_daily_distinct(history: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per date."""
    return (
        history.where(_all_present(*DATE))
        .groupBy(*DATE)
        .agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))
    )


def approx_daily_distinct_artists(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct artist ids heard per date."""
    ids = history.where(_all_present(*DATE)).select(*DATE, F.explode_outer("artists_id").alias("artist_id"))
    return ids.groupBy(*DATE).agg(F.approx_count_distinct("artist_id", rsd).cast("double").alias("artists_approx"))


def heavy_hitter_songs(history: DataFrame, k: int = 20) -> DataFrame:
    """Songs holding at least 1/(2k) of all plays with a song id, the ``k`` largest.

    Every song with a share of 1/k or more is among them. Counts per song are
    exact and combine on the map side, so only one row per song and task is
    shuffled; the cut-off then keeps at most 2k candidates.
    """
    plays = history.where(F.col("song_id").isNotNull())
    counts = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
    total = plays.count()
    return (
        counts.where(F.col("_n") * F.lit(2 * k) >= F.lit(total))
        .orderBy(F.col("_n").desc(), F.col("song_id"))
        .limit(k)
        .select("song_id", F.col("_n").cast("double").alias("plays_approx"))
    )


def topic_partition_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and create-time ranges, null values."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_created"),
        F.max("timestamp").alias("last_created"),
        F.sum(F.col("value").isNull().cast("bigint")).alias("null_values"),
    )

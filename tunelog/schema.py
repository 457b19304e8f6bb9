"""Field specs shared by every job.

The play record is declared once here; the snapshot paths it is read from,
the Spark schema it is decoded with, the history table layout and the column
width limits are all derived from this one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PlayField:
    """One field of the flat play record."""

    name: str
    dtype: T.DataType
    # JSON path inside a player snapshot; ``[*]`` marks a field read from
    # every element of an array.
    snapshot_path: str
    # Width of the history table column in characters, or None for no limit.
    width: int | None


STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
STRINGS = T.ArrayType(T.StringType(), True)

# The eleven play-record fields, in record order, with the snapshot path each
# comes from and the VARCHAR width of its history table column.
PLAY_FIELDS: tuple[PlayField, ...] = (
    PlayField("device_name", STRING, "device.name", 100),
    PlayField("device_type", STRING, "device.type", 100),
    PlayField("url", STRING, "context.external_urls.web", 200),
    PlayField("artists_name", STRINGS, "item.artists[*].name", None),
    PlayField("artists_id", STRINGS, "item.artists[*].id", None),
    PlayField("album_name", STRING, "item.album.name", 100),
    PlayField("album_picture", STRING, "item.album.images[0].url", 200),
    PlayField("song_name", STRING, "item.name", 100),
    PlayField("song_id", STRING, "item.id", 25),
    PlayField("timestamp", LONG, "timestamp", 50),
    PlayField("playing_type", STRING, "currently_playing_type", 5),
)

PLAY_COLUMNS: tuple[str, ...] = tuple(f.name for f in PLAY_FIELDS)

PLAY_RECORD_SCHEMA = T.StructType([T.StructField(f.name, f.dtype, True) for f in PLAY_FIELDS])

# The play key that repeat suppression works on.
PLAY_KEY: tuple[str, str] = ("song_id", "timestamp")

CALENDAR_COLUMNS: tuple[str, ...] = ("year", "month", "day", "weekday", "hour", "minute")

# The 17 enriched columns: the play record with ``timestamp`` as text, then
# the calendar parts of that time.
ENRICHED_FIELDS = T.StructType(
    [
        T.StructField(f.name, STRING if f.name == "timestamp" else f.dtype, True)
        for f in PLAY_FIELDS
    ]
    + [T.StructField(c, INT, True) for c in CALENDAR_COLUMNS]
)
ENRICHED_COLUMNS: tuple[str, ...] = tuple(ENRICHED_FIELDS.fieldNames())

# The history table: a row id, then the 17 enriched columns.
HISTORY_SCHEMA = T.StructType([T.StructField("id", LONG, True)] + list(ENRICHED_FIELDS.fields))
HISTORY_COLUMNS: tuple[str, ...] = tuple(HISTORY_SCHEMA.fieldNames())

# Character limits of the history table's text columns.
WIDTH_LIMITS: dict[str, int] = {f.name: f.width for f in PLAY_FIELDS if f.width is not None}

# The landed poll log: one row per poll of the player API.
POLL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", LONG, True),
        T.StructField("account_id", LONG, True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("payload", STRING, True),
    ]
)
POLL_LOG_COLUMNS: tuple[str, ...] = tuple(POLL_LOG_SCHEMA.fieldNames())

# A topic message with the envelope a topic source presents.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", STRING, True),
        T.StructField("partition", INT, True),
        T.StructField("offset", LONG, True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", INT, True),
    ]
)
ENVELOPE_COLUMNS: tuple[str, ...] = tuple(ENVELOPE_SCHEMA.fieldNames())

# Columns of a flattened snapshot: poll identity, then the play record.
FLAT_COLUMNS: tuple[str, ...] = ("poll_id", "polled_at") + PLAY_COLUMNS

# Default settings of the jobs.
DEFAULT_TTL_SECONDS = 600
DEFAULT_ZONE = "UTC"
DEFAULT_TOPIC = "listening_plays"

"""From landed player snapshots to keyed plays.

A poll passes five gates in order: its payload is an answer (active), the
answer is a music track, every field the play record needs can be reached
(complete), and its snapshot timestamp is an integer (keyed). All gates and
the flattened fields come from one parse of the payload, computed in a single
projection so that the JSON text is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelog.functions.json_values import (
    all_have,
    array_of_objects,
    array_pluck,
    get,
    integer_value,
    is_empty_answer,
    is_object_text,
    only_value,
    parse_closed_list,
    variant_kind,
)
from tunelog.functions.plan_shapes import evaluate_once
from tunelog.functions.timeparts import utc_date
from tunelog.schema import FLAT_COLUMNS, PLAY_FIELDS, POLL_LOG_COLUMNS, PlayField

# Stages a poll can stop at, in the order the gates are applied.
INACTIVE = "inactive"
NOT_TRACK = "not_track"
INCOMPLETE = "incomplete"
NO_KEY = "no_key"
KEYED = "keyed"

TRACK_TYPE = "track"

_SNAP = "_snapshot"
_STAGE = "stage"
_PASSES = "_passes"
_MISSING = "missing_path"


def _array_parts(path: str) -> tuple[str, str]:
    """``item.artists[*].name`` -> (``item.artists``, ``name``)."""
    array_path, field = path.split("[*].")
    return array_path, field


def _with_snapshot(polls: DataFrame) -> DataFrame:
    """Polls with their parsed payload. It is parsed in a projection of its own, so that this happens once."""
    closed = polls.withColumn(_SNAP, parse_closed_list(F.col("payload")))
    return closed.withColumn(_SNAP, only_value(F.col(_SNAP), F.col("payload")))


def _read(v: Column, fields: tuple[PlayField, ...]) -> dict[str, Column]:
    """What the snapshot holds at every path, and every array, that the play record needs."""
    arrays = {path: array_of_objects(v, path, names) for path, names in _array_fields(fields).items()}
    return arrays | {f.snapshot_path: get(v, f.snapshot_path) for f in fields if "[*]." not in f.snapshot_path}


def _required_checks(found: dict[str, Column], fields: tuple[PlayField, ...]) -> list[tuple[str, Column]]:
    """(path, can be reached) for every path the play record needs, in field order."""
    checks: list[tuple[str, Column]] = []
    for f in fields:
        if f.name == "playing_type":
            continue
        if "[*]." in f.snapshot_path:
            array_path, elem = _array_parts(f.snapshot_path)
            reached = found[array_path].isNotNull() & all_have(found[array_path], elem)
        else:
            reached = found[f.snapshot_path].isNotNull()
        checks.append((f.snapshot_path, reached))
    return checks


def _array_fields(fields: tuple[PlayField, ...]) -> dict[str, list[str]]:
    """Array path to the element fields read from it, e.g. item.artists -> [name, id]."""
    out: dict[str, list[str]] = {}
    for f in fields:
        if "[*]." in f.snapshot_path:
            array_path, elem = _array_parts(f.snapshot_path)
            out.setdefault(array_path, []).append(elem)
    return out


def _flat_value(found: dict[str, Column], f: PlayField) -> Column:
    """One play-record field from what :func:`_read` found."""
    if f.name == "playing_type":
        return F.lit(TRACK_TYPE)
    if "[*]." in f.snapshot_path:
        array_path, elem = _array_parts(f.snapshot_path)
        return array_pluck(found[array_path], elem)
    if isinstance(f.dtype, T.LongType):
        return integer_value(found[f.snapshot_path])
    return get(found[f.snapshot_path], "$", "string")


def _gates(v: Column) -> tuple[Column, Column]:
    """Whether a poll's payload is an answer, and whether that answer is a music track."""
    payload = F.col("payload")
    false = F.lit(False)
    active = F.coalesce(v.isNotNull() & ~is_empty_answer(payload), false)
    track = F.coalesce(
        active & is_object_text(payload) & (get(v, "currently_playing_type", "string") == TRACK_TYPE), false
    )
    return active, track


def is_track(v: Column) -> Column:
    """True when a poll's parsed payload is a music track."""
    return _gates(v)[1]


def classify_polls(polls: DataFrame, fields: tuple[PlayField, ...] = PLAY_FIELDS) -> DataFrame:
    """Every poll with the stage it reaches, the path it lacks, and its play record.

    Adds ``stage`` (inactive, not_track, incomplete, no_key or keyed),
    ``missing_path`` (the first required path that an incomplete snapshot lacks)
    and the eleven flattened fields, which are NULL unless the snapshot is complete.
    """
    parsed = _with_snapshot(polls)
    v = F.col(_SNAP)
    # Every path is read once, before the checks and the fields that use it.
    reads = _read(v, fields)
    found = {path: F.col(f"_read{k}") for k, path in enumerate(reads)}
    gates = [c.alias(name) for c, name in zip(_gates(v), ("_active", "_track"), strict=True)]
    parsed = parsed.select(*polls.columns, *gates, *[c.alias(f"_read{k}") for k, c in enumerate(reads.values())])
    active, track = F.col("_active"), F.col("_track")
    missing: Column = F.lit(None).cast("string")
    for path, reached in reversed(_required_checks(found, fields)):
        missing = F.when(~F.coalesce(reached, F.lit(False)), F.lit(path)).otherwise(missing)
    complete = track & missing.isNull()
    flat = {f.name: F.when(complete, _flat_value(found, f)) for f in fields}
    stage = (
        F.when(~active, F.lit(INACTIVE))
        .when(~track, F.lit(NOT_TRACK))
        .when(~complete, F.lit(INCOMPLETE))
        .when(flat["timestamp"].isNull(), F.lit(NO_KEY))
        .otherwise(F.lit(KEYED))
    )
    classified = parsed.select(
        *polls.columns,
        stage.alias(_STAGE),
        F.when(track & ~complete, missing).alias(_MISSING),
        *[c.alias(name) for name, c in flat.items()],
    )
    return evaluate_once(classified)


def partial_plays(polls: DataFrame, fields: tuple[PlayField, ...] = PLAY_FIELDS) -> DataFrame:
    """Play records of track snapshots that hold an item, with nulls for what they lack.

    Artist names and ids have one element per artist, null where it can't be reached. Snapshots
    without an integer timestamp have no play key and are left out.
    """
    parsed = _with_snapshot(polls)
    v = F.col(_SNAP)
    flat = [_flat_value(_read(v, fields), f).alias(f.name) for f in fields]
    usable = F.coalesce(is_track(v) & (variant_kind(get(v, "item")) == "OBJECT"), F.lit(False))
    read = evaluate_once(parsed.select("poll_id", "polled_at", *flat, usable.alias(_PASSES)))
    return read.where(F.col(_PASSES) & F.col("timestamp").isNotNull()).select(*FLAT_COLUMNS)


def _stages_from(stage: str) -> list[str]:
    order = [INACTIVE, NOT_TRACK, INCOMPLETE, NO_KEY, KEYED]
    return order[order.index(stage):]


def _through_gate(polls: DataFrame, gate: int) -> DataFrame:
    """Polls that pass one of the two gates; only what the gate needs is read from the payload."""
    parsed = _with_snapshot(polls)
    passes = _gates(F.col(_SNAP))[gate]
    return evaluate_once(parsed.select(*polls.columns, passes.alias(_PASSES))).where(_PASSES).select(*polls.columns)


def active_polls(polls: DataFrame) -> DataFrame:
    """Polls whose payload is one JSON value other than null, false, 0, "", {} or []."""
    return _through_gate(polls, 0)


def track_polls(polls: DataFrame) -> DataFrame:
    """Active polls whose snapshot's ``currently_playing_type`` is exactly "track"."""
    return _through_gate(polls, 1)


def listening_minutes_daily(polls: DataFrame) -> DataFrame:
    """Minutes listened and distinct songs per account and UTC date.

    Players are polled once a minute, so each distinct poll that finds a track
    playing (``is_playing`` is JSON true) stands for one minute. A paused player
    adds none. Songs without a text id are not counted.
    """
    parsed = _with_snapshot(polls)
    v = F.col(_SNAP)
    playing, song = get(v, "is_playing"), get(v, "item.id")
    is_playing = (variant_kind(playing) == "BOOLEAN") & F.try_variant_get(playing, "$", "boolean")
    minutes = evaluate_once(
        parsed.select(
            "account_id",
            "poll_id",
            utc_date(F.col("polled_at")).alias("listen_date"),
            F.when(variant_kind(song) == "STRING", F.try_variant_get(song, "$", "string")).alias("song_id"),
            F.coalesce(_gates(v)[1] & is_playing, F.lit(False)).alias(_PASSES),
        )
    ).where(_PASSES)
    return minutes.groupBy("account_id", "listen_date").agg(
        F.count_distinct("poll_id").alias("minutes"), F.count_distinct("song_id").alias("songs")
    )


def complete_snapshots(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Track polls that hold every required field, and the refused ones.

    Returns ``(complete, rejected)``: complete rows keep the poll log columns
    unchanged; rejected rows carry ``poll_id`` and ``missing_path``.
    """
    c = classify_polls(polls)
    ok = c.where(F.col(_STAGE).isin(_stages_from(NO_KEY))).select(*polls.columns)
    rejected = c.where(F.col(_STAGE) == INCOMPLETE).select("poll_id", _MISSING)
    return ok, rejected


def flatten_snapshots(polls: DataFrame) -> DataFrame:
    """Each complete snapshot as ``poll_id``, ``polled_at`` and the eleven play fields."""
    c = classify_polls(polls)
    return c.where(F.col(_STAGE).isin(_stages_from(NO_KEY))).select(*FLAT_COLUMNS)


def keyed_plays(polls: DataFrame) -> DataFrame:
    """Flattened plays with a usable key: an integer snapshot timestamp."""
    c = classify_polls(polls)
    return c.where(F.col(_STAGE) == KEYED).select(*FLAT_COLUMNS)


__all__ = [
    "INACTIVE",
    "NOT_TRACK",
    "INCOMPLETE",
    "NO_KEY",
    "KEYED",
    "POLL_LOG_COLUMNS",
    "classify_polls",
    "active_polls",
    "track_polls",
    "listening_minutes_daily",
    "complete_snapshots",
    "flatten_snapshots",
    "keyed_plays",
]

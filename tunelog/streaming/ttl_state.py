"""Repeat suppression on a stream, deciding every row on arrival.

The state of a play key is one number: the poll time of the key's last kept row.
A row is kept when its key has no state or when it was polled at least one
TTL after that time; later-arriving rows polled earlier are suppressed like
any other repeat. The state is committed with each micro-batch in the
checkpoint, so a restarted query keeps suppressing repeats of plays kept
before the stop.

Keys are kept in buckets, and one Python call decides all rows of a bucket. A
bucket holds the plays of one hour, or a share of them, so it stops growing when
the hour is over, and a micro-batch reads and writes only the buckets of the
plays that it holds.

State has no time limit: a play that lands weeks late is decided like any
other, and no row is dropped. It is kept in RocksDB, on the executors' disks,
and grows by one entry per play.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tunelog.schema import DEFAULT_TTL_SECONDS, PLAY_KEY
from tunelog.session import ship_with_tasks

ship_with_tasks(__name__)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

HOUR_MS = 3_600_000

# Added to every row: whether it is kept, and whether the same poll has not arrived before.
KEPT, FIRST_COPY = "kept", "first_copy"

_KEY, _TIME, _ARRIVAL = "_ttl_key", "_ttl_time_us", "_ttl_arrival_us"
_HOUR, _SHARE = "_ttl_hour", "_ttl_share"
_STATE = "keys array<string>, last_kept array<long>, polls array<long>"


def _decide(ttl_us: int, poll_col: str, every_row: bool):
    """The state function of a bucket: decides its rows in arrival order.

    Times arrive as epoch microseconds, so the decisions do not depend on the
    session time zone that pandas timestamps are shown in.
    """

    def decide(bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [frame for frame in batches if not frame.empty]
        if not frames:
            return
        pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        keys, last_kept, seen = state.get if state.exists else ([], [], [])
        last, polls = dict(zip(keys, last_kept, strict=True)), set(seen)
        order = np.lexsort((pdf[poll_col].to_numpy(), pdf[_ARRIVAL].to_numpy()))
        kept, first = np.zeros(len(pdf), bool), np.zeros(len(pdf), bool)
        rows = zip(order.tolist(), *(pdf[c].to_numpy()[order].tolist() for c in (_KEY, _TIME, poll_col)), strict=True)
        for i, key, time, poll in rows:
            if key is not None and (key not in last or time - last[key] >= ttl_us):
                kept[i], last[key] = True, time
            if every_row and poll not in polls:
                first[i] = True
                polls.add(poll)
        state.update((list(last), list(last.values()), sorted(polls)))
        pdf[KEPT], pdf[FIRST_COPY] = kept, first
        yield pdf if every_row else pdf[kept]

    return decide


def stream_decisions(
    polls: DataFrame,
    keyed: Column,
    keys: tuple[str, ...] = PLAY_KEY,
    time_col: str = "polled_at",
    arrival: tuple[str, str] = ("landed_at", "poll_id"),
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
    every_row: bool = True,
    buckets_per_hour: int = 1,
) -> DataFrame:
    """Rows of a streaming DataFrame with ``kept`` and ``first_copy``, in append mode.

    The TTL rule applies to rows where ``keyed`` is true; others are never kept. The last
    of ``keys`` is a time in epoch milliseconds. Within a micro-batch, rows are decided in
    ``arrival`` order (a time column, then the poll's id); across micro-batches, in the order the
    batches come. Without ``every_row``, only kept rows return, and copies are not told apart.

    ``buckets_per_hour`` divides the plays of an hour so that a bucket holds a few
    hundred; it can't change for a checkpoint. Selects the RocksDB state store for the session's streams.
    """
    polls.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    landed, poll = arrival
    key = F.when(keyed, F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}))
    # Copies of a poll have equal times, so they share a bucket with or without a key.
    hour = F.when(keyed, F.floor(F.col(keys[-1]) / HOUR_MS)).otherwise(F.floor(F.unix_millis(time_col) / HOUR_MS))
    share = F.pmod(F.xxhash64(F.coalesce(key, F.col(poll).cast("string"))), F.lit(buckets_per_hour))
    timed = polls.select(
        "*",
        key.alias(_KEY),
        F.unix_micros(time_col).alias(_TIME),
        F.unix_micros(landed).alias(_ARRIVAL),
        hour.cast("long").alias(_HOUR),
        share.alias(_SHARE),
        F.lit(True).alias(KEPT),
        F.lit(True).alias(FIRST_COPY),
    )
    decide = _decide(int(round(ttl_seconds * 1_000_000)), poll, every_row)
    return (
        timed.groupBy(_HOUR, _SHARE)
        .applyInPandasWithState(decide, timed.schema, _STATE, "append", GroupStateTimeout.NoTimeout)
        .drop(_KEY, _TIME, _ARRIVAL, _HOUR, _SHARE)
    )


def stream_ttl_dedup(keyed: DataFrame, ttl_seconds: float = DEFAULT_TTL_SECONDS, buckets_per_hour: int = 1) -> DataFrame:
    """Kept rows of a streaming DataFrame of keyed plays, in append mode."""
    kept = stream_decisions(
        keyed, F.lit(True), ttl_seconds=ttl_seconds, every_row=False, buckets_per_hour=buckets_per_hour
    )
    return kept.drop(KEPT, FIRST_COPY)

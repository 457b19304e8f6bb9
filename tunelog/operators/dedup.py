"""Repeat suppression with a time-to-live, as a batch job.

Per play key, rows are taken in ``(polled_at, poll_id)`` order. A row is kept
when it is the key's first, or when its ``polled_at`` is at least one TTL after
the key's last *kept* row; a suppressed row never extends the TTL. So a player
that shows one snapshot for an hour is emitted once every TTL.

The rule is a sequential fold, which a plain ``dropDuplicates``,
``session_window`` or ``lag`` test cannot express. Spark brings the rows of a key
together and sorts them; each task then passes over its rows once, in Arrow
batches, and remembers only the current key and its last kept time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.schema import DEFAULT_TTL_SECONDS, PLAY_KEY
from tunelog.session import ship_with_tasks

ship_with_tasks(__name__)

_T = "_ttl_time_us"


def _keep_first_per_ttl(keys: list[str], ttl_us: int):
    """One ordered pass over rows sorted by key and time."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last = None, 0
        for batch in batches:
            kept = []
            names = zip(*[batch[k].to_pylist() for k in keys], strict=True)
            for place, (key, time) in enumerate(zip(names, batch[_T].to_pylist(), strict=True)):
                if key != current or time - last >= ttl_us:
                    kept.append(place)
                    current, last = key, time
            yield batch.take(pa.array(np.array(kept, np.int64)))

    return fold


def ttl_dedup(
    df: DataFrame,
    keys: tuple[str, ...] | list[str] = PLAY_KEY,
    time_col: str = "polled_at",
    order_col: str = "poll_id",
    ttl_seconds: float = DEFAULT_TTL_SECONDS,
) -> DataFrame:
    """Rows that pass the TTL rule, one per kept poll; exact copies give one row.

    ``keys`` compare null-safely, so a NULL song id is a key value of its own.
    ``order_col`` breaks ties of ``time_col``. The rows of one key pass through one
    task, in memory that does not grow with their number.
    """
    if ttl_seconds <= 0:
        raise ValueError("ttl_seconds must be positive")
    keys = list(keys)
    timed = df.withColumn(_T, F.unix_micros(F.col(time_col)))
    ordered = timed.repartition(*keys).sortWithinPartitions(*keys, _T, order_col)
    return ordered.mapInArrow(_keep_first_per_ttl(keys, int(round(ttl_seconds * 1_000_000))), timed.schema).drop(_T)

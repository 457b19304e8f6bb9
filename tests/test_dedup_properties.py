"""Repeat suppression against a plain fold on random poll sets."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunelog.operators.dedup import ttl_dedup

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
SCHEMA = "poll_id long, polled_at timestamp, song_id string, timestamp long"

polls = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=4000),      # seconds after the start
        st.sampled_from([None, "a", "b"]),            # song id, NULL included
        st.sampled_from([1, 2]),                        # snapshot timestamp
        st.booleans(),                                  # also landed as an exact copy
    ),
    min_size=1,
    max_size=40,
)


def plain_fold(rows, ttl_s=600):
    kept, last = set(), {}
    for poll_id, secs, song, ts in sorted(rows, key=lambda r: (r[1], r[0])):
        key = (song, ts)
        if key not in last or secs - last[key] >= ttl_s:
            kept.add(poll_id)
            last[key] = secs
    return kept


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(polls)
def test_matches_plain_fold(spark, sample):
    rows = [(i, secs, song, ts) for i, (secs, song, ts, _) in enumerate(sample)]
    copies = [(i, secs, song, ts) for i, (secs, song, ts, again) in enumerate(sample) if again]
    data = [(i, T0 + dt.timedelta(seconds=secs), song, ts) for i, secs, song, ts in rows + copies]
    df = spark.createDataFrame(data, SCHEMA)
    expected = plain_fold(rows)
    got = [r[0] for r in ttl_dedup(df).select("poll_id").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected

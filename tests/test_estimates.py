"""Estimated distinct counts and heavy hitters stay within their allowed error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunelog.plans import history

DATE = ["year", "month", "day"]


def exact(spark, tables, column, explode=False):
    rows = history.history(spark, tables).where(F.col("year").isNotNull() & F.col("month").isNotNull()
                                               & F.col("day").isNotNull())
    if explode:
        rows = rows.select(*DATE, F.explode_outer(column).alias(column))
    return {tuple(r[:3]): r[3] for r in rows.groupBy(*DATE).agg(F.count_distinct(column)).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,column,alias,explode", [
    ("approx_daily_distinct_songs", "song_id", "songs_approx", False),
    ("approx_daily_distinct_devices", "device_name", "devices_approx", False),
    ("approx_daily_distinct_artists", "artists_id", "artists_approx", True),
])
def test_daily_estimates_within_five_percent(spark, data_root, folder, query, column, alias, explode):
    tables = str(data_root / folder)
    truth = exact(spark, tables, column, explode)
    got = {tuple(r[:3]): r[alias] for r in getattr(history, query)(spark, tables).collect()}
    assert set(got) == set(truth)
    for date, n in truth.items():
        assert abs(got[date] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, folder):
    tables = str(data_root / folder)
    plays = history.history(spark, tables).where(F.col("song_id").isNotNull())
    total = plays.count()
    counts = {r[0]: r[1] for r in plays.groupBy("song_id").count().collect()}
    got = {r["song_id"]: r["plays_approx"] for r in history.approx_top_songs(spark, tables).collect()}
    assert len(got) <= 20
    assert {s for s, n in counts.items() if n * 20 >= total} <= set(got)
    for s, n in got.items():
        assert counts[s] * 40 >= total and abs(n - counts[s]) <= 0.01 * counts[s]

"""History reports on hand-built rows with nulls, ties and repeats."""

from __future__ import annotations

from tunelog.operators import reports
from tunelog.schema import HISTORY_SCHEMA


def history(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(HISTORY_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in HISTORY_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


DAY = {"year": 2026, "month": 3, "day": 2}


def test_null_song_group_counts_zero(spark):
    h = history(spark, [{"id": 1, "song_id": None, **DAY}, {"id": 2, "song_id": "a", **DAY},
                        {"id": 3, "song_id": "a", **DAY}, {"id": 4}])
    got = {(r["song_id"], r["year"]): r["times_played"] for r in reports.daily_play_counts(h).collect()}
    assert got == {(None, 2026): 0, ("a", 2026): 2, (None, None): 0}


def test_rank_ties_share_and_skip(spark):
    rows, i = [], 0
    for song, n in [("a", 3), ("b", 3), ("c", 2), ("d", 1)]:
        for _ in range(n):
            i += 1
            rows.append({"id": i, "song_id": song, **DAY})
    got = {r["song_id"]: r["rank"] for r in reports.top_songs_per_day(history(spark, rows), k=3).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_latest_play_ties_go_to_largest_id(spark):
    t = "2026-03-02 10:00:00"
    h = history(spark, [{"id": 5, "device_name": "Phone", "timestamp": t, "song_id": "x"},
                        {"id": 9, "device_name": "Phone", "timestamp": t, "song_id": "y"},
                        {"id": 7, "device_name": "phone", "timestamp": "2026-03-01 10:00:00", "song_id": "z"},
                        {"id": 8, "device_name": "Tablet", "timestamp": None, "song_id": "w"}])
    got = {r["device_name"]: (r["id"], r["song_id"]) for r in reports.latest_play_per_device(h).collect()}
    assert got == {"Phone": (9, "y"), "phone": (7, "z")}


def test_artist_credited_once_per_row(spark):
    h = history(spark, [{"id": 1, "artists_id": ["a", "a", None, "b"], "artists_name": ["A", "A2", "N", "B"], **DAY},
                        {"id": 2, "artists_id": [], "artists_name": [], **DAY},
                        {"id": 3, "artists_id": None, **DAY}])
    got = {r["artist_id"]: (r["artist_name"], r["plays"]) for r in reports.daily_artist_plays(h).collect()}
    assert got == {"a": ("A", 1), "b": ("B", 1)}


def test_calendar_mismatches(spark):
    good = {"timestamp": "2026-03-01 23:59:00", "year": 2026, "month": 3, "day": 1, "weekday": 1, "hour": 23,
            "minute": 59}
    h = history(spark, [
        {"id": 1, **good},
        {"id": 2, **{**good, "weekday": 2}},
        {"id": 3, **{**good, "timestamp": "2026-02-30 10:00:00"}},
        {"id": 4, **{**good, "timestamp": None}},
        {"id": 5},
        {"id": 6, **{**good, "timestamp": "2026-03-01T23:59:00"}},
    ])
    got = sorted(r["id"] for r in reports.history_calendar_mismatches(h).collect())
    assert got == [2, 3, 4, 6]


def test_sessions_split_after_more_than_the_gap_and_run_past_midnight(spark):
    times = ["2026-03-02 23:20:00", "2026-03-02 23:50:00", "2026-03-03 00:20:00", "2026-03-03 00:50:01",
             "2026-03-03 00:50:01", "2026-02-30 10:00:00", None]
    rows = [{"id": i, "device_name": "Phone", "timestamp": t, "song_id": s}
            for i, (t, s) in enumerate(zip(times, ["a", "b", "a", None, "c", "d", "e"]))]
    rows += [{"id": 50, "device_name": "phone", "timestamp": times[0]}, {"id": 51, "timestamp": times[0]}]
    got = sorted(tuple(r) for r in reports.device_sessions(history(spark, rows)).collect())
    assert got == [
        ("Phone", times[0], times[2], 3600, 3, 2),
        ("Phone", times[3], times[3], 0, 2, 1),
        ("phone", times[0], times[0], 0, 1, 0),
    ]


def test_repeats_are_rows_equal_in_every_column_but_id(spark):
    play = {"device_name": "Phone", "artists_id": ["a", None], "song_id": "x"}
    h = history(spark, [{"id": 4, **play}, {"id": 2, **play}, {"id": 3, **play, "device_name": "Phone "},
                        {"id": 5, **play, "artists_id": []}, {"id": 6, **play, "artists_id": None}, {"id": 7},
                        {"id": 8}])
    got = {r["id"]: r["times_stored"] for r in reports.history_without_repeats(h).collect()}
    assert got == {2: 2, 3: 1, 5: 1, 6: 1, 7: 2}

"""Message encoding and decoding, and epoch milliseconds to calendar parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunelog.functions.timeparts import calendar_parts, epoch_ms_to_local, time_text
from tunelog.operators.messages import decode_messages, encode_messages, undecodable_messages
from tunelog.schema import PLAY_COLUMNS, PLAY_RECORD_SCHEMA

ENVELOPE = "partition int, offset long, value binary"


def decode(spark, values):
    rows = [(0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE)
    return [r.asDict() for r in decode_messages(df).orderBy("offset").collect()]


def test_round_trip_keeps_values(spark):
    # Made-up play records, including text that needs escaping.
    records = [
        ("Salón 8", "TV", "https://x.test/a?b=1", ["Ven Stöka", None], ["id1", None], "嚕俰", None,
         'Say "hi" \\ 😀', "s1", 1739786400999, "track"),
        (None, None, None, [], [], None, None, None, None, None, None),
    ]
    plays = spark.createDataFrame(records, PLAY_RECORD_SCHEMA).withColumn("poll_id", F.lit(1))
    encoded = encode_messages(plays).select(F.lit(0).alias("partition"), F.lit(0).alias("offset"), "value")
    back = [tuple(r[c] for c in PLAY_COLUMNS) for r in decode_messages(encoded).collect()]
    assert sorted(back, key=repr) == sorted([tuple(r) for r in records], key=repr)


@pytest.mark.parametrize("value", [None, "", "{bad", "null", "[1, 2]", "5", '{"device_name": "x"'])
def test_unreadable_values_give_all_nulls(spark, value):
    row = decode(spark, [value])[0]
    assert all(row[c] is None for c in PLAY_COLUMNS)


def test_field_rules(spark):
    value = (
        '{"Song_Name": "x", "song_name": 7, "timestamp": "5", "artists_name": "p", '
        '"artists_id": ["a", null], "device_name": {"k": 1}, "extra": 1, "url": "u"}'
    )
    row = decode(spark, [value])[0]
    assert row["song_name"] == "7"
    assert row["timestamp"] is None
    assert row["artists_name"] is None
    assert row["artists_id"] == ["a", None]
    assert row["device_name"] is None
    assert row["url"] == "u"
    assert decode(spark, ['{"timestamp": 5.5}'])[0]["timestamp"] is None
    assert decode(spark, ['  {"timestamp": 1739786400999}\n'])[0]["timestamp"] == 1739786400999


@pytest.mark.parametrize(
    ("value", "name"),
    [
        ('{"x": {"song_name": 5.1}, "song_name": 5.10}', "5.10"),
        ('{"song_name": 5.1, "song_name": 5.10}', "5.10"),
        ('{"song_name": 5.10, "x": {"song_name": 5.1}}', "5.10"),
        ('{"song_name" :\n-1E+2 }', "-1E+2"),
        ('{"url": "\\"song_name\\":7", "song_name": 12345678901234567890.50}', "12345678901234567890.50"),
        ('{"song_name": 05}', None),
        ('{"song_name": 5.1.2}', None),
        ('{"song_name": 5', None),
    ],
)
def test_numbers_in_text_fields_keep_their_text(spark, value, name):
    assert decode(spark, [value])[0]["song_name"] == name


def test_quarantine_reasons(spark):
    values = [None, "", "{bad", "[1]", '{"timestamp": "5"}', '{"artists_id": [1]}', '{"song_id": null}', "{}"]
    rows = [(0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE)
    got = {r["offset"]: r["reason"] for r in undecodable_messages(df).collect()}
    assert got == {0: "empty", 1: "empty", 2: "malformed", 3: "not_object", 4: "mistyped", 5: "mistyped"}


TIMES = [
    (1739786400999, "UTC", "2025-02-17 10:00:00", 2),
    (1739750399999, "UTC", "2025-02-16 23:59:59", 1),
    (1739750399999, "Europe/Berlin", "2025-02-17 00:59:59", 2),
    (1709164800000, "UTC", "2024-02-29 00:00:00", 5),
    (1735689599999, "UTC", "2024-12-31 23:59:59", 3),
    (0, "UTC", "1970-01-01 00:00:00", 5),
    (-1, "UTC", "1970-01-01 00:00:00", 5),
    (-1500, "UTC", "1969-12-31 23:59:59", 4),
    (None, "UTC", None, None),
    (9_000_000_000_000_000, "UTC", None, None),
]


@pytest.mark.parametrize("ms,zone,text,weekday", TIMES)
def test_time_text_and_weekday(spark, ms, zone, text, weekday):
    df = spark.createDataFrame([(ms,)], "ms long")
    local = epoch_ms_to_local(F.col("ms"), zone)
    row = df.select(time_text(local).alias("t"), calendar_parts(local)["weekday"].alias("w")).first()
    assert (row["t"], row["w"]) == (text, weekday)


def test_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1739750399999,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = df.select(time_text(epoch_ms_to_local(F.col("ms"), "UTC"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2025-02-16 23:59:59"


@pytest.mark.parametrize("number", ["5.10", "1.0", "1e3", "7", "-0.50"])
def test_number_in_a_text_field_keeps_its_text(spark, number):
    row = decode(spark, [f'{{"song_name": {number}, "url": "{number}"}}'])[0]
    assert (row["song_name"], row["url"]) == (number, number)

"""Gates of the producer job on hand-built snapshots, and on the odd tables."""

from __future__ import annotations

import collections
import copy
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunelog.operators.snapshots import classify_polls
from tunelog.schema import POLL_LOG_SCHEMA

# A complete track snapshot, made up for the tests.
BASE = {
    "currently_playing_type": "track",
    "timestamp": 1739786400999,
    "device": {"name": "device-8", "type": "Speaker"},
    "context": {"external_urls": {"web": "https://example.test/playlist/0"}},
    "item": {
        "id": "song-90",
        "name": "Song 90",
        "artists": [{"id": "artist-10", "name": "Artist 10"}, {"id": "artist-17", "name": "Artist 17"}],
        "album": {"name": "Album 18", "images": [{"url": "https://example.test/img/18/640"},
                                                 {"url": "https://example.test/img/18/300"}]},
    },
}


def variant(change) -> str:
    snap = copy.deepcopy(BASE)
    change(snap)
    return json.dumps(snap)


def classify(spark, payloads):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, 1, t, t, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, POLL_LOG_SCHEMA)
    return {r["poll_id"]: r for r in classify_polls(df).collect()}


CASES = [
    ("base", json.dumps(BASE), "keyed"),
    ("empty object", "{}", "inactive"),
    ("json null", "null", "inactive"),
    ("false", "false", "inactive"),
    ("zero", "0", "inactive"),
    ("empty array", "[ ]", "inactive"),
    ("empty string", '""', "inactive"),
    ("sql null", None, "inactive"),
    ("truncated", json.dumps(BASE)[:-5], "inactive"),
    ("trailing text", json.dumps(BASE) + " x", "inactive"),
    ("white space around", "  \n" + json.dumps(BASE) + " \t", "keyed"),
    ("episode", variant(lambda s: s.update(currently_playing_type="episode")), "not_track"),
    ("ad", variant(lambda s: s.update(currently_playing_type="ad")), "not_track"),
    ("Track", variant(lambda s: s.update(currently_playing_type="Track")), "not_track"),
    ("type null", variant(lambda s: s.update(currently_playing_type=None)), "not_track"),
    ("type absent", variant(lambda s: s.pop("currently_playing_type")), "not_track"),
    ("array answer", "[1]", "not_track"),
    ("device name null", variant(lambda s: s["device"].update(name=None)), "keyed"),
    ("artists empty", variant(lambda s: s["item"].update(artists=[])), "keyed"),
    ("artist id null", variant(lambda s: s["item"].update(artists=[{"id": None, "name": "A"}])), "keyed"),
    ("artists [null]", variant(lambda s: s["item"].update(artists=[None])), "incomplete"),
    ("artists null", variant(lambda s: s["item"].update(artists=None)), "incomplete"),
    ("artist lacks id", variant(lambda s: s["item"].update(artists=[{"name": "No Id"}])), "incomplete"),
    ("second image lacks url", variant(lambda s: s["item"]["album"]["images"][1].pop("url")), "keyed"),
    ("images empty", variant(lambda s: s["item"]["album"].update(images=[])), "incomplete"),
    ("no device", variant(lambda s: s.pop("device")), "incomplete"),
    ("context null", variant(lambda s: s.update(context=None)), "incomplete"),
    ("item null", variant(lambda s: s.update(item=None)), "incomplete"),
    ("no item name", variant(lambda s: s["item"].pop("name")), "incomplete"),
    ("item id null", variant(lambda s: s["item"].update(id=None)), "keyed"),
    ("timestamp null", variant(lambda s: s.update(timestamp=None)), "no_key"),
    ("timestamp text", variant(lambda s: s.update(timestamp="1739786400999")), "no_key"),
    ("timestamp fraction", variant(lambda s: s.update(timestamp=1739786400999.5)), "no_key"),
    ("extra key", variant(lambda s: s.update(is_playing=False)), "keyed"),
]


@pytest.mark.parametrize("name,payload,stage", CASES, ids=[c[0] for c in CASES])
def test_stage_of_hand_built_snapshot(spark, name, payload, stage):
    got = classify(spark, [payload])[0]
    assert got["stage"] == stage
    if stage == "incomplete":
        assert got["missing_path"]


def test_flattened_fields(spark):
    snap = copy.deepcopy(BASE)
    # Made-up names with accents, emoji and quotes.
    snap["item"]["name"] = 'Café \U0001F600 "quoted"'
    snap["item"]["artists"] = [{"id": None, "name": "A"}, {"id": "b", "name": None}, {"id": "b", "name": "B"}]
    row = classify(spark, [json.dumps(snap, ensure_ascii=True)])[0]
    assert row["song_name"] == 'Café \U0001F600 "quoted"'
    assert row["artists_id"] == [None, "b", "b"]
    assert row["artists_name"] == ["A", None, "B"]
    assert row["album_picture"] == "https://example.test/img/18/640"
    assert row["url"] == "https://example.test/playlist/0"
    assert row["timestamp"] == 1739786400999
    assert row["playing_type"] == "track"


def _python_stage(text):
    """The gates written out in plain Python, as a second reading of the rules."""
    if text is None:
        return "inactive"
    try:
        v = json.loads(text)
    except ValueError:
        return "inactive"
    if v is None or v is False or v == "" or v == {} or v == [] or (type(v) in (int, float) and v == 0):
        return "inactive"
    if not isinstance(v, dict) or v.get("currently_playing_type") != "track":
        return "not_track"
    try:
        v["timestamp"], v["device"]["name"], v["device"]["type"], v["context"]["external_urls"]["web"]
        item = v["item"]
        item["id"], item["name"], item["album"]["name"], item["album"]["images"][0]["url"]
        if not isinstance(item["artists"], list):
            return "incomplete"
        for a in item["artists"]:
            a["name"], a["id"]
    except (KeyError, TypeError, IndexError):
        return "incomplete"
    ts = v["timestamp"]
    return "keyed" if type(ts) is int else "no_key"


def test_stages_match_plain_reading_on_odd_tables(spark, data_root):
    path = str(data_root / "sf0.01" / "poll_log.parquet")
    if (data_root / "odd").is_dir():
        path = str(data_root / "odd" / "poll_log.parquet")
    df = spark.read.schema(POLL_LOG_SCHEMA).parquet(path)
    got = dict(classify_polls(df).groupBy("stage").count().collect())
    payloads = pq.read_table(path, columns=["payload"]).column(0).to_pylist()
    expected = collections.Counter(_python_stage(p) for p in payloads)
    assert got == dict(expected)


def test_classification_adds_no_parse_to_the_whole_text_check(spark):
    df = spark.createDataFrame([(1, 1, None, None, json.dumps(BASE))], POLL_LOG_SCHEMA)
    plan = classify_polls(df).where(F.col("stage") == "keyed")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1  # as the first element of a list that a hash closes

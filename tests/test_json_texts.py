"""Whole-text JSON checks."""

from __future__ import annotations

import pytest

from tunelog.functions.json_values import only_value, parse_closed_list, parse_json_text
from tunelog.operators.messages import decode_messages
from tunelog.operators.snapshots import classify_polls


@pytest.mark.parametrize(
    "text,valid",
    [
        ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1,"a":2}', True), ("null", True), ("[1,2]", True),
        ('{"a":1}{"b":2}', False), ("1 2", False), ("1,2", False), ("1],[2", False), ('1,"w":2', False), ('{"a":', False), ("", False),
        (None, False),
    ],
)
def test_one_value_is_valid(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_json_text(df["t"]).isNotNull()).first()[0] == valid


def test_one_parse_gives_the_same_value_as_two(spark):
    texts = ['{"a": 1}', " [1, 2] ", "null", '"x"', "5", "1, 2", "1], [2", '{"a": 1} junk', '{"a": 1}, 2]', "1, 2, 3", "", " ", "{bad", None]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    closed = df.withColumn("closed", parse_closed_list(df["t"]))
    for r in closed.selectExpr("*").select(parse_json_text(closed["t"]).cast("string"), only_value(closed["closed"], closed["t"]).cast("string")).collect():
        assert r[0] == r[1]


def test_jobs_parse_each_text_once(spark):
    polls = spark.createDataFrame([], "poll_id long, polled_at timestamp, payload string")
    messages = spark.createDataFrame([], "partition int, offset long, value binary")
    for df in (classify_polls(polls), decode_messages(messages)):
        assert df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1

"""Merging the history table's small loads: the same rows in fewer files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tunelog.plans.loader import load_messages
from tunelog.schema import ENVELOPE_SCHEMA
from tunelog.sinks import history as table


def load(spark, scratch, batch, names):
    # Made-up play records.
    values = [json.dumps({"song_id": batch, "song_name": n, "artists_id": [], "timestamp": 1739786400999}) for n in names]
    rows = [(None, bytearray(v.encode()), "plays", 0, i, None, 0) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    return load_messages(spark, messages, str(scratch / "hist"), str(scratch / "refused"), batch).appended


@pytest.fixture()
def loads(spark, scratch):
    """A table of four loads, with equal rows and trailing spaces."""
    for i in range(4):
        load(spark, scratch, f"load-{i}", ["a ", "a ", f"n{i}"])
    return str(scratch / "hist")


def rows_of(spark, path):
    return sorted((tuple(r) for r in table.read_history(spark, path).collect()), key=repr)


def files_of(spark, path):
    return len(table.read_history(spark, path).inputFiles())


def test_merge_changes_no_row_and_leaves_fewer_files(spark, loads):
    before, files = rows_of(spark, loads), files_of(spark, loads)
    assert table.merge_loads(spark, loads) == 4
    assert rows_of(spark, loads) == before and files_of(spark, loads) == 1 < files
    assert table.merge_loads(spark, loads) == 0
    assert rows_of(spark, loads) == before


def test_replayed_and_next_loads_after_a_merge(spark, scratch, loads):
    before = rows_of(spark, loads)
    table.merge_loads(spark, loads)
    again = load(spark, scratch, "load-3", ["a ", "a ", "n3"])
    assert rows_of(spark, loads) == before
    assert sorted(r["id"] for r in again.collect()) == [r[0] for r in sorted(before) if r[9] == "load-3"]
    more = load(spark, scratch, "load-4", ["b"])
    assert more.first()["id"] == max(r[0] for r in before) + 1
    # A second merge takes the new loads only.
    load(spark, scratch, "load-9", ["c"])
    assert table.merge_loads(spark, loads) == 2 and files_of(spark, loads) == 2
    assert table.read_history(spark, loads).agg(F.count_distinct("id")).first()[0] == len(before) + 2


def test_merge_stopped_before_its_last_step_leaves_the_table_whole(spark, loads, monkeypatch):
    before, files = rows_of(spark, loads), files_of(spark, loads)
    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "mode", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge_loads(spark, loads)
    assert rows_of(spark, loads) == before and files_of(spark, loads) == files
    assert table.merge_loads(spark, loads) == 4 and rows_of(spark, loads) == before

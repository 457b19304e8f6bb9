"""Which JSON paths and types the player API's answers hold.

Answers have few different shapes. Each poll is reduced to a number that names its
shape, polls are counted per number, and only then are the shapes taken apart into
paths. Tasks list the paths of a shape once, not for every poll.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.plans.tables import materialize
from tunelog.session import ship_with_tasks

ship_with_tasks(__name__)

MALFORMED = "$ malformed"

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def paths(text: str) -> list[str]:
    """Every distinct path and type of a JSON text, as ``path type``; malformed text has one of its own."""
    try:
        # Numbers too long for int or float only need their type.
        whole = json.loads(text, parse_constant=_no_constant, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
    except (ValueError, RecursionError):
        return [MALFORMED]
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        found.add(f"{path} {_TYPES[type(value)]}")
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[*]", inner) for inner in value]
    return sorted(found)


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Polls with the hash of their shape, and its paths where a task meets it first."""
    known = set()
    for batch in batches:
        shapes, steps = [], []
        for text in batch["payload"].to_pylist():
            found = paths(text)
            digest = hashlib.blake2b(json.dumps(found).encode(), digest_size=8).digest()
            steps.append(None if digest in known else found)
            known.add(digest)
            shapes.append(int.from_bytes(digest, "big", signed=True))
        columns = [batch["poll_id"], batch["polled_at"], pa.array(shapes, pa.int64()), pa.array(steps, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["poll_id", "polled_at", "shape", "steps"])


def profile_snapshot_paths(polls: DataFrame) -> DataFrame:
    """Polls per JSON path and type, with the first and last time they were seen.

    A path starts with ``$``; ``.key`` steps into an object and ``[*]`` into any element of an array.
    Types are object, array, string, boolean, null, integer, number (any other one) and, for a
    payload that is not JSON or nested too deeply to read, malformed. Copies of a poll count once, and
    null payloads don't count.
    """
    given = polls.where("payload is not null").select("poll_id", "polled_at", "payload")
    shaped = materialize(
        polls.sparkSession,
        given.mapInArrow(_shapes, "poll_id long, polled_at timestamp, shape long, steps array<string>"),
        "shapes",
    )
    seen = (F.count(F.lit(1)).alias("polls"), F.min("polled_at").alias("first"), F.max("polled_at").alias("last"))
    shapes = shaped.select("poll_id", "polled_at", "shape").dropDuplicates(["poll_id"]).groupBy("shape").agg(*seen)
    steps = shaped.where("steps is not null").select("shape", "steps").dropDuplicates(["shape"])
    step = shapes.join(steps, "shape").select(F.explode("steps").alias("step"), "polls", "first", "last")
    return step.groupBy(
        F.regexp_extract("step", r"(?s)^(.*) \w+$", 1).alias("path"), F.substring_index("step", " ", -1).alias("type")
    ).agg(
        F.sum("polls").alias("polls"), F.min("first").alias("first_polled_at"), F.max("last").alias("last_polled_at")
    )

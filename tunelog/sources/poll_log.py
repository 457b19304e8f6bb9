"""The landed poll log: one row per poll of the player API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelog.schema import POLL_LOG_SCHEMA
from tunelog.sources.files import stream_path


def read_poll_log(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the poll log with its declared schema, never inferring types.

    Rows, repeated copies included, come back with all five values unchanged;
    payload text is not trimmed or parsed. ``file_format`` is ``parquet`` or
    ``json`` (JSON lines). A streaming read takes files in arrival order, at
    most ``max_files_per_trigger`` per micro-batch when given.
    """
    if streaming:
        reader = spark.readStream.schema(POLL_LOG_SCHEMA).format(file_format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(stream_path(path))
    return spark.read.schema(POLL_LOG_SCHEMA).format(file_format).load(path)

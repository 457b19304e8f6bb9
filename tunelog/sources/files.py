"""File locations shared by batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_SCAN_BYTES = 256 << 20


def stream_path(path: str) -> str:
    """A path a streaming file source accepts for the same files.

    A streaming file source reads folders or glob patterns; a single file is
    turned into a one-file pattern by bracketing its last character.
    """
    stripped = path.rstrip("/")
    tail = stripped.rsplit("/", 1)[-1]
    if "." in tail and not any(ch in tail for ch in "*?[{"):
        return stripped[:-1] + "[" + stripped[-1] + "]"
    return path


def scan_bytes(df: DataFrame) -> int:
    """Size of the files that a batch scan reads, as Spark estimates it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_small_scan(df: DataFrame, stream: DataFrame | None = None) -> DataFrame:
    """Spread a batch scan, or the ``stream`` that reads the same files, over all cores when the files give fewer tasks.

    Only inputs of up to ``SMALL_SCAN_BYTES`` are redistributed, so that parsing
    a few row groups does not run on a few cores. Larger ones keep Spark's splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    few = scan_bytes(df) <= SMALL_SCAN_BYTES and df.rdd.getNumPartitions() < cores
    rows = df if stream is None else stream
    return rows.repartition(cores) if few else rows

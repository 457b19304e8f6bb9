"""Locating input tables and keeping results as written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tunelog.session import fresh_path

POLL_LOG = "poll_log"
TOPIC_MESSAGES = "topic_messages"
PLAY_HISTORY = "play_history"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the checkpoint folder and read it back.

    Later steps and repeated reads then start from the written rows instead of
    recomputing the plan, and the lineage is cut.
    """
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


Keep = Callable[[DataFrame, str], DataFrame]


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Keep]:
    """Tables that a job writes and reads again while it runs, as :func:`materialize` does.

    They are deleted when the block ends, with success or not. Results read from
    them must be written elsewhere inside the block.
    """
    made: list[str] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(fresh_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

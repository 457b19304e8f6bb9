"""Tables written part by part, where a part written again adds no rows.

A table is a Parquet folder partitioned by ``load_batch``, the name of the part.
Writing a part replaces that part only, so a job that repeats a micro-batch after a
failure leaves the table as it was.

Many small parts can be merged into few files. A list inside the table names the
merged parts and the folder that holds their rows now. Readers take merged parts from
there, and look for others only in the folder that parts go to since the last
merge. The list grows by one file per merge, and that file's arrival is what makes
a merge count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelog.sources.files import scan_bytes

PART_COLUMN = "load_batch"

# Inside a table's folder. Spark leaves names with a leading underscore out when it reads that folder.
MERGE_LIST, MERGED_ROWS, LATER_PARTS = "_merges", "_merged", "_loads"
MERGE_SCHEMA = T.StructType(
    [
        T.StructField("merge", T.LongType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("replaces_earlier", T.BooleanType(), True),
        T.StructField(PART_COLUMN, T.StringType(), True),
    ]
)

# Size of the files that a merge aims at.
MERGED_FILE_BYTES = 256 << 20


def read_if_there(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when there is no such path."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


@dataclass(frozen=True)
class _Layout:
    """Where a table's rows stand now."""

    parts: str
    merged: list[str]
    merges: DataFrame | None
    count: int


class PartTable:
    """A table of ``columns`` at ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns: T.StructType) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType([*columns.fields, T.StructField(PART_COLUMN, T.StringType(), True)])

    def _layout(self) -> _Layout:
        merges = read_if_there(self.spark, MERGE_SCHEMA, f"{self.path}/{MERGE_LIST}")
        if merges is None:
            return _Layout(self.path, [], None, 0)
        done = sorted(merges.drop(PART_COLUMN).distinct().collect())
        start = max((i for i, merge in enumerate(done) if merge["replaces_earlier"]), default=0)
        folders = [f"{self.path}/{MERGED_ROWS}/{merge['folder']}" for merge in done[start:]]
        return _Layout(f"{self.path}/{LATER_PARTS}/{done[-1]['folder']}", folders, merges, done[-1]["merge"])

    def _rows(self, layout: _Layout) -> DataFrame | None:
        rows = read_if_there(self.spark, self.schema, layout.parts)
        if not layout.merged:
            return rows
        merged = self.spark.read.schema(self.schema).parquet(*layout.merged)
        return merged if rows is None else merged.unionByName(rows)

    def rows(self) -> DataFrame | None:
        """All rows with the name of their part, or None when there is no table."""
        return self._rows(self._layout())

    def read(self) -> DataFrame:
        """All rows; none when nothing has been written yet."""
        rows = self.rows()
        return (self.spark.createDataFrame([], self.schema) if rows is None else rows).drop(PART_COLUMN)

    def write(self, rows: DataFrame, part: str, replace: bool = True) -> None:
        """Write ``rows`` as ``part``, replacing an earlier try.

        A part arrives whole, in one step. Without ``replace``, a part that is there stays, files and
        all, so that streams reading them don't see its rows twice. A merged part always stays.
        """
        layout = self._layout()
        own = F.col(PART_COLUMN) == part
        if layout.merges is not None and not layout.merges.where(own).isEmpty():
            return
        there = None if replace else read_if_there(self.spark, self.schema, layout.parts)
        if there is not None and not there.where(own).isEmpty():
            return
        (
            rows.select(*self.schema.names[:-1], F.lit(part).alias(PART_COLUMN))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART_COLUMN)
            .parquet(layout.parts)
        )

    def merge(
        self, combine: Callable[[DataFrame], DataFrame] | None = None, file_bytes: int = MERGED_FILE_BYTES
    ) -> int:
        """Write the rows of all parts since the last merge into few files; return how many parts that were.

        No row changes, and earlier merges aren't rewritten, so the work doesn't grow with
        the table. With ``combine``, which is for small tables, all rows of the table are combined
        into new ones instead. Until the last step, which adds one file to the list of
        merged parts, readers see the parts as they were; a merge stopped before that leaves a
        folder that nobody reads. Run one merge at a time, and none while a part is being
        written. The files of the single parts stay, for readers that have begun; nothing
        reads them afterwards, so they can be removed by the storage's own means.
        """
        layout = self._layout()
        rows = read_if_there(self.spark, self.schema, layout.parts)
        if rows is None or rows.select(PART_COLUMN).distinct().limit(2).count() < 2:
            return 0
        folder = uuid.uuid4().hex
        merged = rows
        if combine is not None:
            merged = combine(self._rows(layout)).withColumn(PART_COLUMN, F.lit(None).cast("string"))
        files = 1 + scan_bytes(rows) // file_bytes
        merged.select(*self.schema.names).coalesce(files).write.parquet(f"{self.path}/{MERGED_ROWS}/{folder}")
        parts = rows.select(PART_COLUMN).distinct()
        listed = parts.select(
            F.lit(layout.count + 1).cast("bigint").alias("merge"),
            F.lit(folder).alias("folder"),
            F.lit(combine is not None).alias("replaces_earlier"),
            PART_COLUMN,
        )
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/{MERGE_LIST}")
        return parts.count()

"""The history table: an append-only table of play rows with ids.

A folder table is written load by load (see :mod:`tunelog.sinks.parts`), so a load
written again after a failure leaves the same rows with the same ids instead of
adding copies. A single Parquet file with the history columns also reads as a
table, without loads. A JDBC table is written with plain appends, which are
at-least-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelog.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, WIDTH_LIMITS
from tunelog.sinks.parts import MERGED_FILE_BYTES, PART_COLUMN, PartTable

BATCH_COLUMN = PART_COLUMN
FOLDER_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])


def merge_loads(spark: SparkSession, path: str, file_bytes: int = MERGED_FILE_BYTES) -> int:
    """Merge the small loads of the table at ``path`` into few files; return how many loads that were.

    No row and no id changes, and a merged load that is written again adds nothing.
    """
    return PartTable(spark, path, HISTORY_SCHEMA).merge(file_bytes=file_bytes)


def ensure_history_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the history table at ``path`` if absent; return its rows.

    An existing table is left as it is, rows included, so ensuring twice is
    no error.
    """
    if PartTable(spark, path, HISTORY_SCHEMA).rows() is None:
        spark.createDataFrame([], FOLDER_SCHEMA).write.partitionBy(BATCH_COLUMN).parquet(path)
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the history table: ``id`` and the 17 history columns."""
    df = PartTable(spark, path, HISTORY_SCHEMA).rows()
    if df is None:
        raise FileNotFoundError(f"no history table at {path}")
    return df.select(*HISTORY_COLUMNS)


def rows_outside(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """Rows of an existing table that batch ``batch`` did not write."""
    df = PartTable(spark, path, HISTORY_SCHEMA).rows()
    return df.where(F.col(BATCH_COLUMN).isNull() | (F.col(BATCH_COLUMN) != batch)).select(*HISTORY_COLUMNS)


def rows_of(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """Rows that batch ``batch`` wrote to the table."""
    return PartTable(spark, path, HISTORY_SCHEMA).rows().where(F.col(BATCH_COLUMN) == batch).select(*HISTORY_COLUMNS)


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write ``rows`` as batch ``batch`` of the folder table, replacing an earlier try."""
    PartTable(rows.sparkSession, path, HISTORY_SCHEMA).write(rows, batch)


def read_refused(spark: SparkSession, path: str, columns: T.StructType, batch: str) -> DataFrame:
    """The rows refused in batch ``batch``; none where every row was accepted."""
    return PartTable(spark, path, columns).rows().where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)


def write_refused(rows: DataFrame, path: str, batch: str) -> None:
    """Keep refused rows, with their failing columns, apart from the table."""
    PartTable(rows.sparkSession, path, rows.schema).write(rows, batch)


@dataclass(frozen=True)
class JdbcTarget:
    """A history table in a database reached over JDBC."""

    url: str | None
    table: str
    user: str | None
    password: str | None
    driver: str | None = None

    def validate(self) -> None:
        """Refuse to start when the URL, user or password is missing."""
        missing = [n for n in ("url", "user", "password") if not getattr(self, n)]
        if missing:
            raise ValueError(f"history table settings missing: {', '.join(missing)}")


def column_types() -> str:
    """``createTableColumnTypes`` text giving the text columns their widths."""
    return ", ".join(f"{c} VARCHAR({n})" for c, n in WIDTH_LIMITS.items())


def append_jdbc(rows: DataFrame, target: JdbcTarget, arrays_as_json: bool = False, widths: bool = True) -> None:
    """Append rows over JDBC; an absent table is created with the column widths.

    ``arrays_as_json`` writes the artist arrays as JSON text, for databases
    without array columns. Plain appends are at-least-once: a write repeated
    after a failure stores its rows again.
    """
    target.validate()
    out = rows.select(*HISTORY_COLUMNS)
    if arrays_as_json:
        out = out.withColumns({c: F.to_json(c) for c in ("artists_name", "artists_id")})
    writer = (
        out.write.format("jdbc")
        .option("url", target.url)
        .option("dbtable", target.table)
        .option("user", target.user)
        .option("password", target.password)
        .mode("append")
    )
    if widths:
        writer = writer.option("createTableColumnTypes", column_types())
    if target.driver:
        writer = writer.option("driver", target.driver)
    writer.save()


def read_jdbc(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    """Rows of a JDBC history table."""
    target.validate()
    reader = (
        spark.read.format("jdbc")
        .option("url", target.url)
        .option("dbtable", target.table)
        .option("user", target.user)
        .option("password", target.password)
    )
    if target.driver:
        reader = reader.option("driver", target.driver)
    return reader.load()

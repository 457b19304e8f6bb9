"""The loader job in batch: topic messages to appended history rows.

Messages are decoded, given time text and calendar parts, checked against the
history table's widths, given ids above the table's largest, and appended;
refused rows are kept apart with the columns that did not fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog.operators import messages as ops
from tunelog.operators.reports import topic_partition_ranges as partition_ranges
from tunelog.plans.tables import (
    PLAY_HISTORY,
    TOPIC_MESSAGES,
    Keep,
    intermediate_tables,
    materialize,
    table_path,
)
from tunelog.schema import DEFAULT_ZONE, ENRICHED_COLUMNS, HISTORY_COLUMNS
from tunelog.sinks import history as table
from tunelog.sources.topic import FolderTopic, read_topic


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, FolderTopic(table_path(data_dir, TOPIC_MESSAGES)), streaming=False)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.read_history(spark, table_path(data_dir, PLAY_HISTORY))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its position and the eleven decoded play-record fields."""
    return ops.decode_messages(topic(spark, data_dir))


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is not a complete, well-typed play record, with a reason."""
    return ops.undecodable_messages(topic(spark, data_dir))


def enriched_messages(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Decoded messages with local time text and calendar parts."""
    return ops.enriched_messages(topic(spark, data_dir), zone)


def check_history_widths(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per message: whether the history table's widths accept it, and which columns fail."""
    checked = ops.check_widths(ops.enriched_messages(topic(spark, data_dir), zone))
    return checked.select("partition", "offset", "ok", "failing")


def assign_history_ids(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Ids for the accepted messages, above the largest id in the history table."""
    checked = ops.check_widths(ops.enriched_messages(topic(spark, data_dir), zone))
    accepted = materialize(spark, checked.where("ok").select("partition", "offset"), "accepted")
    above = ops.max_id(history(spark, data_dir))
    return ops.assign_ids(accepted, above).select("partition", "offset", "id")


def replayed_messages(spark: SparkSession, data_dir: str, window_seconds: int = 600) -> DataFrame:
    """Messages that repeat an earlier one of the same play within ten minutes."""
    values = materialize(spark, ops.play_values(topic(spark, data_dir)), "play-values")
    return ops.replayed_messages(values, window_seconds)


def topic_partition_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: message count, offset and create-time ranges, null values."""
    return partition_ranges(topic(spark, data_dir))


def ensure_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table's rows after ensuring it exists; an existing table is untouched."""
    return table.ensure_history_table(spark, table_path(data_dir, PLAY_HISTORY))


@dataclass(frozen=True)
class LoadResult:
    """What one load appended and what it refused."""

    appended: DataFrame
    refused: DataFrame


def prepare_batch(
    messages: DataFrame, above: int, zone: str = DEFAULT_ZONE, keep: Keep | None = None
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows with ids (id, then the 17 columns) and refused rows with failing columns.

    ``keep`` writes the checked rows to an intermediate table, so that they are decoded once.
    """
    checked = ops.check_widths(ops.enriched_messages(messages, zone))
    if keep is not None:
        # The id layout and both writes read the result.
        checked = keep(checked, "checked")
    accepted = ops.assign_ids(checked.where("ok"), above).select(*HISTORY_COLUMNS)
    refused = checked.where(~F.col("ok")).select("partition", "offset", *ENRICHED_COLUMNS, "failing")
    return accepted, refused


def _check_locations(history_path: str, refused_path: str) -> None:
    if not history_path or not refused_path or history_path.rstrip("/") == refused_path.rstrip("/"):
        raise ValueError("the history table and the refused rows need two distinct locations")


def load_messages(
    spark: SparkSession,
    messages: DataFrame,
    history_path: str,
    refused_path: str,
    batch: str,
    zone: str = DEFAULT_ZONE,
) -> LoadResult:
    """Append a batch of messages to the history table at ``history_path``.

    The table is ensured first. Ids start above the largest id outside this
    batch, so running the same batch again replaces it with the same rows and
    ids. Nothing is deduplicated: a repeated message is stored again.
    """
    _check_locations(history_path, refused_path)
    table.ensure_history_table(spark, history_path)
    above = ops.max_id(table.rows_outside(spark, history_path, batch))
    with intermediate_tables(spark) as keep:
        accepted, refused = prepare_batch(messages, above, zone, keep)
        table.write_batch(accepted, history_path, batch)
        table.write_refused(refused, refused_path, batch)
    return LoadResult(
        table.rows_of(spark, history_path, batch), table.read_refused(spark, refused_path, refused.schema, batch)
    )


def recover_lost_loads(
    spark: SparkSession,
    messages: DataFrame,
    history_path: str,
    refused_path: str,
    batch: str,
    zone: str = DEFAULT_ZONE,
) -> LoadResult:
    """Append the messages that never reached the history table, as batch ``batch``.

    The whole topic is compared with the table by content and number of copies, so
    it does not matter which loads failed. Rows too wide for the table are kept
    apart. A repair run again under its own batch name writes the same rows; under
    another name it finds nothing to append.
    """
    _check_locations(history_path, refused_path)
    table.ensure_history_table(spark, history_path)
    stored = table.rows_outside(spark, history_path, batch)
    with intermediate_tables(spark) as keep:
        checked = keep(ops.check_widths(ops.enriched_messages(messages, zone)), "checked")
        lost = keep(ops.rows_lacking(checked.where("ok"), stored), "lost-rows")
        ids = F.lit(ops.max_id(stored) + 1) + F.monotonically_increasing_id()
        table.write_batch(lost.withColumn("id", ids), history_path, batch)
        refused = checked.where(~F.col("ok")).select("partition", "offset", *ENRICHED_COLUMNS, "failing")
        table.write_refused(refused, refused_path, batch)
    return LoadResult(
        table.rows_of(spark, history_path, batch), table.read_refused(spark, refused_path, refused.schema, batch)
    )

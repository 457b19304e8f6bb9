"""Publishing play messages to the topic, or to a folder with the topic envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.schema import DEFAULT_TOPIC, ENVELOPE_COLUMNS
from tunelog.sources.topic import BrokerTopic, FolderTopic


def as_envelope(
    messages: DataFrame,
    topic: str = DEFAULT_TOPIC,
    partition: int = 0,
    offset_col: str = "poll_id",
    created_col: str = "polled_at",
) -> DataFrame:
    """Messages with the topic envelope: a null key, the value, and a position.

    A folder stands in for a broker partition: every message goes to
    ``partition`` at offset ``offset_col``, created at ``created_col``.
    """
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        F.lit(partition).alias("partition"),
        F.col(offset_col).cast("bigint").alias("offset"),
        F.col(created_col).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, target: BrokerTopic | FolderTopic) -> None:
    """Write a batch of messages; each row is one unkeyed message."""
    if isinstance(target, BrokerTopic):
        (
            messages.select(F.lit(None).cast("binary").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .options(**target.options)
            .save()
        )
        return
    messages.select(*ENVELOPE_COLUMNS).write.mode("append").format(target.file_format).save(target.path)

"""The play topic, read from a broker or from a folder holding its messages.

Both sources give the envelope a topic source presents: key, value, topic,
partition, offset, timestamp and timestampType.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tunelog.schema import DEFAULT_TOPIC, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tunelog.sources.files import spread_small_scan, stream_path


@dataclass(frozen=True)
class BrokerTopic:
    """A topic on a broker, read with Spark's Kafka source."""

    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTopic:
    """Messages kept as files with the topic envelope, one row per message."""

    path: str
    file_format: str = "parquet"


def read_topic(
    spark: SparkSession,
    source: BrokerTopic | FolderTopic,
    streaming: bool = True,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic from the earliest offset of every partition.

    Every message is delivered with its envelope; null keys and values stay.
    A broker stream is limited to ``max_per_trigger`` offsets per micro-batch,
    a folder stream to that many files.
    """
    if isinstance(source, BrokerTopic):
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .options(**source.options)
        )
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
        return reader.load().select(*ENVELOPE_COLUMNS)
    if streaming:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(source.file_format)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.load(stream_path(source.path)).select(*ENVELOPE_COLUMNS)
    messages = spark.read.schema(ENVELOPE_SCHEMA).format(source.file_format).load(source.path)
    return spread_small_scan(messages.select(*ENVELOPE_COLUMNS))

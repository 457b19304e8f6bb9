"""Starting stream queries and running them over the data available now."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source
    limits allow, then stop; raise if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def batch_label(checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch's part in a table, tied to the checkpoint that numbers it."""
    tag = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]
    return f"{tag}-{batch_id:012d}"


def to_files(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append the stream's rows to Parquet files at ``path``, exactly once."""
    return stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(
        "append"
    ).option("path", path)


def each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "append") -> DataStreamWriter:
    """Hand every micro-batch and its id to ``handler``."""
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(mode)

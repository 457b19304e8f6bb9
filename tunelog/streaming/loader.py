"""The loader job as a stream: every micro-batch appended to the history table once.

Each micro-batch is written as its own batch partition of the table, named
after the checkpoint and the batch id. A batch replayed after a failure
replaces its partition with the same rows and the same ids, so nothing is
stored twice; ids start above the largest id of earlier batches, so every
batch's ids exceed those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelog.operators.messages import max_id
from tunelog.plans.loader import prepare_batch
from tunelog.plans.tables import intermediate_tables
from tunelog.schema import DEFAULT_ZONE
from tunelog.sinks import history as table
from tunelog.streaming.runs import batch_label, each_batch


def history_batch_writer(
    spark: SparkSession,
    history_path: str,
    refused_path: str,
    checkpoint: str,
    zone: str = DEFAULT_ZONE,
    merge_every: int = 0,
):
    """The ``foreachBatch`` handler appending one micro-batch of messages.

    The table's largest id is read once, when the query (re)starts, leaving
    out the batch being written; after that the handler carries it forward
    from the ids each batch wrote, so a micro-batch costs work in proportion
    to its own size, not the table's. With ``merge_every``, the loads written so
    far are merged into few files after every so many micro-batches.
    """
    high: dict[str, int] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        label = batch_label(checkpoint, batch_id)
        if "id" not in high:
            high["id"] = max_id(table.rows_outside(spark, history_path, label))
        above = high["id"]
        with intermediate_tables(spark) as keep:
            accepted, refused = prepare_batch(batch, above, zone, keep)
            table.write_batch(accepted, history_path, label)
            table.write_refused(refused, refused_path, label)
            written = accepted.agg(F.max("id")).first()[0]
        high["id"] = max(above, int(written)) if written is not None else above
        if merge_every and (batch_id + 1) % merge_every == 0:
            table.merge_loads(spark, history_path)

    return write


def loader_writer(
    spark: SparkSession,
    messages: DataFrame,
    history_path: str,
    refused_path: str,
    checkpoint: str,
    zone: str = DEFAULT_ZONE,
    merge_every: int = 100,
) -> DataStreamWriter:
    """Writer of the streaming loader; the table is ensured once before start."""
    table.ensure_history_table(spark, history_path)
    writer = history_batch_writer(spark, history_path, refused_path, checkpoint, zone, merge_every)
    return each_batch(messages, writer, checkpoint)

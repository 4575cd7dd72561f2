"""Run a function on each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.storage.merging import compact_recent_parts
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the warehouse and resumes from there.

    It runs every ``trigger_interval``, such as ``"10 minutes"``; without one it processes the
    available data and stops. After a failure Spark retries the last micro-batch with the same
    ``Batch``, which tables that already committed it skip. Each micro-batch is cached so that its
    source is read once, and the small parts that the stream writes are compacted as it runs.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Like batch ids, the query id survives restarts but resets if the checkpoint is removed.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(f"{name}/{query_id}", batch_id)
        try:
            process_batch(batch_df.persist(), batch)
        finally:
            batch_df.unpersist()
        for table in warehouse.tables():
            if table.has_taken(batch):
                compact_recent_parts(table)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option(
            "checkpointLocation", posixpath.join(warehouse.location, "_progress", name)
        )
        .trigger(**trigger)
        .start()
    )

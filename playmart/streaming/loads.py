"""Streaming warehouse loads, which share their logic and tables with the batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.events import TRACK_KEY, plays
from playmart.operators.rows import filter_non_null
from playmart.plans.incremental import add_facts, merge_users
from playmart.plans.star import FACT_SOURCE_COLUMNS, USER_COLUMNS
from playmart.schemas import STAGING_EVENTS
from playmart.sources.records import parse_events
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import start


def follow_log_files(
    warehouse: Warehouse, lines: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Stage each line from ``stream_log_lines`` exactly once, quarantining invalid lines."""
    staging_table = warehouse[STAGING_EVENTS]
    return start(
        warehouse, "log-files", parse_events(lines), staging_table.append, every
    )


def staged_file_counts(warehouse: Warehouse) -> DataFrame:
    """Return the staged row count, timestamp range and invalid line count per ``file_path``."""
    valid_ts = expr("if(reason IS NULL, ts, NULL)")
    return (
        warehouse[STAGING_EVENTS]
        .read_with_quarantine()
        .groupBy("file_path")
        .agg(
            expr("count_if(reason IS NULL) AS loaded_rows"),
            count("reason").alias("bad_lines"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )


def follow_facts(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Join an event stream to the song catalog and append each new fact once, however late."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        add_facts(warehouse, batch_df, songs, number=batch.number, batch=batch)

    stream_df = filter_non_null(events, *TRACK_KEY, "length").select(
        *FACT_SOURCE_COLUMNS
    )
    return start(warehouse, "facts", stream_df, process_batch, every)


def follow_users(
    warehouse: Warehouse, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each user's latest row from a stream. Late events never overwrite newer data."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_users(warehouse, batch_df, batch.number, batch=batch)

    stream_df = plays(events, "ts", *USER_COLUMNS).select("page", "ts", *USER_COLUMNS)
    return start(warehouse, "users", stream_df, process_batch, every)

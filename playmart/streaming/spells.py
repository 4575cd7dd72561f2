"""Streaming sessionization of plays per user. A late play may merge two listening sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import MINUTE, time_bucket_index
from playmart.operators.events import plays
from playmart.operators.intervals import with_interval_group
from playmart.storage.merging import (
    append_new,
    rebalance_by_partition,
    overlaps,
    read_time_spans,
    get_time_spans,
    get_affected_partitions,
)
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import start

SPELL_PLAYS = TableSpec(
    "spell_plays",
    {"user_id": "string", "ts": "timestamp_ntz", "artist": "string", "song": "string"},
).by_month_of("ts")

LISTENING_SPELLS = TableSpec(
    "listening_spells",
    {
        "user_id": "string",
        "started": "timestamp_ntz",
        "ended": "timestamp_ntz",
        "plays": "bigint",
    },
).by_month_of("ended")


def follow_spells(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    gap: timedelta = 30 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each user's listening sessions (spells), including open ones.

    Consecutive plays in a session start at most ``gap`` apart. New plays are merged with the
    stored sessions rather than their underlying plays, and only the monthly partitions that
    contain a nearby session are rewritten.
    """
    plays_table = warehouse[SPELL_PLAYS]
    sessions_table = warehouse[LISTENING_SPELLS]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_new(plays_table, batch_df, batch)
        new_plays_df = plays_table.read_last_batch(batch.source)
        spans = get_time_spans(new_plays_df, "ts", margin=gap)
        partitions = get_affected_partitions(
            sessions_table, read_time_spans(sessions_table, spans, start="started")
        )
        existing_df = sessions_table.read(partitions)
        is_affected = overlaps(spans, "started", "ended")
        partial_sessions_df = new_plays_df.groupBy(
            "user_id", time_bucket_index("ts", gap).alias("slot")
        ).agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            count("*").alias("plays"),
        )
        merged_df = _merge_spans(
            existing_df.filter(is_affected).union(partial_sessions_df.drop("slot")), gap
        )
        sessions_table.overwrite(
            rebalance_by_partition(
                sessions_table, existing_df.filter(~is_affected).union(merged_df)
            ),
            partitions,
            batch,
        )

    stream_df = plays(events, "userid", "ts").selectExpr(
        "userid AS user_id", "ts", "artist", "song"
    )
    return start(warehouse, "listening-spells", stream_df, process_batch, every)


def _merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_interval_group(spans_df, ["user_id"], gap)
        .groupBy("user_id", "spell")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("plays").alias("plays"),
        )
        .drop("spell")
    )

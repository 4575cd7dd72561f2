"""Streaming job that counts plays per hour and level, handling duplicate and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import HOUR, time_bucket_start
from playmart.operators.events import FINGERPRINT_TYPE, plays, with_fingerprint
from playmart.schemas import STAGING_EVENTS
from playmart.session import run_in_parallel
from playmart.storage.merging import append_new
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import start

COUNTED_PLAYS = TableSpec(
    "counted_plays",
    {"ts": "timestamp_ntz", "level": "string", "fingerprint": FINGERPRINT_TYPE},
).by_month_of("ts")

TOO_LATE_PLAYS = TableSpec("too_late_plays", STAGING_EVENTS.columns)

# One row per calendar hour and level, so the table is small enough to overwrite on each batch.
HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "too_late_rows": "bigint",
    },
    order="hour_start",
)


def follow_hourly_plays(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    late_days: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Count deduplicated plays per hour; store rows logged over ``late_days`` days late separately.

    Lateness is based on the row's log date rather than its arrival time, so the counts do not
    depend on batch sizes or restarts.
    """
    counted_table = warehouse[COUNTED_PLAYS]
    late_table = warehouse[TOO_LATE_PLAYS]
    hourly_table = warehouse[HOURLY_PLAYS]
    is_too_late = expr(f"datediff(log_date, date(ts)) > {late_days}")
    hour = time_bucket_start("ts", HOUR)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        on_time_df = with_fingerprint(batch_df.filter(~is_too_late), "level")
        run_in_parallel(
            warehouse.spark,
            [
                lambda: append_new(counted_table, on_time_df, batch),
                lambda: late_table.append(batch_df.filter(is_too_late), batch),
            ],
        )
        new_plays_df = counted_table.read_last_batch(batch.source).select(
            hour, "level", lit(1), lit(0)
        )
        new_late_df = late_table.read_last_batch(batch.source).select(
            hour, "level", lit(0), lit(1)
        )
        totals_df = (
            hourly_table.read()
            .union(new_plays_df)
            .union(new_late_df)
            .groupBy("hour_start", "level")
            .agg(
                F.sum("plays").alias("plays"),
                F.sum("too_late_rows").alias("too_late_rows"),
            )
        )
        hourly_table.overwrite(totals_df, batch=batch)

    return start(
        warehouse, "hourly-plays", plays(events, "ts", "level"), process_batch, every
    )

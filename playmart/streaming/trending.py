"""Streaming job that ranks artists by distinct listeners over 24-hour sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, desc, explode
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import HOUR, time_bucket_start
from playmart.operators.events import plays
from playmart.operators.joins import null_safe_join
from playmart.operators.ordering import top_per_group
from playmart.session import run_in_parallel
from playmart.storage.merging import read_time_spans, get_time_spans
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import start

SLIDE = 6 * HOUR
SLIDES_PER_WINDOW = 4

# Listeners are stored once per slide interval rather than once per overlapping window.
SLIDE_LISTENERS = TableSpec(
    "slide_listeners",
    {"slide": "timestamp_ntz", "artist": "string", "userid": "string"},
).by_month_of("slide")

# A few rows per slide interval, so the table is small enough to overwrite on each batch.
TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    {
        "window_start": "timestamp_ntz",
        "position": "int",
        "artist": "string",
        "listeners": "bigint",
    },
    order="window_start",
)


def follow_trending_artists(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    places: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each window's top artists by exact listener count; late plays update past windows.

    Counts never decrease, so the only candidates are a window's previous top artists and those
    played in that window in the current batch. Only the latter are recounted.
    """
    listeners_table = warehouse[SLIDE_LISTENERS]
    trending_table = warehouse[TRENDING_ARTISTS]
    key_cols = ["window_start", "artist"]
    window_overlap = SLIDE * (SLIDES_PER_WINDOW - 1)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = batch_df.distinct()
        existing_df = read_time_spans(
            listeners_table, get_time_spans(batch_df, "slide", margin=window_overlap)
        )
        affected_keys_df = _explode_into_windows(
            batch_df.select("slide", "artist").distinct()
        ).select(*key_cols)
        updated_counts_df = (
            null_safe_join(
                _explode_into_windows(existing_df.union(incoming_df)),
                affected_keys_df,
                key_cols,
                "left_semi",
            )
            .groupBy(*key_cols)
            .agg(count_distinct("userid").alias("listeners"))
        )
        candidates_df = (
            updated_counts_df.union(trending_table.read().drop("position"))
            .groupBy(*key_cols)
            .agg(F.max("listeners").alias("listeners"))
        )
        top_artists_df = top_per_group(
            candidates_df, ["window_start"], [desc("listeners"), "artist"], places
        )
        new_listeners_df = null_safe_join(
            incoming_df, existing_df, incoming_df.columns, "left_anti"
        )
        run_in_parallel(
            warehouse.spark,
            [
                lambda: listeners_table.append(new_listeners_df, batch),
                lambda: trending_table.overwrite(top_artists_df, batch=batch),
            ],
        )

    slide = time_bucket_start("ts", SLIDE).alias("slide")
    stream_df = plays(events, "ts", "artist", "userid").select(
        slide, "artist", "userid"
    )
    return start(warehouse, "trending-artists", stream_df, process_batch, every)


def _explode_into_windows(slides_df: DataFrame) -> DataFrame:
    window_starts = (
        col("slide") - SLIDE * offset for offset in range(SLIDES_PER_WINDOW)
    )
    return slides_df.withColumn("window_start", explode(array(*window_starts)))

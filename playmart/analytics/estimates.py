"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from playmart.functions.times import day_of, month_of, seconds_between
from playmart.operators.events import SESSION_KEY, TRACK_KEY, plays
from playmart.operators.grouping import count_by
from playmart.operators.rows import filter_non_null
from playmart.storage.merging import rewrite_partitions
from playmart.storage.spec import TableSpec
from playmart.storage.warehouse import Warehouse

DAILY_LISTENERS = TableSpec(
    "daily_listeners",
    {"day": "date", "sketch": "binary"},
).by_month_of("day")

# Log2 of the sketch sizes. The standard errors are 1.1% and 0.8%, respectively.
_ARTIST_SKETCH_BITS = 13
_DAY_SKETCH_BITS = 14


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return each artist's play record count and approximate distinct listener count.

    A theta sketch is exact and compact for the many artists with few listeners, and its estimate
    is unaffected by row order or duplicates.
    """
    # Sketches ignore empty strings, which are valid user ids, so hash the id first.
    sketch = theta_sketch_agg(xxhash64("userid"), _ARTIST_SKETCH_BITS)
    return (
        plays(events, "artist", "userid")
        .groupBy("artist")
        .agg(
            count("*").alias("play_rows"),
            theta_sketch_estimate(sketch).alias("listeners"),
        )
    )


def merge_daily_listeners(warehouse: Warehouse, events: DataFrame) -> None:
    """Idempotently merge events into one stored HyperLogLog sketch (at most 16 KB) per day."""
    sketches = (
        plays(events, "userid", "ts")
        .groupBy(day_of("ts").alias("day"))
        .agg(hll_sketch_agg(xxhash64("userid"), _DAY_SKETCH_BITS).alias("sketch"))
    )

    def merge_sketches(existing: DataFrame) -> DataFrame:
        return (
            existing.union(sketches)
            .groupBy("day")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )

    rewrite_partitions(warehouse[DAILY_LISTENERS], sketches, merge_sketches)


def estimate_listeners_by_period(daily_listeners: DataFrame) -> DataFrame:
    """Estimate distinct listeners per day, week and month using only the daily sketches."""
    periods = (
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) "
        "AS (period, period_start)"
    )
    return (
        daily_listeners.selectExpr(periods, "sketch")
        .groupBy("period", "period_start")
        .agg(
            count("*").cast("int").alias("days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
        )
    )


def estimate_session_length_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly session length percentiles with relative rank error ``1 / accuracy``."""
    sessions = (
        filter_non_null(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = percentile_approx(
        seconds_between("started", "ended"), fractions, accuracy
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "lengths"))
    return (
        sessions.groupBy(month_of("started").alias("month"))
        .agg(count("*").alias("sessions"), lengths.alias("lengths"))
        .select("month", "sessions", by_percentile.alias("percentile", "seconds"))
        .select("month", "percentile", "sessions", "seconds")
    )


def find_frequent_tracks(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: tracks that account for at least ``1 / one_in`` of all play records.

    Counts are exact, since map-side partial aggregation is cheaper than a sketch in Python.
    """
    counts = count_by(plays(events, *TRACK_KEY), TRACK_KEY, "play_rows")
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("play_rows")).scalar()
    )
    return counts_with_total.filter(f"play_rows * {one_in} >= total_rows")

"""Daily subscription states and changes in the paying subscriber count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lag, when

from playmart.functions.times import day_of
from playmart.operators.rows import filter_non_null

# Maps each transition to a user's end-of-day states: (previous day, current day).
_STATE_TRANSITIONS = {
    "joined": ("unknown", "paying"),
    "upgraded": ("other", "paying"),
    "downgraded": ("paying", "other"),
    "cancelled": ("paying", "closed"),
}


def compute_daily_states(events: DataFrame) -> DataFrame:
    """Return each user's end-of-day ``state`` and previous state (``before``) per active ``day``.

    The closed state is terminal. Otherwise the latest level applies, with ties broken by the
    greatest level. Events are pre-aggregated by day to bound each user's window partition.
    """
    by_level = (
        filter_non_null(events, "userid", "ts")
        .groupBy("userid", day_of("ts").alias("day"), "level")
        .agg(
            F.max("ts").alias("ts"), expr("bool_or(page <=> 'CloseAccount') AS closes")
        )
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    latest = expr("max(if(level IS NULL, NULL, struct(ts, level))) AS latest")
    user_days = by_level.groupBy("userid", "day").agg(
        latest, bool_or("closes").alias("closes")
    )
    level = F.max("latest").over(user_window)["level"]
    state = (
        when(bool_or("closes").over(user_window), "closed")
        .when(level.isNull(), "unknown")
        .when(level == "paid", "paying")
        .otherwise("other")
    )
    states = user_days.select("userid", "day", state.alias("state"))
    return states.withColumn(
        "before", lag("state", default="unknown").over(user_window)
    )


def count_daily_movements(events: DataFrame) -> DataFrame:
    """Return daily ``opening`` and ``closing`` paying subscriber counts and transition counts.

    The running total is computed in a single partition, with one row per day.
    """
    count_exprs = (
        count_if((col("before") == from_state) & (col("state") == to_state)).alias(name)
        for name, (from_state, to_state) in _STATE_TRANSITIONS.items()
    )
    net_change = expr("joined + upgraded - downgraded - cancelled")
    closing = F.sum(net_change).over(Window.orderBy("day"))
    daily_counts = (
        compute_daily_states(events)
        .groupBy("day")
        .agg(*count_exprs)
        .withColumn("closing", closing)
    )
    return daily_counts.select(
        "day",
        (col("closing") - net_change).alias("opening"),
        *_STATE_TRANSITIONS,
        "closing",
    )

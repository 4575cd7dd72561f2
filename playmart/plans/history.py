"""Type 2 slowly changing dimension (SCD) of subscription levels, with late-arriving event support.

A late event can split a period in two, and only the surrounding events show when the previous level
resumed. Each user's distinct (timestamp, level) pairs are therefore stored as *observations*, and
the first of each month is also stored in a separate table. The next observation after any event is
either in the same month or one of these month-opening observations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from playmart.functions.times import day_of, timestamp_literal, month_of
from playmart.operators.events import deduplicate_events, plays
from playmart.operators.intervals import join_point_in_interval
from playmart.operators.joins import null_safe_join
from playmart.operators.rows import filter_non_null, project
from playmart.session import run_in_parallel
from playmart.storage.merging import compact_recent_parts, upsert
from playmart.storage.scratch import materialize_with_metrics
from playmart.storage.spec import TableSpec
from playmart.storage.warehouse import Warehouse

LEVEL_OBSERVATIONS = TableSpec(
    "level_sightings", {"user_id": "string", "ts": "timestamp_ntz", "level": "string"}
).by_month_of("ts")

MONTH_OPENING_LEVELS = TableSpec(
    "level_month_openings", LEVEL_OBSERVATIONS.columns, order="user_id"
)

LEVEL_HISTORY = TableSpec(
    "level_history",
    {
        "user_id": "string",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
).for_upserts()


def level_sightings(events: DataFrame) -> DataFrame:
    """Select ``user_id``, ``ts`` and ``level`` from events where all three are non-null."""
    column_mapping = {"userid": "user_id", "ts": "ts", "level": "level"}
    return project(filter_non_null(events, *column_mapping), column_mapping)


def update_level_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge a batch of events into the level history. If interrupted, rerun with the same batch.

    Only users in the batch are recomputed and written. Their observations are read only for the
    months in which they appear in the batch; existing periods and month-opening levels cover the rest.
    """
    partition_names = array_join(collect_set(LEVEL_OBSERVATIONS.folder_name()), " ")
    batch, metrics = materialize_with_metrics(
        level_sightings(events).distinct(), "sightings", folders=partition_names
    )
    if not metrics["folders"]:
        return
    observations_table = warehouse[LEVEL_OBSERVATIONS]
    openings_table = warehouse[MONTH_OPENING_LEVELS]
    month_column = {"month": month_of("ts")}
    affected_keys = (
        batch.withColumns(month_column).select("user_id", "month").distinct()
    )
    partition_rows = observations_table.read(metrics["folders"].split()).withColumns(
        month_column
    )
    existing_observations = null_safe_join(
        partition_rows, affected_keys, affected_keys.columns, "left_semi"
    ).drop("month")
    existing_openings = null_safe_join(
        openings_table.read(), affected_keys.select("user_id"), ["user_id"], "left_semi"
    )
    first_in_month = (
        batch.union(existing_openings)
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
        .groupBy("user_id", month_of("ts"))
        .agg(expr("min(struct(ts, level)) AS first"))
        .select("user_id", "first.*")
    )

    def rebuild_periods(periods: DataFrame) -> DataFrame:
        period_starts = periods.select("user_id", "valid_from", "level")
        return build_level_periods(
            batch.union(existing_observations)
            .union(existing_openings)
            .union(period_starts)
        )

    run_in_parallel(
        warehouse.spark,
        [
            lambda: observations_table.append(
                null_safe_join(batch, existing_observations, batch.columns, "left_anti")
            ),
            lambda: openings_table.append(
                null_safe_join(
                    first_in_month, existing_openings, batch.columns, "left_anti"
                )
            ),
            lambda: upsert(warehouse[LEVEL_HISTORY], batch, rebuild_periods),
        ],
    )
    for table in (observations_table, openings_table):
        compact_recent_parts(table)


def build_level_periods(observations: DataFrame) -> DataFrame:
    """Collapse each user's consecutive observations of the same level into validity periods.

    Timestamp ties resolve to the maximum level. Runs are detected per day in parallel, then linked
    using one row per user and day. This avoids sorting a skewed account's history in a single task,
    even if its level changes with every event.
    """
    user_day_window = Window.partitionBy("user_id", "day").orderBy("ts")
    runs = (
        observations.groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
        .withColumn("day", day_of("ts"))
        .withColumn("before", lag("level").over(user_day_window))
        .filter("NOT before <=> level")
        .withColumns(
            {
                "run": row_number().over(user_day_window),
                "until": lead("ts").over(user_day_window),
            }
        )
    )
    return (
        runs.join(_link_runs_across_days(runs), ["user_id", "day"])
        .filter("run > carried_over")
        .selectExpr(
            "user_id",
            "int(earlier_periods + run - carried_over) AS version",
            "level",
            "ts AS valid_from",
            "coalesce(until, next_change) AS valid_to",
        )
    )


def count_plays_per_period(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Add counts of total plays and null-level plays to each period, matching on event time."""
    play_events = deduplicate_events(
        plays(events, "userid", "ts"), "userid", "level"
    ).selectExpr("userid AS user_id", "ts", "level IS NULL AS unlabelled")
    intervals = periods.withColumn(
        "until", coalesce("valid_to", timestamp_literal(datetime.max))
    )
    counts = (
        join_point_in_interval(
            play_events, intervals, ["user_id"], "ts", "valid_from", "until"
        )
        .groupBy("user_id", "version")
        .agg(
            count("*").alias("plays"),
            count_if("unlabelled").alias("plays_without_level"),
        )
    )
    return periods.join(counts, ["user_id", "version"], "left").fillna(0)


def _link_runs_across_days(runs: DataFrame) -> DataFrame:
    """Return one row per user and day for merging runs across day boundaries.

    ``carried_over`` is 1 if the day's first run continues an existing period, ``earlier_periods``
    counts periods started on previous days, and ``next_change`` is the first change on a later day.
    """
    daily_bounds = runs.groupBy("user_id", "day").agg(
        expr("min(struct(ts, level, until)) AS first"),
        expr("max(struct(run, level)) AS last"),
    )
    asc_window = Window.partitionBy("user_id").orderBy("day")
    desc_window = Window.partitionBy("user_id").orderBy(desc("day"))
    preceding_frame = (Window.unboundedPreceding, -1)
    is_continuation = lag("last.level").over(asc_window).eqNullSafe(col("first.level"))
    prior_period_count = F.sum(expr("last.run - carried_over")).over(
        asc_window.rowsBetween(*preceding_frame)
    )
    first_change = expr("if(carried_over = 1, first.until, first.ts)")
    return daily_bounds.withColumn("carried_over", is_continuation.cast("int")).select(
        "user_id",
        "day",
        "carried_over",
        coalesce(prior_period_count, lit(0)).alias("earlier_periods"),
        F.min(first_change)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("next_change"),
    )

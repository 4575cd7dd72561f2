"""Audience reports: active users, cohort retention, the upgrade funnel and listener profiles.

Events are first reduced to one row per user and day or week, so each user's window partition is
bounded by the number of calendar days, regardless of play volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
)

from playmart.functions.times import day_of, month_of, seconds_between, week_of
from playmart.operators.events import is_play, deduplicate_events, plays
from playmart.operators.grouping import count_by
from playmart.operators.joins import null_safe_join
from playmart.operators.ordering import exact_median
from playmart.operators.rows import filter_non_null, union_all
from playmart.storage.scratch import materialize


def count_rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct listener counts over trailing windows for each day with a play.

    Each active day is carried forward only until the user's next one, so a user is counted once
    per window without replicating rows for every window.
    """
    user_days = (
        plays(events, "userid", "ts")
        .select("userid", day_of("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    days_to_next = datediff(lead("day").over(user_window), "day")
    intervals = user_days.select(
        "day",
        least(days_to_next, lit(max(window_days))).alias("stands_for"),
        lag("day").over(user_window).isNull().alias("is_new"),
    )
    return (
        count_by(intervals, intervals.columns, "users")
        .selectExpr("*", "explode(sequence(0, stands_for - 1)) AS age")
        .groupBy(expr("date_add(day, age) AS day"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, users, 0)) AS users_{days}d")
                for days in window_days
            ),
            expr("sum(if(age = 0 AND is_new, users, 0)) AS new_users"),
            F.min("age").alias("idle_days"),
        )
        .filter("idle_days = 0")
        .drop("idle_days")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    user_weeks = (
        plays(events, "userid", "ts")
        .select("userid", week_of("ts").alias("week"))
        .distinct()
    )
    weeks_later = expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
    cohort_activity = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userid"))
    )
    return (
        count_by(cohort_activity, ["cohort_week", weeks_later], "active_users")
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "cohort_users",
            "active_users",
            "100D * active_users / cohort_users AS pct",
        )
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each upgrade funnel step, by month of their first free play.

    Each step is the earliest matching event at or after the previous step. ``median_hours`` is
    measured from the first free play to the upgrade submission.
    """
    page, level = col("page"), col("level")
    step_conditions = {
        "viewed": page == "Upgrade",
        "submitted": page == "SubmitUpgrade",
        "played_paid": is_play() & (level == "paid"),
    }
    valid_events = filter_non_null(events, "userid", "ts")
    previous_step = (
        valid_events.filter(is_play() & (level == "free"))
        .groupBy("userid")
        .agg(F.min("ts").alias("entered"), F.min("ts").alias("reached"))
    )
    steps = {"free_listeners": previous_step}
    for name, condition in step_conditions.items():
        previous_step = steps[name] = (
            null_safe_join(
                valid_events.filter(condition).select("userid", "ts"),
                previous_step,
                ["userid"],
            )
            .filter("ts >= reached")
            .groupBy("userid", "entered")
            .agg(F.min("ts").alias("reached"))
        )
    hours = seconds_between("entered", "reached") / 3600
    funnel = materialize(
        union_all(
            users.withColumn("step", lit(name)) for name, users in steps.items()
        ).select("step", month_of("entered").alias("month"), hours.alias("hours")),
        "funnel",
    )
    count_exprs = [expr(f"count_if(step = '{step}') AS {step}") for step in steps]
    counts = funnel.groupBy("month").agg(*count_exprs)
    upgrades = funnel.filter("step = 'submitted'")
    medians = exact_median(upgrades, ["month"], "hours", slice_by=floor("hours"))
    return counts.join(
        medians.withColumnRenamed("median", "median_hours"), "month", "left"
    )


def build_listener_profiles(events: DataFrame) -> DataFrame:
    """Return each listener's play and artist counts, active days, longest streak and top artist."""
    unique_plays = deduplicate_events(
        plays(events, "userid", "ts"), "userid", "artist", "level"
    )
    play_stats = (
        unique_plays.groupBy("userid", "artist")
        .agg(count("*").alias("plays"), expr("count_if(level = 'paid') AS paid_plays"))
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            count("artist").alias("artists"),
            expr("min(struct(artist IS NULL, -plays, artist)).artist AS top_artist"),
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("userid").orderBy("day"))
    user_days = unique_plays.select("userid", day_of("ts").alias("day")).distinct()
    streaks = count_by(
        user_days.withColumn("run", date_sub("day", row_number)),
        ["userid", "run"],
        "days",
    )
    activity_stats = streaks.groupBy("userid").agg(
        expr("int(sum(days)) AS active_days"), expr("int(max(days)) AS longest_streak")
    )
    return play_stats.join(activity_stats, "userid").selectExpr(
        "userid AS user_id",
        "plays",
        "paid_plays",
        "artists",
        "active_days",
        "longest_streak",
        "top_artist",
    )

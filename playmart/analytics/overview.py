"""Standard star schema reports: user demographics and plays by time and subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, grouping_id, hour

from playmart.functions.times import month_of, weekday_of
from playmart.operators.events import deduplicate_events, plays
from playmart.operators.grouping import count_by, percent_within, with_group_aggregates
from playmart.operators.joins import null_safe_join


def join_time_dimension(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Join facts to the time dimension, which contains only the timestamps of actual plays."""
    return null_safe_join(facts, time_dim, ["start_time"])


def join_user_and_artist_dimensions(
    facts: DataFrame, users: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join facts to users and artists; count ``plays`` per artist id, ``name`` and user ``level``.

    Duplicate dimension keys count their facts once per matching row. Multiplying pre-aggregated
    counts avoids the cost of join fan-out.
    """
    user_counts = count_by(users, ["user_id", "level"], "user_rows")
    artist_counts = count_by(artists, ["artist_id", "name"], "artist_rows")
    matched_facts = null_safe_join(
        facts, artists.select("artist_id").distinct(), ["artist_id"]
    )
    by_level = (
        null_safe_join(
            count_by(matched_facts, ["user_id", "artist_id"], "facts"),
            user_counts,
            ["user_id"],
        )
        .groupBy("artist_id", "level")
        .agg(expr("sum(facts * user_rows) AS pairs"))
    )
    return null_safe_join(artist_counts, by_level, ["artist_id"]).selectExpr(
        "artist_id", "name", "level", "pairs * artist_rows AS plays"
    )


def count_monthly_plays(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Count plays per month, pre-aggregating by timestamp before joining the time dimension."""
    by_timestamp = count_by(facts, ["start_time"], "plays").join(time_dim, "start_time")
    return by_timestamp.groupBy("year", "month").agg(F.sum("plays").alias("plays"))


def count_artist_plays_by_user_level(
    facts: DataFrame, users: DataFrame, artists: DataFrame, artist_name: str
) -> DataFrame:
    """Count one artist's plays under every level their listeners have in the users table."""
    joined = join_user_and_artist_dimensions(
        facts, users, artists.filter(col("name") == artist_name)
    )
    return joined.groupBy("level").agg(F.sum("plays").alias("plays"))


def count_artist_plays_by_event_level(
    facts: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count plays and listeners by artist name and level at play time, counting each fact once.

    A name with one artist id reuses that artist's totals. Only names shared by several ids need a
    listener-level join, which avoids fan-out for artists credited under many names.
    """
    names = artists.select("artist_id", "name").distinct()
    names = with_group_aggregates(names, ["name"], count("*").alias("bearers"))
    by_listener = count_by(facts, ["artist_id", "level", "user_id"], "plays")
    agg_exprs = (
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("listeners"),
    )
    by_artist = by_listener.groupBy("artist_id", "level").agg(*agg_exprs)
    unique_name_plays = null_safe_join(
        names.filter("bearers = 1"), by_artist, ["artist_id"]
    )
    shared_name_plays = null_safe_join(
        by_listener, names.filter("bearers > 1"), ["artist_id"]
    )
    return (
        unique_name_plays.select("name", "level", "plays", "listeners")
        .union(shared_name_plays.groupBy("name", "level").agg(*agg_exprs))
        .withColumnRenamed("name", "artist_name")
        .select("*", percent_within("plays", "artist_name"))
    )


def count_plays_by_weekday_hour(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Count plays and listeners by level, weekday and hour, with the share of the level's plays."""
    return (
        null_safe_join(facts, time_dim, ["start_time"], "left_semi")
        .groupBy(
            "level",
            weekday_of("start_time").alias("weekday"),
            hour("start_time").alias("hour"),
        )
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
        .select("*", percent_within("plays", "level"))
    )


def build_plays_cube(events: DataFrame) -> DataFrame:
    """Build a cube of play and listener counts by month, level and gender, with all subtotals.

    ``rolled_up`` is the grouping id (month = 4, level = 2, gender = 1), which distinguishes
    subtotals from nulls. Plays are pre-aggregated per listener and month before the 8x expansion.
    """
    month = month_of("ts").alias("month")
    user_columns = ("level", "gender", "userid")
    by_listener = count_by(
        deduplicate_events(plays(events), *user_columns),
        [month, *user_columns],
        "plays",
    )
    return (
        by_listener.cube("month", "level", "gender")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            count_distinct("userid").alias("listeners"),
        )
        .select("rolled_up", "month", "level", "gender", "plays", "listeners")
    )

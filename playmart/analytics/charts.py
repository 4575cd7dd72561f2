"""Popularity reports: song charts, top artists by location, artist shares and catalog coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, desc, expr

from playmart.functions.times import month_of, week_of
from playmart.operators.events import TRACK_KEY, deduplicate_events, plays
from playmart.operators.grouping import count_by, with_group_aggregates
from playmart.operators.joins import null_safe_join
from playmart.operators.ordering import top_per_group
from playmart.operators.rows import filter_non_null
from playmart.plans.star import (
    MATCH_KEY,
    distinct_songs_with_match_key,
    events_with_match_key,
)
from playmart.storage.scratch import materialize


def build_weekly_chart(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top songs with their previous week's rank, even if outside ``top_n``.

    The previous rank is computed as one plus the count of higher-ranked songs, which avoids
    sorting any week's full song list.
    """
    weekly_plays = materialize(
        facts.groupBy(week_of("start_time").alias("week_start"), "song_id").agg(
            count("*").alias("plays"), count_distinct("user_id").alias("listeners")
        ),
        "weekly-plays",
    )
    sort_key = (
        "named_struct('plays', -plays, 'listeners', -listeners, 'song_id', song_id)"
    )
    chart = top_per_group(weekly_plays, ["week_start"], [expr(sort_key)], top_n)
    next_week = "date_add(week_start, 7) AS week_start"
    entries = chart.join(
        weekly_plays.selectExpr(next_week, "song_id", f"{sort_key} AS own"),
        ["week_start", "song_id"],
    )
    # Safe to broadcast: there are at most top_n entries per calendar week.
    previous_positions = (
        weekly_plays.selectExpr(next_week, f"{sort_key} AS rival")
        .join(broadcast(entries.select("week_start", "song_id", "own")), "week_start")
        .filter("rival <= own")
        .groupBy("week_start", "song_id")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    return chart.join(previous_positions, ["week_start", "song_id"], "left").select(
        "week_start", "position", "song_id", "plays", "listeners", "previous_position"
    )


def rank_artists_by_location(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's top artists by listener count, with its share of their audience."""
    columns = ("location", "artist", "userid")
    listeners = plays(events, *columns).select(*columns).distinct()
    location_counts = count_by(listeners, ["location", "artist"], "listeners")
    artist_totals = listeners.groupBy("artist").agg(
        count_distinct("userid").alias("audience")
    )
    ranked = top_per_group(
        location_counts, ["location"], [desc("listeners"), "artist"], top_n
    )
    return null_safe_join(ranked, artist_totals, ["artist"]).selectExpr(
        "location",
        "position",
        "artist",
        "listeners",
        "100D * listeners / audience AS local_pct",
    )


def compute_monthly_artist_shares(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's share of monthly listening time.

    A play that matches several artists is split equally among them to avoid double counting.
    """
    valid_plays = plays(events, "ts", *TRACK_KEY).filter("length > 0")
    keyed_plays = events_with_match_key(
        deduplicate_events(valid_plays, *TRACK_KEY, "length")
    )
    play_counts = count_by(
        keyed_plays, [month_of("ts").alias("month"), *MATCH_KEY], "plays"
    )
    catalog = filter_non_null(
        distinct_songs_with_match_key(songs, "artist_id"), *MATCH_KEY, "artist_id"
    )
    track_artists = with_group_aggregates(
        catalog, MATCH_KEY, count("*").alias("artists")
    )
    artist_totals = (
        null_safe_join(track_artists, play_counts, MATCH_KEY)
        .groupBy("month", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            expr("sum(seconds / artists * plays) AS seconds"),
        )
    )
    return with_group_aggregates(
        artist_totals, ["month"], F.sum("seconds").alias("total")
    ).selectExpr(
        "month", "artist_id", "plays", "seconds", "100 * seconds / total AS pct"
    )


def compute_coverage_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the share of songs ever played per release decade. Undated songs use decade 0."""
    song_decades = (
        filter_non_null(songs, "song_id")
        .groupBy("song_id")
        .agg(
            expr(
                "int(coalesce(min(if(year > 0, year, NULL)), 0) DIV 10 * 10) AS decade"
            )
        )
    )
    return (
        song_decades.join(count_by(facts, ["song_id"], "plays"), "song_id", "left")
        .groupBy("decade")
        .agg(
            count("*").alias("songs"),
            count("plays").alias("played_songs"),
            expr("coalesce(sum(plays), 0) AS plays"),
        )
        .withColumn("played_pct", expr("100D * played_songs / songs"))
    )

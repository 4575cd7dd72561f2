"""Exact, relaxed and fuzzy matching of played tracks to the song catalog.

Both sides are reduced to one row per join key before joining, so a popular track with many plays
and many catalog duplicates never causes many-to-many fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from playmart.functions.conversion import round_seconds
from playmart.functions.text import normalise
from playmart.functions.times import day_of
from playmart.operators.events import (
    TRACK_KEY,
    deduplicate_events,
    plays,
    with_fingerprint,
)
from playmart.operators.grouping import count_by, percent_within
from playmart.operators.joins import null_safe_join
from playmart.operators.rows import filter_non_null
from playmart.operators.similarity import MAX_DIRECT_COMPARISONS, find_fuzzy_matches
from playmart.plans.star import (
    MATCH_KEY,
    distinct_songs_with_match_key,
    events_with_match_key,
)
from playmart.storage.scratch import materialize

# A play's length has at most 18 digits.
_LENGTH_LIMIT = 1e18


def count_daily_match_outcomes(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count daily plays by match outcome: matched, ambiguous or the reason for not matching."""
    keyed_plays = events_with_match_key(
        deduplicate_events(plays(events, "ts"), *TRACK_KEY, "length")
    )
    tracks = count_by(keyed_plays, [day_of("ts").alias("day"), *MATCH_KEY], "plays")
    song_counts = count_by(
        distinct_songs_with_match_key(filter_non_null(songs, "song_id"), "song_id"),
        MATCH_KEY,
        "songs",
    )
    length_counts = count_by(song_counts, TRACK_KEY, "lengths")
    title_counts = count_by(length_counts, ["artist"], "titles")
    for lookup, join_key in (
        (song_counts, MATCH_KEY),
        (length_counts, TRACK_KEY),
        (title_counts, ["artist"]),
    ):
        tracks = null_safe_join(tracks, lookup, join_key, "left")
    outcome = expr("""CASE
            WHEN artist IS NULL OR song IS NULL OR seconds IS NULL THEN 'incomplete'
            WHEN songs > 1 THEN 'ambiguous'
            WHEN songs = 1 THEN 'matched'
            WHEN lengths > 0 THEN 'length_differs'
            WHEN titles > 0 THEN 'unknown_title'
            ELSE 'unknown_artist'
        END AS outcome""")
    return (
        tracks.groupBy("day", outcome)
        .agg(F.sum("plays").alias("plays"))
        .select("*", percent_within("plays", "day"))
    )


def ambiguous_keys(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return match keys shared by multiple songs, with their song ids and affected play counts."""
    keys = materialize(
        distinct_songs_with_match_key(
            _filter_matchable_songs(songs).filter(F.abs("duration") < _LENGTH_LIMIT),
            "song_id",
        )
        .groupBy(*MATCH_KEY)
        .agg(sort_array(collect_list("song_id")).alias("song_ids"))
        .filter("size(song_ids) > 1"),
        "ambiguous-keys",
    )
    keyed_plays = with_fingerprint(
        events_with_match_key(plays(events, *TRACK_KEY, "length")), *MATCH_KEY
    )
    affected_plays = null_safe_join(
        keyed_plays, keys.drop("song_ids"), MATCH_KEY
    ).distinct()
    play_counts = count_by(affected_plays, MATCH_KEY, "plays")
    return (
        keys.join(play_counts, list(MATCH_KEY), "left")
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
        .fillna(0, "plays")
    )


def find_relaxed_matches(
    events: DataFrame, songs: DataFrame, tolerance: int = 2
) -> DataFrame:
    """Match each played track to the song closest in length, if any, ignoring case and spacing.

    Play lengths are whole seconds, so the best song for each second is precomputed on the catalog
    side and looked up with an equi-join.
    """
    join_key = ["plain_artist", "plain_title", "seconds"]
    rounded_duration = round_seconds(col("duration"))
    best_matches = (
        _filter_matchable_songs(songs)
        .filter(F.abs("duration") <= _LENGTH_LIMIT)
        .select(
            normalise(col("artist_name")).alias("plain_artist"),
            normalise(col("title")).alias("plain_title"),
            "song_id",
            "duration",
        )
        .withColumn(
            "seconds",
            explode(
                sequence(rounded_duration - tolerance, rounded_duration + tolerance)
            ),
        )
        .withColumn("seconds_off", expr("abs(duration - seconds)"))
        .filter(f"seconds_off <= {tolerance}")
        .groupBy(*join_key)
        .agg(F.min(struct("seconds_off", "song_id")).alias("best"))
    )
    tracks = plays(events, *TRACK_KEY, "length").select(*TRACK_KEY, "length").distinct()
    keyed_tracks = events_with_match_key(tracks).withColumns(
        {
            "plain_artist": normalise(col("artist")),
            "plain_title": normalise(col("song")),
        }
    )
    return null_safe_join(keyed_tracks, best_matches, join_key, "left").select(
        *TRACK_KEY, "length", "best.song_id", "best.seconds_off"
    )


def suggest_titles(
    events: DataFrame,
    songs: DataFrame,
    max_edits: int = 2,
    direct: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """For each unmatched title, suggest the artist's closest catalog title within ``max_edits``."""
    catalog_titles = (
        _filter_matchable_songs(songs)
        .groupBy(col("artist_name").alias("scope"), col("title").alias("entry"))
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = catalog_titles.drop("song_id")
    played_titles = (
        plays(events, *TRACK_KEY).select(*TRACK_KEY).distinct().toDF("scope", "text")
    )
    matches = find_fuzzy_matches(
        played_titles.subtract(candidates), candidates, max_edits, direct
    )
    return (
        null_safe_join(matches, catalog_titles, candidates.columns)
        .groupBy("scope", "text")
        .agg(F.min(struct("edits", "song_id", "entry")).alias("best"))
        .selectExpr(
            "scope AS artist",
            "text AS song",
            "best.song_id",
            "best.entry AS title",
            "best.edits",
        )
    )


def _filter_matchable_songs(songs: DataFrame) -> DataFrame:
    return filter_non_null(songs, "song_id", "title", "artist_name")

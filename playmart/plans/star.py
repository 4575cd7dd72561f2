"""Transform staged events and songs into the five tables of the star schema.

Each transform returns a table's *candidates*: its distinct rows before required columns are
validated. Deduplication uses all columns, so a user seen at two levels has two rows in ``users``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64

from playmart.functions.conversion import round_seconds
from playmart.functions.times import date_parts, descending_time_key, weekday_of
from playmart.operators.events import plays
from playmart.operators.grouping import count_by, first_per_key, with_group_aggregates
from playmart.operators.joins import (
    join_distinct,
    null_safe_join,
    tiled_join,
    will_be_broadcast,
)
from playmart.operators.rows import filter_non_null, project, repeat_rows
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.sources.dataset import Dataset
from playmart.storage.scratch import materialize
from playmart.storage.spec import TableSpec

# Equi-join key between events and the song catalog.
MATCH_KEY = ("artist", "song", "seconds")

# Catalog columns carried into the fact table.
MATCHED_SONG_COLUMNS = ("song_id", "artist_id", "artist_location")

# Event columns needed to build the fact table.
FACT_SOURCE_COLUMNS = (
    "artist",
    "song",
    "length",
    "ts",
    "userid",
    "level",
    "sessionid",
    "useragent",
)

USER_COLUMNS = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "gender": "gender",
    "level": "level",
}

ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


@dataclass(frozen=True)
class StarRules:
    """Star schema options, all opt-in because existing reports rely on the legacy definitions.

    Attributes:
        plays_only: Build facts from play events only, instead of any event that names a song.
        listener_location: Use the listener's location in facts instead of the artist's.
        true_weekday: Store the day of the week in ``time.weekday`` instead of the week number.
        one_per_key: Deduplicate by key, keeping the latest row per user and the first row in
            sort order per song and artist.
    """

    plays_only: bool = False
    listener_location: bool = False
    true_weekday: bool = False
    one_per_key: bool = False


def events_with_match_key(events: DataFrame) -> DataFrame:
    """Add the ``seconds`` column that completes the events' match key."""
    return events.withColumn("seconds", col("length").cast("bigint"))


def songs_with_match_key(songs: DataFrame, *columns: str) -> DataFrame:
    """Select the match key and the given columns from the song catalog."""
    seconds = round_seconds(col("duration")).alias("seconds")
    renamed = songs.withColumnsRenamed({"artist_name": "artist", "title": "song"})
    return renamed.select("artist", "song", seconds, *columns)


def distinct_songs_with_match_key(songs: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of the match key and the given catalog columns."""
    return songs_with_match_key(songs, *columns).distinct()


def match_events(events: DataFrame, songs: DataFrame, *event_columns: str) -> DataFrame:
    """Join each event's ``event_columns`` to the catalog on the match key, keeping duplicates.

    Durations are compared after rounding, not within a tolerance: 99.4 seconds matches 98.6 but not
    99.6. To mitigate skew, identical rows are collapsed before a tiled join and expanded afterwards,
    which spreads a popular song and its duplicates across many tasks.
    """
    event_counts = count_by(
        filter_non_null(events_with_match_key(events), *MATCH_KEY),
        [*event_columns, *MATCH_KEY],
        "events",
    )
    song_counts = count_by(
        songs_with_match_key(songs, *MATCHED_SONG_COLUMNS),
        [*MATCH_KEY, *MATCHED_SONG_COLUMNS],
        "songs",
    )
    joined = tiled_join(event_counts, song_counts, MATCH_KEY)
    return repeat_rows(joined, expr("events * songs")).select(
        *event_columns, *MATCH_KEY, *MATCHED_SONG_COLUMNS
    )


def songplay_candidates(
    events: DataFrame, songs: DataFrame, rules: StarRules = StarRules()
) -> DataFrame:
    """Build the candidate fact rows. Ids are assigned on write.

    Events are deduplicated before the join. Duplicates compress so well that Spark would not detect
    their partition as skewed, and they would fan out for every matching song.

    If the join needs a shuffle, deduplication reuses it. Only songs listed under multiple match
    keys can still produce duplicate facts, so only their facts are shuffled again.
    """
    column_mapping = {
        "ts": "start_time",
        "userid": "user_id",
        "level": "level",
        "song_id": "song_id",
        "artist_id": "artist_id",
        "sessionid": "session_id",
        "location" if rules.listener_location else "artist_location": "location",
        "useragent": "user_agent",
    }
    source_events = plays(events) if rules.plays_only else events
    song_columns = [
        column for column in MATCHED_SONG_COLUMNS if column in column_mapping
    ]
    catalog = distinct_songs_with_match_key(songs, *song_columns)
    if will_be_broadcast(songs):
        source_columns = (
            [*FACT_SOURCE_COLUMNS, "location"]
            if rules.listener_location
            else FACT_SOURCE_COLUMNS
        )
        keyed_events = events_with_match_key(
            source_events.select(*source_columns).distinct()
        )
        return project(
            keyed_events.join(catalog, list(MATCH_KEY)), column_mapping
        ).distinct()
    # Put strings of near-constant length first so shuffled rows are more alike and compress better.
    listener_columns = [
        column for column in column_mapping if column not in (*song_columns, "ts")
    ]
    keyed_events = filter_non_null(
        events_with_match_key(source_events), *MATCH_KEY
    ).select(*listener_columns, _encode_match_key(), "ts")
    # Shuffle output is compressed in row order, so keep each listener's rows adjacent.
    keyed_events = keyed_events.sortWithinPartitions(F.hash("useragent"), "userid")
    # A hash collision flags songs as having multiple match keys, but does not change their facts.
    keyed_songs = filter_non_null(catalog, *MATCH_KEY).select(
        *song_columns, _encode_match_key()
    )
    hashed_songs = keyed_songs.withColumn("_song", xxhash64(*song_columns))
    flagged_songs = with_group_aggregates(
        hashed_songs, ["_song"], expr("count(*) > 1 AS twice")
    )
    matches = join_distinct(keyed_events, flagged_songs, ["_match"])
    single_key_facts, multi_key_facts = (
        project(matches.filter(condition), column_mapping)
        for condition in ("NOT twice", "twice")
    )
    return single_key_facts.union(multi_key_facts.distinct())


def prefilter_events_by_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Filter events to those that may match the given stored songs, without shuffling the events.

    If the songs are too large to broadcast, semi-join on their key hashes, which allows a few false
    positives. If the hashes are also too large, filtering would cost as much as the join itself, so
    return all events with a non-null match key.
    """
    keyed_events = filter_non_null(events_with_match_key(events), *MATCH_KEY)
    if will_be_broadcast(songs):
        return null_safe_join(
            keyed_events, distinct_songs_with_match_key(songs), MATCH_KEY, "left_semi"
        )
    key_hash = F.hash(*MATCH_KEY)
    song_hashes = materialize(
        songs_with_match_key(songs).select(key_hash.alias("_key")).distinct(),
        "song-keys",
    )
    if not will_be_broadcast(song_hashes):
        return keyed_events
    return keyed_events.join(song_hashes, key_hash == col("_key"), "left_semi")


def user_candidates(events: DataFrame) -> DataFrame:
    """Return each user's distinct name, gender and level combinations from play events."""
    return project(plays(events, "userid"), USER_COLUMNS).distinct()


def song_candidates(songs: DataFrame) -> DataFrame:
    """Return the catalog's distinct songs. The year is a string, with ``0`` meaning unknown."""
    return SONGS.conform(filter_non_null(songs, "song_id")).distinct()


def artist_candidates(songs: DataFrame) -> DataFrame:
    """Return each artist's distinct name and location combinations."""
    return ARTISTS.conform(
        project(filter_non_null(songs, "artist_id"), ARTIST_COLUMNS)
    ).distinct()


def time_candidates(events: DataFrame, rules: StarRules = StarRules()) -> DataFrame:
    """Return date parts for each distinct play timestamp, including plays that match no song."""
    parts = date_parts("start_time")
    parts["weekday"] = weekday_of("start_time") if rules.true_weekday else parts["week"]
    return project(plays(events), {"ts": "start_time"}).distinct().withColumns(parts)


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return one row per user from their latest complete play, breaking ties by lowest values."""
    user_plays = project(plays(events, *USER_COLUMNS), {**USER_COLUMNS, "ts": "ts"})
    # Hash-aggregate to a few variants per user first to avoid sorting all the events.
    variants = user_plays.groupBy(*USERS.columns).agg(F.max("ts").alias("last_ts"))
    value_columns = [column for column in variants.columns if column != "user_id"]
    latest_variant = F.min(
        struct(descending_time_key("last_ts"), *value_columns)
    ).alias("winner")
    latest_users = variants.groupBy("user_id").agg(latest_variant)
    return latest_users.select(
        "user_id", *(f"winner.{column}" for column in value_columns)
    )


class StagedInputs(NamedTuple):
    """The staged events and songs used to build the star schema."""

    events: DataFrame
    songs: DataFrame


class Star:
    """The star schema as DataFrames derived from staged data, not yet written to tables."""

    def __init__(self, staged: StagedInputs | Dataset, rules: StarRules = StarRules()):
        self.staged = staged
        self.rules = rules

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, rules: StarRules = StarRules()
    ) -> Star:
        """Create a ``Star`` from the staging tables in a dataset directory."""
        return cls(Dataset(spark, data_dir), rules)

    def candidates(self, spec: TableSpec) -> DataFrame:
        """Return the rows to load into one of the five tables, including those it will reject."""
        versions = self._versions(spec)
        if not self._keeps_one_per_key(spec):
            return versions
        return self.rows(spec).union(versions.filter(spec.is_rejected()))

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return the candidate rows that pass the table's validation."""
        if not self._keeps_one_per_key(spec):
            return spec.accepted(self._versions(spec))
        if spec.name == USERS.name:
            return spec.conform(get_latest_users(self.staged.events))
        return spec.conform(
            first_per_key(spec.accepted(self._versions(spec)), spec.key)
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The rows of ``songplays``, without ids."""
        return self.rows(SONGPLAYS)

    def facts_of(self, artist_name: str) -> DataFrame:
        """Return the facts for all artists ever credited as ``artist_name``.

        Their songs are materialized first, so Spark knows how small that side of the join is before
        it processes the events.
        """
        songs = filter_non_null(self.staged.songs, "artist_id")
        artist_ids = (
            songs.filter(col("artist_name") == artist_name)
            .select("artist_id")
            .distinct()
        )
        artist_songs = materialize(
            null_safe_join(songs, artist_ids, ["artist_id"]), "songs"
        )
        candidate_events = prefilter_events_by_songs(self.staged.events, artist_songs)
        return SONGPLAYS.accepted(
            songplay_candidates(candidate_events, artist_songs, self.rules)
        )

    def _versions(self, spec: TableSpec) -> DataFrame:
        staged = self.staged
        return {
            SONGPLAYS.name: lambda: songplay_candidates(
                staged.events, staged.songs, self.rules
            ),
            USERS.name: lambda: user_candidates(staged.events),
            SONGS.name: lambda: song_candidates(staged.songs),
            ARTISTS.name: lambda: artist_candidates(staged.songs),
            TIME.name: lambda: time_candidates(staged.events, self.rules),
        }[spec.name]()

    def _keeps_one_per_key(self, spec: TableSpec) -> bool:
        return self.rules.one_per_key and spec.name in (
            USERS.name,
            SONGS.name,
            ARTISTS.name,
        )


def _encode_match_key() -> Column:
    """Encode a non-null match key as one collision-free string for cheaper shuffles and sorts."""
    # If this were nullable, Spark would filter one use of the catalog and shuffle it separately.
    return expr("concat_ws(' ', seconds, octet_length(artist), artist, song) AS _match")

"""Queries that run individual load and report steps in isolation over a whole table.

Each shows the effect of one rule on a dataset, to help trace an unexpected result to its cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.analytics.overview import (
    join_time_dimension,
    join_user_and_artist_dimensions,
)
from playmart.functions import text
from playmart.functions.conversion import convert, round_seconds
from playmart.functions.times import date_parts
from playmart.operators import grouping
from playmart.operators.events import deduplicate_events, plays
from playmart.operators.rows import filter_non_null, project
from playmart.plans.star import (
    ARTIST_COLUMNS,
    USER_COLUMNS,
    Star,
    StarRules,
    match_events,
    time_candidates,
    user_candidates,
)
from playmart.schemas import ARTISTS, EVENT_FIELDS, SONG_FIELDS, TIME, USERS
from playmart.sources.archive import log_records, song_records
from playmart.sources.dataset import Dataset
from playmart.sources.deliveries import split_into_deliveries
from playmart.sources.records import parse_songs, with_fields
from playmart.storage.warehouse import Warehouse


def empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's user id before and after converting empty strings to null."""
    values = _read_raw_log_values(spark, data_dir, "userId")
    return values.withColumn("cleaned", text.empty_as_null(col("value")))


def blank_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's last name before and after converting blank strings to null."""
    values = _read_raw_log_values(spark, data_dir, "lastName")
    return values.withColumn("cleaned", text.blank_as_null(col("value")))


def truncate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's song title before and after truncation to the text column width."""
    values = _read_raw_log_values(spark, data_dir, "song")
    return values.withColumn("cleaned", text.truncate_bytes(col("value")))


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's raw epoch milliseconds and the corresponding UTC timestamp."""
    values = _read_raw_log_values(spark, data_dir, "ts")
    return values.withColumn("cleaned", convert(col("value"), "timestamp_ntz"))


def coerce_on_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each well-formed song file to the column types and report the first key that fails."""
    songs = parse_songs(song_records(Dataset(spark, data_dir).song_files))
    return songs.filter("NOT reason <=> 'malformed'").select(
        "file_path", *SONG_FIELDS, "bad_key"
    )


def round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged song's duration and the rounded seconds used in the match key."""
    seconds = round_seconds(col("duration")).alias("seconds")
    return Dataset(spark, data_dir).songs.select("song_id", "duration", seconds)


def assignment_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged song's artist columns to the artists table schema."""
    return ARTISTS.conform(project(Dataset(spark, data_dir).songs, ARTIST_COLUMNS))


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged event's timestamp with its date parts."""
    return Dataset(spark, data_dir).events.select("ts").withColumns(date_parts("ts"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each staged event's user columns, renamed to match the users table."""
    return project(Dataset(spark, data_dir).events, USER_COLUMNS)


def project_lateral_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias each distinct play timestamp as ``start_time`` and derive the day of week from it."""
    return time_candidates(
        Dataset(spark, data_dir).events, StarRules(true_weekday=True)
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged events to plays."""
    return plays(Dataset(spark, data_dir).events)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged songs that have both a song id and an artist id."""
    return filter_non_null(Dataset(spark, data_dir).songs, "song_id", "artist_id")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged events that were delivered more than once."""
    return deduplicate_events(Dataset(spark, data_dir).events, *EVENT_FIELDS)


def join_events_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged events to songs, keeping duplicates and incomplete rows."""
    dataset = Dataset(spark, data_dir)
    return match_events(dataset.events, dataset.songs, "ts", "userid", "page")


def join_fact_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to the time dimension to add their date parts."""
    star = Star.over(spark, data_dir)
    return join_time_dimension(star.facts, star.rows(TIME))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to users and artists, and count the rows by artist name and user level."""
    star = Star.over(spark, data_dir)
    joined = join_user_and_artist_dimensions(
        star.facts, star.rows(USERS), star.rows(ARTISTS)
    )
    return joined.groupBy("name", "level").agg(F.sum("plays").alias("plays"))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged events by page and level."""
    return grouping.count_by(
        Dataset(spark, data_dir).events, ["page", "level"], "events"
    )


def group_count_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged events per page that have a non-null song and so can become facts."""
    return grouping.count_by(
        Dataset(spark, data_dir).events, ["page"], "with_song", of="song"
    )


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's percentage of the staged events."""
    return grouping.percent_of_total(Dataset(spark, data_dir).events, "page")


def insert_select_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users table with one append per log delivery, which duplicates returning users."""
    users_table = Warehouse.in_scratch(spark)[USERS]
    for _, events in split_into_deliveries(Dataset(spark, data_dir).events):
        users_table.append(user_candidates(events))
    return users_table.read()


def _read_raw_log_values(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    records = with_fields(
        log_records(Dataset(spark, data_dir).log_lines), {"value": key}
    )
    return records.filter("is_object").select("file_path", "line_no", "fields.value")

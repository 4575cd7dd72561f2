"""Built-in data quality reports for a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.rows import union_all
from playmart.plans.loading import load_star
from playmart.plans.star import Star
from playmart.quality import constraints, losses, staged
from playmart.quality.raw import RawSource
from playmart.schemas import (
    ARTISTS,
    EVENT_FIELDS,
    SONG_FIELDS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sources.archive import log_records, song_records
from playmart.sources.dataset import Dataset
from playmart.sources.mapping import EVENT_KEYS, SONG_KEYS
from playmart.storage.warehouse import Warehouse


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records a load would reject, with their source location and reason."""
    return union_all(
        source.refused_records() for source in _raw_sources(spark, data_dir)
    )


def load_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values a load would set to null or truncate in each string column."""
    return union_all(
        source.cleaning_counts() for source in _raw_sources(spark, data_dir)
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys present in raw records to detect new or misspelled keys."""
    return union_all(source.keys_in_use() for source in _raw_sources(spark, data_dir))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and maximum string size for every staging column."""
    dataset = Dataset(spark, data_dir)
    events_profile = staged.profile_columns(dataset.events, STAGING_EVENTS.name)
    return events_profile.union(
        staged.profile_columns(dataset.songs, STAGING_SONGS.name)
    )


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and late-arriving records per log date."""
    return staged.count_delivered_rows(Dataset(spark, data_dir).events)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log records from gaps in each session's item numbers."""
    return staged.find_session_item_gaps(Dataset(spark, data_dir).events)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls a load would encounter in each required column of the star schema."""
    star = Star.over(spark, data_dir)
    return union_all(
        constraints.null_report(spec, star.candidates(spec)) for spec in STAR_TABLES
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate user, song and artist keys and the columns that have conflicting values."""
    star = Star.over(spark, data_dir)
    return union_all(
        constraints.find_duplicate_keys(s, star.rows(s))
        for s in (USERS, SONGS, ARTISTS)
    )


def audit_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that an inner join to each dimension would drop or duplicate."""
    star = Star.over(spark, data_dir)
    dimensions = [(spec, star.rows(spec)) for spec in (USERS, SONGS, ARTISTS, TIME)]
    return constraints.audit_dimension_joins(star.facts, dimensions)


def reconcile_events_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per log date how many staged rows reach the fact table and why the rest do not."""
    dataset = Dataset(spark, data_dir)
    return losses.count_event_outcomes(dataset.events, dataset.songs)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a star schema load quarantines, by table and null required columns."""
    warehouse = Warehouse.in_scratch(spark)
    load_star(warehouse, Star.over(spark, data_dir))
    return losses.count_quarantine_causes(warehouse)


def _raw_sources(spark: SparkSession, data_dir: str) -> list[RawSource]:
    dataset = Dataset(spark, data_dir)
    return [
        RawSource(
            "log_lines", log_records(dataset.log_lines), EVENT_FIELDS, EVENT_KEYS
        ),
        RawSource(
            "song_files", song_records(dataset.song_files), SONG_FIELDS, SONG_KEYS
        ),
    ]

"""Predefined catalog reports on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.catalog import identity, matching
from playmart.sources.dataset import Dataset


def match_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays by catalog match outcome, including the reason for unmatched plays."""
    dataset = Dataset(spark, data_dir)
    return matching.count_daily_match_outcomes(dataset.events, dataset.songs)


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match keys that join one play to multiple songs, with the affected play counts."""
    dataset = Dataset(spark, data_dir)
    return matching.ambiguous_keys(dataset.events, dataset.songs)


def match_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each track to at most one song within 2s of its length, ignoring case and spacing."""
    dataset = Dataset(spark, data_dir)
    return matching.find_relaxed_matches(dataset.events, dataset.songs)


def match_fuzzy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled titles in the logs to catalog songs within an edit distance of two."""
    dataset = Dataset(spark, data_dir)
    return matching.suggest_titles(dataset.events, dataset.songs)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids linked by shared names to identify merge candidates."""
    return identity.cluster_artists(Dataset(spark, data_dir).songs)


def song_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all song ids for the same recording to one canonical id."""
    return identity.group_duplicate_recordings(Dataset(spark, data_dir).songs)

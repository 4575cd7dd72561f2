"""Predefined reports on a dataset's staging tables and the star schema derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import affinity, audience, charts, estimates, overview
from playmart.analytics.subscriptions import count_daily_movements
from playmart.operators.grouping import percent_of_total
from playmart.plans.star import Star
from playmart.schemas import ARTISTS, TIME, USERS
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of users table rows (not distinct users) by subscription level."""
    return percent_of_total(Star.over(spark, data_dir).rows(USERS), "level")


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of users table rows (not distinct users) by gender."""
    return percent_of_total(Star.over(spark, data_dir).rows(USERS), "gender")


def plays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song plays per calendar month using the time dimension."""
    star = Star.over(spark, data_dir)
    return overview.count_monthly_plays(star.facts, star.rows(TIME))


def artist_plays_by_level(
    spark: SparkSession, data_dir: str, artist: str = "The Ombrel Quivets"
) -> DataFrame:
    """Count one artist's plays by their listeners' subscription levels in the users table."""
    star = Star.over(spark, data_dir)
    return overview.count_artist_plays_by_user_level(
        star.facts_of(artist), star.rows(USERS), star.rows(ARTISTS), artist
    )


def artist_plays_by_level_at_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's plays by subscription level at play time, without double counting."""
    star = Star.over(spark, data_dir)
    return overview.count_artist_plays_by_event_level(star.facts, star.rows(ARTISTS))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays and listeners by day of the week and hour."""
    star = Star.over(spark, data_dir)
    return overview.count_plays_by_weekday_hour(star.facts, star.rows(TIME))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by month, level and gender, with all subtotals."""
    return overview.build_plays_cube(Dataset(spark, data_dir).events)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten most played songs with their previous week's rank."""
    return charts.build_weekly_chart(Star.over(spark, data_dir).facts)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top five artists by listeners, with its share of their audience."""
    return charts.rank_artists_by_location(Dataset(spark, data_dir).events)


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's share of monthly listening time, without double counting."""
    dataset = Dataset(spark, data_dir)
    return charts.compute_monthly_artist_shares(dataset.events, dataset.songs)


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog songs played at least once, by release decade."""
    star = Star.over(spark, data_dir)
    return charts.compute_coverage_by_decade(star.facts, star.staged.songs)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active listener counts per day."""
    return audience.count_rolling_active_users(Dataset(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new listeners."""
    return audience.compute_weekly_retention(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who view the upgrade page, submit an upgrade and play as paid users."""
    return audience.build_upgrade_funnel(Dataset(spark, data_dir).events)


def subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily paying subscribers, sign-ups, upgrades, downgrades and cancellations."""
    return count_daily_movements(Dataset(spark, data_dir).events)


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play and artist counts, active days, longest streak and top artist."""
    return audience.build_listener_profiles(Dataset(spark, data_dir).events)


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by session co-occurrence."""
    return affinity.find_similar_artists(Dataset(spark, data_dir).events)


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs and triples that frequently co-occur in sessions, for building mixes."""
    return affinity.find_frequent_itemsets(Dataset(spark, data_dir).events)


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank on the artist transition graph."""
    return affinity.compute_artist_page_rank(Dataset(spark, data_dir).events)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities as a proxy for genres, which the catalog lacks."""
    return affinity.scenes(Dataset(spark, data_dir).events)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners with similar sets of played artists."""
    return affinity.find_similar_listeners(Dataset(spark, data_dir).events)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    return estimates.estimate_artist_listeners(Dataset(spark, data_dir).events)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, week and month from stored daily sketches."""
    warehouse = Warehouse.in_scratch(spark)
    estimates.merge_daily_listeners(warehouse, Dataset(spark, data_dir).events)
    return estimates.estimate_listeners_by_period(
        warehouse[estimates.DAILY_LISTENERS].read()
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session length per month."""
    return estimates.estimate_session_length_percentiles(
        Dataset(spark, data_dir).events
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks that account for at least 0.1% of all play records, with their counts."""
    return estimates.find_frequent_tracks(Dataset(spark, data_dir).events)

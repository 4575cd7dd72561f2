"""End-to-end runs of the streaming jobs.

Each replays a dataset into a new scratch warehouse in several deliveries, stopping the stream
after each one and resuming from its checkpoint, then returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.plans.incremental import CURRENT_USERS
from playmart.schemas import SONGPLAYS
from playmart.sources.dataset import Dataset
from playmart.storage.spec import TableSpec
from playmart.storage.warehouse import Warehouse
from playmart.streaming import loads
from playmart.streaming.feedback import PLAY_FEEDBACK, follow_feedback
from playmart.streaming.hourly import HOURLY_PLAYS, follow_hourly_plays
from playmart.streaming.replay import replay_events, replay_log_files
from playmart.streaming.spells import LISTENING_SPELLS, follow_spells
from playmart.streaming.trending import TRENDING_ARTISTS, follow_trending_artists


def stream_load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files into staging and return the staged and quarantined counts per file."""
    warehouse = Warehouse.in_scratch(spark)
    log_lines = Dataset(spark, data_dir).log_lines
    replay_log_files(log_lines, partial(loads.follow_log_files, warehouse))
    return loads.staged_file_counts(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining an event stream to the song catalog."""
    job = partial(loads.follow_facts, songs=Dataset(spark, data_dir).songs)
    return _replay_and_read(spark, data_dir, job, SONGPLAYS)


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from an event stream and return the current row for each."""
    users_df = _replay_and_read(spark, data_dir, loads.follow_users, CURRENT_USERS)
    return users_df.drop("inserted_batch", "updated_batch")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of deduplicated plays and too-late records per hour and level."""
    return _replay_and_read(spark, data_dir, follow_hourly_plays, HOURLY_PLAYS)


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listeners in 24-hour windows sliding every six hours."""
    return _replay_and_read(spark, data_dir, follow_trending_artists, TRENDING_ARTISTS)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, merging any that a late play bridges."""
    return _replay_and_read(spark, data_dir, follow_spells, LISTENING_SPELLS)


def stream_play_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, dislikes and errors with the song that was playing at the time."""
    return _replay_and_read(spark, data_dir, follow_feedback, PLAY_FEEDBACK)


def _replay_and_read(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    output_spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    replay_events(Dataset(spark, data_dir).events, partial(job, warehouse))
    return warehouse[output_spec].read()

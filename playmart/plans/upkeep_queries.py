"""Predefined queries that run the table maintenance jobs, each in a new scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.grouping import count_by
from playmart.plans import history, incremental
from playmart.plans.erasure import erase_closed_account_rows
from playmart.plans.incremental import CURRENT_SONGS, CURRENT_USERS, DAILY_PLAYS
from playmart.plans.loading import load_star
from playmart.plans.mending import repair_facts
from playmart.plans.staging import import_staged, load_songs
from playmart.plans.star import Star
from playmart.plans.withdrawal import withdraw_days
from playmart.schemas import SONGPLAYS, STAGING_SONGS, USERS
from playmart.session import run_in_parallel, create_local_df
from playmart.sources.archive import restore_songs
from playmart.sources.dataset import Dataset
from playmart.sources.deliveries import split_into_deliveries
from playmart.storage.merging import compact
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse


def songplays_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally by log delivery, then replay the last delivery."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    batches = split_into_deliveries(dataset.events)
    for batch_number, events in (*batches, batches[-1]):
        incremental.add_facts(warehouse, events, dataset.songs, number=batch_number)
    return warehouse[SONGPLAYS].read(lineage=True)


def compact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact facts fragmented by late-arriving logs and count writes per month before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    for batch_number, events in split_into_deliveries(dataset.events):
        incremental.add_facts(warehouse, events, dataset.songs, number=batch_number)
    fact_table = warehouse[SONGPLAYS]
    writes_before = fact_table.writes_per_folder()
    compact(fact_table)
    write_counts = create_local_df(
        spark,
        [
            (partition, writes_before[partition], writes_after)
            for partition, writes_after in fact_table.writes_per_folder().items()
        ],
        "folder string, writes_before bigint, writes_after bigint",
    )
    return write_counts.join(
        count_by(fact_table.read(), [SONGPLAYS.folder_name()], "row_count"), "folder"
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current users from each log delivery, then replay the first delivery."""
    warehouse = Warehouse.in_scratch(spark)
    batches = split_into_deliveries(Dataset(spark, data_dir).events)
    for batch_number, events in (*batches, batches[0]):
        incremental.merge_users(warehouse, events, batch_number)
    return warehouse[CURRENT_USERS].read().drop("first_ts", "ever_paid")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription periods incrementally by log delivery."""
    warehouse = Warehouse.in_scratch(spark)
    for _, events in split_into_deliveries(Dataset(spark, data_dir).events):
        history.update_level_history(warehouse, events)
    return warehouse[history.LEVEL_HISTORY].read()


def plays_by_level_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays in each subscription period, including those logged without a level."""
    events = Dataset(spark, data_dir).events
    warehouse = Warehouse.in_scratch(spark)
    history.update_level_history(warehouse, events)
    return history.count_plays_per_period(
        events, warehouse[history.LEVEL_HISTORY].read()
    )


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new song files into the songs dimension and return each song with its merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    new_songs, _ = run_in_parallel(
        spark,
        [
            lambda: _load_new_songs(warehouse, dataset),
            lambda: incremental.merge_songs(warehouse, dataset.songs),
        ],
    )
    songs_before = warehouse[CURRENT_SONGS].read()
    incremental.merge_songs(warehouse, new_songs)
    return incremental.classify_song_merge_actions(
        songs_before, warehouse[CURRENT_SONGS].read(), new_songs
    )


def backfill_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill facts for earlier events that match new song files and return the added rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    new_songs, _ = run_in_parallel(
        spark,
        [
            lambda: _load_new_songs(warehouse, dataset),
            lambda: load_star(warehouse, Star(dataset), tables=[SONGPLAYS]),
        ],
    )
    backfill_batch = Batch("backfill", 1)
    incremental.backfill_facts(warehouse, dataset.events, new_songs, backfill_batch)
    return warehouse[SONGPLAYS].read_last_batch(backfill_batch.source)


def restate_daily_plays(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Compare the daily summary before and after adding logs delivered from ``cutoff_date`` on."""
    events = Dataset(spark, data_dir).events
    warehouse = Warehouse.in_scratch(spark)
    (_, initial_events), (_, new_events) = split_into_deliveries(events, [cutoff_date])
    incremental.restate_days(warehouse, initial_events, initial_events)
    plays_before = (
        warehouse[DAILY_PLAYS].read().selectExpr("day", "plays AS plays_before")
    )
    restated_days = incremental.restate_days(warehouse, events, new_events)
    restated_days_df = create_local_df(
        spark, zip(restated_days), "day date"
    ).withColumn("touched", lit(True))
    return (
        warehouse[DAILY_PLAYS]
        .read()
        .join(plays_before, "day", "left")
        .join(restated_days_df, "day", "left")
        .fillna({"plays_before": 0, "touched": False})
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from staged events, facts and users, and report what was deleted."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    run_in_parallel(
        spark,
        [
            lambda: import_staged(warehouse, star.staged.events, star.staged.songs),
            lambda: load_star(warehouse, star, tables=[SONGPLAYS, USERS]),
        ],
    )
    return erase_closed_account_rows(warehouse).report


def withdraw_log_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 2, 10),
    end_date: date = date(2025, 2, 16),
) -> DataFrame:
    """Delete a date range of logs from staging and the star schema; report rows removed and kept."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    run_in_parallel(
        spark,
        [
            lambda: import_staged(warehouse, star.staged.events, star.staged.songs),
            lambda: load_star(warehouse, star),
        ],
    )
    return withdraw_days(warehouse, start_date, end_date)


def mend_quarantined_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute users and levels for quarantined facts from other events and report each outcome."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load_star(warehouse, star, tables=[SONGPLAYS])
    return repair_facts(warehouse, star.staged.events)


def _load_new_songs(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    load_songs(warehouse, restore_songs(dataset.song_files).uri)
    return warehouse[STAGING_SONGS].read()

"""Predefined queries that build the star schema from a dataset's staging tables.

Queries that write use a new scratch warehouse and return the stored result.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from playmart.operators.grouping import first_per_key
from playmart.operators.ordering import with_global_row_index
from playmart.operators.rows import filter_non_null, union_all
from playmart.plans import star as transforms
from playmart.plans.colocation import (
    summarise_listening_by_user,
    aggregate_per_user,
    estimate_slice_count,
)
from playmart.plans.erasure import erase_closed_account_rows
from playmart.plans.export import export_plays
from playmart.plans.incremental import update_star
from playmart.plans.loading import (
    KeyLayout,
    RequiredColumnError,
    get_committed_runs,
    load_star,
)
from playmart.plans.sorted_layout import verify_sorted
from playmart.plans.staging import import_staged
from playmart.plans.star import StagedInputs, Star, StarRules
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
    WIDE_PLAYS,
)
from playmart.session import run_in_parallel, create_local_df
from playmart.sources.dataset import Dataset
from playmart.sources.deliveries import split_into_deliveries
from playmart.storage.merging import rebalance_by_partition
from playmart.storage.scratch import materialize
from playmart.storage.spec import TableSpec
from playmart.storage.warehouse import Warehouse


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining events to songs on title, artist name and rounded duration."""
    return _stored(SONGPLAYS, Star.over(spark, data_dir).candidates(SONGPLAYS))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension, with a row for each name and level seen in a user's plays."""
    return _stored(USERS, transforms.user_candidates(Dataset(spark, data_dir).events))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension, with a row for each version of a song in the catalog."""
    return _stored(SONGS, transforms.song_candidates(Dataset(spark, data_dir).songs))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension, with a row for each name and location of an artist."""
    return _stored(
        ARTISTS, transforms.artist_candidates(Dataset(spark, data_dir).songs)
    )


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with date parts for each distinct play timestamp."""
    return _stored(TIME, transforms.time_candidates(Dataset(spark, data_dir).events))


def songplays_plays_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from plays only, using the listener's location, not the artist's."""
    rules = StarRules(plays_only=True, listener_location=True)
    return _stored(SONGPLAYS, Star.over(spark, data_dir, rules).candidates(SONGPLAYS))


def songplays_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with deterministic, consecutive ids in time order, starting at 0."""
    facts = Star.over(spark, data_dir).facts
    return with_global_row_index(facts, facts.columns, SONGPLAYS.identity)


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a users dimension with one row per user, holding the latest name and level."""
    spec = replace(USERS, columns={**USERS.columns, "last_ts": "timestamp_ntz"})
    return _stored(spec, transforms.get_latest_users(Dataset(spark, data_dir).events))


def songs_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a songs dimension with one row per song to prevent join fan-out."""
    return _store_one_per_key(
        SONGS, transforms.song_candidates(Dataset(spark, data_dir).songs)
    )


def artists_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an artists dimension with one row per artist to prevent join fan-out."""
    return _store_one_per_key(
        ARTISTS, transforms.artist_candidates(Dataset(spark, data_dir).songs)
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the events, create the missing tables and return each table's columns and size."""
    warehouse = Warehouse.in_scratch(spark)
    events_table = warehouse[STAGING_EVENTS]
    events_table.append(
        rebalance_by_partition(events_table, Dataset(spark, data_dir).events)
    )
    warehouse.create_tables()
    return warehouse.describe()


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset a warehouse, preserving staged rows, and return table columns and sizes."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    run_in_parallel(
        spark,
        [
            lambda: import_staged(warehouse, star.staged.events, star.staged.songs),
            lambda: load_star(warehouse, star),
        ],
    )
    warehouse.reset()
    return warehouse.describe()


def etl_staging_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and count each table's stored rows, rejected rows and distinct keys."""
    warehouse = Warehouse.in_scratch(spark)
    load_star(warehouse, Star.over(spark, data_dir))
    return warehouse.key_counts()


def etl_stop_on_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strict load results before and after dropping rows that lack required fact columns."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    filtered_inputs = StagedInputs(
        filter_non_null(star.staged.events, "ts", "userid", "level", "sessionid"),
        filter_non_null(star.staged.songs, "song_id", "artist_id"),
    )
    first_report = _run_strict_load(warehouse, star, run=1)
    warehouse.reset()
    return first_report.union(_run_strict_load(warehouse, Star(filtered_inputs), run=2))


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a load interrupted with ``songs`` written but uncommitted, and report on each table."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load_id = "initial"
    load_star(warehouse, star, tables=(SONGPLAYS, USERS), load_id=load_id)
    warehouse[SONGS].draft(star.candidates(SONGS))

    reopened = Warehouse(spark, warehouse.location)
    load_star(reopened, star, load_id=load_id)
    runs = get_committed_runs(reopened, load_id).items()
    runs_df = create_local_df(spark, runs, "table_name string, committed_in_run int")
    return runs_df.join(reopened.key_counts().drop("rejected"), "table_name")


def etl_rerun_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row and key counts after each of two appends and an overwrite."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    counts_per_run = []
    for run, mode in enumerate(("append", "append", "overwrite"), start=1):
        load_star(warehouse, star, mode=mode)
        counts_per_run.append(
            warehouse.key_counts().selectExpr(f"{run} AS run", "* EXCEPT (rejected)")
        )
    return union_all(counts_per_run)


def etl_star_layout(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Verify the star tables' sort order and bucketing after a load, an update and an erasure."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    (_, initial_events), (_, new_events) = split_into_deliveries(
        dataset.events, [cutoff_date]
    )
    layout = KeyLayout(estimate_slice_count(dataset.events))
    run_in_parallel(
        spark,
        [
            lambda: import_staged(warehouse, initial_events, dataset.songs),
            lambda: load_star(
                warehouse,
                Star(StagedInputs(initial_events, dataset.songs)),
                layout=layout,
            ),
        ],
    )
    initial_report = _layout_report(warehouse, run=1)
    import_staged(warehouse, new_events, dataset.songs.limit(0), load_id="later")
    update_star(warehouse, "later")
    # Materialize the reports first, because the erasure deletes the files it replaces.
    pre_erasure_report = materialize(
        initial_report.union(_layout_report(warehouse, run=2)), "layout"
    )
    erase_closed_account_rows(warehouse)
    return pre_erasure_report.union(_layout_report(warehouse, run=3))


def write_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write colocated facts and users, then summarise listening per user with a shuffle-free join."""
    star = Star.over(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    layout = KeyLayout(estimate_slice_count(star.staged.events))
    load_star(warehouse, star, tables=(SONGPLAYS, USERS), layout=layout)
    return summarise_listening_by_user(warehouse)


def write_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each star table sorted by its key and verify the sort order of the files."""
    warehouse = Warehouse.in_scratch(spark)
    load_star(warehouse, Star.over(spark, data_dir), layout=KeyLayout())
    return verify_sorted([warehouse[spec] for spec in STAR_TABLES]).drop(
        "misplaced_rows"
    )


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fact with its user, song and artist, partitioned by month, and read it back."""
    star = Star.over(spark, data_dir, StarRules(one_per_key=True))
    warehouse = Warehouse.in_scratch(spark)
    export_plays(
        warehouse, star.facts, star.rows(USERS), star.rows(SONGS), star.rows(ARTISTS)
    )
    return warehouse.export(WIDE_PLAYS).read()


def _stored(spec: TableSpec, candidates: DataFrame) -> DataFrame:
    """Write candidates to a new table, quarantining incomplete rows, and read the table back."""
    table = Warehouse.in_scratch(candidates.sparkSession)[spec]
    table.append(candidates)
    return table.read()


def _store_one_per_key(spec: TableSpec, candidates: DataFrame) -> DataFrame:
    spec_with_variants = replace(spec, columns={**spec.columns, "variants": "bigint"})
    return _stored(
        spec_with_variants, first_per_key(spec.accepted(candidates), spec.key)
    )


def _layout_report(warehouse: Warehouse, run: int) -> DataFrame:
    match_counts = aggregate_per_user(
        warehouse, lambda joined: joined.select("user_rows")
    )
    joined_row_count = match_counts.selectExpr("coalesce(sum(user_rows), 0)").scalar()
    sort_report = verify_sorted([warehouse[spec] for spec in STAR_TABLES]).drop(
        "row_count"
    )
    return sort_report.join(warehouse.key_counts(), "table_name").select(
        lit(run).alias("run"),
        *("table_name", "row_count", "distinct_keys"),
        *("order_breaks", "overlapping_pairs", "misplaced_rows"),
        when(col("table_name") == SONGPLAYS.name, joined_row_count).alias(
            "joined_rows"
        ),
    )


def _run_strict_load(warehouse: Warehouse, star: Star, run: int) -> DataFrame:
    """Run a strict load and report each table's status and row counts."""
    try:
        results, failed_table = load_star(warehouse, star, strict=True), None
    except RequiredColumnError as error:
        results, failed_table = error.checked, error.table
    rows, status = [], "loaded"
    for name, result in results.items():
        table_status = "failed" if name == failed_table else status
        rows.append(
            (run, name, table_status, result.rows + result.rejected, result.rejected)
        )
        if name == failed_table:
            status = "skipped"
    schema = "run int, table_name string, status string, candidates bigint, violations bigint"
    report = create_local_df(warehouse.spark, rows, schema)
    return report.join(warehouse.row_counts(STAR_TABLES), "table_name").select(
        *report.columns, col("row_count").alias("stored_rows")
    )

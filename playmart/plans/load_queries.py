"""Predefined load jobs for a dataset's raw archives.

Jobs that populate tables restore the archived files to a landing directory, load them into a new
scratch warehouse and return the stored result.
"""

from __future__ import annotations

from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from playmart.plans import staging
from playmart.plans.incremental import update_star
from playmart.plans.loading import load_star, run_etl
from playmart.plans.star import Star
from playmart.schemas import SONG_FIELDS, STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playmart.session import run_in_parallel, create_local_df
from playmart.sources.archive import log_records, restore_logs, restore_songs
from playmart.sources.dataset import Dataset
from playmart.sources.landing import extract_prefix
from playmart.sources.mapping import read_mapping
from playmart.sources.records import map_records
from playmart.storage.warehouse import Warehouse

# Parent directory of the prefix directories in a song archive.
SONG_CATALOG = "song_data"

PAGE_VIEW_COLUMNS = ("listener", "epoch_ms", "app_build", "agent", "page", "referrer")


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily log files and return the typed, cleaned staging table."""
    warehouse = Warehouse.in_scratch(spark)
    staging.load_logs(warehouse, restore_logs(Dataset(spark, data_dir).log_lines).uri)
    return warehouse[STAGING_EVENTS].read()


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full song catalog and return the typed, cleaned staging table."""
    warehouse = Warehouse.in_scratch(spark)
    staging.load_songs(
        warehouse, restore_songs(Dataset(spark, data_dir).song_files).uri
    )
    return warehouse[STAGING_SONGS].read()


def load_song_prefixes(
    spark: SparkSession, data_dir: str, prefixes: int = 100
) -> DataFrame:
    """Stage the first ``prefixes`` three-letter directories and return songs with their prefix."""
    warehouse = Warehouse.in_scratch(spark)
    catalog = restore_songs(Dataset(spark, data_dir).song_files) / SONG_CATALOG
    staging.load_songs(warehouse, catalog, prefixes=prefixes)
    songs = warehouse[STAGING_SONGS].read(lineage=True)
    return songs.select(extract_prefix(spark, catalog).alias("prefix"), *SONG_FIELDS)


def load_song_folders_resume(
    spark: SparkSession, data_dir: str, stop_after: str = "A/D/V"
) -> DataFrame:
    """Interrupt and resume a song load, then report the outcome for each directory."""
    warehouse = Warehouse.in_scratch(spark)
    catalog = restore_songs(Dataset(spark, data_dir).song_files) / SONG_CATALOG
    staging.load_song_folders(warehouse, catalog, run=1, stop_after=stop_after)
    staging.load_song_folders(warehouse, catalog, run=2)
    return staging.song_folder_report(warehouse, catalog)


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived files to both staging tables and report the change in row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    logs, songs, _ = run_in_parallel(
        spark,
        [
            lambda: restore_logs(dataset.log_lines),
            lambda: restore_songs(dataset.song_files),
            lambda: staging.import_staged(warehouse, dataset.events, dataset.songs),
        ],
    )

    def get_row_counts(alias: str) -> DataFrame:
        return warehouse.row_counts(STAGING_TABLES).selectExpr(
            "table_name", f"row_count AS {alias}"
        )

    counts_before = get_row_counts("rows_before")
    loads = staging.stage(warehouse, logs.uri, songs.uri)
    load_counts = create_local_df(
        spark,
        [(name, load.rows, load.rejected) for name, load in loads.items()],
        "table_name string, rows_added bigint, bad_records bigint",
    )
    return counts_before.join(load_counts, "table_name").join(
        get_row_counts("rows_after"), "table_name"
    )


def stage_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage log files that arrive late in already loaded directories and report counts per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    table = warehouse[STAGING_EVENTS]
    logs = restore_logs(dataset.log_lines)
    staging.load_logs(warehouse, logs.uri, load_id="first")
    initial_rows = table.read_with_quarantine()
    version = table.version()
    staging.load_logs(
        warehouse, restore_logs(dataset.late_log_lines, logs).uri, load_id="late"
    )
    late_rows = table.read_since(version)
    all_rows = initial_rows.withColumn("late", lit(False)).union(
        late_rows.withColumn("late", lit(True))
    )
    return all_rows.groupBy("file_path").agg(
        expr("count_if(NOT late AND reason IS NULL) AS rows_before"),
        expr("count_if(late AND reason IS NULL) AS rows_added"),
        expr("count_if(late AND reason IS NOT NULL) AS bad_records"),
        expr("count_if(reason IS NULL) AS rows_after"),
    )


def map_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log records into page views using a JSONPaths file mapped to columns by position."""
    with as_file(files("playmart.sources") / "mappings" / "page_views.json") as path:
        mapping = read_mapping(spark, f"file:{path}", PAGE_VIEW_COLUMNS)
    return map_records(log_records(Dataset(spark, data_dir).log_lines), mapping)


def etl_json_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL from JSON to the star schema and return counts for all seven tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    logs, songs = run_in_parallel(
        spark,
        [
            lambda: restore_logs(dataset.log_lines),
            lambda: restore_songs(dataset.song_files),
        ],
    )
    run_etl(warehouse, logs.uri, songs.uri)
    staging_counts = warehouse.row_counts(STAGING_TABLES)
    return warehouse.key_counts().unionByName(staging_counts, allowMissingColumns=True)


def etl_incremental_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the archived files into a populated star schema and return its counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load_id = "new-files"
    logs, songs, *_ = run_in_parallel(
        spark,
        [
            lambda: restore_logs(dataset.log_lines),
            lambda: restore_songs(dataset.song_files),
            lambda: staging.import_staged(warehouse, dataset.events, dataset.songs),
            lambda: load_star(warehouse, Star(dataset)),
        ],
    )
    staging.stage(warehouse, logs.uri, songs.uri, load_id=load_id)
    update_star(warehouse, load_id)
    return warehouse.key_counts()

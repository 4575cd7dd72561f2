"""A folder of Parquet tables used as input to the built-in queries."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.storage.spec import to_ddl
from playmart.storage.splits import read_with_small_splits

TABLE_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "staging_events": STAGING_EVENTS.columns,
    "staging_songs": STAGING_SONGS.columns,
    "log_lines": {"file_path": "string", "line_no": "bigint", "line": "string"},
    "late_log_lines": {"file_path": "string", "line_no": "bigint", "line": "string"},
    "song_files": {"file_path": "string", "body": "string"},
}


class Dataset:
    """Up to five lazily loaded tables, each a file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)

    @cached_property
    def events(self) -> DataFrame:
        """Staged log records."""
        return read_with_small_splits(
            self._spark, partial(self._read, "staging_events")
        )

    @cached_property
    def songs(self) -> DataFrame:
        """Staged song records."""
        return self._read("staging_songs")

    @cached_property
    def log_lines(self) -> DataFrame:
        """Archived log files that have not been loaded yet, one row per line."""
        return self._read("log_lines")

    @cached_property
    def late_log_lines(self) -> DataFrame:
        """Archived late-arriving log files, which land in the same folders after ``log_lines``."""
        return self._read("late_log_lines")

    @cached_property
    def song_files(self) -> DataFrame:
        """Archived song files that have not been loaded yet, one row per file."""
        return self._read("song_files")

    def _read(self, table: str, spark: SparkSession | None = None) -> DataFrame:
        path = posixpath.join(self._folder, f"{table}.parquet")
        return (
            (spark or self._spark)
            .read.schema(to_ddl(TABLE_COLUMNS[table]))
            .parquet(path)
        )

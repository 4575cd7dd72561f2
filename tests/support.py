"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from playmart.session import create_local_df
from playmart.sources.dataset import TABLE_COLUMNS
from playmart.statements import statement
from playmart.storage.spec import TableSpec, to_ddl
from playmart.storage.table import Table

BASE_TIMESTAMP = datetime(2025, 1, 6, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,0)": pa.decimal128(18, 0),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_shared_data_dir(name: str) -> str:
    """Return the directory of a shared dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` offset by the given number of seconds."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def event(**values) -> dict:
    """Build a staging event for a play of the default song, with ``values`` as overrides."""
    row = {
        **dict.fromkeys(TABLE_COLUMNS["staging_events"]),
        "artist": "Ann",
        "song": "Alpha",
        "length": 153,
        "page": "NextSong",
        "userid": "1",
        "firstname": "Una",
        "lastname": "One",
        "gender": "F",
        "level": "free",
        "sessionid": "10",
        "ts": BASE_TIMESTAMP,
        "log_date": BASE_TIMESTAMP.date(),
        **values,
    }
    return _cast_to_decimals(row, "length")


def song(**values) -> dict:
    """Build a staging row for the default song, with ``values`` as overrides."""
    row = {
        **dict.fromkeys(TABLE_COLUMNS["staging_songs"]),
        "song_id": "SO1",
        "title": "Alpha",
        "artist_id": "AR1",
        "artist_name": "Ann",
        "duration": 152.92,
        "year": 0,
        **values,
    }
    return _cast_to_decimals(row, "artist_latitude", "artist_longitude")


def create_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return _create_df(spark, "staging_events", rows)


def create_songs_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return _create_df(spark, "staging_songs", rows)


def write_dataset(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write one Parquet file per dataset table; omitted tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(text, encoding="utf-8")
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a dataset's tables."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement from the library in DuckDB."""
    return run_sql(data_dir, statement(name))


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    if isinstance(result, DataFrame):
        rows = [
            tuple(row)
            for row in (result.select(*columns) if columns else result).collect()
        ]
    else:
        selected = result.select(columns) if columns else result
        rows = list(zip(*(column.to_pylist() for column in selected.columns)))
    return sorted(rows, key=lambda row: tuple(map(_sort_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    if len(actual_rows) == len(expected_rows) and all(
        all(map(_is_close, a, b)) for a, b in zip(actual_rows, expected_rows)
    ):
        return
    actual_counts, expected_counts = (
        Counter(map(repr, rows)) for rows in (actual_rows, expected_rows)
    )
    raise AssertionError(
        f"{len(actual_rows)} rows instead of {len(expected_rows)}\n"
        f"unexpected: {list(actual_counts - expected_counts)[:4]}\n"
        f"missing: {list(expected_counts - actual_counts)[:4]}"
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def failing_commit(spec: TableSpec, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the table commit and assert that the job raises it."""
    original_publish = Table.publish

    def publish_with_failure(table: Table, *args, **kwargs) -> None:
        if after or table.spec.name != spec.name:
            original_publish(table, *args, **kwargs)
        if table.spec.name == spec.name:
            raise OSError("cluster stopped")

    with patch.object(Table, "publish", publish_with_failure), pytest.raises(
        Exception, match="cluster stopped"
    ):
        yield


def _create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    columns = TABLE_COLUMNS[table]
    return create_local_df(
        spark, ([row[name] for name in columns] for row in rows), to_ddl(columns)
    )


def _cast_to_decimals(row: dict, *columns: str) -> dict:
    return {
        **row,
        **{name: Decimal(row[name]) for name in columns if row[name] is not None},
    }


def _type_names(table: pa.Table) -> list[str]:
    dtypes = table.schema.types
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]


def _sort_key(value: float | str | date | None) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

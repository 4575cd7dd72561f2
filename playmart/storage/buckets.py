"""Read and write bucketed Parquet files without a permanent catalog entry.

Spark supports bucketing only through catalog tables, so these functions temporarily register an
external table. Dropping it leaves the files in place, and a DataFrame created from it retains the
bucketing metadata.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    bucket_column: str,
    num_buckets: int,
) -> None:
    """Write bucketed Parquet to a new directory, with one file per task and non-empty bucket."""
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path_glob: str,
    schema_ddl: str,
    bucket_column: str,
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching a glob. All must have been written with this bucket spec."""
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY (`{bucket_column}`) INTO {num_buckets} BUCKETS LOCATION {path_glob!r}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"playmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

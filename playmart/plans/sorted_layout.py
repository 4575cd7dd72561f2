"""Validate the sort order and bucket assignment of tables by scanning their data files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    lpad,
    nullif,
    regexp_extract,
    replace,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.times import format_timestamp
from playmart.operators.rows import union_all
from playmart.session import create_local_df
from playmart.storage.spec import TableSpec
from playmart.storage.table import Table

_COUNT_COLUMNS = ("order_breaks", "overlapping_pairs", "files", "misplaced_rows")

_FILE_KEY = ("table_name", "file_path", "run")
_SEGMENT_SCHEMA = (
    "table_name string, file_path string, run string, row_index bigint, opening string, "
    "closing string, low string, high string, row_count bigint, breaks bigint, misplaced bigint"
)


def verify_sorted(tables: Sequence[Table]) -> DataFrame:
    """Report sort violations, overlapping files and misplaced rows; a valid table has none.

    Surrogate keys have no business meaning, so their ``first_key`` and ``last_key`` are null.
    """
    keys = union_all(map(_read_stored_keys, tables))
    table_metadata = create_local_df(
        tables[0].spark,
        [(table.spec.name, table.spec.identity is None) for table in tables],
        "table_name string, shows_keys boolean",
    )
    return table_metadata.join(
        file_order_report(keys), "table_name", "left"
    ).selectExpr(
        "table_name",
        "coalesce(row_count, 0) AS row_count",
        "if(shows_keys, first_key, NULL) AS first_key",
        "if(shows_keys, last_key, NULL) AS last_key",
        *(f"coalesce({column}, 0) AS {column}" for column in _COUNT_COLUMNS),
    )


def file_order_report(keys: DataFrame) -> DataFrame:
    """Count out-of-order rows, rows in the wrong bucket and overlapping files per ``table_name``.

    Overlaps only count within a ``run``, such as one bucket of a write. They are found with a sweep
    line over the files' key bounds instead of pairwise comparison. Rows are compared map-side, so
    only a summary of each contiguous file segment is shuffled.
    """
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("row_index")
    file_stats = (
        _stretches(keys)
        .withColumn("falls", col("opening") < lag("closing").over(file_window))
        .groupBy(*_FILE_KEY)
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("row_count").alias("row_count"),
            expr("sum(breaks) + count_if(falls) AS breaks"),
            F.sum("misplaced").alias("misplaced"),
        )
    )
    # For equal keys, range ends sort first, then single-key files, then range starts.
    endpoints = file_stats.selectExpr(
        "*", "explode(if(low = high, array(0), array(1, -1))) AS step"
    ).withColumn("at", expr("if(step < 0, high, low)"))
    sweep_window = (
        Window.partitionBy("table_name", "run")
        .orderBy("at", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        endpoints.withColumn("open_files", F.sum("step").over(sweep_window))
        .where("step >= 0")
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("low").alias("first_key"),
            F.max("high").alias("last_key"),
            F.sum("breaks").alias("order_breaks"),
            expr("coalesce(sum(open_files), 0) AS overlapping_pairs"),
            count("*").alias("files"),
            F.sum("misplaced").alias("misplaced_rows"),
        )
    )


def _stretches(keys: DataFrame) -> DataFrame:
    """Return one summary row per segment of rows contiguous in both a file and an Arrow batch."""
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def summarize_segment(segment: pa.RecordBatch) -> dict:
        key = segment["key"]
        bounds = pc.min_max(segment["key"])
        return {
            **{name: segment[name][0].as_py() for name in (*_FILE_KEY, "row_index")},
            "opening": key[0].as_py(),
            "closing": key[-1].as_py(),
            "low": bounds["min"].as_py(),
            "high": bounds["max"].as_py(),
            "row_count": len(segment),
            "breaks": pc.less(key[1:], key[:-1]).true_count,
            "misplaced": segment["misplaced"].true_count,
        }

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_contiguous = np.diff(batch["row_index"].to_numpy()) == 1
            for column in batch.select(_FILE_KEY).columns:
                matches_previous = pc.equal(column[1:], column[:-1]).fill_null(False)
                is_contiguous &= matches_previous.to_numpy(zero_copy_only=False)
            boundaries = [0, *(np.flatnonzero(~is_contiguous) + 1), len(batch)]
            summaries = [
                summarize_segment(batch[start:end])
                for start, end in pairwise(boundaries)
            ]
            yield pa.RecordBatch.from_pylist(summaries, schema)

    return keys.select(*_FILE_KEY, "row_index", "key", "misplaced").mapInArrow(
        summarize_batches, _SEGMENT_SCHEMA
    )


def _read_stored_keys(table: Table) -> DataFrame:
    df = table.read()
    if not df.inputFiles():
        base_schema = (
            "table_name string, key string, file_path string, row_index bigint"
        )
        return create_local_df(
            table.spark, [], f"{base_schema}, run string, misplaced boolean"
        )
    # Spark appends the bucket ID to the file name. Failed casts are slow, so null out empty matches.
    bucket_suffix = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
    bucket_id = coalesce(nullif(bucket_suffix, lit("")).try_cast("int"), lit(0))
    path = col("_metadata.file_path")
    parent_dir = replace(path, substring_index(path, "/", -1))
    return df.select(
        lit(table.spec.name).alias("table_name"),
        _sortable_key_string(table.spec).alias("key"),
        "_metadata.file_path",
        "_metadata.row_index",
        concat(parent_dir, bucket_id).alias("run"),
        (bucket_id != table.spec.slice_number()).alias("misplaced"),
    )


def _sortable_key_string(spec: TableSpec) -> Column:
    key_type = spec.columns[spec.key]
    if key_type == "timestamp_ntz":
        return format_timestamp(spec.key)
    if key_type == "bigint":
        return lpad(col(spec.key).cast("string"), len(str(2**63)), "0")
    return col(spec.key)

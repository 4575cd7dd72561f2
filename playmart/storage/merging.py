"""Incremental table updates whose cost scales with the change, and small-file compaction."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    spark_partition_id,
    xxhash64,
)

from playmart.functions.times import month_of
from playmart.operators.joins import null_safe_join, will_be_broadcast
from playmart.operators.rows import filter_non_null
from playmart.storage.scratch import materialized
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch, Table

# An inclusive (start, end) time range.
Span = tuple[datetime, datetime]

# Maximum number of parts per partition after ``compact_recent_parts``.
MAX_PARTS = 12

# Skip rebalancing before a write if rows sorted per task and rows per file are within these limits.
_MAX_ROWS_PER_TASK = 1_250_000
_MIN_ROWS_PER_FILE = 10_000


def get_affected_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the existing table partitions that the rows of ``df`` map to."""
    existing_partitions = table.folders()
    if not existing_partitions:
        return existing_partitions
    partitions_df = df.select(table.spec.folder_name()).distinct()
    return existing_partitions & {row.folder for row in partitions_df.collect()}


def get_time_spans(
    df: DataFrame, start: str, end: str | None = None, margin: timedelta = timedelta()
) -> list[Span]:
    """Return the time spans covered by ``df``, one per month of ``start``, padded by ``margin``.

    Grouping by month gives an outlier date its own span instead of widening a single overall range.
    """
    monthly_bounds_df = (
        filter_non_null(df, start)
        .groupBy(month_of(start))
        .agg(F.min(start), F.max(end or start))
    )
    return sorted(
        (
            max(span_start, datetime.min + margin) - margin,
            min(span_end, datetime.max - margin) + margin,
        )
        for _, span_start, span_end in monthly_bounds_df.collect()
    )


def overlaps(spans: Sequence[Span], start: str, end: str) -> Column:
    """Build a Parquet pushdown predicate for rows whose ``[start, end]`` overlaps any span."""
    predicates = (
        f"{start} <= TIMESTAMP_NTZ '{span_end}' AND {end} >= TIMESTAMP_NTZ '{span_start}'"
        for span_start, span_end in spans
    )
    return expr(" OR ".join(["false", *predicates]))


def read_time_spans(
    table: Table, spans: Sequence[Span], start: str | None = None
) -> DataFrame:
    """Read ``spans`` from a month-partitioned table, including null-timestamp and quarantined rows.

    If ``start`` is given, each row is an interval from that column to the partitioning timestamp.
    Tables with any other layout are read in full.
    """
    if "period" not in table.spec.folders:
        return table.read_with_quarantine()
    time_column = table.spec.order
    periods = [
        (
            _to_year_month(span_start),
            _to_year_month(datetime.max if start else span_end),
        )
        for span_start, span_end in spans
    ]
    partitions = {
        name
        for name in table.folders()
        if any(
            low <= int(name.removeprefix("period=")) <= high
            for low, high in [(0, 0), *periods]
        )
    }
    time_filter = isnull(time_column) | overlaps(
        spans, start or time_column, time_column
    )
    return table.read_with_quarantine(partitions).filter(time_filter)


def append_new(
    table: Table,
    df: DataFrame,
    batch: Batch | None = None,
    times: DataFrame | None = None,
    *,
    are_distinct: bool = False,
) -> None:
    """Deduplicate ``df`` and append the rows that are not already in the table.

    Rows are compared with null-safe equality on all columns except the identity column. For tables
    partitioned by month or key range, only existing rows in the input's time spans are compared;
    ``times`` can supply a superset of the input timestamps that is cheaper to compute. Set
    ``are_distinct`` to skip the deduplication shuffle if the input has no duplicates.
    """
    if table.has_taken(batch):
        return
    spec = table.spec
    distinct_df = df if are_distinct else df.distinct()
    if not table.folders():
        table.append(distinct_df, batch)
        return
    with ExitStack() as stack:
        if time_column := _time_column(spec):
            spans = get_time_spans(df if times is None else times, time_column)
            existing_df = read_time_spans(table, spans).filter(
                isnull(time_column) | overlaps(spans, time_column, time_column)
            )
            if times is not None and not will_be_broadcast(existing_df):
                existing_df = stack.enter_context(
                    _prune_by_timestamps(existing_df, times, time_column)
                )
        else:
            existing_df = table.read_with_quarantine()
        join_keys = [column for column in spec.columns if column != spec.identity]
        table.append(
            null_safe_join(distinct_df, existing_df, join_keys, "left_anti"), batch
        )


def rewrite_partitions(
    table: Table,
    changes_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Overwrite the partitions affected by ``changes_df`` with ``merge`` applied to their rows."""
    if table.has_taken(batch):
        return
    partitions = get_affected_partitions(table, changes_df)
    table.overwrite(
        rebalance_by_partition(table, merge(table.read_with_quarantine(partitions))),
        partitions,
        batch,
    )


def upsert(
    table: Table,
    keys_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Apply ``merge`` to a ``for_upserts`` table's rows for the given keys and append the result."""
    if not table.has_taken(batch):
        key = table.spec.key
        existing_df = null_safe_join(
            table.read(), keys_df.select(key).distinct(), [key], "left_semi"
        )
        table.append(merge(existing_df), batch)
        compact_recent_parts(table)


def delete_matching(table: Table, deletes_df: DataFrame) -> None:
    """Delete stored and quarantined rows that match one of the distinct rows in ``deletes_df``.

    Rows are compared with null-safe equality on the columns of ``deletes_df``. Only parts with a
    match are rewritten; they are located by hash to avoid shuffling the other parts' rows.
    """
    inventory_df = table.inventory()
    cast_columns = (
        col(column).try_cast(inventory_df.schema[column].dataType)
        for column in deletes_df.columns
    )
    row_hash = xxhash64(*cast_columns).alias("_hash")
    matched_df = null_safe_join(
        inventory_df.select("_part", row_hash),
        deletes_df.select(row_hash),
        ["_hash"],
        "left_semi",
    )
    if parts := {row[0] for row in matched_df.select("_part").distinct().collect()}:
        table.revise(
            parts,
            lambda df: null_safe_join(df, deletes_df, deletes_df.columns, "left_anti"),
        )


def compact(table: Table) -> None:
    """Compact each partition with multiple writes into a few files in the table's sort order.

    Rows, IDs and the quarantine are unchanged.
    """
    _compact_parts(
        table,
        {
            partition
            for partition, num_writes in table.writes_per_folder().items()
            if num_writes > 1
        },
    )


def compact_recent_parts(table: Table) -> None:
    """Compact the most recent parts of each partition that has more than ``MAX_PARTS`` parts.

    An older part is included only if it is not much larger than the newer ones combined, so large
    parts are rarely rewritten. This bounds file and commit counts for any number of batches.
    """
    parts_to_compact = set()
    for partition, rejected in product(table.folders(), (False, True)):
        parts = table.parts(partition, rejected=rejected)
        if len(parts) > MAX_PARTS:
            total_size = 0
            while parts and (
                len(parts) > MAX_PARTS // 2
                or table.size_of(parts[-1]) <= 2 * total_size
            ):
                total_size += table.size_of(parts[-1])
                parts_to_compact.add(parts.pop())
    _compact_parts(table, parts_to_compact)


def rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by table partition to write fewer files. Spark splits large partitions."""
    return df.withColumn("_folder", table.spec.folder_name()).hint(
        "rebalance", "_folder"
    )


def rebalance_if_fragmented(table: Table, df: DataFrame) -> DataFrame:
    """Apply ``rebalance_by_partition`` if a write would have oversized tasks or many small files.

    This runs a count, so use it on DataFrames that are cheap to scan twice, such as stored data.
    """
    assignments_df = df.select(
        spark_partition_id().alias("task"), table.spec.folder_name()
    )
    file_stats_df = assignments_df.groupBy("task", "folder").count()
    num_partitions = file_stats_df.agg(count_distinct("folder")).scalar()
    task_stats_df = file_stats_df.groupBy("task").agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )
    summary_df = task_stats_df.selectExpr(
        f"max(rows) > {_MAX_ROWS_PER_TASK} AS crowded",
        f"sum(files - 1 - rows / {_MIN_ROWS_PER_FILE}) AS small_files",
    )
    needs_rebalance = summary_df.select(
        col("crowded") | (col("small_files") > num_partitions)
    ).first()[0]
    return rebalance_by_partition(table, df) if needs_rebalance else df


def _compact_parts(table: Table, paths: set[str]) -> None:
    if paths:
        spec = table.spec
        # Include a hash of the whole row so that a skewed sort key can span multiple files.
        range_keys = [spec.folder_name(), *spec.order_columns, xxhash64(*spec.columns)]
        table.revise(
            paths, lambda df: df if spec.ranged else df.repartitionByRange(*range_keys)
        )


@contextmanager
def _prune_by_timestamps(
    stored: DataFrame, times: DataFrame, time: str
) -> Iterator[DataFrame]:
    """Yield ``stored``, pruned to the timestamps shared with ``times`` if those can be broadcast.

    A few late-arriving rows can make a batch span weeks of stored data, little of which it
    duplicates. Materializing the candidate duplicates gives Spark accurate size statistics, so it
    broadcasts them when joining with the batch.
    """
    tagged_df = stored.selectExpr(time, "1 AS side").union(
        times.selectExpr(time, "2 AS side")
    )
    timestamps_df = tagged_df.groupBy(time).agg(
        expr("min(side) < max(side) AS is_shared")
    )
    with materialized(
        timestamps_df.filter("is_shared").select(time), "moments"
    ) as shared_df:
        if will_be_broadcast(shared_df):
            with materialized(
                null_safe_join(stored, shared_df, [time], "left_semi"), "repeatable"
            ) as candidates_df:
                yield candidates_df
        else:
            yield stored


def _time_column(spec: TableSpec) -> str | None:
    """Return the timestamp column of a table partitioned by month or key range, if it has one."""
    if spec.ranged:
        return next(
            (
                name
                for name, data_type in spec.columns.items()
                if data_type == "timestamp_ntz"
            ),
            None,
        )
    return spec.order if "period" in spec.folders else None


def _to_year_month(time: datetime) -> int:
    return time.year * 100 + time.month

"""Order-dependent operators that avoid sorting an entire group in one task.

A window partitioned by key sends all of a key's rows to one task. These operators split each group
into ordered slices, such as hours, apply the window within each slice, and combine the results
using one or two rows per slice. ``slice_by`` must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from playmart.session import create_local_df
from playmart.storage.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark applies limits of up to 1,000 both before and after the shuffle, so a large group is
    already pruned when it reaches its task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add ``next``: the ``order_by`` columns of the group's next row, or null for its last row.

    The ordering must be unique within each group.
    """
    next_row = lead(struct(*order_by))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = df.withColumn("_slice", slice_by).withColumns(
        {
            "next": next_row.over(slice_window),
            "_opens": row_number().over(slice_window) == 1,
        }
    )
    # With only boundary rows left, each slice's last row is followed by the next slice's first row.
    slice_ends = (
        sliced.filter("_opens OR next IS NULL")
        .withColumn(
            "_bridge", next_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter("next IS NULL")
        .select(*df.columns, "_bridge")
    )
    return (
        sliced.filter("next IS NOT NULL").select(*df.columns, "next").union(slice_ends)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    amount: Column,
) -> DataFrame:
    """Add the ``running_total`` of ``amount``, including the current row, and its ``group_total``.

    Keys must not be null. If ``keys`` is empty, all rows form one group. Each group's slice totals,
    one row per slice, are summed in a single task.
    """
    # A non-nullable slice avoids an inferred null filter, so both branches reuse the same shuffle.
    sliced = df.withColumn("_slice", coalesce(slice_by, lit(0)))
    group_window = Window.partitionBy(*keys)
    slice_totals = sliced.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_total"))
    slice_offsets = slice_totals.select(
        *keys,
        "_slice",
        (F.sum("_total").over(group_window.orderBy("_slice")) - col("_total")).alias(
            "_carried"
        ),
        F.sum("_total").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.withColumn("_within", F.sum(amount).over(running_window))
        .join(slice_offsets, [*keys, "_slice"])
        .withColumn("running_total", expr("_carried + _within"))
        .drop("_slice", "_carried", "_within")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_by: Column
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for even counts.

    ``value_col`` must not contain nulls. Avoids Spark's built-in ``median``, which holds all of a
    group's values in one task's memory.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    cumulative_counts = with_running_total(
        counts, keys, [value_col], slice_by, col("_rows")
    )
    lower = F.min(when(expr("2 * running_total >= group_total"), col(value_col)))
    upper = F.min(when(expr("2 * running_total > group_total"), col(value_col)))
    return cumulative_counts.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def with_global_row_index(
    df: DataFrame, order_by: Sequence[Column | str], alias: str
) -> DataFrame:
    """Add a consecutive 0-based row index in the given order as the first column.

    Rows are range-partitioned, sorted, numbered within each partition and offset by the row count
    of earlier partitions. The sorted rows are materialized because Spark resamples range boundaries
    on every run. Only one row per shuffle partition is collected and broadcast.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns), "row-index")
    stats_df = sorted_df.groupBy("_range").agg(F.min("_serial"), count("*"))
    stats = sorted(stats_df.collect())
    starts = accumulate((row_count for _, _, row_count in stats), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(stats, starts)
        ],
        "_range int, _shift bigint",
    )
    index = expr("_serial + _shift").alias(alias)
    return sorted_df.join(broadcast(offsets), "_range").select(index, *df.columns)

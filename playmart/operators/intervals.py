"""Time interval merging and point-in-interval range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit

from playmart.functions.times import time_bucket_index
from playmart.operators.joins import null_safe_join

# Grid cell widths as powers of two, in seconds: from 17 minutes to beyond the full date range.
_GRID_BITS = (10, 14, 18, 24, 39)


def with_interval_group(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Transitively group intervals at most ``gap`` apart, numbered from 1 per key as ``spell``.

    Intervals run from ``started`` to ``ended``. Pre-aggregate events to one interval per time
    bucket of width ``gap``: a bucket is never split across groups, and the date range then bounds
    the number of rows per key.
    """
    window = Window.partitionBy(*keys).orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = coalesce(col("started") - prev_max_end > gap, lit(True))
    return (
        intervals.withColumn("_opens", is_group_start)
        .withColumn("spell", count_if("_opens").over(window).cast("int"))
        .drop("_opens")
    )


def join_point_in_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it.

    The interval end is excluded unless ``inclusive`` is set. Each interval is indexed in the finest
    time grid where it overlaps at most two cells, and each point probes one cell per grid. Only
    rows close in time are compared, however many a key has, and an interval of any length produces
    at most two index rows.
    """
    second = timedelta(seconds=1)
    grid_cases = " ".join(
        f"WHEN (_last >> {b}) - (_first >> {b}) <= 1 THEN {b}" for b in _GRID_BITS
    )
    indexed_intervals = (
        intervals.withColumns(
            {
                "_first": time_bucket_index(start_col, second),
                "_last": time_bucket_index(end_col, second),
            }
        )
        .withColumn("_grid", expr(f"CASE {grid_cases} END"))
        .withColumn("_cell", expr("explode(sequence(_first >> _grid, _last >> _grid))"))
        .drop("_first", "_last")
    )
    probes = (
        points.withColumn("_second", time_bucket_index(time_col, second))
        .withColumn("_grid", explode(lit(list(_GRID_BITS))))
        .withColumn("_cell", expr("_second >> _grid"))
        .drop("_second")
    )
    candidates = null_safe_join(indexed_intervals, probes, [*keys, "_grid", "_cell"])
    end_op = "<=" if inclusive else "<"
    return candidates.filter(
        f"{start_col} <= {time_col} AND {time_col} {end_op} {end_col}"
    ).drop("_grid", "_cell")

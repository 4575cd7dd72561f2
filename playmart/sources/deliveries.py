"""Split stored events into their original delivery batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# First log dates of a dataset's second and third delivery batches.
DELIVERY_STARTS = (date(2025, 2, 1), date(2025, 3, 1))


def split_into_deliveries(
    events: DataFrame, start_dates: Sequence[date] = DELIVERY_STARTS
) -> list[tuple[int, DataFrame]]:
    """Split events by ``log_date`` into batches numbered from 1. Each start date begins a new one."""
    batches = []
    for batch_number, (start, next_start) in enumerate(
        pairwise([None, *start_dates, None]), start=1
    ):
        batch = events.filter(col("log_date") >= start) if start else events
        batches.append(
            (
                batch_number,
                batch.filter(col("log_date") < next_start) if next_start else batch,
            )
        )
    return batches

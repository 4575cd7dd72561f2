"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone
and shift timestamps that fall in a daylight-saving gap. These helpers are time zone independent.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    isnull,
    least,
    lit,
    month,
    rpad,
    struct,
    substring,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

_EPOCH = datetime(1970, 1, 1)
_MIN_EPOCH_MILLIS = (datetime.min - _EPOCH) // timedelta(milliseconds=1)
_MAX_EPOCH_MILLIS = (datetime.max - _EPOCH) // timedelta(milliseconds=1)
_CALENDAR_SECONDS = (datetime.max - datetime.min) // timedelta(seconds=1) + 1

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; a date is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH)),
    )


def day_of(time_col: str) -> Column:
    """Return the calendar date."""
    return col(time_col).cast("date")


def week_of(time_col: str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day_of(time_col), "week")


def month_of(time_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time_col), "month")


def weekday_of(time_col: str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(time_col) - 1


def date_parts(time_col: str) -> dict[str, Column]:
    """Return the hour, day of the month, ISO week, month and calendar year, keyed by name."""
    return {
        "hour": hour(time_col),
        "day": dayofmonth(time_col),
        "week": weekofyear(time_col),
        "month": month(time_col),
        "year": year(time_col),
    }


def time_bucket_index(time_col: str, width: timedelta) -> Column:
    """Return the index of the timestamp's bucket; ``width`` is truncated to whole seconds."""
    elapsed = (col(time_col) - timestamp_literal(datetime.min)).cast("bigint")
    return floor(elapsed / int(width.total_seconds()))


def time_bucket_start(time_col: str, width: timedelta) -> Column:
    """Floor the timestamp to its bucket start; widths that divide a day align to midnight."""
    elapsed = time_bucket_index(time_col, width) * int(width.total_seconds())
    return timestamp_add("SECOND", elapsed, timestamp_literal(datetime.min))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the fractional seconds from ``start_col`` to ``end_col``."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast("double")


def add_seconds(time_col: str, seconds_col: str) -> Column:
    """Add a non-negative number of whole seconds, capping the result at the end of year 9999."""
    capped_seconds = least(col(seconds_col).cast("bigint"), lit(_CALENDAR_SECONDS))
    return least(
        timestamp_add("SECOND", capped_seconds, time_col),
        timestamp_literal(datetime.max),
    )


def descending_time_key(time_col: str) -> Column:
    """Build a sort key whose ascending order puts the latest timestamp first and nulls last."""
    return struct(isnull(time_col), timestamp_literal(_EPOCH) - col(time_col))


def format_timestamp(time_col: str) -> Column:
    """Format the timestamp as ``2025-01-31 08:05:09.120000``, which sorts chronologically."""
    text = col(time_col).cast("string")
    fraction = rpad(substring(text, 21, 6), 6, "0")
    return concat(substring(text, 1, 19), lit("."), fraction)

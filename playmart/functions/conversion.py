"""Cast raw JSON value strings to column types. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from playmart.functions.text import blank_as_null, is_blank, truncate_bytes
from playmart.functions.times import from_epoch_millis

# Spark's casts also accept "NaN", "1f" and hexadecimal floats, none of which is a JSON number.
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\s*\z"


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def round_seconds(seconds: Column) -> Column:
    """Round seconds half away from zero; a plain cast would truncate 152.9 to 152."""
    return F.round(seconds).try_cast("bigint")


def convert(text: Column, data_type: str) -> Column:
    """Cast a string column to ``data_type``.

    Blank text becomes null for every type. Strings are truncated to ``TEXT_WIDTH`` bytes, decimals
    round half away from zero, doubles must be finite and timestamps are parsed from epoch
    milliseconds.
    """
    if data_type == "string":
        return when(~is_blank(text), truncate_bytes(text))
    if data_type == "timestamp_ntz":
        return from_epoch_millis(text.try_cast("bigint"))
    if data_type == "double":
        number = text.try_cast(data_type)
        return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)
    if data_type.startswith("decimal"):
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    return blank_as_null(text).try_cast(data_type)

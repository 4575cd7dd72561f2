"""Column expressions for cleaning and comparing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_replace,
    substring,
    trim,
    when,
)

TEXT_WIDTH = 256
_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ltrim(text, lit(_ASCII_WHITE_SPACE)) == ""


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null; whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def blank_as_null(text: Column) -> Column:
    """Replace empty or blank strings with null; other strings are not trimmed."""
    return when(~is_blank(text), text)


def truncate_bytes(text: Column, width: int = TEXT_WIDTH) -> Column:
    """Truncate the text to at most ``width`` UTF-8 bytes without splitting a character."""
    # The byte after the limit belongs to the first character that does not fit.
    prefix_chars = length(substring(text.cast("binary"), 1, width + 1).cast("string"))
    return when(octet_length(text) > width, left(text, prefix_chars - 1)).otherwise(
        text
    )


def normalise(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim it; accents are preserved."""
    return trim(regexp_replace(lower(text), f"[{_ASCII_WHITE_SPACE}]+", " "))


def strip_byte_order_mark(text: Column) -> Column:
    """Strip leading byte-order marks (BOMs), which are not part of the record."""
    return ltrim(text, lit("\N{ZERO WIDTH NO-BREAK SPACE}"))

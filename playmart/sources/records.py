"""Parse raw JSON records from DataFrames with ``file_path`` and ``raw`` text columns.

Batch loads, streams and reports share this module so that they classify bad records consistently.
Records are read as text because Spark's JSON file reader does not retain the raw text of a record
with an invalid value, and explodes a top-level array into rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline_outer,
    isnull,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from playmart.functions.conversion import convert
from playmart.functions.text import is_blank
from playmart.schemas import EVENT_FIELDS, SONG_FIELDS
from playmart.sources.mapping import EVENT_KEYS, SONG_KEYS, KeyMapping

MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_CORRUPT_RECORD_COLUMN = "__unparsed__"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# When reading numbers as strings, from_json reformats -0 and any number with a fraction or exponent
# (1540919166796.0 becomes 1.540919166796E12), so these are quoted before parsing. A quote closes a
# key, rather than opening a string or being escaped inside one, if it is not preceded by JSON
# punctuation, whitespace or a backslash.
_REFORMATTED_NUMBER_PATTERN = r"(?:-?\d++[.eE]|-0)"
_KEY_END_PATTERN = rf'"(?=[ \t\r\n]*+:[ \t\r\n]*+{_REFORMATTED_NUMBER_PATTERN})(?<![{{\[,:\s\\]")\s*+:\s*+'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"


def with_fields(df: DataFrame, key_mapping: KeyMapping) -> DataFrame:
    """Add an ``is_object`` flag and a ``fields`` struct with the raw text of each mapped value."""
    json_keys = [_CORRUPT_RECORD_COLUMN, *dict.fromkeys(key_mapping.values())]
    schema = StructType([StructField(key, StringType()) for key in json_keys])
    quoted = regexp_replace("raw", _KEY_END_PATTERN + _NUMBER_PATTERN, '":"$1"')
    parsed = from_json(quoted, schema, _STRICT_JSON_OPTIONS)
    # Positional aliases avoid collisions between keys that differ only in case. Downstream filters
    # cannot be pushed through the generator, so each record is parsed only once.
    aliases = {key: f"_value_{index}" for index, key in enumerate(json_keys)}
    fields_sql = ", ".join(
        f"{aliases[key]} AS `{column}`" for column, key in key_mapping.items()
    )
    is_object = isnull(aliases[_CORRUPT_RECORD_COLUMN]) & col("raw").rlike(r"\A\s*\{")
    return df.select("*", inline_outer(array(parsed)).alias(*aliases.values())).select(
        *df.columns,
        is_object.alias("is_object"),
        expr(f"struct({fields_sql}) AS fields"),
    )


def map_records(df: DataFrame, key_mapping: KeyMapping) -> DataFrame:
    """Extract the mapped values as uncleaned strings, dropping records that aren't JSON objects."""
    return with_fields(df, key_mapping).filter("is_object").select("fields.*")


def parse_records(
    df: DataFrame, columns: Mapping[str, str], key_mapping: KeyMapping
) -> DataFrame:
    """Drop blank records and add the cleaned, typed ``columns`` to the rest.

    ``reason`` is null for a valid record, ``malformed`` if the record is not a JSON object, and
    ``bad_value`` if a value cannot be converted to its column's type, in which case ``bad_key``
    holds the first such key. ``raw`` is retained only for bad records.
    """
    string_columns = [
        column for column, data_type in columns.items() if data_type == "string"
    ]
    non_string_fields = {
        column: col(f"fields.`{column}`")
        for column in columns
        if column not in string_columns
    }
    # Clean all strings in a single expression; one expression per column would generate more code
    # than the JVM will compile.
    cleaned_strings = transform(
        array(*(f"fields.`{column}`" for column in string_columns)).cast(
            "array<string>"
        ),
        lambda text: convert(text, "string"),
    )
    column_exprs = {
        column: expr(f"_texts[{index}]") for index, column in enumerate(string_columns)
    }
    column_exprs |= {
        column: convert(text, columns[column])
        for column, text in non_string_fields.items()
    }
    bad_keys = [
        when(isnull(c) & ~is_blank(text), key_mapping[c])
        for c, text in non_string_fields.items()
    ]
    first_bad_key = coalesce(*bad_keys, expr("string(NULL)"))
    reason_sql = f"if(is_object, nvl2(bad_key, '{BAD_VALUE}', NULL), '{MALFORMED}')"
    return (
        with_fields(df.filter(~is_blank(col("raw"))), key_mapping)
        .withColumn("_texts", cleaned_strings)
        .withColumns({column: column_exprs[column] for column in columns})
        .withColumn("bad_key", when(col("is_object"), first_bad_key))
        .withColumn("reason", expr(reason_sql))
        .withColumn("raw", expr("if(reason IS NULL, NULL, raw)"))
        .drop("is_object", "fields", "_texts")
    )


def parse_events(df: DataFrame, key_mapping: KeyMapping = EVENT_KEYS) -> DataFrame:
    """Parse event log lines, deriving ``log_date`` from the file name's date prefix, if any."""
    date_prefix = expr("left(substring_index(file_path, '/', -1), 10)")
    log_date = when(
        date_prefix.rlike(r"\d{4}-\d{2}-\d{2}"), date_prefix.try_cast("date")
    )
    return parse_records(df, EVENT_FIELDS, key_mapping).withColumn("log_date", log_date)


def parse_songs(df: DataFrame, key_mapping: KeyMapping = SONG_KEYS) -> DataFrame:
    """Parse song files."""
    return parse_records(df, SONG_FIELDS, key_mapping)

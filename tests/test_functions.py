"""Unit tests for scalar column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playmart.functions import text, times
from playmart.functions.conversion import convert, round_seconds
from playmart.session import create_local_df

# This local time does not exist in the test session's time zone because of daylight saving.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 120_000)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, zip(values), f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_blank_text_becomes_null_and_other_text_is_not_trimmed(spark):
    values = ["", "  ", "\t\n\v\f\r", " a ", " ", None]
    cleaned = evaluate(spark, text.blank_as_null(col("v")), values)
    assert cleaned == [None, None, None, " a ", " ", None]
    assert evaluate(spark, text.empty_as_null(col("v")), ["", " "]) == [None, " "]


def test_truncate_bytes_drops_partial_multibyte_characters(spark):
    values = ["a" * 256, "a" * 300, "a" * 255 + "é", "€" * 100, "😀" * 65]
    truncated = evaluate(spark, text.truncate_bytes(col("v")), values)
    assert truncated == ["a" * 256, "a" * 256, "a" * 255, "€" * 85, "😀" * 64]


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(st.text(max_size=12), min_size=20), width=st.integers(0, 12))
def test_truncate_bytes_matches_utf8_byte_slicing(spark, values, width):
    expected = [value.encode()[:width].decode(errors="ignore") for value in values]
    assert evaluate(spark, text.truncate_bytes(col("v"), width), values) == expected


def test_normalise_lowercases_and_collapses_only_ascii_whitespace(spark):
    values = ["  The\tÉCHO \r\n Room ", "a b"]
    assert evaluate(spark, text.normalise(col("v")), values) == ["the écho room", "a b"]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.5": None,
                " ": None,
            },
        ),
        ("smallint", {"0": 0, "32768": None}),
        (
            "decimal(18,0)",
            {"2.5": Decimal(3), "-2.5": Decimal(-3), "1e3": Decimal(1000)},
        ),
        (
            "decimal(18,0)",
            {"999999999999999999.5": None, "n/a": None, "1e-999999999": None},
        ),
        (
            "double",
            {"152.9": 152.9, "NaN": None, "Infinity": None, "1e400": None, "1f": None},
        ),
        (
            "timestamp_ntz",
            {"1541105830796": datetime(2018, 11, 1, 20, 57, 10, 796_000)},
        ),
        (
            "timestamp_ntz",
            {"1741487400120": DST_GAP_TIMESTAMP, "1.5": None, "9" * 18: None},
        ),
    ],
)
def test_conversion(spark, data_type, cases):
    assert evaluate(spark, convert(col("v"), data_type), cases) == list(cases.values())


def test_round_seconds_rounds_half_away_from_zero(spark):
    cases = {
        152.92: 153,
        200.5: 201,
        -0.5: -1,
        99.4: 99,
        float("nan"): None,
        1e300: None,
    }
    assert evaluate(spark, round_seconds(col("v")), cases, "double") == list(
        cases.values()
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    df = create_local_df(spark, [(DST_GAP_TIMESTAMP, 3600)], "v timestamp_ntz, n int")
    actual = df.withColumn("later", times.add_seconds("v", "n")).select(
        times.time_bucket_start("v", times.HOUR),
        times.time_bucket_start("v", 6 * times.HOUR),
        times.format_timestamp("v"),
        times.seconds_between("v", "later"),
        times.week_of("v"),
        times.weekday_of("v"),
    )
    assert tuple(actual.first()) == (
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9),
        "2025-03-09 02:30:00.120000",
        3600.0,
        date(2025, 3, 3),
        0,
    )


def test_add_seconds_clamps_to_max_timestamp(spark):
    df = create_local_df(
        spark, [(DST_GAP_TIMESTAMP, 10**17)], "v timestamp_ntz, n bigint"
    )
    assert df.select(times.add_seconds("v", "n")).first()[0] == datetime.max

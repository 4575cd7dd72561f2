"""Staging checks: column profiles and duplicate, late-arriving or missing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, octet_length

from playmart.operators.events import SESSION_KEY, with_fingerprint
from playmart.operators.grouping import count_by
from playmart.operators.ordering import with_next
from playmart.operators.rows import filter_non_null
from playmart.session import create_local_df

# Splits the 32-bit item number range into 2**16 buckets of 2**16 values each.
_ITEMS_PER_SLICE = 2**16


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile all columns in one scan: nulls, cardinality, top value count and max string bytes."""
    # Adding zero normalizes -0.0 to 0.0 so they count as one value.
    cast_exprs = [
        f"string(`{name}`{' + 0' if dtype == 'double' else ''}) AS `{name}`"
        for name, dtype in df.dtypes
    ]
    values = df.selectExpr(*cast_exprs).unpivot([], df.columns, "column_name", "value")
    profile = (
        count_by(values, ["column_name", "value"], "rows")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(if(value IS NULL, rows, 0)) AS null_rows"),
            count("value").alias("distinct_values"),
            expr("max(if(value IS NULL, 0, rows)) AS top_count"),
            F.max(octet_length("value")).alias("max_bytes"),
        )
    )
    column_metadata = create_local_df(
        df.sparkSession,
        [(table_name, name, dtype == "string") for name, dtype in df.dtypes],
        "table_name string, column_name string, is_text boolean",
    )
    count_columns = ("row_count", "null_rows", "distinct_values", "top_count")
    return column_metadata.join(profile, "column_name", "left").selectExpr(
        "table_name",
        "column_name",
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        "if(is_text, max_bytes, NULL) AS max_bytes",
    )


def count_delivered_rows(events: DataFrame) -> DataFrame:
    """Count total, new, duplicate, late-arriving and null-timestamp events per log date."""
    arrival_stats = (
        with_fingerprint(events, "log_date")
        .groupBy("ts", "fingerprint")
        .agg(F.min("log_date").alias("log_date"))
        .withColumn("delay", expr("datediff(log_date, date(ts))"))
        .groupBy("log_date")
        .agg(
            count("*").alias("new_events"),
            expr("count_if(delay > 0) AS late_events"),
            expr("count_if(ts IS NULL) AS undated_events"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    return (
        count_by(events, ["log_date"], "delivered")
        .join(arrival_stats, "log_date", "left")
        .fillna(0, ["new_events", "late_events", "undated_events"])
        .selectExpr(
            "log_date",
            "delivered",
            "new_events",
            "delivered - new_events AS repeats",
            "late_events",
            "undated_events",
            "max_delay_days",
        )
    )


def find_session_item_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of missing item numbers in each session, which indicate lost records."""
    columns = (*SESSION_KEY, "iteminsession")
    items = filter_non_null(events, *columns).select(*columns).distinct()
    bucket = floor(col("iteminsession") / _ITEMS_PER_SLICE)
    return (
        with_next(items, SESSION_KEY, ["iteminsession"], bucket)
        .filter("next.iteminsession - 1 > iteminsession")
        .selectExpr(
            "userid AS user_id",
            "sessionid AS session_id",
            "iteminsession + 1 AS first_missing",
            "next.iteminsession - 1 AS last_missing",
        )
    )

"""Aggregation helpers for group counts, percentages and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playmart.operators.joins import null_safe_join


def count_by(
    df: DataFrame, keys: Sequence[Column | str], alias: str, of: str = "*"
) -> DataFrame:
    """Count the rows in each group, or the non-null values in column ``of``."""
    return df.groupBy(*keys).agg(count(of).alias(alias))


def percent_of_total(df: DataFrame, key: str) -> DataFrame:
    """Return each value of ``key`` with its percentage of all rows as ``pct``."""
    counts = count_by(df, [key], "rows")
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select(key, (col("rows") * 100.0 / total).alias("pct"))


def percent_within(amount: str, *keys: str) -> Column:
    """Return ``amount`` as a percentage (``pct``) of its group total. Intended for small groups."""
    return (col(amount) * 100.0 / F.sum(amount).over(Window.partitionBy(*keys))).alias(
        "pct"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, for groups too large for a window."""
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, ordered by the other columns with nulls last.

    ``variants`` is the number of input rows for the key.
    """
    value_columns = [column for column in df.columns if column != key]
    sort_fields = ", ".join(f"`{c}` IS NULL AS `_no_{c}`, `{c}`" for c in value_columns)
    return (
        df.groupBy(key)
        .agg(expr(f"min(struct({sort_fields})) AS first"), count("*").alias("variants"))
        .select(key, *(f"first.{column}" for column in value_columns), "variants")
    )


def set_fingerprint(member_col: str) -> Column:
    """Aggregate a group's members, which must be distinct, to an order-independent 128-bit hash."""
    hash_exprs = (f"hex(bit_xor(xxhash64({seed}, `{member_col}`)))" for seed in (1, 2))
    return expr(f"concat_ws('-', {', '.join(hash_exprs)})")

"""DataFrame helpers for filtering, projection, row replication and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_COPIES_PER_CHUNK = 4096


def filter_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this pushes down to Parquet."""
    return df.filter(
        " AND ".join(["true", *(f"`{column}` IS NOT NULL" for column in columns)])
    )


def project(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using ``aliases``, a mapping of source name to output name."""
    # Even a no-op alias can prevent Spark from reusing a shuffle across branches.
    return df.selectExpr(
        *(f"`{a}`" if a == b else f"`{a}` AS `{b}`" for a, b in aliases.items())
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row ``num_copies`` times (at least 1), in chunks distributed across tasks."""
    chunks = df.withColumn("_times", num_copies).withColumn(
        "_made", expr(f"explode(sequence(0, _times - 1, {_COPIES_PER_CHUNK}))")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_index = expr(
        f"explode(sequence(1, least(_times - _made, {_COPIES_PER_CHUNK})))"
    )
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", copy_index)
        .select(*df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Skew-resistant joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from playmart.session import setting_in_bytes

# Number of hash buckets per shuffle partition used to detect hot keys.
_GROUPS_PER_PARTITION = 16

# Approximate shuffle size of a row with a few short strings.
_ROW_BYTES = 100


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    the join's own shuffles and no downstream operator relies on them. A plain join next to a
    ``groupBy`` on the same key shares that shuffle, which prevents the split. A null-safe
    comparison partitions by derived expressions, which no adjacent operator shares.

    Pass the potentially skewed side as ``left``. There is no broadcast hint: Spark broadcasts
    ``right`` automatically if it is small enough.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_distinct(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``left`` and inner join it to ``right``, shuffling most rows only once.

    Duplicates have the same join keys, so deduplication reuses the join's shuffle and sort. Spark
    cannot split skewed partitions in such a join, so hot keys are detected with an eager count.
    Their rows are deduplicated in a separate shuffle and use a join that Spark can split.
    """
    dedup_window = Window.partitionBy(*dict.fromkeys([*keys, *left.columns])).orderBy(
        lit(0)
    )

    def deduplicate_and_join(df: DataFrame) -> DataFrame:
        ranked = df.repartition(*keys).withColumn(
            "_copy", row_number().over(dedup_window)
        )
        return ranked.filter("_copy = 1").drop("_copy").join(right, list(keys))

    is_hot_key = _build_hot_key_predicate(left, keys)
    if is_hot_key is None:
        return deduplicate_and_join(left)
    hot_key_matches = left.filter(is_hot_key).distinct().join(right, list(keys))
    return deduplicate_and_join(left.filter(~is_hot_key)).union(hot_key_matches)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold. Runs no job."""
    query_execution = df._jdf.queryExecution()
    threshold = (
        query_execution.sparkSession()
        .sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return query_execution.optimizedPlan().stats().sizeInBytes() <= threshold


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimates ignore ``explode`` and iteration."""
    return df.hint("merge")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 2_000
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    Each key's rows are hashed into bands of about ``tile`` rows per side, and each pair of bands is
    joined separately, distributing a key's output across as many tasks as needed. Apart from the
    join keys, the two sides must have different column names.
    """
    left_bands, right_bands = (
        side.groupBy(*keys).agg(ceil(count("*") / tile).alias(alias))
        for side, alias in ((left, "_left_bands"), (right, "_right_bands"))
    )
    band_counts = left_bands.join(right_bands, list(keys))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return null_safe_join(df, band_counts, keys).select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{salt_col}_bands")).alias(salt_col),
            expr(
                f"explode(sequence(0, {other_salt_col}_bands - 1)) AS {other_salt_col}"
            ),
        )

    # An explicit count stops Spark from coalescing partitions that are only small before the join.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = [*keys, "_left", "_right"]
    left_tiles = salt_and_replicate(left, "_left", "_right").repartition(
        num_partitions, *tile_key
    )
    right_tiles = salt_and_replicate(right, "_right", "_left").repartition(
        num_partitions, *tile_key
    )
    return left_tiles.join(hint_shuffle_join(right_tiles), tile_key).drop(
        "_left", "_right"
    )


def _build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys in hot hash buckets, or ``None`` if there are none.

    A bucket is hot if it exceeds both the advisory and the average partition size. There are fewer
    hot buckets than shuffle partitions, and only their IDs and counts are collected.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory_bytes = setting_in_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _GROUPS_PER_PARTITION))
    counts = df.groupBy(bucket.alias("group")).count()
    avg_rows = counts.agg(F.sum("count") / num_partitions).scalar()
    hot_buckets = counts.filter(
        col("count") > greatest(avg_rows, lit(advisory_bytes / _ROW_BYTES))
    ).collect()
    return bucket.isin([row.group for row in hot_buckets]) if hot_buckets else None

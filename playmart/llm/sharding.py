"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count; no hash ring or lookup table is needed.
Growing from *n* to *m* shards moves a fraction ``1 - n / m`` of the rows, all into the new shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from playmart.llm.columns import unpack_row_struct
from playmart.operators.ordering import with_running_total

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)

# Each shard is split into 2 ** _SLICE_BITS slices so that its rows can be numbered in parallel.
_SLICE_BITS = 10


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a non-null 64-bit integer to a zero-based shard id."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive int, not {num_shards}"
        )

    def compute_shard_ids(seeds):
        state = seeds.to_numpy().astype(np.uint64)
        shard_ids = np.zeros(len(state), np.int32)
        active_indices = np.arange(len(state))
        while len(active_indices):
            state = state * _MULTIPLIER + 1
            next_shards = (shard_ids[active_indices] + 1.0) * (
                2.0**31 / ((state >> 33) + 1)
            )
            in_range = next_shards < num_shards
            active_indices = active_indices[in_range]
            state = state[in_range]
            shard_ids[active_indices] = next_shards[in_range]
        return pa.array(shard_ids)

    return arrow_udf(compute_shard_ids, "int")(seed)


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard id for a key of any type, hashed as a string. Null is a valid key."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, which shuffles each shard deterministically and
    spreads the rows of a hot key across tasks. Rows with the same key, including null, share a
    shard, and duplicate rows get adjacent slots. Existing ``shard`` and ``slot`` columns are
    overwritten; other columns are preserved. Empty input produces empty output.
    """
    packed = df.select(
        struct("*").alias("row"), shard_of(col(key), num_shards).alias("shard")
    )
    hashed = packed.withColumn("draw", xxhash64(to_json("row", {"timeZone": "UTC"})))
    slice_by = shiftright("draw", 64 - _SLICE_BITS)
    ranked = with_running_total(
        hashed, ["shard"], ["draw", f"row.`{key}`"], slice_by, lit(1)
    )
    return unpack_row_struct(
        ranked.withColumn("slot", expr("running_total - 1")), "shard", "slot"
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_of(col(key), num_shards),
        "new_shard": shard_of(col(key), new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards are split across tasks."""
    sharded = df.withColumn("shard", shard_of(col(key), num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

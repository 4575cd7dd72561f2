"""Co-located joins of the fact and users tables, which are stored in slices (buckets) by user.

Spark reads each slice in one task. A skewed account, such as a shared login, is stored in separate
files within its slice. Those files can be read by any number of tasks, and the account's few
``users`` rows are broadcast to them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr

from playmart.operators.grouping import count_by
from playmart.operators.joins import null_safe_join
from playmart.schemas import ARTISTS, SONGPLAYS, USERS
from playmart.storage.warehouse import Warehouse

_MIN_SLICES = 32
_EVENTS_PER_SLICE = 5_000_000
_MAX_BROADCAST_ROWS = 100_000

# Spark only pushes a NOT IN filter down to Parquet if it has at most this many values.
_VALUES_PER_FILTER = 10


def estimate_slice_count(events: DataFrame) -> int:
    """Estimate the slice count from the event count, aiming for one task's workload per slice."""
    return max(events.count() // _EVENTS_PER_SLICE, _MIN_SLICES)


def find_skewed_users(facts: DataFrame, num_slices: int) -> list[str]:
    """Return IDs of users with more facts than two average slices (at most ``num_slices / 2``)."""
    counts = count_by(facts, ["user_id"], "facts")
    skewed = counts.filter(
        col("facts") > 2 * counts.agg(F.sum("facts")).scalar() / num_slices
    )
    return sorted(row.user_id for row in skewed.collect())


def aggregate_per_user(
    warehouse: Warehouse, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join facts to users and apply ``aggregate``, processing skewed users separately.

    Each fact appears once per ``user_level`` of its user, with ``user_rows`` counting the user's
    rows at that level. If the star schema is sliced, neither table is shuffled before the join.
    """

    def count_user_levels(users: DataFrame) -> DataFrame:
        return count_by(
            users, ["user_id", col("level").alias("user_level")], "user_rows"
        )

    facts = warehouse[SONGPLAYS]
    users = warehouse[USERS]
    if not facts.spec.slices:
        return aggregate(
            null_safe_join(facts.read(), count_user_levels(users.read()), ["user_id"])
        )
    skewed_ids = find_skewed_users(facts.read(), facts.spec.slices)
    unskewed_facts = facts.read_in_slices()
    users_df = users.read_in_slices()
    for batch in batched(skewed_ids, _VALUES_PER_FILTER):
        unskewed_facts = unskewed_facts.filter(~col("user_id").isin(*batch))
    summary = aggregate(
        unskewed_facts.join(count_user_levels(users_df).hint("merge"), "user_id")
    )
    if not skewed_ids:
        return summary
    is_skewed = col("user_id").isin(skewed_ids)
    skewed_levels = count_user_levels(users_df.filter(is_skewed))
    if skewed_levels.count() <= _MAX_BROADCAST_ROWS:
        skewed_levels = broadcast(skewed_levels)
    return summary.unionByName(
        aggregate(
            null_safe_join(facts.read().filter(is_skewed), skewed_levels, ["user_id"])
        )
    )


def summarise_listening_by_user(warehouse: Warehouse) -> DataFrame:
    """Return the fact-user pair count, distinct song count and last play per user and level."""
    return aggregate_per_user(
        warehouse,
        lambda df: df.groupBy("user_id", col("user_level").alias("level")).agg(
            F.sum("user_rows").alias("pairs"),
            count_distinct("song_id").alias("songs"),
            F.max("start_time").alias("last_play"),
        ),
    )


def count_artist_plays_by_level(warehouse: Warehouse, artist_name: str) -> DataFrame:
    """Count an artist's plays under every level each listener has in the stored users table."""
    artists = warehouse[ARTISTS].read().filter(col("name") == artist_name)
    pair_count = F.sum("user_rows").alias("pairs")
    by_artist = aggregate_per_user(
        warehouse, lambda df: df.groupBy("artist_id", "user_level").agg(pair_count)
    )
    return (
        null_safe_join(
            by_artist, count_by(artists, ["artist_id"], "artist_rows"), ["artist_id"]
        )
        .groupBy(col("user_level").alias("level"))
        .agg(expr("sum(pairs * artist_rows) AS plays"))
    )

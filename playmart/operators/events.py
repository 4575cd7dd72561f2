"""Common transformations of staged events, used as inputs by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playmart.functions.times import HOUR, time_bucket_index
from playmart.operators.ordering import with_next
from playmart.operators.rows import filter_non_null
from playmart.schemas import EVENT_FIELDS

PLAY_PAGE = "NextSong"

# Session IDs are only unique within an account.
SESSION_KEY = ("userid", "sessionid")

# Identifies a song as reported by the player; it may have no match in the catalog.
TRACK_KEY = ("artist", "song")

FINGERPRINT_TYPE = "struct<high:bigint,low:bigint>"


def is_play() -> Column:
    """Return a predicate that matches song play events."""
    return expr(f"page = '{PLAY_PAGE}'")


def plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return play events with no nulls in ``required_columns``, keeping duplicates."""
    return filter_non_null(events.filter(is_play()), *required_columns)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events on all fields and return the given columns plus ``ts``."""
    return with_fingerprint(events, *columns).distinct().drop("fingerprint")


def with_fingerprint(events: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, ``ts`` and a 128-bit ``fingerprint`` of the remaining fields.

    Deduplication depends on every field, but shuffling or storing the fingerprint instead takes a
    fifth of the bytes. Spark's hash skips nulls, so a null indicator is also hashed for each
    field.
    """
    selected_columns = list(dict.fromkeys([*columns, "ts"]))
    hash_args = "".join(
        f", {c} IS NULL, {c}" for c in EVENT_FIELDS if c not in selected_columns
    )
    hash_fields = f"xxhash64(1{hash_args}) AS high, xxhash64(2{hash_args}) AS low"
    return events.selectExpr(*selected_columns, f"struct({hash_fields}) AS fingerprint")


def sequence_session_plays(
    events: DataFrame, item_key: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Return distinct plays per session, with the following play's time and key in ``next``."""
    order_by = ["ts", *item_key]
    deduped = (
        plays(events, *SESSION_KEY, *order_by)
        .select(*SESSION_KEY, *order_by)
        .distinct()
    )
    return with_next(
        deduped, SESSION_KEY, order_by, slice_by=time_bucket_index("ts", HOUR)
    )


def session_artists(events: DataFrame) -> DataFrame:
    """Return distinct pairs of session (``basket``) and artist played (``item``)."""
    return (
        plays(events, *SESSION_KEY, "artist")
        .selectExpr(
            "concat(length(userid), ':', userid, sessionid) AS basket", "artist AS item"
        )
        .distinct()
    )

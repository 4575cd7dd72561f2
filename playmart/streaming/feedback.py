"""Streaming job that attributes likes, dislikes and errors to the song playing at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import add_seconds
from playmart.operators.events import SESSION_KEY, is_play
from playmart.operators.intervals import join_point_in_interval
from playmart.operators.joins import null_safe_join
from playmart.operators.rows import filter_non_null
from playmart.session import run_in_parallel
from playmart.storage.merging import read_time_spans, get_time_spans
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import start

REACTION_PAGES = ("Like", "Dislike", "Error")

# Stores plays and reactions, as either may arrive first. Reactions have no track and zero duration.
SESSION_EVENTS = TableSpec(
    "session_moments",
    {
        "user_id": "string",
        "session_id": "string",
        "page": "string",
        "ts": "timestamp_ntz",
        "ends": "timestamp_ntz",
        "artist": "string",
        "song": "string",
    },
).by_month_of("ends")

PLAY_FEEDBACK = TableSpec(
    "play_feedback",
    {
        "user_id": "string",
        "session_id": "string",
        "reaction": "string",
        "reacted_at": "timestamp_ntz",
        "played_at": "timestamp_ntz",
        "artist": "string",
        "song": "string",
    },
).by_month_of("reacted_at")

_SESSION_KEY = ("user_id", "session_id")


def follow_feedback(
    warehouse: Warehouse, events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Join reactions to the plays in progress in their session, and append each match once."""
    events_table = warehouse[SESSION_EVENTS]
    feedback_table = warehouse[PLAY_FEEDBACK]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spans = get_time_spans(batch_df, "ts", "ends")
        incoming_df = batch_df.distinct()
        existing_df = read_time_spans(events_table, spans, start="ts")
        sessions_df = batch_df.select(*_SESSION_KEY).distinct()
        matches_df = _match_reactions_to_plays(
            incoming_df.union(
                null_safe_join(existing_df, sessions_df, _SESSION_KEY, "left_semi")
            )
        )
        new_events_df = null_safe_join(
            incoming_df, existing_df, incoming_df.columns, "left_anti"
        )
        new_feedback_df = null_safe_join(
            matches_df,
            read_time_spans(feedback_table, spans),
            matches_df.columns,
            "left_anti",
        )
        run_in_parallel(
            warehouse.spark,
            [
                lambda: events_table.append(new_events_df, batch),
                lambda: feedback_table.append(new_feedback_df, batch),
            ],
        )

    return start(
        warehouse, "play-feedback", _select_session_events(events), process_batch, every
    )


def _select_session_events(events: DataFrame) -> DataFrame:
    is_valid_play = is_play() & expr(
        "artist IS NOT NULL AND song IS NOT NULL AND length > 0"
    )
    return (
        filter_non_null(events, *SESSION_KEY, "ts")
        .filter(is_valid_play | col("page").isin(*REACTION_PAGES))
        .select(
            col("userid").alias("user_id"),
            col("sessionid").alias("session_id"),
            "page",
            "ts",
            when(is_valid_play, add_seconds("ts", "length"))
            .otherwise(col("ts"))
            .alias("ends"),
            when(is_valid_play, col("artist")).alias("artist"),
            when(is_valid_play, col("song")).alias("song"),
        )
    )


def _match_reactions_to_plays(session_events: DataFrame) -> DataFrame:
    reactions_df = session_events.filter(~is_play()).selectExpr(
        *_SESSION_KEY, "page AS reaction", "ts AS reacted_at"
    )
    plays_df = session_events.filter(is_play()).withColumnRenamed("ts", "played_at")
    matches_df = join_point_in_interval(
        reactions_df, plays_df, _SESSION_KEY, "reacted_at", "played_at", "ends"
    )
    return matches_df.select(*PLAY_FEEDBACK.columns).distinct()

"""Incrementally update warehouse tables from a new batch of logs or songs.

Every job is idempotent, so a batch can be retried or accidentally replayed without changing the
result. Late-arriving events are accepted with no cutoff.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from playmart.functions.times import day_of, descending_time_key
from playmart.operators.events import deduplicate_events, plays
from playmart.operators.grouping import first_per_key
from playmart.operators.rows import project
from playmart.plans.star import (
    USER_COLUMNS,
    StagedInputs,
    Star,
    StarRules,
    prefilter_events_by_songs,
    song_candidates,
    songplay_candidates,
)
from playmart.schemas import (
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    USERS,
)
from playmart.session import run_in_parallel, create_local_df
from playmart.storage.merging import append_new, overlaps, upsert
from playmart.storage.scratch import materialize
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse

CURRENT_USERS = TableSpec(
    "current_users",
    {
        **USERS.columns,
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "ever_paid": "boolean",
        "inserted_batch": "int",
        "updated_batch": "int",
    },
).for_upserts()

CURRENT_SONGS = replace(SONGS, name="current_songs").for_upserts()

DAILY_PLAYS = TableSpec(
    "daily_plays",
    {"day": "date", "plays": "bigint", "listeners": "bigint"},
    folders={"day": "day"},
)


def update_star(
    warehouse: Warehouse, load_id: str, rules: StarRules = StarRules()
) -> None:
    """Append missing rows to the star schema from the data staged under ``load_id``.

    New events are joined to the full catalog and new songs to all events. The result matches a
    full load from staging, but existing fact IDs are preserved.
    """
    if rules.one_per_key:
        raise ValueError(
            "one row per key cannot be kept by adding rows; merge users and songs"
        )
    events = warehouse[STAGING_EVENTS]
    songs = warehouse[STAGING_SONGS]
    new_inputs = StagedInputs(
        events.read_last_batch(load_id), songs.read_last_batch(load_id)
    )
    facts = songplay_candidates(new_inputs.events, songs.read(), rules).union(
        songplay_candidates(
            prefilter_events_by_songs(events.read(), new_inputs.songs),
            new_inputs.songs,
            rules,
        )
    )

    def append_to_table(spec: TableSpec) -> None:
        is_fact_table = spec is SONGPLAYS
        candidates = (
            materialize(facts, "new-facts")
            if is_fact_table
            else Star(new_inputs, rules).candidates(spec)
        )
        append_new(warehouse[spec], candidates)

    run_in_parallel(
        warehouse.spark, [partial(append_to_table, spec) for spec in STAR_TABLES]
    )


def add_facts(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    *,
    number: int | None = None,
    batch: Batch | None = None,
) -> None:
    """Join events to songs and append only new facts, assigning unused surrogate keys.

    ``number`` is recorded in the ``batch`` lineage column of each inserted fact.
    """
    facts = songplay_candidates(events, songs).withColumn(
        "batch", lit(number).cast("int")
    )
    event_times = project(events, {"ts": "start_time"})
    append_new(warehouse[SONGPLAYS], facts, batch, event_times, are_distinct=True)


def backfill_facts(
    warehouse: Warehouse,
    events: DataFrame,
    new_songs: DataFrame,
    batch: Batch | None = None,
) -> None:
    """Backfill facts for historical events that match newly arrived songs."""
    add_facts(
        warehouse, prefilter_events_by_songs(events, new_songs), new_songs, batch=batch
    )


def merge_users(
    warehouse: Warehouse, events: DataFrame, number: int, *, batch: Batch | None = None
) -> None:
    """Upsert one row per user from event batch ``number``, keeping the latest play's attributes.

    Only users in the batch are written.
    """
    user_plays = project(
        plays(events, "ts", *USER_COLUMNS), {**USER_COLUMNS, "ts": "ts"}
    )
    updates = user_plays.groupBy(*USERS.columns).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        expr("level = 'paid' AS ever_paid"),
        lit(number).alias("inserted_batch"),
        lit(number).alias("updated_batch"),
    )
    users = warehouse[CURRENT_USERS]
    upsert(
        users,
        user_plays,
        lambda existing: _deduplicate_users(existing.union(updates)),
        batch,
    )


def merge_songs(warehouse: Warehouse, songs: DataFrame) -> None:
    """Upsert staged songs into one row per song, replacing existing rows with incoming ones.

    Incoming duplicates resolve to the row that sorts first. Incomplete rows are quarantined. Only
    new or changed rows are written.
    """
    table = warehouse[CURRENT_SONGS]
    spec = CURRENT_SONGS
    incoming = spec.conform(songs).distinct()
    deduplicated = first_per_key(spec.accepted(incoming), spec.key).drop("variants")
    candidates = deduplicated.union(incoming.filter(spec.is_rejected()))
    upsert(
        table,
        incoming,
        lambda existing: candidates.subtract(existing.union(table.quarantine())),
    )


def classify_song_merge_actions(
    before: DataFrame, after: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Label each post-merge song with the merge ``action`` applied to it."""
    previous_songs = before.select("song_id", struct(*SONGS.columns).alias("old"))
    incoming_keys = SONGS.accepted(song_candidates(incoming)).selectExpr(
        "song_id", "true AS delivered"
    )
    action = (
        when(isnull("delivered"), "kept")
        .when(isnull("old"), "inserted")
        .when(col("old") == struct(*SONGS.columns), "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(previous_songs, "song_id", "left")
        .join(incoming_keys.distinct(), "song_id", "left")
        .select(*SONGS.columns, action.alias("action"))
    )


def restate_days(
    warehouse: Warehouse, events: DataFrame, new_events: DataFrame
) -> list[date]:
    """Recompute and overwrite the daily summary partitions for dates with plays in ``new_events``.

    ``events`` is the full history, including the new events; it is only scanned around the affected
    dates. Returns those dates, a list bounded by the number of calendar days rather than events.
    """
    new_days = plays(new_events, "ts").select(day_of("ts").alias("day")).distinct()
    days = sorted(row.day for row in new_days.collect())
    if not days:
        return days
    spark = warehouse.spark
    days_by_month = [
        list(month_days)
        for _, month_days in groupby(days, lambda day: day.replace(day=1))
    ]
    time_spans = [
        (datetime.combine(m[0], time.min), datetime.combine(m[-1], time.max))
        for m in days_by_month
    ]
    affected_plays = (
        plays(events)
        .filter(overlaps(time_spans, "ts", "ts"))
        .withColumn("day", day_of("ts"))
        .join(
            broadcast(create_local_df(spark, zip(days), "day date")), "day", "left_semi"
        )
    )
    summary = (
        deduplicate_events(affected_plays, "day", "userid")
        .groupBy("day")
        .agg(count("*").alias("plays"), count_distinct("userid").alias("listeners"))
    )
    num_write_tasks = min(len(days), spark.sparkContext.defaultParallelism)
    partitions = {f"day={day}" for day in days}
    warehouse[DAILY_PLAYS].overwrite(
        summary.repartition(num_write_tasks, "day"), partitions
    )
    return days


def _deduplicate_users(users: DataFrame) -> DataFrame:
    # The batch number is the final tiebreaker, so reprocessing the latest play is a no-op.
    value_columns = (
        "first_name",
        "last_name",
        "gender",
        "level",
        "updated_batch",
        "last_ts",
    )
    return (
        users.groupBy("user_id")
        .agg(
            F.min(struct(descending_time_key("last_ts"), *value_columns)).alias(
                "winner"
            ),
            F.min("first_ts").alias("first_ts"),
            bool_or("ever_paid").alias("ever_paid"),
            F.min("inserted_batch").alias("inserted_batch"),
        )
        .select("*", *(f"winner.{column}" for column in value_columns))
        .drop("winner")
    )

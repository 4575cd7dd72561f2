"""Repair quarantined facts using other events from the same session and user."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from playmart.functions.times import timestamp_literal
from playmart.operators.events import SESSION_KEY
from playmart.operators.grouping import count_by
from playmart.operators.intervals import join_point_in_interval
from playmart.operators.joins import null_safe_join
from playmart.operators.rows import filter_non_null, project, union_all
from playmart.plans.history import build_level_periods, level_sightings
from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.storage.merging import append_new, read_time_spans, get_time_spans
from playmart.storage.scratch import materialize
from playmart.storage.table import Table
from playmart.storage.warehouse import Warehouse

_FACT_COLUMNS = [column for column in SONGPLAYS.columns if column != SONGPLAYS.identity]


def repair_facts(warehouse: Warehouse, events: DataFrame | None = None) -> DataFrame:
    """Fill missing users and levels in quarantined facts and load those that become valid.

    A missing user is inferred if exactly one session with the fact's session ID was active at its
    timestamp. A missing level comes from the user's subscription period. ``events`` defaults to the
    staged events. New facts are inserted and repaired entries removed from quarantine in a single
    commit, so a run is safe to interrupt. Entries that remain incomplete are unchanged.

    Returns each resulting fact with its count of quarantine ``entries`` and its ``outcome``:
    ``added``, ``already_stored`` or ``still_rejected``.
    """
    fact_table = warehouse[SONGPLAYS]
    events = warehouse[STAGING_EVENTS].read() if events is None else events
    quarantined = fact_table.quarantine().withColumn("entry", struct(*_FACT_COLUMNS))
    entries = quarantined.select("entry", *_FACT_COLUMNS).distinct()
    with_user = materialize(_fill_users_from_sessions(entries, events), "mended-users")
    repaired = _fill_levels_from_periods(with_user, events)

    stored_facts = SONGPLAYS.accepted(
        read_time_spans(fact_table, get_time_spans(with_user, "start_time"))
    )
    existing = null_safe_join(
        stored_facts,
        with_user.select("start_time").distinct(),
        ["start_time"],
        "left_semi",
    )
    existing = existing.select(*_FACT_COLUMNS, lit(True).alias("known")).distinct()
    outcome = (
        when(SONGPLAYS.is_rejected(), "still_rejected")
        .when(col("known"), "already_stored")
        .otherwise("added")
    )
    classified = null_safe_join(repaired, existing, _FACT_COLUMNS, "left").select(
        "entry", *_FACT_COLUMNS, outcome.alias("outcome")
    )
    classified = materialize(classified, "mended-facts")

    new_facts = classified.filter("outcome = 'added'").select(*_FACT_COLUMNS).distinct()
    incomplete = classified.filter("outcome = 'still_rejected'").select("entry")
    still_quarantined = null_safe_join(quarantined, incomplete, ["entry"], "left_semi")
    fact_table.overwrite(
        union_all([new_facts, still_quarantined]), fact_table.parts(rejected=True)
    )
    return count_by(classified, [*_FACT_COLUMNS, "outcome"], "entries")


def include_repaired_facts(
    fact_table: Table, removed: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Return the ``removed`` candidates plus stored facts repaired from their quarantine entries.

    Facts among the ``remaining`` candidates are not treated as repaired. If a fact to be deleted
    also represents a remaining entry, that entry is quarantined again for the next repair run.
    """
    entries = _get_quarantine_entries(removed)
    stored_facts = SONGPLAYS.accepted(
        read_time_spans(fact_table, get_time_spans(entries, "start_time"))
    )
    timestamp_matches = null_safe_join(
        stored_facts,
        entries.select("start_time").distinct(),
        ["start_time"],
        "left_semi",
    )
    entry_matches = null_safe_join(
        _with_candidate_entries(timestamp_matches), entries, ["entry"], "left_semi"
    )
    repaired = null_safe_join(
        entry_matches.select(*_FACT_COLUMNS), remaining, _FACT_COLUMNS, "left_anti"
    )
    facts_to_delete = materialize(
        removed.unionByName(repaired).distinct(), "withdrawn-facts"
    )
    source_entries = _with_candidate_entries(SONGPLAYS.accepted(facts_to_delete))
    append_new(
        fact_table,
        null_safe_join(
            _get_quarantine_entries(remaining), source_entries, ["entry"], "left_semi"
        ),
    )
    return facts_to_delete


def _get_quarantine_entries(candidates: DataFrame) -> DataFrame:
    return candidates.filter(SONGPLAYS.is_rejected()).withColumn(
        "entry", struct(*_FACT_COLUMNS)
    )


def _with_candidate_entries(facts: DataFrame) -> DataFrame:
    """Explode each fact into one row per quarantine ``entry`` it could have been repaired from."""

    def struct_with_nulls(*null_columns: str) -> Column:
        return struct(
            *(
                expr(f"string(NULL) AS {c}") if c in null_columns else c
                for c in _FACT_COLUMNS
            )
        )

    entries = array(
        struct_with_nulls("user_id"),
        struct_with_nulls("level"),
        struct_with_nulls("user_id", "level"),
    )
    return facts.select(*_FACT_COLUMNS, explode(entries).alias("entry"))


def _fill_users_from_sessions(entries: DataFrame, events: DataFrame) -> DataFrame:
    join_keys = ["session_id", "start_time"]
    lookup_keys = (
        filter_non_null(entries.filter("user_id IS NULL"), *join_keys)
        .select(*join_keys)
        .distinct()
    )
    column_mapping = {"sessionid": "session_id", "userid": "owner", "ts": "ts"}
    session_events = project(
        filter_non_null(events, *SESSION_KEY, "ts"), column_mapping
    )
    sessions = (
        null_safe_join(
            session_events,
            lookup_keys.select("session_id").distinct(),
            ["session_id"],
            "left_semi",
        )
        .groupBy("session_id", "owner")
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
    )
    inferred_users = (
        join_point_in_interval(
            lookup_keys,
            sessions,
            join_keys[:1],
            "start_time",
            "started",
            "ended",
            inclusive=True,
        )
        .groupBy(*join_keys)
        .agg(when(count("*") == 1, F.min("owner")).alias("owner"))
    )
    joined = null_safe_join(entries, inferred_users, join_keys, "left")
    return joined.withColumn("user_id", coalesce("user_id", "owner")).drop("owner")


def _fill_levels_from_periods(entries: DataFrame, events: DataFrame) -> DataFrame:
    join_keys = ["user_id", "start_time"]
    lookup_keys = (
        filter_non_null(entries.filter("level IS NULL"), *join_keys)
        .select(*join_keys)
        .distinct()
    )
    users = lookup_keys.select("user_id").distinct()
    periods = build_level_periods(
        null_safe_join(level_sightings(events), users, ["user_id"], "left_semi")
    )
    intervals = periods.withColumn(
        "until", coalesce("valid_to", timestamp_literal(datetime.max))
    )
    inferred_levels = (
        join_point_in_interval(
            lookup_keys,
            intervals,
            join_keys[:1],
            "start_time",
            "valid_from",
            "until",
            inclusive=True,
        )
        .filter("NOT start_time <=> valid_to")
        .select(*join_keys, col("level").alias("held"))
    )
    return null_safe_join(entries, inferred_levels, join_keys, "left").withColumn(
        "level", coalesce("level", "held")
    )

"""Reconcile rows that do not reach the star schema to detect silent data loss."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, concat_ws, expr, lit

from playmart.operators.grouping import count_by
from playmart.operators.joins import null_safe_join
from playmart.operators.rows import union_all
from playmart.plans.star import (
    MATCH_KEY,
    distinct_songs_with_match_key,
    events_with_match_key,
)
from playmart.storage.spec import TableSpec
from playmart.storage.warehouse import ALL_TABLES, Warehouse

# Possible load outcomes for a staged event. The first matching condition applies.
_OUTCOME_CONDITIONS = {
    "no_track": "artist IS NULL OR song IS NULL OR seconds IS NULL",
    "unmatched": "song_is_complete IS NULL",
    "incomplete_event": "NOT is_complete",
    "incomplete_song": "NOT song_is_complete",
    "in_facts": "true",
}


def count_event_outcomes(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count staged rows by log date and fact load outcome. Outcomes sum to ``staged_rows``."""
    is_complete = " AND ".join(
        f"{c} IS NOT NULL" for c in ("ts", "userid", "level", "sessionid")
    )
    flagged_events = events_with_match_key(events).withColumn(
        "is_complete", expr(is_complete)
    )
    track_counts = count_by(
        flagged_events, ["log_date", *MATCH_KEY, "is_complete"], "rows"
    )
    flagged_songs = songs.withColumn(
        "has_ids", expr("song_id IS NOT NULL AND artist_id IS NOT NULL")
    )
    catalog = (
        distinct_songs_with_match_key(flagged_songs, "has_ids")
        .groupBy(*MATCH_KEY)
        .agg(bool_or("has_ids").alias("song_is_complete"))
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in _OUTCOME_CONDITIONS.items()
    )
    return (
        null_safe_join(track_counts, catalog, MATCH_KEY, "left")
        .withColumn("fate", expr(f"CASE {cases} END"))
        .groupBy("log_date")
        .agg(
            F.sum("rows").alias("staged_rows"),
            *(
                expr(f"sum(if(fate = '{outcome}', rows, 0)) AS {outcome}")
                for outcome in _OUTCOME_CONDITIONS
            ),
        )
    )


def count_quarantine_causes(
    warehouse: Warehouse, specs: Iterable[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count quarantined rows by table and ``cause`` (a parse error or null required columns)."""
    cause_dfs = []
    for spec in specs:
        cause_exprs = [
            f"if({column} IS NULL, 'no {column}', NULL)" for column in spec.required
        ]
        cause_exprs += [
            column for column in ("reason", "bad_key") if column in spec.lineage
        ]
        cause = concat_ws(", ", *map(expr, cause_exprs)).alias("cause")
        table_name = lit(spec.name).alias("table_name")
        cause_dfs.append(warehouse[spec].quarantine().select(table_name, cause))
    return count_by(union_all(cause_dfs), ["table_name", "cause"], "row_count")

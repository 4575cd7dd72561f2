"""Roll back a date range of bad logs from staging and the star schema without a full rebuild."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from playmart.operators.events import plays
from playmart.operators.joins import null_safe_join
from playmart.plans.mending import include_repaired_facts
from playmart.plans.staging import record_loaded_files
from playmart.plans.star import (
    FACT_SOURCE_COLUMNS,
    USER_COLUMNS,
    StagedInputs,
    Star,
    StarRules,
)
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from playmart.session import run_in_parallel, create_local_df
from playmart.storage.merging import delete_matching, overlaps, get_time_spans
from playmart.storage.scratch import materialize
from playmart.storage.spec import TableSpec
from playmart.storage.warehouse import Warehouse

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint, "
    "rows_spared bigint, quarantined bigint"
)


def withdraw_days(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    rules: StarRules = StarRules(),
) -> DataFrame:
    """Delete the events logged in an inclusive date range and the rows derived only from them.

    Rows that can also be derived from a remaining event are retained, and facts keep their IDs.
    ``rules`` must match those used to load the star schema. Staging is updated last, so an
    interrupted run can be completed by rerunning it. The source files stay marked as loaded and are
    reloaded only if they change. Facts repaired from the range's quarantined rows are also deleted.

    Returns per-table row counts: before, removed, after, retained and quarantined.
    """
    if rules.one_per_key:
        raise ValueError(
            "one row per key cannot be kept by removing rows; load the star anew"
        )
    staging = warehouse[STAGING_EVENTS]
    songs = warehouse[STAGING_SONGS].read()
    partitions = {
        p
        for p in staging.folders()
        if str(start_date) <= p.partition("=")[2] <= str(end_date)
    }
    withdrawn = staging.read(partitions)
    remaining = staging.read(staging.folders() - partitions)
    # Only events with the same timestamp can produce the same fact or time dimension row.
    spans = get_time_spans(withdrawn, "ts")
    overlapping = remaining.filter(isnull("ts") | overlaps(spans, "ts", "ts"))

    def withdraw_from_table(
        spec: TableSpec, remaining_events: DataFrame, join_key: str
    ) -> tuple:
        table = warehouse[spec]
        related = null_safe_join(
            remaining_events,
            withdrawn.select(join_key).distinct(),
            [join_key],
            "left_semi",
        )
        related = materialize(related, "related")
        candidates = Star(StagedInputs(withdrawn, songs), rules).candidates(spec)
        to_retain = materialize(
            Star(StagedInputs(related, songs), rules).candidates(spec), "remaining"
        )
        flagged = null_safe_join(
            candidates,
            to_retain.withColumn("spared", lit(True)),
            candidates.columns,
            "left",
        )
        flagged = materialize(flagged, "withdrawn")
        rows_before = table.read().count()
        to_delete = flagged.filter("spared IS NULL").drop("spared")
        delete_matching(
            table,
            (
                include_repaired_facts(table, to_delete, to_retain)
                if spec is SONGPLAYS
                else to_delete
            ),
        )
        rows_after = table.read().count()
        stored = table.read()
        if join_key == "ts":
            stored = stored.filter(overlaps(spans, "start_time", "start_time"))
        rows_retained = null_safe_join(
            stored, flagged.filter("spared"), candidates.columns, "left_semi"
        ).count()
        rows_quarantined = (
            table.quarantine().select(*candidates.columns).distinct().count()
        )
        return (
            spec.name,
            rows_before,
            rows_before - rows_after,
            rows_after,
            rows_retained,
            rows_quarantined,
        )

    location_columns = ["location"] if rules.listener_location else []
    jobs = (
        (
            SONGPLAYS,
            overlapping.select("page", *FACT_SOURCE_COLUMNS, *location_columns),
            "ts",
        ),
        (USERS, plays(remaining).select("page", *USER_COLUMNS).distinct(), "userid"),
        (TIME, plays(overlapping).select("page", "ts"), "ts"),
    )
    report = run_in_parallel(
        warehouse.spark, [partial(withdraw_from_table, *job) for job in jobs]
    )
    rows_before = staging.read().count()
    if partitions:
        record_loaded_files(warehouse, STAGING_EVENTS)
        staging.overwrite(withdrawn.limit(0), partitions)
    rows_after = staging.read().count()
    report.insert(
        0,
        (
            staging.spec.name,
            rows_before,
            rows_before - rows_after,
            rows_after,
            None,
            None,
        ),
    )
    return create_local_df(warehouse.spark, report, _REPORT_SCHEMA)

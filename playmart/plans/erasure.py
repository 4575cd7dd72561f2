"""Erasure of closed accounts from tables and exports that contain personal data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, expr, regexp_replace

from playmart.operators.grouping import count_by
from playmart.operators.joins import null_safe_join
from playmart.operators.rows import filter_non_null
from playmart.plans.staging import record_loaded_files
from playmart.schemas import ACCOUNT_COLUMNS, CLOSED_ACCOUNTS, EXPORTS, STAGING_EVENTS
from playmart.session import run_in_parallel, create_local_df
from playmart.sources.landing import strip_scheme_and_host
from playmart.storage.spec import to_ddl
from playmart.storage.table import Table
from playmart.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


class ErasureIncompleteError(RuntimeError):
    """Raised when rows for a closed account remain after erasure."""


class ErasureResult(NamedTuple):
    """Per-table deletion counts and the folders left for a retention job to remove.

    ``pending`` lists unused folders from earlier runs that still contain closed accounts.
    """

    report: DataFrame
    pending: list[str]


def record_closed_accounts(warehouse: Warehouse) -> DataFrame:
    """Append new closures from staged events to the closed accounts table and return its rows.

    Erasure deletes the account closure events themselves. Without this table, an interrupted
    erasure could not be resumed, and a later load could reintroduce the accounts.
    """
    closed_table = warehouse[CLOSED_ACCOUNTS]
    closures = filter_non_null(
        warehouse[STAGING_EVENTS].read().filter("page = 'CloseAccount'"), "userid"
    )
    closed_table.append(
        closures.selectExpr("userid AS closed_id").subtract(closed_table.read())
    )
    return closed_table.read()


def erase_closed_account_rows(warehouse: Warehouse) -> ErasureResult:
    """Delete closed accounts' rows from every table and export with an account column.

    Quarantined and outdated rows are also deleted. Only affected parts are rewritten, and all other
    rows keep their IDs. Replaced files are removed if they were written through this ``warehouse``
    instance. Older ones are logged and returned as pending until they are removed.
    """
    closed = record_closed_accounts(warehouse)
    record_loaded_files(warehouse, STAGING_EVENTS)
    jobs = [
        partial(_erase_from_table, warehouse, table, column, closed)
        for table in warehouse.tables()
        for column in ACCOUNT_COLUMNS
        if column in table.spec.columns
    ]
    report = create_local_df(
        warehouse.spark,
        run_in_parallel(warehouse.spark, jobs),
        "table_name string, rows_before bigint, rows_deleted bigint, accounts_deleted bigint, "
        "rows_after bigint",
    )
    for export in map(warehouse.export, EXPORTS):
        if export.exists() and _find_folders_with_closed_accounts(closed, [export.uri]):
            export.replace(warehouse.without_closed_accounts(export.read()))
    if pending := _find_folders_with_closed_accounts(
        closed, warehouse.unused_folders()
    ):
        _log.warning(
            "closed accounts remain until these are removed: %s", " ".join(pending)
        )
    return ErasureResult(report, pending)


def _erase_from_table(
    warehouse: Warehouse, table: Table, column: str, closed: DataFrame
) -> tuple:
    before = after = _collect_erasure_stats(table, column, closed)
    if before.parts:
        table.revise(set(before.parts), warehouse.without_closed_accounts)
        after = _collect_erasure_stats(table, column, closed)
    if after.parts:
        raise ErasureIncompleteError(f"{table.spec.name} still holds closed accounts")
    table.purge()
    return table.spec.name, before.stored, before.closed, before.accounts, after.stored


def _collect_erasure_stats(table: Table, column: str, closed: DataFrame) -> Row:
    """Count readable rows, closed-account rows and closed accounts, and list parts to rewrite."""
    return (
        count_by(table.inventory(), [column, "_part", "_readable"], "rows")
        .join(closed, expr(f"{column} = closed_id"), "left")
        .selectExpr(
            "coalesce(sum(rows) FILTER (WHERE _readable), 0) AS stored",
            "coalesce(sum(rows) FILTER (WHERE _readable AND closed_id IS NOT NULL), 0) AS closed",
            "count(DISTINCT if(_readable, closed_id, NULL)) AS accounts",
            "collect_set(if(closed_id IS NULL, NULL, _part)) AS parts",
        )
        .first()
    )


def _find_folders_with_closed_accounts(
    closed: DataFrame, folders: Sequence[str]
) -> list[str]:
    """Return the folders whose Parquet files contain a closed account ID."""
    if not folders:
        return []
    reader = closed.sparkSession.read.schema(
        to_ddl(dict.fromkeys(ACCOUNT_COLUMNS, "string"))
    )
    df = reader.parquet(*folders, recursiveFileLookup=True).select(
        coalesce(*ACCOUNT_COLUMNS).alias("closed_id"),
        regexp_replace("_metadata.file_path", "[^/]*$", "").alias("place"),
    )
    matched_dirs = (
        null_safe_join(df, closed, ["closed_id"], "left_semi")
        .select("place")
        .distinct()
    )
    paths = [
        strip_scheme_and_host(row.place, escaped=True) for row in matched_dirs.collect()
    ]
    return [
        f
        for f in folders
        if any(path.startswith(f"{strip_scheme_and_host(f)}/") for path in paths)
    ]

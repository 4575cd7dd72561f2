"""Load the star schema from staging tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from typing import Literal

from playmart.plans.staging import stage
from playmart.plans.star import StagedInputs, Star, StarRules
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TIME
from playmart.session import running
from playmart.storage.spec import TableSpec
from playmart.storage.splits import estimate_task_count
from playmart.storage.table import Batch, Draft, Table
from playmart.storage.warehouse import Warehouse

Mode = Literal["append", "overwrite"]


@dataclass(frozen=True)
class KeyLayout:
    """Storage layout that range-partitions every table by its key.

    If ``slices`` is nonzero, facts and users are bucketed by user into that many buckets. By default,
    a new star schema is partitioned by month instead, which suits time-range reads and loads.
    """

    slices: int = 0


class RequiredColumnError(ValueError):
    """Raised when a strict load finds nulls in a table's required columns.

    Attributes:
        table: The table that failed validation. Earlier tables are loaded; later ones are unchanged.
        checked: Validation results for every table in the load, keyed by table name.
    """

    def __init__(self, table: str, drafts: Mapping[str, Draft]):
        null_summary = ", ".join(
            f"{count} in {column}" for column, count in drafts[table].nulls.items()
        )
        super().__init__(
            f"{table} was not loaded because of nulls in required columns: {null_summary}"
        )
        self.table = table
        self.checked = drafts


def build_star_from_staging(
    warehouse: Warehouse, rules: StarRules = StarRules()
) -> Star:
    """Build the star schema from the warehouse's staging tables."""
    return Star(
        StagedInputs(warehouse[STAGING_EVENTS].read(), warehouse[STAGING_SONGS].read()),
        rules,
    )


def load_star(
    warehouse: Warehouse,
    star: Star | None = None,
    *,
    mode: Mode = "append",
    strict: bool = False,
    tables: Sequence[TableSpec] = STAR_TABLES,
    load_id: str | None = None,
    layout: KeyLayout | None = None,
) -> dict[str, Draft]:
    """Write the star schema tables and return the write results, keyed by table name.

    Tables are validated and written as uncommitted drafts in parallel, then committed in order,
    each atomically. An error is raised only after the tables preceding the failed one are committed.

    Args:
        warehouse: The target warehouse. Missing tables are created.
        star: The data to load. By default, it is built from the warehouse's staging tables.
        mode: Write mode. ``append`` does not deduplicate against existing rows, but keeps fact IDs
            unique.
        strict: Fail on the first table with a null in a required column instead of quarantining
            the invalid rows.
        tables: The tables to load.
        load_id: An identifier that makes the load resumable. Reruns with the same ID skip committed
            tables, and each table records the run that committed it.
        layout: The storage layout for this and future loads. Defaults to the existing layout.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode: {mode}")
    star = star or build_star_from_staging(warehouse)
    if layout:
        warehouse.lay_out_star(layout.slices)
    warehouse.create_tables(STAR_TABLES)
    committed_runs = get_committed_runs(warehouse, load_id) if load_id else {}
    batch = (
        Batch(load_id, 1 + max(committed_runs.values(), default=0)) if load_id else None
    )
    pending = {
        spec.name: warehouse[spec] for spec in tables if spec.name not in committed_runs
    }

    with running(
        warehouse.spark, [partial(_draft, t, star) for t in pending.values()]
    ) as futures:
        draft_futures = dict(zip(pending, futures))
        try:
            for name, future in draft_futures.items():
                table, draft = pending[name], future.result()
                if strict and draft.rejected:
                    raise RequiredColumnError(
                        name, _await_successful_drafts(draft_futures)
                    )
                partitions_to_replace = table.folders() if mode == "overwrite" else ()
                pending.pop(name).publish(
                    draft, replacing=partitions_to_replace, batch=batch
                )
        finally:
            for uncommitted in _await_successful_drafts(
                {name: draft_futures[name] for name in pending}
            ).values():
                uncommitted.folder.discard()
    return _await_successful_drafts(draft_futures)


def get_committed_runs(warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """Map each table committed under ``load_id`` to the 1-based run number that committed it."""
    runs = {spec.name: warehouse[spec].last_batch(load_id) for spec in STAR_TABLES}
    return {name: run for name, run in runs.items() if run is not None}


def run_etl(
    warehouse: Warehouse,
    log_dir: str,
    song_dir: str,
    *,
    prefixes: int | None = None,
    rules: StarRules = StarRules(),
    mode: Mode = "append",
    strict: bool = False,
    load_id: str | None = None,
    layout: KeyLayout | None = None,
) -> None:
    """Run the full ETL: create the tables, stage both sources and load the star schema."""
    warehouse.create_tables()
    stage(
        warehouse, log_dir, song_dir, prefixes=prefixes, strict=strict, load_id=load_id
    )
    star = build_star_from_staging(warehouse, rules)
    load_star(warehouse, star, mode=mode, strict=strict, load_id=load_id, layout=layout)


def _draft(table: Table, star: Star) -> Draft:
    spec = table.spec
    # The event count is an upper bound on the number of rows in the time dimension.
    num_partitions = (
        estimate_task_count(star.staged.events)
        if spec.ranged and spec.name == TIME.name
        else None
    )
    return table.draft(star.candidates(spec), num_partitions)


def _await_successful_drafts(
    draft_futures: Mapping[str, Future[Draft]],
) -> dict[str, Draft]:
    """Wait for all draft writes and return those that succeeded."""
    return {
        name: future.result()
        for name, future in draft_futures.items()
        if not future.exception()
    }

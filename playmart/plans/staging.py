"""Load JSON files from the landing zone into the staging tables.

Loads append without deduplicating. Bad records are quarantined with their source file, raw text
and rejection reason; with ``strict``, they fail the load instead. A load returns the committed
draft, or None if its ``load_id`` has already been committed. Loads with an id skip previously
loaded files, so the daily run can point at the same folders every day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from playmart.operators.joins import null_safe_join
from playmart.operators.rows import filter_non_null
from playmart.schemas import LOADED_FILES, STAGING_EVENTS, STAGING_SONGS
from playmart.session import run_in_parallel, create_local_df
from playmart.sources import landing
from playmart.sources.mapping import EVENT_KEYS, SONG_KEYS, KeyMapping
from playmart.sources.records import parse_events, parse_songs
from playmart.storage.merging import (
    rebalance_by_partition,
    rebalance_if_fragmented,
    compact_recent_parts,
    get_affected_partitions,
)
from playmart.storage.scratch import materialize
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch, Draft, Table
from playmart.storage.warehouse import Warehouse

# Approximate upper bound on the files to reprocess after an interrupted folder load.
FILES_PER_COMMIT = 1_000_000

_PROCESSED_FOLDERS_KEY = "decided_song_folders"


class BadRecordsError(ValueError):
    """Raised when a strict load finds bad records. Nothing is loaded."""


class _FolderOutcome(NamedTuple):
    run: int
    files: int
    bad_files: int


def load_logs(
    warehouse: Warehouse,
    folder: str,
    *,
    keys: KeyMapping = EVENT_KEYS,
    strict: bool = False,
    load_id: str | None = None,
) -> Draft | None:
    """Append all log files under ``folder`` to ``staging_events``.

    With a ``load_id``, a file redelivered with a different size (for example, one that was still
    being written) adds only the records not already staged from that file.
    """
    spark = warehouse.spark
    table = warehouse[STAGING_EVENTS]
    loaded_files = record_loaded_files(warehouse, STAGING_EVENTS) if load_id else None
    records = parse_events(landing.read_log_lines(spark, folder, loaded_files), keys)
    if (
        not load_id
        or (
            changed_files := landing.find_changed_log_files(spark, folder, loaded_files)
        ).isEmpty()
    ):
        return _load_records(table, records, strict, load_id)
    if draft := _load_records(
        table, _exclude_staged_records(table, records, changed_files), strict, load_id
    ):
        # Record the files explicitly, as one with no new rows would otherwise miss the manifest.
        warehouse[LOADED_FILES[table.spec.name]].append(
            records.select("delivery").distinct()
        )
    return draft


def load_songs(
    warehouse: Warehouse,
    folder: str,
    *,
    prefixes: int | None = None,
    keys: KeyMapping = SONG_KEYS,
    strict: bool = False,
    load_id: str | None = None,
) -> Draft | None:
    """Append the song files under ``folder`` to ``staging_songs``.

    ``prefixes`` limits the load to the first N three-letter prefixes, starting at ``A/A/A``.
    Pass 0 to read all prefixes.
    """
    selected_prefixes = None if prefixes is None else landing.first_prefixes(prefixes)
    loaded_files = record_loaded_files(warehouse, STAGING_SONGS) if load_id else None
    files = landing.read_song_files(
        warehouse.spark, folder, selected_prefixes, loaded_files
    )
    return _load_records(
        warehouse[STAGING_SONGS], parse_songs(files, keys), strict, load_id
    )


def record_loaded_files(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Update a staging table's manifest of loaded files from its new rows and return it.

    The manifest is derived only from committed rows, so an interruption cannot leave a file listed
    but not loaded. Call this before deleting staged rows, or a file whose rows are all deleted
    would be reloaded.
    """
    table = warehouse[spec]
    manifest = warehouse[LOADED_FILES[spec.name]]
    if table.folders():
        new_rows = filter_non_null(
            table.read_since(manifest.last_batch(spec.name) or 0), "delivery"
        )
        manifest.append(
            new_rows.select("delivery").distinct(), Batch(spec.name, table.version())
        )
        compact_recent_parts(manifest)
    return manifest.read()


def stage(
    warehouse: Warehouse,
    log_folder: str,
    song_folder: str,
    *,
    prefixes: int | None = None,
    event_keys: KeyMapping = EVENT_KEYS,
    song_keys: KeyMapping = SONG_KEYS,
    strict: bool = False,
    load_id: str | None = None,
) -> dict[str, Draft | None]:
    """Load logs and songs in parallel, each atomically, and return the drafts by table name."""
    options = {"strict": strict, "load_id": load_id}
    logs_draft, songs_draft = run_in_parallel(
        warehouse.spark,
        [
            lambda: load_logs(warehouse, log_folder, keys=event_keys, **options),
            lambda: load_songs(
                warehouse, song_folder, prefixes=prefixes, keys=song_keys, **options
            ),
        ],
    )
    return {STAGING_EVENTS.name: logs_draft, STAGING_SONGS.name: songs_draft}


def import_staged(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append already typed and cleaned rows, such as another warehouse's staging data."""
    batch = Batch(load_id, 1) if load_id else None
    events_table = warehouse[STAGING_EVENTS]
    run_in_parallel(
        warehouse.spark,
        [
            lambda: events_table.append(
                rebalance_if_fragmented(events_table, events), batch
            ),
            lambda: warehouse[STAGING_SONGS].append(songs, batch),
        ],
    )


def load_song_folders(
    warehouse: Warehouse,
    folder: str,
    *,
    stop_after: str = landing.ALL_PREFIXES[-1],
    run: int | None = None,
    retry_failed: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
) -> None:
    """Load each unprocessed prefix atomically. A single bad file fails its entire prefix.

    Prefixes are processed alphabetically, many per Spark job. Rows and outcomes are committed
    together, so an interrupted run can resume without skipping or repeating a prefix.
    Outcomes are tagged with ``run``, which defaults to the last recorded run number plus one.
    After fixing the bad files, set ``retry_failed`` to retry their prefixes.
    """
    table = warehouse[STAGING_SONGS]
    outcomes = _get_folder_outcomes(table)
    run = run or 1 + max((outcome.run for outcome in outcomes.values()), default=0)
    processed = {
        prefix
        for prefix, outcome in outcomes.items()
        if not (retry_failed and outcome.bad_files)
    }
    pending = [
        p for p in landing.ALL_PREFIXES if p <= stop_after and p not in processed
    ]
    file_counts = landing.count_files(warehouse.spark, folder, pending)
    for prefixes in _batch_prefixes(pending, file_counts, files_per_commit):
        draft, bad_file_counts = _draft_valid_folders(table, folder, prefixes)
        for prefix in file_counts.keys() & set(prefixes):
            outcomes[prefix] = _FolderOutcome(
                run, file_counts[prefix], bad_file_counts.get(prefix, 0)
            )
        table.publish(draft, notes={_PROCESSED_FOLDERS_KEY: dict(outcomes)})


def song_folder_report(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return the ``load_song_folders`` outcome and loaded row count for each prefix."""
    table = warehouse[STAGING_SONGS]
    outcomes = create_local_df(
        warehouse.spark,
        [
            (prefix, "failed" if outcome.bad_files else "loaded", *outcome)
            for prefix, outcome in _get_folder_outcomes(table).items()
        ],
        "prefix string, status string, run int, files bigint, bad_files bigint",
    )
    prefix = landing.extract_prefix(warehouse.spark, folder).alias("prefix")
    row_counts = (
        table.read(lineage=True).groupBy(prefix).agg(count("*").alias("loaded_rows"))
    )
    return outcomes.join(row_counts, "prefix", "left").fillna(0, "loaded_rows")


def _load_records(
    table: Table, records: DataFrame, strict: bool, load_id: str | None
) -> Draft | None:
    batch = Batch(load_id, 1) if load_id else None
    if table.has_taken(batch):
        return None
    draft = table.draft(records)
    if strict and draft.rejected:
        draft.folder.discard()
        bad_record = (
            records.filter(table.spec.is_rejected())
            .select("file_path", "reason")
            .first()
        )
        raise BadRecordsError(
            f"{draft.rejected} bad record(s) for {table.spec.name}, "
            f"such as a {bad_record.reason} one in {bad_record.file_path}"
        )
    table.publish(draft, batch=batch)
    return draft


def _exclude_staged_records(
    table: Table, records: DataFrame, changed_files: DataFrame
) -> DataFrame:
    """Remove one matching record for each row stored by an earlier delivery of the same file."""
    existing = table.read_with_quarantine(get_affected_partitions(table, records))
    already_staged = null_safe_join(
        existing.withColumnRenamed("delivery", "earlier"), changed_files, ["earlier"]
    )
    return rebalance_by_partition(
        table, records.exceptAll(already_staged.select(*records.columns))
    )


def _get_folder_outcomes(table: Table) -> dict[str, _FolderOutcome]:
    raw_outcomes = table.notes().get(_PROCESSED_FOLDERS_KEY, {})
    return {
        prefix: _FolderOutcome(*outcome) for prefix, outcome in raw_outcomes.items()
    }


def _batch_prefixes(
    prefixes: Sequence[str], file_counts: Mapping[str, int], batch_size: int
) -> list[list[str]]:
    """Group prefixes into batches of about ``batch_size`` files, dropping the last if it has none."""
    batches, files_in_batch = [[]], 0
    for prefix in prefixes:
        if files_in_batch >= batch_size:
            batches.append([])
            files_in_batch = 0
        batches[-1].append(prefix)
        files_in_batch += file_counts.get(prefix, 0)
    return batches if files_in_batch else batches[:-1]


def _draft_valid_folders(
    table: Table, folder: str, prefixes: Sequence[str]
) -> tuple[Draft, dict[str, int]]:
    """Return a draft of valid prefixes and quarantined files, plus bad file counts per prefix."""
    spark = table.spark
    parsed = parse_songs(landing.read_song_files(spark, folder, prefixes))
    records = materialize(
        parsed.withColumn("prefix", landing.extract_prefix(spark, folder)), "songs"
    )
    is_rejected = table.spec.is_rejected()
    bad_file_counts = dict(
        records.filter(is_rejected).groupBy("prefix").count().collect()
    )
    in_failed_prefix = expr(
        f"prefix IN ({', '.join(map(repr, ['', *bad_file_counts]))})"
    )
    return table.draft(records.filter(is_rejected | ~in_failed_prefix)), bad_file_counts

"""Tests for atomic table commits and session-configured scratch storage."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, raise_error

from playmart.session import create_local_df
from playmart.storage.merging import (
    MAX_PARTS,
    append_new,
    compact,
    delete_matching,
    read_time_spans,
    get_time_spans,
    upsert,
)
from playmart.storage.scratch import IterationCheckpoint, create_scratch_folder
from playmart.storage.spec import TableSpec
from playmart.storage.table import Batch
from playmart.storage.warehouse import Warehouse
from tests.support import to_sorted_rows

NOTES = TableSpec(
    "notes",
    {"id": "bigint", "ts": "timestamp_ntz", "text": "string"},
    required=("ts",),
    identity="id",
).by_month_of("ts")

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 5) for month in (1, 2, 3))


@pytest.fixture
def table(warehouse):
    return warehouse[NOTES]


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_df(spark, rows, "ts timestamp_ntz, text string")


def texts(df):
    return [text for (text,) in to_sorted_rows(df, "text")]


def test_append_applies_declared_column_order_and_types(spark, table):
    table.append(create_local_df(spark, [(7, "2025-01-05")], "text int, ts string"))
    assert table.read().dtypes == list(NOTES.columns.items())
    assert to_sorted_rows(table.read(), "ts", "text") == [(JANUARY, "7")]


def test_draft_rows_and_quarantine_are_visible_only_after_publish(table, notes):
    draft = table.draft(notes((JANUARY, "good"), (None, "undated")))
    assert (draft.rows, draft.rejected, draft.nulls) == (1, 1, {"ts": 1})
    assert not table.exists() and table.read_with_quarantine().count() == 0
    table.publish(draft)
    assert (texts(table.read()), texts(table.quarantine())) == (["good"], ["undated"])


def test_failed_overwrite_leaves_table_unchanged(table, notes):
    table.append(notes((JANUARY, "kept")))
    failing_df = (
        notes((JANUARY, "x"))
        .repartition(2)
        .withColumn("text", raise_error("lost disk"))
    )
    with pytest.raises(Exception, match="lost disk"):
        table.overwrite(failing_df)
    assert texts(table.read()) == ["kept"]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "localtimestamp() AS ts", "string(id) AS text"
    )
    draft = table.draft(df.mapInArrow(fail_once, df.schema))
    table.publish(draft)
    counts = table.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT text)"
    )
    assert (draft.rows, *counts.first()) == (50_000,) * 4


def test_reader_keeps_snapshot_during_self_overwrite(table, notes):
    table.append(notes((JANUARY, "old")))
    snapshot = table.read()
    table.overwrite(snapshot.withColumn("text", lit("new")))
    assert (texts(snapshot), texts(table.read())) == (["old"], ["new"])


def test_conflicting_commit_is_rejected(table, notes):
    first, second = (table.draft(notes((JANUARY, text))) for text in "ab")
    table.publish(first)
    with pytest.raises(RuntimeError, match="changed"):
        table.publish(second)
    assert table.unused_folders() == [second.folder.uri]


def test_write_with_mismatched_table_spec_is_rejected(warehouse, table, notes):
    table.create()
    with pytest.raises(ValueError, match="another table"):
        warehouse[replace(NOTES, folders={})].append(notes((JANUARY, "a")))


def test_batch_append_is_idempotent_per_source(table, notes):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        table.append(notes((JANUARY, f"{batch.source}{batch.number}")), batch)
    assert texts(table.read()) == ["a0", "a1", "b0"]
    assert texts(table.read_last_batch("b")) == ["b0"]
    assert len(set(to_sorted_rows(table.read(), "id"))) == 3


def test_partition_overwrite_preserves_other_partitions(warehouse, table, notes):
    table.append(notes((JANUARY, "a"), (FEBRUARY, "b"), (MARCH, "c")))
    january_files = table.read({"period=202501"}).inputFiles()
    table.overwrite(notes((FEBRUARY, "B")), {"period=202502", "period=202503"})
    assert texts(table.read()) == ["B", "a"]
    assert table.read({"period=202501"}).inputFiles() == january_files
    unused = [Path(folder).name for folder in warehouse.unused_folders()]
    assert unused == ["period=202502", "period=202503"]


def test_drop_clears_rows_and_batch_history_but_keeps_files(table, notes):
    table.append(notes((JANUARY, "a")), Batch("a", 0))
    snapshot = table.read()
    table.drop()
    assert not table.exists() and not table.has_taken(Batch("a", 0))
    assert (texts(table.read()), texts(snapshot)) == ([], ["a"])
    assert len(table.unused_folders()) == 1


def test_append_new_deduplicates_with_null_safe_equality(table, notes):
    df = notes((JANUARY, None), (JANUARY, None), (JANUARY, ""), (None, "undated"))
    append_new(table, df)
    append_new(table, df.union(notes((MARCH, None))))
    assert to_sorted_rows(table.read(), "ts", "text") == [
        (JANUARY, None),
        (JANUARY, ""),
        (MARCH, None),
    ]
    assert texts(table.quarantine()) == ["undated"]


def test_outlier_date_does_not_prevent_partition_pruning(table, notes):
    table.append(notes((JANUARY, "a"), (FEBRUARY, "b"), (MARCH, "c")))
    pruned_df = read_time_spans(
        table, get_time_spans(notes((datetime.min, "x"), (MARCH, "y")), "ts")
    )
    assert [Path(file).parent.name for file in pruned_df.inputFiles()] == [
        "period=202503"
    ]


def test_compaction_preserves_rows_ids_quarantine_and_last_batch(table, notes):
    table.append(notes((JANUARY, "a"), (FEBRUARY, "b"), (None, "undated")))
    table.append(notes((JANUARY, "c")), Batch("stream", 0))
    before = to_sorted_rows(table.read_with_quarantine())
    february = table.read({"period=202502"})
    compact(table)
    assert to_sorted_rows(table.read_with_quarantine()) == before
    assert len(table.read({"period=202501"}).inputFiles()) == 1
    assert table.read({"period=202502"}).inputFiles() == february.inputFiles()
    assert texts(table.read_last_batch("stream")) == ["c"]


def test_commits_from_another_session_are_visible(warehouse, table, notes):
    table.create()
    other_table = Warehouse(warehouse.spark.newSession(), warehouse.location)[NOTES]
    for batch_id, text in enumerate("ab"):
        other_table.append(notes((JANUARY, text)), Batch("stream", batch_id))
    assert (texts(table.read()), texts(table.read_last_batch("stream"))) == (
        ["a", "b"],
        ["b"],
    )


def test_delete_removes_rows_from_batch_and_preserves_other_parts(table, notes):
    table.append(notes((JANUARY, "a")), Batch("first", 1))
    original_files = table.read().inputFiles()
    table.append(notes((JANUARY, "b"), (JANUARY, None)), Batch("second", 1))
    delete_matching(table, notes((JANUARY, None)))
    table.purge()
    assert [texts(table.read_last_batch(source)) for source in ("first", "second")] == [
        ["a"],
        ["b"],
    ]
    assert (
        set(original_files) < set(table.read().inputFiles())
        and table.unused_folders() == []
    )


def test_purge_keeps_files_written_by_another_run(warehouse, table, notes):
    table.append(notes((JANUARY, "a")))
    reopened = Warehouse(warehouse.spark, warehouse.location)[NOTES]
    reopened.overwrite(notes((JANUARY, "b")))
    reopened.purge()
    assert len(reopened.unused_folders()) == 1


def test_append_advances_next_id_by_largest_task_row_count(spark, table):
    df = spark.range(0, 400, 1, 40).selectExpr("localtimestamp() AS ts", "'x' AS text")
    for expected_next_id in (10, 20):
        table.publish(draft := table.draft(df))
        assert draft.next_id == expected_next_id
    assert table.read().select("id").distinct().count() == 800


def test_upserts_keep_latest_rows_and_limit_parts_without_rewriting_large_part(
    spark, warehouse
):
    spec = TableSpec("values", {"key": "bigint", "value": "string"}).for_upserts()
    table = warehouse[spec]
    expected = {key: f"{key}" for key in range(50_000)}
    table.append(spark.range(50_000).selectExpr("id AS key", "id AS value"))
    (large_part,) = table.parts()
    for i in range(MAX_PARTS + 3):
        changes = create_local_df(spark, [(i % 5, f"v{i}")], "key bigint, value string")
        upsert(table, changes, lambda existing: changes)
        expected[i % 5] = f"v{i}"
        assert len(table.parts()) <= MAX_PARTS and large_part in table.parts()
    reopened = Warehouse(spark, warehouse.location)[spec]
    assert reopened.version() == table.version()
    assert to_sorted_rows(reopened.read()) == sorted(expected.items())
    compact(table)
    assert table.inventory().count() == len(expected)


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("test")
    first, _ = checkpoint.save(spark.range(3), rows=count("*"))
    files = [Path(file.removeprefix("file://")) for file in first.inputFiles()]
    assert all(file.exists() for file in files)
    second, metrics = checkpoint.save(first.filter("id > 0"), total=F.sum("id"))
    assert (second.count(), metrics) == (2, {"total": 3})
    assert not any(file.exists() for file in files)


def test_scratch_folder_uses_session_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in create_scratch_folder(spark, "test").uri
    )


def test_local_scratch_falls_back_to_temp_dir_without_modifying_session(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", None)
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf={})
    assert tempfile.gettempdir() in create_scratch_folder(session, "test").uri


def test_cluster_scratch_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")

"""Tests that streaming results are unaffected by out-of-order events and mid-batch crashes."""

from __future__ import annotations

import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from playmart.plans.incremental import CURRENT_USERS
from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.sources.dataset import Dataset
from playmart.sources.landing import stream_log_lines
from playmart.storage.merging import MAX_PARTS
from playmart.storage.spec import TableSpec
from playmart.streaming.feedback import PLAY_FEEDBACK, follow_feedback
from playmart.streaming.hourly import HOURLY_PLAYS, follow_hourly_plays
from playmart.streaming.loads import follow_facts, follow_log_files, follow_users
from playmart.streaming.runner import start
from playmart.streaming.spells import LISTENING_SPELLS, follow_spells
from playmart.streaming.trending import TRENDING_ARTISTS, follow_trending_artists
from tests.support import (
    assert_same_rows,
    failing_commit,
    to_sorted_rows,
    run_reference_query,
    write_files,
)

# Reference query name -> (streaming job, output table).
JOBS = {
    "facts": (follow_facts, SONGPLAYS),
    "stream_users_upsert": (follow_users, CURRENT_USERS),
    "stream_hourly_plays": (follow_hourly_plays, HOURLY_PLAYS),
    "stream_trending_artists": (follow_trending_artists, TRENDING_ARTISTS),
    "stream_listening_sessions": (follow_spells, LISTENING_SPELLS),
    "stream_play_feedback": (follow_feedback, PLAY_FEEDBACK),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_events_and_crash_between_commits(
    spark, warehouse, awkward, tmp_path, name
):
    job, output_spec = JOBS[name]
    data = Dataset(spark, awkward)
    input_dir = tmp_path / "inbox"
    if job is follow_facts:
        job = partial(job, songs=data.songs)
    events = pq.read_table(f"{awkward}/staging_events.parquet")
    order = random.Random(0).sample(range(len(events)), len(events))
    input_dir.mkdir()
    stream = spark.readStream.schema(data.events.schema).parquet(str(input_dir))

    pq.write_table(events.take(order[::2]), input_dir / "first.parquet")
    job(warehouse, stream).awaitTermination()
    pq.write_table(events.take(order[1::2]), input_dir / "second.parquet")
    with failing_commit(output_spec):
        job(warehouse, stream).awaitTermination()
    job(warehouse, stream).awaitTermination()

    expected = run_reference_query(awkward, name)
    assert_same_rows(
        warehouse[output_spec].read().select(*expected.column_names), expected
    )


def test_log_files_are_staged_exactly_once_despite_crash_after_commit(
    spark, warehouse, tmp_path
):
    # The truncated line is synthetic test data.
    log_dir = write_files(
        tmp_path / "logs", {"03/a.json": '{"page": "a"}\n{"page": "a"}\n{"pa'}
    )
    lines = stream_log_lines(spark, log_dir, files_per_batch=1)
    with failing_commit(STAGING_EVENTS, after=True):
        follow_log_files(warehouse, lines).awaitTermination()
    write_files(
        tmp_path / "logs",
        {"04/b.json": '{"page": "b"}', "01/old.json": '{"page": "old"}'},
    )
    os.utime(tmp_path / "logs" / "01" / "old.json", (1, 1))
    follow_log_files(warehouse, lines).awaitTermination()

    assert to_sorted_rows(warehouse[STAGING_EVENTS].read(), "page") == [
        ("a",),
        ("a",),
        ("b",),
        ("old",),
    ]
    assert to_sorted_rows(warehouse[STAGING_EVENTS].quarantine(), "raw") == [('{"pa',)]


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    log_dir = write_files(tmp_path / "logs", {"03/a.json": '{"page": "a"}'})
    query = follow_log_files(
        warehouse, stream_log_lines(spark, log_dir), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"b.json": '{"page": "b"}'})
        (tmp_path / "b.json").rename(tmp_path / "logs" / "03" / "b.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(warehouse[STAGING_EVENTS].read(), "page") == [("a",), ("b",)]


def test_long_running_stream_reads_each_batch_once_and_limits_part_count(
    spark, warehouse, tmp_path
):
    table = warehouse[TableSpec("lines", {"raw": "string"})]
    num_files = MAX_PARTS + 2
    log_dir = write_files(
        tmp_path / "logs", {f"{n}.json": str(n) for n in range(num_files)}
    )

    def append_batch(batch_df, batch):
        assert batch_df.is_cached
        table.append(batch_df, batch)

    start(
        warehouse, "lines", stream_log_lines(spark, log_dir, 1), append_batch
    ).awaitTermination()
    assert table.read().distinct().count() == table.read().count() == num_files
    assert len(table.parts()) <= MAX_PARTS

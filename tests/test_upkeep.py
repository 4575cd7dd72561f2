"""Tests for incremental jobs with late-arriving events, replays and commit failures."""

from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from playmart.analytics.estimates import (
    DAILY_LISTENERS,
    merge_daily_listeners,
    estimate_listeners_by_period,
)
from playmart.cli import main
from playmart.plans import incremental
from playmart.plans.erasure import erase_closed_account_rows
from playmart.plans.export import export_plays
from playmart.plans.history import (
    LEVEL_HISTORY,
    LEVEL_OBSERVATIONS,
    update_level_history,
)
from playmart.plans.incremental import CURRENT_SONGS, CURRENT_USERS, DAILY_PLAYS
from playmart.plans.loading import KeyLayout, load_star
from playmart.plans.mending import repair_facts
from playmart.plans.staging import import_staged, stage
from playmart.plans.withdrawal import withdraw_days
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, TIME, USERS
from playmart.sources.landing import strip_scheme_and_host
from playmart.storage.warehouse import Warehouse
from tests.support import (
    at,
    event,
    create_events_df,
    failing_commit,
    to_sorted_rows,
    song,
    create_songs_df,
    write_files,
)

SECONDS_PER_DAY = 86_400

parametrize_layouts = pytest.mark.parametrize(
    "layout", [None, KeyLayout(3)], ids=["months", "slices"]
)


def test_replay_and_backfill_preserve_existing_facts(spark, warehouse):
    events_df = create_events_df(
        spark, [event(), event(userid=None), event(song="Beta")]
    )
    songs_df = create_songs_df(spark, [song()])
    fact_table = warehouse[SONGPLAYS]
    incremental.add_facts(warehouse, events_df, songs_df)
    existing_rows = to_sorted_rows(fact_table.read())

    new_songs_df = create_songs_df(spark, [song(), song(song_id="SO2", title="Beta")])
    for _ in range(2):
        incremental.add_facts(warehouse, events_df, new_songs_df)
        assert to_sorted_rows(fact_table.read())[:1] == existing_rows
        assert to_sorted_rows(fact_table.read(), "song_id") == [("SO1",), ("SO2",)]
        assert fact_table.quarantine().count() == 1


def test_merge_users_is_atomic_and_late_events_preserve_newer_attributes(
    spark, warehouse
):
    users_table = warehouse[CURRENT_USERS]
    initial_df = create_events_df(
        spark, [event(userid=str(n), ts=at(10)) for n in range(40)]
    )
    late_df = create_events_df(spark, [event(ts=at(5), level="paid", lastname="Old")])
    incremental.merge_users(warehouse, initial_df, 1)
    rows_before = to_sorted_rows(users_table.read())
    files_before = set(users_table.read().inputFiles())
    with failing_commit(CURRENT_USERS):
        incremental.merge_users(warehouse, late_df, 2)
    assert to_sorted_rows(users_table.read()) == rows_before

    incremental.merge_users(warehouse, late_df, 2)
    changed_rows = set(to_sorted_rows(users_table.read())) - set(rows_before)
    assert changed_rows == {("1", "Una", "One", "F", "free", at(5), at(10), True, 1, 1)}
    assert files_before < set(users_table.read().inputFiles())


def test_incremental_batch_writes_rows_only_for_affected_keys(spark, warehouse):
    for batch_id, keys in enumerate((range(1000), range(0, 1000, 100))):
        events_df = create_events_df(
            spark, [event(userid=str(n), ts=at(batch_id)) for n in keys]
        )
        songs_df = create_songs_df(
            spark, [song(song_id=str(n), year=batch_id) for n in keys]
        )
        incremental.merge_users(warehouse, events_df, batch_id)
        incremental.merge_songs(warehouse, songs_df)
        update_level_history(warehouse, events_df)
    for spec in (CURRENT_USERS, CURRENT_SONGS, LEVEL_HISTORY):
        assert (
            warehouse[spec].read().count(),
            warehouse[spec].inventory().count(),
        ) == (1000, 1010)
        assert warehouse[spec].unused_folders() == []


def test_late_event_reads_only_its_monthly_observation_partition(spark, warehouse):
    rows = [event(ts=at(day * SECONDS_PER_DAY)) for day in (0, 30, 31, 60)]
    update_level_history(warehouse, create_events_df(spark, rows))
    # Corrupt the later monthly partitions so that any attempt to read them fails.
    for file in (
        warehouse[LEVEL_OBSERVATIONS]
        .read({"period=202502", "period=202503"})
        .inputFiles()
    ):
        Path(strip_scheme_and_host(file)).write_text("damaged")
    update_level_history(
        warehouse,
        create_events_df(spark, [event(ts=at(SECONDS_PER_DAY), level="paid")]),
    )
    assert to_sorted_rows(warehouse[LEVEL_HISTORY].read(), "valid_from", "level") == [
        (at(0), "free"),
        (at(SECONDS_PER_DAY), "paid"),
        (at(30 * SECONDS_PER_DAY), "free"),
    ]


def test_merge_songs_is_idempotent_for_table_and_quarantine(spark, warehouse):
    songs_table = warehouse[CURRENT_SONGS]
    incremental.merge_songs(
        warehouse, create_songs_df(spark, [song(), song(song_id="SO2")])
    )
    batch = [song(title="Zeta"), song(song_id="SO2", year=None), song(song_id=None)]
    for _ in range(2):
        incremental.merge_songs(warehouse, create_songs_df(spark, batch))
        assert to_sorted_rows(songs_table.read(), "song_id", "title") == [
            ("SO1", "Zeta"),
            ("SO2", "Alpha"),
        ]
        assert to_sorted_rows(songs_table.quarantine(), "song_id") == [
            (None,),
            ("SO2",),
        ]


def test_late_events_split_move_and_merge_level_periods(spark, warehouse):
    def update_and_read_history(*observations):
        rows = [
            event(ts=at(day * SECONDS_PER_DAY), level=level)
            for day, level in observations
        ]
        update_level_history(warehouse, create_events_df(spark, rows))
        return to_sorted_rows(warehouse[LEVEL_HISTORY].read().drop("user_id"))

    assert len(update_and_read_history((0, "free"), (30, "free"), (60, "paid"))) == 2
    split_periods = [
        (1, "free", at(0), at(10 * SECONDS_PER_DAY)),
        (2, "paid", at(10 * SECONDS_PER_DAY), at(30 * SECONDS_PER_DAY)),
        (3, "free", at(30 * SECONDS_PER_DAY), at(50 * SECONDS_PER_DAY)),
        (4, "paid", at(50 * SECONDS_PER_DAY), None),
    ]
    for _ in range(2):
        assert update_and_read_history((10, "paid"), (50, "paid")) == split_periods
    assert warehouse[LEVEL_OBSERVATIONS].read().count() == 5
    assert update_and_read_history((30, "paid")) == [
        split_periods[0],
        (2, "paid", at(10 * SECONDS_PER_DAY), None),
    ]


def test_restate_days_rewrites_only_affected_partitions(spark, warehouse):
    summary_table = warehouse[DAILY_PLAYS]
    initial_df = create_events_df(
        spark, [event(ts=at(day * SECONDS_PER_DAY)) for day in range(3)]
    )
    late_df = create_events_df(
        spark, [event(userid="2"), event(ts=at(2 * SECONDS_PER_DAY), log_date=date.max)]
    )
    incremental.restate_days(warehouse, initial_df, initial_df)
    unaffected_files = summary_table.read({"day=2025-01-07"}).inputFiles()
    for _ in range(2):
        incremental.restate_days(warehouse, initial_df.union(late_df), late_df)
        assert [row[1:] for row in to_sorted_rows(summary_table.read())] == [
            (2, 2),
            (1, 1),
            (1, 1),
        ]
    assert summary_table.read({"day=2025-01-07"}).inputFiles() == unaffected_files


def test_daily_sketches_handle_late_and_duplicate_events(spark, warehouse):
    for rows in (
        [event(), event(userid="", ts=at(SECONDS_PER_DAY))],
        [event(), event(userid="2")],
    ):
        merge_daily_listeners(warehouse, create_events_df(spark, rows))
    assert to_sorted_rows(
        estimate_listeners_by_period(warehouse[DAILY_LISTENERS].read())
    ) == [
        ("day", date(2025, 1, 6), 1, 2),
        ("day", date(2025, 1, 7), 1, 1),
        ("month", date(2025, 1, 1), 2, 3),
        ("week", date(2025, 1, 6), 2, 3),
    ]


def test_failed_erasure_resumes_after_close_account_event_is_deleted(spark, warehouse):
    rows = [event(), event(level=None), event(page="CloseAccount", song=None)]
    rows += [event(userid="2"), event(userid="2"), event(userid=None)]
    import_staged(
        warehouse, create_events_df(spark, rows), create_songs_df(spark, [song()])
    )
    load_star(warehouse, tables=[SONGPLAYS, USERS])
    other_user_rows = to_sorted_rows(
        warehouse[SONGPLAYS].read().filter("user_id = '2'")
    )

    with failing_commit(SONGPLAYS):
        erase_closed_account_rows(warehouse)
    assert to_sorted_rows(warehouse[STAGING_EVENTS].read(), "userid") == [
        (None,),
        ("2",),
        ("2",),
    ]
    assert to_sorted_rows(erase_closed_account_rows(warehouse).report) == [
        ("songplays", 2, 1, 1, 1),
        ("staging_events", 3, 0, 0, 3),
        ("users", 1, 0, 0, 1),
    ]
    assert to_sorted_rows(warehouse[SONGPLAYS].read()) == other_user_rows
    assert to_sorted_rows(warehouse[SONGPLAYS].quarantine(), "user_id") == [(None,)]
    assert warehouse[USERS].quarantine().count() == 0


def test_erasure_discovers_derived_tables_automatically(spark, warehouse):
    events_df = create_events_df(
        spark, [event(), event(page="CloseAccount"), event(userid="2")]
    )
    warehouse[STAGING_EVENTS].append(events_df)
    incremental.merge_users(warehouse, events_df, 1)
    report_df = erase_closed_account_rows(Warehouse(spark, warehouse.location)).report
    assert to_sorted_rows(report_df) == [
        ("current_users", 2, 1, 1, 1),
        ("staging_events", 3, 2, 1, 1),
    ]
    assert to_sorted_rows(warehouse[CURRENT_USERS].read(), "user_id") == [("2",)]


def read_user_ids_on_disk(warehouse):
    reader = warehouse.spark.read.schema("userid string, user_id string")
    rows = reader.parquet(
        *map(str, Path(warehouse.location).rglob("*.parquet"))
    ).collect()
    return {user_id for row in rows for user_id in row} - {None}


def test_erased_account_is_purged_from_disk_and_not_restored_by_replay(
    spark, warehouse
):
    next_day_event = event(userid="2", ts=at(1), log_date=date(2025, 1, 7))
    rows = [event(), event(page="CloseAccount"), event(userid="3"), next_day_event]
    events_df = create_events_df(spark, rows)
    songs_df = create_songs_df(spark, [song()])
    import_staged(warehouse, events_df, songs_df, "monday")
    incremental.update_star(warehouse, "monday")
    for batch_id in range(2):
        incremental.merge_users(warehouse, events_df, batch_id)
    export_plays(
        warehouse,
        *(warehouse[spec].read() for spec in (SONGPLAYS, USERS, SONGS, ARTISTS)),
    )
    unaffected_files = (
        warehouse[STAGING_EVENTS].read({"log_day=2025-01-07"}).inputFiles()
    )

    assert erase_closed_account_rows(warehouse).pending == []
    assert (
        warehouse[STAGING_EVENTS].read({"log_day=2025-01-07"}).inputFiles()
        == unaffected_files
    )
    incremental.update_star(warehouse, "monday")
    import_staged(warehouse, events_df, songs_df)
    incremental.add_facts(warehouse, events_df, songs_df)
    incremental.merge_users(warehouse, events_df, 3)
    assert read_user_ids_on_disk(warehouse) == {"2", "3"}


def test_erasure_fails_until_stale_files_are_deleted(spark, warehouse):
    events_df = create_events_df(
        spark, [event(), event(page="CloseAccount"), event(userid="2")]
    )
    import_staged(warehouse, events_df, create_songs_df(spark, [song()]), "monday")
    incremental.update_star(warehouse, "monday")
    export_plays(
        warehouse,
        *(warehouse[spec].read() for spec in (SONGPLAYS, USERS, SONGS, ARTISTS)),
    )
    for _ in range(2):
        with pytest.raises(SystemExit) as exc_info:
            main(["erase", warehouse.location], spark)
        pending_folders = exc_info.value.code.splitlines()[1:]
        assert len(pending_folders) == 4 and set(pending_folders) <= set(
            warehouse.unused_folders()
        )
    for folder in warehouse.unused_folders():
        shutil.rmtree(strip_scheme_and_host(folder))
    main(["erase", warehouse.location], spark)
    incremental.update_star(warehouse, "monday")
    assert read_user_ids_on_disk(warehouse) == {"2"}


@parametrize_layouts
def test_withdrawal_preserves_rows_from_other_days_and_resumes_after_failure(
    spark, warehouse, layout
):
    faulty_date = date(2025, 1, 9)
    faulty_date_only_rows = [event(ts=at(5), level="paid"), event(ts=at(6), level=None)]
    rows = [event(), event(level=None)]
    rows += [row | {"log_date": faulty_date} for row in rows + faulty_date_only_rows]
    import_staged(
        warehouse, create_events_df(spark, rows), create_songs_df(spark, [song()])
    )
    load_star(warehouse, layout=layout)
    expected_rows = to_sorted_rows(warehouse[SONGPLAYS].read().filter("level = 'free'"))
    with failing_commit(USERS):
        withdraw_days(warehouse, faulty_date, faulty_date)
    assert to_sorted_rows(withdraw_days(warehouse, faulty_date, faulty_date)) == [
        ("songplays", 1, 0, 1, 1, 1),
        ("staging_events", 6, 4, 2, None, None),
        ("time", 1, 0, 1, 1, 0),
        ("users", 2, 1, 1, 1, 1),
    ]
    assert (
        to_sorted_rows(
            withdraw_days(warehouse, faulty_date, faulty_date), "rows_removed"
        )
        == [(0,)] * 4
    )
    assert to_sorted_rows(warehouse[SONGPLAYS].read()) == expected_rows
    assert to_sorted_rows(warehouse[TIME].read(), "start_time") == [(at(0),)]


def test_withdrawn_file_is_reingested_only_after_modification(
    spark, warehouse, tmp_path
):
    def stage_and_read_pages(load_id, page):
        logs_dir = write_files(
            tmp_path / "logs", {"2025-01-09.json": json.dumps({"page": page})}
        )
        stage(
            warehouse,
            logs_dir,
            write_files(tmp_path / "songs", {"a.json": ""}),
            load_id=load_id,
        )
        return to_sorted_rows(warehouse[STAGING_EVENTS].read(), "page")

    assert stage_and_read_pages("first", "faulty") == [("faulty",)]
    main(["withdraw", warehouse.location, "2025-01-09", "2025-01-09"], spark)
    assert stage_and_read_pages("second", "faulty") == []
    assert stage_and_read_pages("third", "corrected") == [("corrected",)]


@parametrize_layouts
def test_repair_loads_each_fact_once_and_leaves_other_rows_unchanged(
    spark, warehouse, layout
):
    rows = [
        *(event(), event(ts=at(60), level="paid"), event(level=None)),
        *(event(userid=None, level=level, ts=at(30)) for level in (None, "free")),
        event(userid=None, level=None, ts=at(60), useragent="other"),
        event(userid=None, ts=at(61)),
        *(
            event(userid=user_id, sessionid="shared", ts=at(99))
            for user_id in ("2", "3", None)
        ),
    ]
    import_staged(
        warehouse, create_events_df(spark, rows), create_songs_df(spark, [song()])
    )
    load_star(warehouse, tables=[SONGPLAYS], layout=layout)
    fact_table = warehouse[SONGPLAYS]
    existing_rows = to_sorted_rows(fact_table.read())
    quarantined_rows = to_sorted_rows(fact_table.quarantine())
    with failing_commit(SONGPLAYS):
        repair_facts(warehouse)
    assert to_sorted_rows(
        repair_facts(warehouse), "start_time", "level", "outcome", "entries"
    ) == [
        (at(0), "free", "already_stored", 1),
        (at(30), "free", "added", 2),
        (at(60), "paid", "added", 1),
        (at(61), "free", "still_rejected", 1),
        (at(99), "free", "still_rejected", 1),
    ]
    main(["mend", warehouse.location], spark)
    assert set(existing_rows) < set(to_sorted_rows(fact_table.read()))
    assert (
        len(set(to_sorted_rows(fact_table.read(), "songplay_id")))
        == fact_table.read().count()
        == len(existing_rows) + 2
    )
    assert to_sorted_rows(fact_table.quarantine()) == [
        row for row in quarantined_rows if row[1] > at(60)
    ]


@parametrize_layouts
def test_withdrawal_reverts_repairs_derived_from_withdrawn_days(
    spark, warehouse, layout
):
    faulty_date = date(2025, 1, 9)
    rows = [
        event(),
        event(ts=at(2), level=None),
        event(ts=at(3), level=None),
        event(ts=at(9)),
    ]
    faulty_date_rows = [
        event(level=None),
        event(ts=at(1), userid=None),
        rows[1],
        event(ts=at(3)),
    ]
    rows += [row | {"log_date": faulty_date} for row in faulty_date_rows]
    import_staged(
        warehouse, create_events_df(spark, rows), create_songs_df(spark, [song()])
    )
    load_star(warehouse, layout=layout)
    repair_facts(warehouse)
    fact_table = warehouse[SONGPLAYS]
    rows_after_repair = to_sorted_rows(fact_table.read())
    assert len(rows_after_repair) == 5 and fact_table.quarantine().isEmpty()
    with failing_commit(SONGPLAYS, after=True):
        withdraw_days(warehouse, faulty_date, faulty_date)
    withdraw_days(warehouse, faulty_date, faulty_date)
    assert to_sorted_rows(fact_table.read()) == [
        row for row in rows_after_repair if row[1] not in (at(1), at(3))
    ]
    assert to_sorted_rows(fact_table.quarantine(), "start_time", "level") == [
        (at(3), None)
    ]

"""Test star schema loading: strict mode, recovery, surrogate keys, bucketing, sorting and exports."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, raise_error

from playmart.analytics.overview import count_artist_plays_by_user_level
from playmart.cli import main
from playmart.plans.colocation import (
    count_artist_plays_by_level,
    find_skewed_users,
    summarise_listening_by_user,
    aggregate_per_user,
)
from playmart.plans.erasure import erase_closed_account_rows
from playmart.plans.export import ExportMismatchError, export_plays
from playmart.plans.incremental import update_star
from playmart.plans.loading import (
    KeyLayout,
    RequiredColumnError,
    get_committed_runs,
    load_star,
)
from playmart.plans.sorted_layout import file_order_report, verify_sorted
from playmart.plans.staging import import_staged
from playmart.plans.star import StagedInputs, Star, get_latest_users
from playmart.plans.star_queries import build_songplays, songplays_dense_ids
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, USERS, WIDE_PLAYS
from playmart.session import run_in_parallel, create_local_df
from playmart.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    event,
    create_events_df,
    get_executed_plan,
    to_sorted_rows,
    get_shared_data_dir,
    song,
    create_songs_df,
    run_reference_query,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def star(spark):
    """Build a star schema with two facts, two rows for one user, and one song with a null year."""
    events = create_events_df(spark, [event(), event(ts=at(40 * 86_400), level="paid")])
    songs = create_songs_df(
        spark, [song(), song(song_id="SO2", title="Beta", year=None)]
    )
    return Star(StagedInputs(events, songs))


def sizes(warehouse):
    counts = dict(
        to_sorted_rows(warehouse.row_counts(STAR_TABLES), "table_name", "row_count")
    )
    return [counts[spec.name] for spec in STAR_TABLES]


def test_strict_load_reports_null_column_and_keeps_committed_tables(warehouse, star):
    with pytest.raises(RequiredColumnError, match="songs .* 1 in year"):
        load_star(warehouse, star, strict=True)
    assert sizes(warehouse) == [2, 2, 0, 0, 0]
    assert warehouse.unused_folders() == []


def test_failed_load_resumes_and_skips_committed_tables(warehouse, star, monkeypatch):
    original_candidates = star.candidates

    def inject_songs_failure(spec):
        df = original_candidates(spec)
        return df.withColumn("title", raise_error("lost disk")) if spec is SONGS else df

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="while loading songs"
    ):
        patch.setattr(star, "candidates", inject_songs_failure)
        load_star(warehouse, star, load_id="nightly")
    assert sizes(warehouse) == [2, 2, 0, 0, 0]
    facts = to_sorted_rows(warehouse[SONGPLAYS].read())

    assert list(load_star(warehouse, star, load_id="nightly")) == [
        "songs",
        "artists",
        "time",
    ]
    assert load_star(warehouse, star, load_id="nightly") == {}
    assert list(get_committed_runs(warehouse, "nightly").values()) == [1, 1, 2, 2, 2]
    assert sizes(warehouse) == [2, 2, 1, 1, 2]
    assert to_sorted_rows(warehouse[SONGPLAYS].read()) == facts
    assert to_sorted_rows(warehouse[SONGS].quarantine(), "song_id") == [("SO2",)]


def test_append_preserves_existing_ids_and_assigns_unique_ids(warehouse, star):
    load_star(warehouse, star, tables=[SONGPLAYS])
    initial_rows = to_sorted_rows(warehouse[SONGPLAYS].read())
    load_star(warehouse, star, tables=[SONGPLAYS])
    all_rows = to_sorted_rows(warehouse[SONGPLAYS].read())
    assert all_rows[:2] == initial_rows and len({row[0] for row in all_rows}) == 4


def test_unknown_load_mode_is_rejected(warehouse, star):
    with pytest.raises(ValueError, match="merge"):
        load_star(warehouse, star, mode="merge")


def test_repeated_reset_of_new_warehouse_leaves_seven_empty_tables(warehouse):
    warehouse.reset()
    warehouse.reset()
    row_counts = set(to_sorted_rows(warehouse.describe(), "table_name", "row_count"))
    assert len(row_counts) == 7 and {count for _, count in row_counts} == {0}


def test_bucketed_tables_join_without_shuffle_in_new_session(spark, awkward, warehouse):
    load_star(warehouse, Star.over(spark, awkward), layout=KeyLayout(slices=2))
    report = summarise_listening_by_user(
        Warehouse(spark.newSession(), warehouse.location)
    )
    assert_same_rows(report, run_reference_query(awkward, "write_colocated"))
    assert "Exchange" not in get_executed_plan(report)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_skewed_user_spans_files_and_joins_without_shuffle(
    spark, awkward, warehouse, settings
):
    settings({**MANY_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    star = Star.over(spark, awkward)
    load_star(warehouse, star, layout=KeyLayout(slices=12))
    facts = warehouse[SONGPLAYS].read()
    assert find_skewed_users(facts, 12) == ["1"]
    assert (
        facts.filter("user_id = '1'").select(input_file_name()).distinct().count() > 4
    )
    plan = get_executed_plan(aggregate_per_user(warehouse, lambda df: df))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)
    assert_same_rows(
        summarise_listening_by_user(warehouse),
        run_reference_query(awkward, "write_colocated"),
    )
    expected = count_artist_plays_by_user_level(
        facts, star.rows(USERS), star.rows(ARTISTS), "Ann"
    )
    assert (
        to_sorted_rows(count_artist_plays_by_level(warehouse, "Ann"))
        == to_sorted_rows(expected)
        != []
    )


def test_layout_applied_to_existing_tables_persists_and_preserves_ids(
    spark, warehouse, settings
):
    settings(MANY_PARTITIONS_CONF)
    plays = [event(userid=str(n % 40), ts=at(n)) for n in range(400)]
    songs = create_songs_df(spark, [song()])
    closure_event = event(userid="7", page="CloseAccount", song=None)
    import_staged(warehouse, create_events_df(spark, plays[:300]), songs)
    load_star(warehouse)
    initial_rows = to_sorted_rows(warehouse[SONGPLAYS].read().filter("user_id != '7'"))
    main(["load", warehouse.location, "--slices", "4"], spark)

    reopened = Warehouse(spark, warehouse.location)
    import_staged(
        reopened, create_events_df(spark, [*plays[300:], closure_event]), songs, "more"
    )
    update_star(reopened, "more")
    erase_closed_account_rows(reopened)
    facts = to_sorted_rows(reopened[SONGPLAYS].read())
    assert (
        set(initial_rows) < set(facts)
        and len({fact[0] for fact in facts}) == len(initial_rows) + 390
    )
    report = verify_sorted([reopened[spec] for spec in STAR_TABLES])
    assert (
        to_sorted_rows(report, "order_breaks", "overlapping_pairs", "misplaced_rows")
        == [(0, 0, 0)] * 5
    )
    reopened.reset()
    assert [reopened[spec].spec.slices for spec in STAR_TABLES] == [4, 4, 0, 0, 0]


def test_star_tables_can_be_rebucketed_and_verified(spark, warehouse, star, capsys):
    with pytest.raises(SystemExit, match="not laid out by key"):
        main(["verify", warehouse.location], spark)
    for num_buckets in (2, 3):
        load_star(
            warehouse, star, tables=[SONGPLAYS, USERS], layout=KeyLayout(num_buckets)
        )
    main(["verify", warehouse.location], spark)
    assert "|users|4|1|1|0|0|2|0|" in capsys.readouterr().out.replace(" ", "")
    assert warehouse[SONGPLAYS].spec.slices == 3
    assert to_sorted_rows(summarise_listening_by_user(warehouse), "level", "pairs") == [
        ("free", 8),
        ("paid", 8),
    ]


def test_key_range_filter_skips_non_matching_files(spark, warehouse, settings):
    settings(MANY_PARTITIONS_CONF)
    star = Star.over(spark, get_shared_data_dir("sf0.01"))
    load_star(warehouse, star, tables=[SONGS], layout=KeyLayout())
    songs = warehouse[SONGS].read()
    ids = [song_id for (song_id,) in to_sorted_rows(songs, "song_id")]
    filtered_songs = songs.filter(col("song_id").between(ids[100], ids[109]))
    assert len(filtered_songs.collect()) >= 10
    scan = filtered_songs._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < len(ids) / 8


def test_hot_key_spans_multiple_sorted_files_without_overlap(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("5" if n % 2 else str(n), f"name {n}", "x", "F", "free") for n in range(400)
    ]
    table = warehouse[USERS.by_key()]
    table.append(
        create_local_df(spark, rows, " string, ".join(USERS.columns) + " string")
    )
    assert to_sorted_rows(verify_sorted([table])) == [
        ("users", 400, "0", "98", 0, 0, 8, 0)
    ]
    hot_key_files = (
        table.read().filter("user_id = '5'").select(input_file_name()).distinct()
    )
    assert hot_key_files.count() >= 4


def test_sort_violation_and_overlap_counts_match_brute_force(spark):
    rng = random.Random(0)
    files = [rng.choices("abcdefg", k=rng.randint(1, 3)) for _ in range(40)]
    rows = [
        ("t", key, str(n), index)
        for n, keys in enumerate(files)
        for index, key in enumerate(keys)
    ]
    schema = "table_name string, key string, file_path string, row_index bigint"
    keys_df = create_local_df(spark, rows, schema).selectExpr(
        "*", "'' AS run", "false AS misplaced"
    )
    report = file_order_report(keys_df).first()
    assert report.order_breaks == sum(
        b < a for keys in files for a, b in pairwise(keys)
    )
    expected_overlaps = sum(
        min(a) < max(b) and min(b) < max(a) for a, b in combinations(files, 2)
    )
    assert report.overlapping_pairs == expected_overlaps


def test_export_replaces_previous_output_and_rejects_join_fan_out(warehouse, star):
    dimensions = star.rows(SONGS), star.rows(ARTISTS)
    for _ in range(2):
        export_plays(
            warehouse, star.facts, get_latest_users(star.staged.events), *dimensions
        )
    with pytest.raises(ExportMismatchError, match="2 facts gave 4 rows"):
        export_plays(warehouse, star.facts, star.rows(USERS), *dimensions)
    assert warehouse.unused_folders() == []
    reopened = Warehouse(warehouse.spark, warehouse.location)
    export_plays(
        reopened, star.facts, get_latest_users(star.staged.events), *dimensions
    )
    assert len(reopened.unused_folders()) == 1
    exported = warehouse.spark.read.parquet(warehouse.export(WIDE_PLAYS).uri)
    assert to_sorted_rows(exported, "year", "month", "title") == [
        (2025, 1, "Alpha"),
        (2025, 2, "Alpha"),
    ]
    partition_dirs = sorted(Path(file).parts[-3:-1] for file in exported.inputFiles())
    assert partition_dirs == [("year=2025", "month=1"), ("year=2025", "month=2")]


@pytest.mark.parametrize("query", [build_songplays, songplays_dense_ids])
def test_facts_are_correct_and_ids_unique_after_shuffle_output_loss(
    spark, settings, query
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = get_shared_data_dir("sf0.01")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss():
        for _ in range(3):
            time.sleep(0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    facts, _ = run_in_parallel(
        spark, [lambda: query(spark, data_dir), simulate_executor_loss]
    )
    assert_same_rows(facts.drop("songplay_id"), run_reference_query(data_dir, "facts"))
    assert facts.select("songplay_id").distinct().count() == facts.count()

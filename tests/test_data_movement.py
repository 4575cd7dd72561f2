"""Test how much data jobs shuffle, sort and broadcast, using Spark event log metrics."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from playmart.analytics.affinity import artist_ties, scenes
from playmart.learning.recommendations import Recommender
from playmart.operators.joins import join_distinct
from playmart.plans.export import export_plays
from playmart.plans.incremental import add_facts
from playmart.plans.loading import KeyLayout, load_star
from playmart.plans.sorted_layout import file_order_report, verify_sorted
from playmart.plans.staging import import_staged
from playmart.plans.star import (
    Star,
    StarRules,
    prefilter_events_by_songs,
    songplay_candidates,
)
from playmart.plans.star_queries import create_tables
from playmart.plans.upkeep_queries import compact_songplays
from playmart.quality.constraints import audit_dimension_joins
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
    WIDE_PLAYS,
)
from playmart.session import create_local_df
from playmart.sources.dataset import Dataset
from playmart.storage.merging import delete_matching
from playmart.storage.spec import TableSpec
from playmart.streaming.replay import replay_events
from tests.support import (
    at,
    event,
    create_events_df,
    to_sorted_rows,
    song,
    create_songs_df,
    write_dataset,
)

NUM_PLAYS = 12_000
NUM_TRACKS = 150

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write distinct, time-ordered plays spanning three months, each matching one song."""
    # Use random hex strings as synthetic names so that they do not compress.
    rng, events = random.Random(0), []
    names = [rng.randbytes(50).hex() for _ in range(NUM_TRACKS)]
    for index in range(NUM_PLAYS):
        name, ts = rng.choice(names), at(500 * index)
        session = {"userid": str(index // 20), "sessionid": str(index // 10)}
        events.append(
            event(artist=name, song=name[::-1], ts=ts, log_date=ts.date(), **session)
        )
    songs = [
        song(song_id=name, artist_id=str(index), artist_name=name, title=name[::-1])
        for index, name in enumerate(names)
    ]
    data_dir = tmp_path_factory.mktemp("plays")
    return write_dataset(data_dir, staging_events=events, staging_songs=songs)


@pytest.fixture
def work(spark, tmp_path_factory):
    """Provide a function that runs a job and returns its ``result`` and task metrics."""
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    def run_with_metrics(job):
        log_dir = tmp_path_factory.mktemp("event-log")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            result = job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        entries = list(map(json.loads, (log_dir / "job").read_text().splitlines()))
        tasks = [entry["Task Metrics"] for entry in entries if "Task Metrics" in entry]
        stages = [
            e["Stage Info"]
            for e in entries
            if e["Event"] == "SparkListenerStageCompleted"
        ]
        shuffles = [task["Shuffle Write Metrics"] for task in tasks]
        records_by_stage = Counter()
        for entry, shuffle in zip(
            (e for e in entries if "Task Metrics" in e), shuffles
        ):
            records_by_stage[entry["Stage ID"]] += shuffle["Shuffle Records Written"]
        return SimpleNamespace(
            result=result,
            shuffled_by_stage=records_by_stage,
            broadcasts=sum(
                "BroadcastExchange" in str(stage["RDD Info"]) for stage in stages
            ),
            shuffled_rows=sum(
                shuffle["Shuffle Records Written"] for shuffle in shuffles
            ),
            shuffled_bytes=sum(
                shuffle["Shuffle Bytes Written"] for shuffle in shuffles
            ),
            most_shuffled=max(
                shuffle["Shuffle Records Written"] for shuffle in shuffles
            ),
            most_fetched=max(
                task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
            ),
            most_written=max(
                task["Output Metrics"]["Records Written"] for task in tasks
            ),
            most_memory=max(task["Peak Execution Memory"] for task in tasks),
        )

    return run_with_metrics


def test_scene_iterations_do_not_broadcast_labels(spark, folder, work):
    events = Dataset(spark, folder).events
    run = work(lambda: scenes(events).collect())
    scene_by_artist = {row.artist: row.scene for row in run.result}
    intra_scene_weight = Counter()
    for source, target, weight in artist_ties(events).collect():
        intra_scene_weight[source] += weight * (
            scene_by_artist[source] == scene_by_artist[target]
        )
    assert all(
        row.loyalty == intra_scene_weight[row.artist] / row.ties for row in run.result
    )
    assert len(scene_by_artist) == NUM_TRACKS and run.broadcasts == 1


def test_sort_order_check_does_not_shuffle_table_rows(spark, folder, warehouse, work):
    load_star(warehouse, Star.over(spark, folder), tables=[TIME], layout=KeyLayout())
    run = work(verify_sorted([warehouse[TIME]]).first)
    assert (run.result.row_count, run.result.order_breaks) == (NUM_PLAYS, 0)
    assert run.shuffled_rows < 100


@pytest.mark.parametrize("mixed", [False, True])
def test_counts_sort_violations_across_batches_in_any_input_order(
    spark, settings, mixed
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    files = [rng.choices("aZ\u00e9\uff5e\U0001f3b5", k=25) for _ in range(4)]
    rows = [
        ("t", key, str(n), row)
        for n, keys in enumerate(files)
        for row, key in enumerate(keys)
    ]
    schema = "table_name string, key string, file_path string, row_index bigint"
    df = create_local_df(spark, rng.sample(rows, len(rows)) if mixed else rows, schema)
    report = file_order_report(
        df.selectExpr("*", "'' run", "row_index < 2 misplaced")
    ).first()
    assert report.order_breaks == sum(
        b < a for keys in files for a, b in pairwise(keys)
    )
    assert (report.first_key, report.last_key) == ("Z", "\U0001f3b5")
    assert (report.row_count, report.files, report.misplaced_rows) == (100, 4, 8)


def test_slice_check_does_not_shuffle_table_rows(spark, folder, warehouse, work):
    load_star(
        warehouse, Star.over(spark, folder), tables=[SONGPLAYS], layout=KeyLayout(4)
    )
    run = work(verify_sorted([warehouse[SONGPLAYS]]).first)
    assert (run.result.row_count, run.result.misplaced_rows) == (NUM_PLAYS, 0)
    assert run.shuffled_rows < 100


def test_each_audit_task_shuffles_keys_for_only_one_dimension(spark, work):
    facts = spark.range(0, 5000, 1, 1).selectExpr(
        "string(id) AS user_id", "string(id) AS song_id"
    )
    dimensions = [(USERS, facts.filter("user_id < 10")), (SONGS, facts.limit(0))]
    run = work(lambda: to_sorted_rows(audit_dimension_joins(facts, dimensions)))
    assert run.result == [
        ("songs", 5000, 5000, 5000, 0, 0),
        ("users", 5000, 4990, 4990, 0, 10),
    ]
    assert run.most_shuffled <= 5010


def test_large_catalog_join_shuffles_events_once(spark, settings, folder, work):
    settings(NO_BROADCAST_CONF)
    data = Dataset(spark, folder)
    run = work(lambda: songplay_candidates(data.events, data.songs).collect())
    assert len(run.result) == NUM_PLAYS and run.shuffled_rows < 1.2 * NUM_PLAYS


def test_join_distinct_deduplicates_rows_with_skewed_and_regular_keys(spark, settings):
    settings(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    )
    left = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 90) key", "nullif(id % 7, 0) n"
    )
    right = spark.range(160).selectExpr("id % 80 AS key", "id")
    expected = to_sorted_rows(left.distinct().join(right, "key"))
    assert to_sorted_rows(join_distinct(left, right, ["key"])) == expected


def test_replay_writes_batches_without_sorting(spark, folder, work):
    streams = []

    def record_stream(stream):
        streams.append(stream)
        return SimpleNamespace(awaitTermination=lambda: None)

    run = work(lambda: replay_events(Dataset(spark, folder).events, record_stream))
    assert len(streams) == 3 and run.most_memory == 0


def test_import_shuffles_events_only_when_not_clustered_by_date(
    spark, folder, warehouse, work
):
    data = Dataset(spark, folder)
    staging_table = warehouse[STAGING_EVENTS]
    assert (
        work(lambda: import_staged(warehouse, data.events, data.songs)).shuffled_rows
        < 500
    )
    import_staged(warehouse, data.events.repartition(8), data.songs)
    assert staging_table.read().count() == 2 * NUM_PLAYS
    assert len(staging_table.read().inputFiles()) == 2 * len(staging_table.folders())


def test_large_event_files_are_read_in_small_splits(
    spark, settings, folder, tmp_path, monkeypatch
):
    settings({"spark.sql.files.openCostInBytes": "1"})
    events = Dataset(spark, folder).events
    events.repartition(8).write.parquet(str(tmp_path / "staging_events.parquet"))
    monkeypatch.setattr("playmart.storage.splits.SPLIT_BYTES", 20_000)
    original_conf = spark.conf.getAll
    actual = Dataset(spark, tmp_path).events
    assert actual.select(spark_partition_id()).distinct().count() == 8
    assert to_sorted_rows(actual) == to_sorted_rows(events)
    assert actual.sparkSession is spark and spark.conf.getAll == original_conf


def test_delete_shuffles_only_hashes_for_unaffected_partitions(
    spark, settings, folder, warehouse, work
):
    settings(NO_BROADCAST_CONF)
    events = Dataset(spark, folder).events
    staging_table = warehouse[STAGING_EVENTS]
    staging_table.append(events)
    run = work(lambda: delete_matching(staging_table, events.filter("userid = '0'")))
    assert (
        staging_table.read().count() == NUM_PLAYS - 20
        and run.shuffled_bytes < 50 * NUM_PLAYS
    )


def test_export_computes_facts_once(spark, folder, warehouse):
    star = Star.over(spark, folder, StarRules(one_per_key=True))
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    facts = star.facts.mapInArrow(count_rows, star.facts.schema)
    export_plays(warehouse, facts, *map(star.rows, (USERS, SONGS, ARTISTS)))
    assert (
        warehouse.export(WIDE_PLAYS).read().count() == rows_computed.value == NUM_PLAYS
    )


def test_add_facts_avoids_redundant_deduplication(
    spark, settings, folder, warehouse, work
):
    settings(NO_BROADCAST_CONF)
    data = Dataset(spark, folder)
    assert (
        work(lambda: add_facts(warehouse, data.events, data.songs)).shuffled_rows
        < 1.2 * NUM_PLAYS
    )
    add_facts(warehouse, data.events.union(data.events), data.songs)
    assert warehouse[SONGPLAYS].read().count() == NUM_PLAYS


@pytest.mark.parametrize("limit", ["8k", "-1"])
def test_prefilter_by_many_songs_does_not_shuffle_events(
    spark, settings, folder, work, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    data = Dataset(spark, folder)
    songs = data.songs.filter("artist_id < '5'")
    assert (
        work(
            lambda: prefilter_events_by_songs(data.events, songs).count()
        ).shuffled_rows
        < 2 * NUM_TRACKS
    )
    actual = songplay_candidates(prefilter_events_by_songs(data.events, songs), songs)
    assert (
        to_sorted_rows(actual)
        == to_sorted_rows(songplay_candidates(data.events, songs))
        != []
    )


def test_each_load_rerun_shuffles_events_once(spark, settings, folder, warehouse, work):
    settings(NO_BROADCAST_CONF)

    def run_loads():
        for mode in ("append", "append", "overwrite"):
            load_star(
                warehouse, Star.over(spark, folder), mode=mode, tables=[SONGPLAYS]
            )

    assert work(run_loads).shuffled_rows < 3 * 1.2 * NUM_PLAYS
    assert warehouse[SONGPLAYS].read().count() == NUM_PLAYS


def test_recommendation_candidates_are_shuffled_once(spark, settings, folder, work):
    settings(NO_BROADCAST_CONF)
    model = Recommender(Dataset(spark, folder).events)
    num_users = NUM_PLAYS // 20
    run = work(lambda: model.recommendations().collect())
    assert len(run.result) == 10 * num_users
    assert (
        sum(num_rows > 50 * num_users for num_rows in run.shuffled_by_stage.values())
        == 1
    )


def test_adding_and_compacting_facts_takes_at_most_two_shuffles(
    spark, settings, folder, work
):
    settings(NO_BROADCAST_CONF)
    run = work(lambda: compact_songplays(spark, folder).collect())
    assert (
        sum(row.row_count for row in run.result) == NUM_PLAYS
        and run.shuffled_rows < 2.4 * NUM_PLAYS
    )


def test_date_partitioning_splits_event_file_across_tasks(
    spark, settings, folder, work
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"})
    run = work(lambda: create_tables(spark, folder).filter("row_count > 0").collect())
    assert {row.row_count for row in run.result} == {
        NUM_PLAYS
    } and run.most_written < 0.7 * NUM_PLAYS


def test_rewrite_sorts_small_splits(
    spark, settings, folder, warehouse, work, monkeypatch
):
    settings({"spark.sql.files.openCostInBytes": "1"})
    staging_table = warehouse[STAGING_EVENTS]
    staging_table.append(Dataset(spark, folder).events)
    monkeypatch.setattr("playmart.storage.splits.SPLIT_BYTES", 200_000)
    run = work(
        lambda: staging_table.revise(
            staging_table.folders(), lambda df: df.filter("userid != '0'")
        )
    )
    assert (
        staging_table.read().count() == NUM_PLAYS - 20
        and run.most_written < NUM_PLAYS / 5
    )


def test_time_dimension_sort_limits_rows_per_task(
    spark, folder, warehouse, work, monkeypatch
):
    monkeypatch.setattr("playmart.storage.splits.ROWS_PER_TASK", 1000)
    star = Star.over(spark, folder)
    run = work(lambda: load_star(warehouse, star, tables=[TIME], layout=KeyLayout()))
    report = verify_sorted([warehouse[TIME]]).first()
    assert (report.row_count, report.order_breaks, report.overlapping_pairs) == (
        NUM_PLAYS,
        0,
        0,
    )
    assert run.most_written < 2000


def test_time_dimension_key_count_limits_rows_per_task(
    spark, folder, warehouse, work, monkeypatch
):
    monkeypatch.setattr("playmart.storage.splits.ROWS_PER_TASK", 2000)
    for _ in range(2):
        load_star(warehouse, Star.over(spark, folder), tables=[TIME])
    run = work(lambda: to_sorted_rows(warehouse.key_counts([TIME, USERS])))
    assert run.result == [("time", 2 * NUM_PLAYS, 0, NUM_PLAYS), ("users", 0, 0, 0)]
    assert run.most_fetched < 3000


def test_adding_to_sliced_table_shuffles_only_nearby_facts(
    spark, settings, folder, warehouse, work
):
    settings(NO_BROADCAST_CONF)
    data = Dataset(spark, folder)
    warehouse.lay_out_star(4)
    add_facts(warehouse, data.events.filter("userid != '1'"), data.songs)
    run = work(
        lambda: add_facts(
            warehouse, data.events.filter("userid IN ('0', '1')"), data.songs
        )
    )
    assert (
        warehouse[SONGPLAYS].read().count() == NUM_PLAYS
        and run.shuffled_rows < NUM_PLAYS / 5
    )


def test_consecutive_ids_are_counted_without_shuffling_every_row(
    spark, warehouse, work
):
    spec = TableSpec("ids", {"id": "bigint"})
    edge_case_ids = [None, None, -(2**63), -64, -1, 63, 2**63 - 1]
    warehouse[spec].append(
        spark.range(NUM_PLAYS).union(
            create_local_df(spark, zip(edge_case_ids), "id bigint")
        )
    )
    run = work(lambda: to_sorted_rows(warehouse.key_counts([spec])))
    assert (
        run.result == [("ids", NUM_PLAYS + 7, 0, NUM_PLAYS + 5)]
        and run.shuffled_rows < NUM_PLAYS / 20
    )


def test_repeated_user_agents_do_not_inflate_join_shuffle_size(spark, settings, work):
    settings(NO_BROADCAST_CONF)
    # Use hash digests as synthetic user agents so that only repeated values compress.
    sessions = spark.range(0, NUM_PLAYS, 1, 1).selectExpr(
        "string(id) AS sessionid", "sha2(string(id % 500), 512) AS useragent"
    )
    events = sessions.crossJoin(
        broadcast(create_events_df(spark, [event()]).drop(*sessions.columns))
    )
    run = work(
        lambda: songplay_candidates(events, create_songs_df(spark, [song()])).collect()
    )
    assert len(run.result) == NUM_PLAYS and run.shuffled_bytes < 50 * NUM_PLAYS


def test_composite_join_keys_with_same_concatenation_do_not_collide(spark, settings):
    settings(NO_BROADCAST_CONF)
    names = [
        ("ab", "c"),
        ("a", "bc"),
        ("", "abc"),
        ("a b", "c"),
        ("a", "b c"),
        ("1 a", "bc"),
    ]
    events = [event(artist=a, song=b, userid=str(n)) for n, (a, b) in enumerate(names)]
    songs = [
        song(artist_name=a, title=b, song_id=str(n)) for n, (a, b) in enumerate(names)
    ]
    facts = songplay_candidates(
        create_events_df(spark, events), create_songs_df(spark, songs)
    )
    assert to_sorted_rows(facts, "user_id", "song_id") == [
        (str(n), str(n)) for n in range(len(names))
    ]


def test_late_arriving_plays_do_not_shuffle_intervening_facts(
    spark, settings, folder, warehouse, work
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "24k"})
    data = Dataset(spark, folder)
    facts = warehouse[SONGPLAYS]
    is_late = expr("userid % 100 = 1")
    add_facts(warehouse, data.events.filter(~is_late), data.songs)
    rows_before = to_sorted_rows(facts.read())
    late_events = data.events.filter(is_late | expr("userid % 100 = 99"))
    run = work(lambda: add_facts(warehouse, late_events, data.songs))
    assert (
        set(rows_before) < set(to_sorted_rows(facts.read()))
        and run.shuffled_bytes < 20 * NUM_PLAYS
    )
    assert to_sorted_rows(facts.read().drop("songplay_id")) == to_sorted_rows(
        Star(data).facts
    )

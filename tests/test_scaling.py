"""Tests for the query plan properties that the jobs rely on at scale."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from playmart.analytics import affinity
from playmart.catalog.matching import suggest_titles
from playmart.operators.baskets import Baskets
from playmart.operators.events import deduplicate_events, session_artists
from playmart.operators.grouping import with_group_aggregates
from playmart.operators.similarity import find_similar_sets
from playmart.plans.star import Star, StarRules, songplay_candidates
from playmart.registry import all_queries
from playmart.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    event,
    create_events_df,
    get_executed_plan,
    to_sorted_rows,
    get_shared_data_dir,
    song,
    create_songs_df,
    run_reference_query,
    write_dataset,
)

# Simulate large joins: disable broadcasts and lower the skew threshold to a few kilobytes.
SIMULATED_LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_query_plan(spark, name):
    return get_executed_plan(all_queries()[name](spark, get_shared_data_dir("sf0.001")))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(spark, "active_users_rolling")
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(page,NextSong\).*IsNotNull\(userid\)", plan
    )
    assert "ReadSchema: struct<page:string,ts:timestamp_ntz,userid:string>" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_query_plan(spark, "top_artists_by_location")
    )


def test_popular_song_triggers_skew_join(spark, settings):
    settings(SIMULATED_LARGE_DATA_CONF)
    # Spark splits skewed partitions by map task, and under 1 MB of events gets only one task.
    data = Dataset(spark, get_shared_data_dir("sf0.1"))
    hot_key = (
        data.songs.dropna()
        .selectExpr("artist_name", "title", "round(duration)")
        .first()
    )
    use_hot_key = col("iteminsession") % 2 == 0
    events = data.events.repartition(8).withColumns(
        {
            name: when(use_hot_key, value).otherwise(col(name))
            for name, value in zip(("artist", "song", "length"), hot_key)
        }
    )
    facts = songplay_candidates(events, data.songs)
    facts.collect()
    assert "skew=true" in get_executed_plan(facts)


@pytest.mark.parametrize(
    ("rules", "statement"),
    [
        (StarRules(), "facts"),
        (StarRules(plays_only=True, listener_location=True), "play_facts"),
    ],
)
def test_only_facts_of_duplicate_songs_need_third_shuffle_without_broadcast(
    spark, settings, awkward, rules, statement
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for data_dir in (awkward, get_shared_data_dir("sf0.01")):
        facts = Star.over(spark, data_dir, rules).facts
        assert_same_rows(facts, run_reference_query(data_dir, statement))
    plan = get_executed_plan(facts)
    assert plan.index("Union") < plan.index("SortMergeJoin") < plan.index("Exchange")
    assert len(re.findall(r"FileScan parquet \[artist#", plan)) == 1
    events = create_events_df(spark, [event(), event(song="Beta")])
    songs = create_songs_df(spark, [song(), song(title="Beta")])
    assert songplay_candidates(events, songs, rules).count() == 1


def test_duplicate_plays_do_not_fan_out_in_song_join(spark):
    duplicates = create_events_df(spark, [event()]).withColumn(
        "n", expr("explode(sequence(1, 500000))")
    )
    songs = create_songs_df(spark, [song(song_id=str(i)) for i in range(20_000)])
    assert songplay_candidates(duplicates, songs).count() == 20_000


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark, settings):
    settings(SIMULATED_LARGE_DATA_CONF)
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "hash(id) AS n"
    )
    joined = with_group_aggregates(df, ["key"], F.min("n").alias("least"))
    totals = joined.groupBy("key").agg(expr("count_if(n > least)"))
    totals.collect()
    assert "skew=true" in get_executed_plan(totals)


def test_deduplication_keeps_events_with_values_shifted_between_columns(spark):
    fields = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    rows = [event(auth=auth, method=method) for auth, method in fields]
    assert deduplicate_events(create_events_df(spark, rows * 2)).count() == len(fields)


def test_affinity_counts_are_exact_when_sessions_contain_every_artist(spark, tmp_path):
    rng = random.Random(0)
    artists = [f"artist {n}" for n in range(45)]
    sizes = [45, 45, 30, 9] + [1, 2, 3, 4] * 12
    rows = [
        event(sessionid=str(session_id), artist=artist)
        for session_id, size in enumerate(sizes)
        for artist in rng.sample(artists, size)
    ]
    data_dir = write_dataset(tmp_path, staging_events=rows)
    events = Dataset(spark, data_dir).events
    similar_artists = affinity.find_similar_artists(events, narrow_items=5)
    assert_same_rows(
        similar_artists, run_reference_query(data_dir, "artist_co_listening")
    )
    itemsets = affinity.find_frequent_itemsets(events, narrow_items=5)
    assert_same_rows(itemsets, run_reference_query(data_dir, "frequent_artist_sets"))


def test_distinct_wide_sessions_yield_exact_similar_artists_from_few_candidates(
    spark, tmp_path
):
    rng = random.Random(0)
    artists = [f"artist {n}" for n in range(1000)]
    sessions = [rng.sample(artists, size) for size in [500] * 16 + [3] * 200]
    rows = [
        event(sessionid=str(n), artist=a)
        for n, basket in enumerate(sessions)
        for a in basket
    ]
    data_dir = write_dataset(tmp_path, staging_events=rows)
    events = Dataset(spark, data_dir).events
    similar_artists = affinity.find_similar_artists(events)
    assert_same_rows(
        similar_artists, run_reference_query(data_dir, "artist_co_listening")
    )
    assert Baskets(session_artists(events)).wide_candidates(
        2, best=10
    ).count() < 40 * len(rows)


def test_unrelated_sets_do_not_affect_similar_pairs(spark):
    def find_pairs(num_unrelated):
        similar = spark.range(90).selectExpr(
            "id AS owner",
            "explode(sequence(id DIV 2 * 100 + id % 2 * 4, id DIV 2 * 100 + 7)) item",
        )
        unrelated = spark.range(100, 100 + num_unrelated).selectExpr(
            "id", "explode(array(-id, -9 * id))"
        )
        return to_sorted_rows(
            find_similar_sets(similar.union(unrelated), 0.5, miss_rate=0.5)
        )

    baseline = find_pairs(0)
    assert 0 < len(baseline) < 45 and find_pairs(12_000) == baseline


def test_title_suggestions_match_reference_for_artists_with_many_titles(spark, awkward):
    data = Dataset(spark, awkward)
    suggestions = suggest_titles(data.events, data.songs, direct=2)
    assert_same_rows(suggestions, run_reference_query(awkward, "match_fuzzy_titles"))

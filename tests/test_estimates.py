"""Test the error bounds of approximate queries on inputs large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from playmart.analytics import estimates, queries
from tests.support import (
    to_sorted_rows,
    run_sql,
    get_shared_data_dir,
    run_reference_query,
)


def generate_plays(spark, count, partitions=4, **columns):
    df = spark.range(0, count, 1, partitions).withColumn("page", lit("NextSong"))
    return df.withColumns({name: expr(sql_expr) for name, sql_expr in columns.items()})


def test_listener_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    columns = {
        "artist": "if(id < 7, 'small', 'large')",
        "userid": "if(id = 0, '', string(id))",
    }
    events = generate_plays(spark, 200_007, **columns)
    duplicated_events = generate_plays(spark, 200_007, partitions=1, **columns).union(
        events
    )
    actual = dict(
        to_sorted_rows(
            estimates.estimate_artist_listeners(events), "artist", "listeners"
        )
    )
    assert actual == {"small": 7, "large": pytest.approx(200_000, rel=0.04)}
    assert (
        dict(
            to_sorted_rows(
                estimates.estimate_artist_listeners(duplicated_events),
                "artist",
                "listeners",
            )
        )
        == actual
    )


def test_weekly_listeners_are_estimated_from_bounded_daily_sketches(spark, warehouse):
    ts = "TIMESTAMP_NTZ '2025-01-06' + make_dt_interval(int(id DIV 50000))"
    events = generate_plays(spark, 350_000, userid="string(id % 120000)", ts=ts)
    estimates.merge_daily_listeners(warehouse, events)
    daily_sketches = warehouse[estimates.DAILY_LISTENERS].read()
    assert all(len(row.sketch) < 17_000 for row in daily_sketches.collect())
    for row in estimates.estimate_listeners_by_period(daily_sketches).collect():
        assert row.listeners == pytest.approx(
            50_000 if row.period == "day" else 120_000, rel=0.03
        )


def test_frequent_tracks_are_detected_in_long_tailed_data(spark):
    song = "string(if(id % 3 = 0, 0, floor(pow(60000, pmod(hash(id), 1000003) / 1000003))))"
    events = generate_plays(spark, 120_000, artist="'Ann'", song=song)
    exact_counts = dict(events.groupBy("song").count().collect())
    actual = {
        row.song: row
        for row in estimates.find_frequent_tracks(events, one_in=100).collect()
    }
    assert len(exact_counts) > 10_000
    assert {
        song for song, count in exact_counts.items() if count >= 1200
    } <= actual.keys()
    for song, row in actual.items():
        assert (
            exact_counts[song] >= 600 and 0 <= exact_counts[song] - row.play_rows <= 300
        )
        assert row.total_rows == 120_000


def test_frequent_track_counts_are_exact_within_counter_capacity(spark, awkward):
    expected = run_sql(
        awkward,
        """SELECT artist, song, count(*), (sum(count(*)) OVER ())::BIGINT FROM staging_events
        WHERE page = 'NextSong' AND (artist || song) IS NOT NULL GROUP BY artist, song""",
    )
    assert to_sorted_rows(queries.approx_heavy_songs(spark, awkward)) == to_sorted_rows(
        expected
    )


@pytest.mark.parametrize("dataset", ["shared", "awkward"])
def test_session_percentiles_are_observed_durations_within_rank_tolerance(
    spark, awkward, dataset
):
    data_dir = awkward if dataset == "awkward" else get_shared_data_dir("sf0.01")
    sessions = run_sql(
        data_dir,
        """SELECT date_trunc('month', min(ts))::DATE, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6
        FROM staging_events WHERE (userid || sessionid || ts) IS NOT NULL
        GROUP BY userid, sessionid""",
    )
    durations = defaultdict(list)
    for month, seconds in sorted(to_sorted_rows(sessions)):
        durations[month].append(seconds)
    actual = to_sorted_rows(queries.approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (month, percentile, len(durations[month]))
        for month in durations
        for percentile in (50, 90, 99)
    ]
    for month, percentile, count, seconds in actual:
        min_rank = bisect_left(durations[month], seconds) + 1
        max_rank = bisect_right(durations[month], seconds)
        tolerance = count / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


@pytest.mark.parametrize("dataset", ["shared", "awkward"])
def test_similar_listeners_have_perfect_precision_and_high_recall(
    spark, awkward, dataset
):
    data_dir = awkward if dataset == "awkward" else get_shared_data_dir("sf0.01")
    expected = to_sorted_rows(run_reference_query(data_dir, "exact_similar_listeners"))
    actual = to_sorted_rows(queries.approx_similar_listeners(spark, data_dir))
    assert set(actual) <= set(expected)
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0

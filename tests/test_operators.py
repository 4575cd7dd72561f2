"""Test the shared operators against brute-force results on skewed data."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from playmart.operators.baskets import Baskets
from playmart.operators.grouping import first_per_key
from playmart.operators.intervals import join_point_in_interval, with_interval_group
from playmart.operators.joins import null_safe_join, tiled_join
from playmart.operators.ordering import (
    exact_median,
    with_next,
    with_global_row_index,
    with_running_total,
)
from playmart.operators.similarity import find_fuzzy_matches, find_similar_sets
from playmart.session import create_local_df
from tests.support import at, to_sorted_rows


@pytest.fixture
def numbers():
    rng = random.Random(0)
    return sorted(
        {(rng.choice("aaaabcd"), rng.randrange(-200, 200)) for _ in range(300)}
    )


@pytest.fixture
def number_frame(spark, numbers):
    return create_local_df(spark, numbers, "key string, n int")


def group_by_key(pairs):
    return {
        key: [n for _, n in rows]
        for key, rows in groupby(pairs, key=lambda pair: pair[0])
    }


def test_with_next_crosses_bucket_boundaries(numbers, number_frame):
    actual = with_next(number_frame, ["key"], ["n"], floor(col("n") / 7))
    expected = [
        (key, n, next_value)
        for key, values in group_by_key(numbers).items()
        for n, next_value in zip(values, [*values[1:], None])
    ]
    assert to_sorted_rows(actual, "key", "n", "next.n") == expected


def test_running_total_crosses_bucket_boundaries(numbers, number_frame):
    actual = with_running_total(
        number_frame, ["key"], ["n"], floor(col("n") / 7), col("n")
    )
    expected = [
        (key, n, total, sum(values))
        for key, values in group_by_key(numbers).items()
        for n, total in zip(values, accumulate(values))
    ]
    assert (
        to_sorted_rows(actual, "key", "n", "running_total", "group_total") == expected
    )


def test_median_is_exact_with_duplicates(spark, numbers):
    rows = sorted(numbers + numbers[::3] + [("even", 1), ("even", 4), ("single", 9)])
    df = create_local_df(spark, rows, "key string, n int")
    actual = exact_median(df, ["key"], "n", floor(col("n") / 50))
    assert to_sorted_rows(actual) == [
        (key, statistics.median(values)) for key, values in group_by_key(rows).items()
    ]


def test_row_index_is_contiguous_across_range_partitions(
    settings, numbers, number_frame
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = with_global_row_index(number_frame.repartition(5), ["key", "n"], "index")
    assert to_sorted_rows(actual) == [
        (index, *row) for index, row in enumerate(numbers)
    ]


def test_first_per_key_sorts_nulls_last_and_keeps_rows_intact(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "a", None),
        ("k", "a", 9),
        ("only", None, None),
    ]
    actual = first_per_key(
        create_local_df(spark, rows, "key string, x string, y int"), "key"
    )
    assert to_sorted_rows(actual) == [("k", "a", 9, 4), ("only", None, None, 1)]


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    left = create_local_df(spark, [(None, 1), ("", 2), ("a", 3)], "key string, x int")
    right = create_local_df(spark, [(None, 10), ("a", 30)], "key string, y int")
    actual = null_safe_join(left, right, ["key"], "left")
    assert to_sorted_rows(actual) == [(None, 1, 10), ("", 2, None), ("a", 3, 30)]


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    numbers, number_frame
):
    actual = tiled_join(number_frame, number_frame.toDF("key", "m"), ["key"], tile=20)
    rows = to_sorted_rows(
        actual.withColumn("task", spark_partition_id()), "key", "n", "m", "task"
    )
    expected = [
        (key, n, m)
        for key, n in numbers
        for right_key, m in numbers
        if right_key == key
    ]
    assert [row[:3] for row in rows] == expected
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3


def test_intervals_group_transitively_through_long_interval(spark):
    intervals = [(0, 100), (10, 20), (130, 130), (161, 170), (161, 161)]
    df = create_local_df(
        spark,
        [("u", at(start), at(end)) for start, end in intervals],
        "key string, started timestamp_ntz, ended timestamp_ntz",
    )
    actual = with_interval_group(df, ["key"], timedelta(seconds=30))
    assert [row[-1] for row in to_sorted_rows(actual)] == [1, 1, 1, 2, 2]


def test_point_in_interval_join_handles_varying_interval_lengths(spark):
    rng = random.Random(1)
    starts = [rng.randrange(10**digits) for digits in range(1, 10) for _ in range(6)]
    intervals = [
        (at(start), at(start + rng.randrange(10 ** rng.randrange(11))))
        for start in starts
    ]
    timestamps = {at(start + rng.randrange(2000)) for start in starts}.union(*intervals)
    actual = join_point_in_interval(
        create_local_df(
            spark, [(1, ts) for ts in timestamps], "key int, t timestamp_ntz"
        ),
        create_local_df(
            spark,
            [(1, *bounds) for bounds in intervals],
            "key int, s timestamp_ntz, e timestamp_ntz",
        ),
        ["key"],
        *"tse",
    )
    expected = [
        (ts, start, end)
        for ts in timestamps
        for start, end in intervals
        if start <= ts < end
    ]
    assert to_sorted_rows(actual, *"tse") == sorted(expected)


@pytest.mark.parametrize("narrow_items", [4, 100])
def test_itemset_counts_are_exact_regardless_of_basket_size_threshold(
    spark, narrow_items
):
    rng = random.Random(2)
    basket_items = [
        rng.sample(range(14), size) for size in [14, 11, 9, 7] + [1, 2, 3, 4] * 8
    ]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    baskets = Baskets(
        create_local_df(spark, rows, "basket int, item int"), narrow_items
    )

    def find_frequent_itemsets(size):
        counts = Counter(
            c for items in basket_items for c in combinations(sorted(items), size)
        )
        return sorted((*items, count) for items, count in counts.items() if count >= 3)

    assert to_sorted_rows(baskets.pairs(3)) == find_frequent_itemsets(2)
    frequent_pairs = create_local_df(
        spark, find_frequent_itemsets(2), "a int, b int, shared int"
    )
    assert to_sorted_rows(baskets.triples(frequent_pairs, 3)) == find_frequent_itemsets(
        3
    )


def test_similar_sets_have_exact_jaccard_scores_and_include_identical_sets(spark):
    rng = random.Random(3)
    sets = {}
    for cluster in range(12):
        base_items = rng.sample(range(150), 16)
        for member in range(4):
            sets[f"{cluster}-{member}"] = {
                0,
                *rng.sample(base_items, 12),
                rng.randrange(150),
            }
    sets |= {f"copy-{n}": sets["0-0"] for n in range(3)} | {
        "tiny": {0},
        "tiny too": {0},
    }
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a]) >= 5 and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    actual = to_sorted_rows(
        find_similar_sets(
            create_local_df(spark, rows, "owner string, item int"), 0.5, 5
        )
    )
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 40
    assert {row for row in expected if row[3] == 1} <= set(actual) <= expected


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("direct", [20, 1000])
def test_finds_all_fuzzy_matches_with_and_without_index(spark, direct):
    rng = random.Random(4)

    def generate_words(count):
        scopes = ["large"] * 9 + ["small"]
        return {
            (rng.choice(scopes), "".join(rng.choices("abé😀", k=rng.randrange(7))))
            for _ in range(count)
        }

    texts = generate_words(80)
    entries = generate_words(120)
    actual = find_fuzzy_matches(
        create_local_df(spark, texts, "scope string, text string"),
        create_local_df(spark, entries, "scope string, entry string"),
        max_edits=2,
        direct=direct,
    )
    pair_distances = [
        (s, t, e, edit_distance(t, e)) for s, t in texts for z, e in entries if s == z
    ]
    expected = sorted(row for row in pair_distances if row[3] <= 2)
    assert to_sorted_rows(actual, "scope", "text", "entry", "edits") == expected


def test_indexed_fuzzy_matching_equals_brute_force_across_string_lengths(spark):
    rng = random.Random(5)

    def apply_random_edits(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "x", "😀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    lengths = [*range(27, 39)] * 3 + [80, 256, 5000]
    entries = ["".join(rng.choices("abcé😀", k=length)) for length in lengths]
    texts = {apply_random_edits(entry) for entry in entries for _ in range(15)}
    dfs = [
        create_local_df(
            spark, [("scope", word) for word in words], f"scope string, {name} string"
        )
        for name, words in (("text", texts), ("entry", entries))
    ]
    indexed_matches, brute_force_matches = (
        to_sorted_rows(find_fuzzy_matches(*dfs, 2, threshold), "text", "entry", "edits")
        for threshold in (1, 100)
    )
    assert indexed_matches == brute_force_matches and len(brute_force_matches) > 300

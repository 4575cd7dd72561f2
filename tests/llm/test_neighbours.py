"""Tests for approximate nearest neighbour search against brute-force pairwise scoring."""

from __future__ import annotations

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.neighbours import (
    IndexConfig,
    MultiIndex,
    compute_binary_codes,
    learn_rotation,
    find_nearest_neighbours,
)
from playmart.session import create_local_df
from tests.llm.corpus import SCALE_FACTOR, shared_rows, with_conflicting_columns
from tests.support import to_sorted_rows, get_shared_data_dir


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def compute_recall(result, vectors: dict[int, list[float]], k: int = 20) -> float:
    """Return recall@k, asserting that ranks, ordering and scores are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    actual, hits = to_sorted_rows(result), []
    query_ids = sorted(n for n in vectors if n % 20 == 0)
    assert [row[:2] for row in actual] == [
        (n, rank + 1) for n in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        scores = dict(zip(ids, matrix @ np.array(vectors[query_id], np.float64)))
        del scores[query_id]
        neighbours = [
            (-score, vec_id) for *_, vec_id, score in actual[i * k : (i + 1) * k]
        ]
        assert neighbours == sorted(neighbours)
        assert [-score for score, _ in neighbours] == pytest.approx(
            [scores[n] for _, n in neighbours], rel=1e-12
        )
        threshold = sorted(scores.values())[-k]
        hits += [scores[n] >= threshold - 1e-12 for _, n in neighbours]
    return np.mean(hits)


def test_query_meets_recall_threshold(spark):
    vectors = {row["vec_id"]: row["embedding"] for row in shared_rows("embeddings")}
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, get_shared_data_dir(SCALE_FACTOR)),
            vectors,
        )
        >= 0.95
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "one-sided", "wide"])
def test_recall_with_multiple_shards_and_varying_norms(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 300 if shape == "wide" else 24))
    if shape == "clustered":
        points = points * 0.3 + rng.normal(size=(12, 24))[rng.integers(12, size=3000)]
    points = np.abs(points) if shape == "one-sided" else points
    points = (points * rng.lognormal(sigma=0.3, size=(3000, 1))).astype(np.float32)
    points[::3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    config = IndexConfig(sample_rows=500, shard_rows=1100)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, config
    )
    assert compute_recall(result, vectors) >= 0.95


@pytest.mark.parametrize("radius", [0, 3, 8, 21, 40, 128])
def test_probes_retrieve_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(2)
    noise_scale = 4 * rng.random((4000, 1)) ** 2
    points = rng.normal(size=16) + rng.normal(size=(4000, 16)) * noise_scale
    codes = compute_binary_codes(
        points, learn_rotation(rng.normal(size=(500, 16)), 128)
    )
    index = MultiIndex(codes)
    for code in codes[:20]:
        probes = [
            index.probe(code, flips, radius)
            for flips in range(radius // index.tables + 1)
        ]
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        candidates = np.flatnonzero(np.any(probes, axis=0))
        assert set(np.flatnonzero(distances <= radius)) <= set(candidates)
        assert (index.distances(code, candidates) == distances[candidates]).all()
        assert radius > 8 or len(candidates) < 0.7 * len(codes)


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(3).normal(size=(800, 64)) * np.linspace(0.1, 2, 64)
    learned = learn_rotation(sample, 64)
    baseline = learn_rotation(sample[:0], 64)
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(sample @ learned).sum() > 1.02 * np.abs(sample @ baseline).sum()


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (5, [2, 1]),
        (5, [1, 1]),
        (3, [2, -1]),
        (4, [-1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            (None, [9, 9]),
            *((20 * n + 20, v) for n, v in enumerate(invalid_vectors)),
        ],
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert to_sorted_rows(result) == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df, 3).count() == 0

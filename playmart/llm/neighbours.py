"""Approximate nearest neighbours by inner product, using multi-index hashing of binary codes.

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) encodes each vector's
direction as a binary code. Each code is split into 16-bit substrings, each the key of a hash table.
By the pigeonhole principle, probing every table within a small Hamming radius retrieves every code
within a larger one (Norouzi, Punjani and Fleet, 2012). Candidates are reranked on the original
vectors.

The search radius adapts to each query. The current k-th best score bounds the angle to any better
vector, and the angle gives the expected Hamming distance. Recall is therefore independent of data
size and distribution, but cost is not: when the nearest neighbours are barely closer than unrelated
vectors, the probes scan most of the index.

The index is split into shards of bounded size, and every query block is run against every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from playmart.operators.ordering import top_per_group
from playmart.storage.scratch import materialize_with_metrics

_SUBSTRING_BITS = 16
_KEYS = np.arange(1 << _SUBSTRING_BITS, dtype=np.intp)
_INLINE_SLOTS = 2
_ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class IndexConfig:
    """Code length, search and partitioning settings for the index."""

    bits: int = 256
    """Code length. Must be a multiple of 64."""
    margin: float = 1.5
    """Standard deviations by which the radius exceeds a better vector's expected distance."""
    sample_rows: int = 8192
    """Maximum number of vectors sampled to learn the rotation. All vectors are indexed."""
    shard_rows: int = 1 << _SUBSTRING_BITS
    block_queries: int = 16_384


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own ID, and returns all other vectors if there are at most ``k``. The score is the inner
    product in double precision, and ties go to the smaller ID. Rows with a null ID are dropped, as
    are vectors that are null, zero or contain a null or non-finite component. Shorter vectors are
    zero-padded. A duplicate ID is returned once, with its best score. Empty input gives empty
    output.
    """
    metric_exprs = {
        "rows": count("*"),
        "width": coalesce(F.max(size("embedding")), lit(1)),
    }
    vectors, vector_metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors), "vectors", **metric_exprs
    )
    queries, query_metrics = materialize_with_metrics(
        _filter_valid_vectors(queries), "query-vectors", **metric_exprs
    )
    width = max(vector_metrics["width"], query_metrics["width"])
    rotation = learn_rotation(
        _sample_vectors(vectors, vector_metrics["rows"], config, width), config.bits
    )

    num_shards = max(math.ceil(vector_metrics["rows"] / config.shard_rows), 1)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(query_metrics["rows"] / config.block_queries),
        math.ceil(num_cores / num_shards),
    )

    def group_by_tile(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucket = (
            pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(bucket_col)
        )
        replicated = rows.select(
            "*",
            bucket,
            expr(f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}"),
        )
        tiles = replicated.select(
            *rows.columns, expr(f"shard * {num_blocks} + block AS {bucket_col}_tile")
        )
        return tiles.repartitionById(
            num_shards * num_blocks, f"{bucket_col}_tile"
        ).groupBy(f"{bucket_col}_tile")

    candidates = (
        group_by_tile(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_tile(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(
            lambda shard, block: _search_tile(shard, block, rotation, k, config.margin),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    nearest = top_per_group(best_scores, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.selectExpr("query_id", "position AS rank", "vec_id", "score")


def learn_rotation(sample: np.ndarray, bits: int) -> np.ndarray:
    """Learn a rotation into ``bits`` dimensions that reduces the sample's quantisation error."""

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = orthogonalize(
        np.random.default_rng(0).normal(size=(sample.shape[1], bits))
    )
    for _ in range(_ROTATION_ITERATIONS):
        # Adding the current rotation preserves it in directions that the sample does not span.
        rotation = orthogonalize(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of the rotated vectors into 64-bit words."""
    batches = np.array_split(vectors, len(vectors) // 4096 + 1)
    return np.vstack(
        [np.packbits(batch @ rotation > 0, axis=1) for batch in batches]
    ).view(np.uint64)


class MultiIndex:
    """A shard's hash tables, one per code substring, mapping substring values to rows.

    Each bucket stores its first two rows inline, which is enough for most buckets. Additional rows
    overflow into a shared array.
    """

    def __init__(self, codes: np.ndarray):
        substrings = codes.view(np.uint16)
        self.size, self.tables = substrings.shape
        self._words = np.ascontiguousarray(codes.T)
        self._bases = np.arange(self.tables) << _SUBSTRING_BITS
        self._shells = [
            _KEYS[np.bitwise_count(_KEYS) == n] for n in range(_SUBSTRING_BITS + 1)
        ]
        buckets = (substrings + self._bases).ravel()
        self._rows = (np.argsort(buckets, kind="stable") // self.tables).astype(
            np.int32
        )
        sizes = np.bincount(buckets, minlength=self.tables * len(_KEYS))
        self._ends = np.cumsum(sizes, dtype=np.int32)
        self._overflow = (sizes - _INLINE_SLOTS).astype(np.int32)
        self._overflows = sizes > _INLINE_SLOTS
        self._slots = np.full(
            (len(sizes), _INLINE_SLOTS), self.size, np.min_scalar_type(self.size)
        )
        for slot in range(_INLINE_SLOTS):
            self._slots[sizes > slot, slot] = self._rows[
                (self._ends - sizes + slot)[sizes > slot]
            ]

    def probe(self, code: np.ndarray, bit_flips: int, radius: int) -> np.ndarray:
        """Return a mask of rows with a substring exactly ``bit_flips`` bits from that of ``code``.

        Only the tables required for ``radius`` are probed. Probing with up to
        ``radius // tables`` bit flips finds every code within the radius.
        """
        query_buckets = (code.view(np.uint16) + self._bases)[
            : max(radius - bit_flips * self.tables + 1, 0)
        ]
        buckets = (query_buckets[:, None] ^ self._shells[bit_flips]).ravel()
        is_match = np.zeros(self.size + 1, bool)
        is_match[self._slots.take(buckets, axis=0).ravel().astype(np.intp)] = True
        buckets = buckets.compress(self._overflows.take(buckets))
        sizes = self._overflow.take(buckets)
        offsets = np.repeat(self._ends.take(buckets) - np.cumsum(sizes), sizes)
        is_match[self._rows.take(offsets + np.arange(len(offsets)))] = True
        return is_match[:-1]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the full Hamming distance from ``code`` to each of ``rows``."""
        total = np.zeros(len(rows), np.uint16)
        for query_word, index_words in zip(code, self._words):
            total += np.bitwise_count(index_words.take(rows) ^ query_word)
        return total


class _Shard:
    """A partition of the vectors and its multi-index."""

    def __init__(self, rows: pa.Table, rotation: np.ndarray):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"], len(rotation))
        norms = np.linalg.norm(self._vectors, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._bits = rotation.shape[1]
        self._index = MultiIndex(compute_binary_codes(self._vectors, rotation))

    def search(
        self, query_id: int, query: np.ndarray, code: np.ndarray, k: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` IDs and scores, probing outward and tightening the search radius."""
        unvisited = self._ids != query_id
        ids, scores = self._ids[:0], np.empty(0)
        bit_flips, radius = 0, self._bits
        while bit_flips * self._index.tables <= radius:
            is_candidate = self._index.probe(code, bit_flips, radius) & unvisited
            rows = np.flatnonzero(is_candidate)
            unvisited = unvisited ^ is_candidate
            rows = rows[self._index.distances(code, rows) <= radius]
            products = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            if len(ids) == k:
                rows = rows[products >= scores[-1]]
                products = products[products >= scores[-1]]
            ids, scores = _select_top_k(
                np.append(ids, self._ids[rows]), np.append(scores, products), k
            )
            if len(ids) == k:
                radius = self._radius(scores[-1] / np.linalg.norm(query), margin)
            bit_flips += 1
        return ids, scores

    def _radius(self, projection: float, margin: float) -> int:
        """Estimate the maximum Hamming distance of a vector with this projection onto the query."""
        cosine = projection / (self._longest if projection > 0 else self._shortest)
        flip_prob = math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
        stddev = math.sqrt(self._bits * flip_prob * (1 - flip_prob))
        return min(math.ceil(self._bits * flip_prob + margin * stddev), self._bits)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    if len(np.unique(ids[order[:k]])) < len(order[:k]):
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order[:k]], scores[order[:k]]


def _search_tile(
    rows: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int, margin: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if rows.num_rows and queries.num_rows:
        shard = _Shard(rows, rotation)
        vectors = _to_matrix(queries["embedding"], len(rotation))
        codes = compute_binary_codes(vectors, rotation)
        for query_id, vector, code in zip(queries["vec_id"].to_numpy(), vectors, codes):
            ids, scores = shard.search(query_id, vector, code, k, margin)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_rows = rows.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_rows.select(col("vec_id").cast("bigint"), "embedding").distinct()


def _sample_vectors(
    vectors: DataFrame, rows: int, config: IndexConfig, width: int
) -> np.ndarray:
    """Sample the vectors with the smallest hashes. Prefilter so tasks don't each send a full sample."""
    sample_key = xxhash64("vec_id", "embedding") / 2.0**64 + 0.5
    candidates = vectors.filter(sample_key <= 2 * config.sample_rows / max(rows, 1))
    return _to_matrix(
        candidates.orderBy(sample_key).limit(config.sample_rows).toArrow()["embedding"],
        width,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), width))
    has_value = np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = list_array.flatten().to_numpy()
    return matrix

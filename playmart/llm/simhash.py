"""Near-duplicate detection using SimHash and multi-index hashing.

Fingerprints are split into segments, each used as the key of a hash table. Two fingerprints within
a small Hamming distance are within an even smaller one in some segment (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each fingerprint therefore probes a
small Hamming ball around each of its segments, and candidates are verified on the full distance.

Exact duplicates share a fingerprint and are searched once. Near duplicates can create oversized
buckets. Instead of scanning such a bucket, a probe enumerates the fingerprints within its remaining
distance and looks each one up. This bounds the work per probe without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, expr, posexplode

from playmart.llm.columns import apply_row_udf
from playmart.llm.documents import document_key, select_documents
from playmart.operators.graphs import connected_components
from playmart.operators.grouping import with_group_aggregates
from playmart.operators.joins import null_safe_join, hint_shuffle_join
from playmart.storage.scratch import materialize

BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. Text with fewer than ``shingle_words`` words forms a single shingle. Null,
    empty and blank text has fingerprint zero.
    """
    return apply_row_udf(
        partial(_compute_simhash, width=shingle_words), "bigint", text.cast("binary")
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    num_segments: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Find pairs ``a``, ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear once per segment, in either order. ``max_bucket_size`` caps the number of
    fingerprints a probe is compared with. It and ``num_segments`` affect performance, but not
    which pairs are found.
    """
    segment_bits = [
        range(BITS * n // num_segments, BITS * (n + 1) // num_segments)
        for n in range(num_segments)
    ]
    # If every segment differed by more than its radius, the total would exceed max_distance.
    flip_masks = [
        _hamming_ball_masks(bits, (max_distance - n) // num_segments)
        for n, bits in enumerate(segment_bits)
    ]
    masks = _bigint_array_literal(
        [sum(1 << bit for bit in bits) for bits in segment_bits]
    )

    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    masked = distinct.select("fingerprint", posexplode(masks).alias("segment", "mask"))
    entries = masked.selectExpr(
        "segment", "fingerprint & mask AS bucket", "fingerprint AS b"
    )
    bucket_keys = ["segment", "bucket"]
    bucket_sizes = entries.groupBy(*bucket_keys).count()
    oversized = materialize(
        bucket_sizes.filter(col("count") > max_bucket_size).drop("count"), "crowded"
    )

    # To compare each pair of buckets only once, probe from the higher bucket to the lower.
    probes = (
        entries.withColumn(
            "flips",
            explode(array(*map(_bigint_array_literal, flip_masks))[col("segment")]),
        )
        .filter("bucket ^ flips <= bucket")
        .selectExpr("segment", "bucket ^ flips AS bucket", "b AS a", "flips")
    )
    small_bucket_entries = hint_shuffle_join(
        null_safe_join(entries, oversized, bucket_keys, "left_anti")
    )
    scan_matches = null_safe_join(probes, small_bucket_entries, bucket_keys).filter(
        f"bit_count(a ^ b) <= {max_distance} AND (flips != 0 OR b < a)"
    )
    candidates = _find_probe_matches(
        null_safe_join(probes, oversized, bucket_keys, "left_semi"),
        segment_bits,
        max_distance,
    )
    lookup_matches = null_safe_join(candidates, distinct.toDF("b"), ["b"], "left_semi")
    return scan_matches.select("a", "b").union(lookup_matches)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near-duplicate fingerprints.

    Returns one row per input row. Null, empty and blank texts share fingerprint zero, which is
    matched like any other. Duplicate rows get identical results. Other columns are ignored, and
    empty input produces empty output.

    Output columns: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest ``doc_id``,
    null only if all are null), ``kept`` (true for that document), and the ``document`` key.
    """
    fingerprints = docs.select(
        document_key("text").alias("document"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = fingerprints.selectExpr("fingerprint AS node").distinct()
    components = connected_components(
        nodes, find_hamming_pairs(fingerprints, max_distance)
    )
    labels = components.selectExpr("node AS fingerprint", "component")
    members = materialize(
        null_safe_join(fingerprints, labels, ["fingerprint"]), "near-duplicates"
    )
    return with_group_aggregates(
        members, ["component"], F.min("document").alias("keeper")
    ).selectExpr(
        "document.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "document = keeper AS kept",
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns."""
    canonical_docs = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("kept")
    return select_documents(
        docs, document_key("text"), canonical_docs.select("document").distinct()
    )


def _compute_simhash(text: bytes | None, width: int) -> int:
    words = (text or b"").lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _find_probe_matches(
    probes: DataFrame, segment_bits: Sequence[range], max_distance: int
) -> DataFrame:
    """Enumerate every possible ``b`` in each probed bucket within ``max_distance`` of ``a``."""
    other_bits = [
        [bit for bit in range(BITS) if bit not in bits] for bits in segment_bits
    ]
    radii = range(max_distance, -1, -1)
    flip_masks = array(
        *(
            array(
                *(
                    _bigint_array_literal(_hamming_ball_masks(bits, radius))
                    for radius in radii
                )
            )
            for bits in other_bits
        )
    )
    return (
        probes.withColumn(
            "more", explode(flip_masks[col("segment")][bit_count("flips")])
        )
        .withColumn("b", expr("a ^ flips ^ more"))
        .filter("flips != 0 OR b < a")
        .select("a", "b")
    )


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return [sum(1 << bit for bit in subset) for subset in subsets]


def _bigint_array_literal(masks: Sequence[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{value}L' for value in signed)})").cast(
        "array<bigint>"
    )

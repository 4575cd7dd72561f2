"""Test SimHash clustering against a brute-force comparison of all fingerprint pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from playmart.llm import queries
from playmart.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from playmart.session import create_local_df
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    load_shared_texts,
)
from tests.support import to_sorted_rows, get_shared_data_dir


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in texts
    )


def test_query_matches_brute_force_clusters(spark):
    result = to_sorted_rows(
        queries.near_duplicate_documents(spark, get_shared_data_dir(SCALE_FACTOR))
    )
    expected = brute_force_clusters(load_shared_texts())
    assert result == [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    ]


def test_clusters_edge_case_texts_and_transitive_near_duplicates(spark):
    words = generate_text(3, 1500).split()
    sliding_windows = [
        " ".join(words[start : start + 1200]) for start in range(0, 300, 3)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ONE",
                "one two",
                generate_text(4, 70_000),
                *sliding_windows,
            ]
        )
    )
    groups = find_near_duplicate_groups(make_corpus(spark, texts.items()))
    result = to_sorted_rows(groups, "doc_id", "fingerprint", "component_id")
    expected = brute_force_clusters(texts)
    assert [
        (doc_id, value % 2**64, min_id) for doc_id, value, min_id in result
    ] == expected
    assert any(
        (value ^ expected[min_id][1]).bit_count() > 2 for _, value, min_id in expected
    )


@pytest.mark.parametrize(
    "distance, segments, crowded_above",
    [(2, 2, 1024), (2, 2, 3), (3, 3, 20), (0, 2, 3), (1, 4, 3)],
)
def test_finds_all_hamming_pairs_regardless_of_bucket_skew(
    spark, distance, segments, crowded_above
):
    rng = random.Random(5)
    flippable_bits = [0, 1, 9, 20, 21, 31, 32, 33, 42, 50, 62, 63]
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        for center in centers * 100
    }
    df = create_local_df(
        spark, [(v - (v >> 63 << 64),) for v in fingerprints], "fingerprint bigint"
    )
    pairs = find_hamming_pairs(df, distance, segments, crowded_above).collect()
    expected = {
        frozenset(p)
        for p in combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    }
    assert {frozenset((a % 2**64, b % 2**64)) for a, b in pairs} == expected


def test_deduplication_keeps_one_row_with_min_id_per_group(spark):
    text = generate_text(6, 300)
    other_text = generate_text(7, 300)
    docs = make_corpus(
        spark,
        [(5, text), (3, text), (3, text), (None, text), (None, other_text), (9, None)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, other_text),
        (3, text),
        (9, None),
    ]


def test_deduplication_handles_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0

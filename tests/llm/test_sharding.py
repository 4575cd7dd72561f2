"""Test sharding against a scalar implementation of the published jump consistent hash."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pytest
import xxhash

from playmart.llm import queries
from playmart.llm.sharding import assign_shards, find_moved_rows, write_shards
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    load_shared_texts,
)
from tests.support import to_sorted_rows, get_shared_data_dir


def reference_shard(key: int, num_shards: int) -> int:
    state = xxhash.xxh64_intdigest(str(key).encode(), 42)
    shard = -1
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        state = (state * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((state >> 33) + 1)))
    return shard


def assert_contiguous_positions(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_query_shards_every_document_by_id(spark):
    result = queries.document_shards(spark, get_shared_data_dir(SCALE_FACTOR))
    assert to_sorted_rows(result.drop("slot")) == sorted(
        (
            n,
            len(data) + 16,
            crc32(data),
            "key",
            reference_shard(n, 40),
            reference_shard(n, 41),
        )
        for n, text in load_shared_texts().items()
        for data in [(text or "").encode()]
    )
    assert_contiguous_positions(result)


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = find_moved_rows(spark.range(50_000), 40, 50, key="id").collect()
    assert len(moved_rows) == pytest.approx(10_000, rel=0.05)
    assert {row.new_shard for row in moved_rows} == set(range(40, 50))


def test_slots_for_null_and_duplicate_keys_are_independent_of_row_order(spark):
    rows = [
        (key, text) for key in (None, 7, 7, -1, 2**63 - 1) for text in EDGE_CASE_TEXTS
    ]
    docs = make_corpus(spark, rows)
    sharded_df = assign_shards(docs.selectExpr("*", "'theirs' AS slot"), 3)
    assert sharded_df.columns == [*docs.columns, "slot", "shard"]
    assert_contiguous_positions(sharded_df)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 4
    rerun_df = assign_shards(docs.repartition(5).selectExpr("*", "'theirs' AS slot"), 3)
    assert to_sorted_rows(rerun_df) == to_sorted_rows(
        sharded_df
    ) and rerun_df.count() == len(rows)


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    write_shards(spark.range(200), str(tmp_path / "shards"), 4, key="id")
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_rows(stored_df) == [(n, reference_shard(n, 4)) for n in range(200)]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_corpus(spark, []), 1).count() == 0
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_corpus(spark, []), 0)

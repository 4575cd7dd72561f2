"""Tests for exact deduplication against a brute-force full-text comparison."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from playmart.llm import queries
from playmart.llm.documents import document_key, select_documents
from playmart.llm.exact_dedup import (
    split_content_chunks,
    drop_duplicates,
    find_duplicate_groups,
)
from playmart.storage.scratch import materialize
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    load_shared_texts,
)
from tests.support import get_executed_plan, to_sorted_rows, get_shared_data_dir

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for keep_id in [min(group)[1]]
        for _, doc_id in group
    )


def collect_chunks(spark, *texts: str) -> list[list[bytes]]:
    chunks_df = make_corpus(spark, enumerate(texts)).select(
        "doc_id", split_content_chunks(col("text"))
    )
    return [list(map(bytes, chunks)) for _, chunks in to_sorted_rows(chunks_df)]


def test_query_matches_brute_force_dedup(spark):
    result = queries.duplicate_documents(spark, get_shared_data_dir(SCALE_FACTOR))
    assert to_sorted_rows(result, *COLUMNS) == brute_force_dedup(load_shared_texts())
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


@pytest.mark.parametrize("options", [{}, {"stretches": 2, "hash_bits": 1}], ids=str)
def test_groups_edge_case_texts_correctly_despite_hash_collisions(spark, options):
    long_text = generate_text(1, 30_000)
    variants = [
        long_text,
        long_text.replace(" ", "\n\t"),
        long_text + "x",
        "x" + long_text,
        long_text[::-1],
        "z" * 50_000,
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *variants,
                "o n e",
                "ONE",
                "onE",
                "eno",
            ]
        )
    )
    result = find_duplicate_groups(make_corpus(spark, texts.items()), **options)
    assert to_sorted_rows(result, *COLUMNS) == brute_force_dedup(texts)


def test_chunking_is_lossless_and_insertion_changes_few_chunks(spark):
    text = generate_text(2, 40_000)
    uniform = "語" * 100_000
    edited = f"{text[:999]}new{text[999:]}"
    original_chunks, edited_chunks, uniform_chunks, empty_chunks = collect_chunks(
        spark, text, edited, uniform, ""
    )
    assert (
        b"".join(original_chunks) == text.encode()
        and b"".join(uniform_chunks) == uniform.encode()
    )
    assert (
        len(original_chunks) > 100
        and len(set(edited_chunks) - set(original_chunks)) <= 3
    )
    assert max(map(len, uniform_chunks)) <= 8 * 32 * 256 and empty_chunks == []


def test_dedup_handles_identical_rows_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "c"),
        (2, "d"),
        (2, "e"),
    ]
    docs = make_corpus(spark, rows)
    assert Counter(row.kept for row in find_duplicate_groups(docs).collect()) == {
        True: 5,
        False: 2,
    }
    deduped_df = drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "b"),
        (None, "c"),
        (1, "a"),
        *rows[-2:],
    ]


def test_select_documents_shuffles_text_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = materialize(make_corpus(spark, [(1, "a")]), "docs")
    key = document_key("text")
    keys_df = materialize(docs.select(key.alias("document")), "keys")
    assert (
        get_executed_plan(select_documents(docs, key, keys_df)).count("Exchange") == 2
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_duplicates(make_corpus(spark, [])).count() == 0

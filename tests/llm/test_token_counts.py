"""Test incremental token counts against re-encoding the full text."""

from __future__ import annotations

import base64
import random
import re

import pytest
import tiktoken
from pyspark.sql.functions import col, expr

from playmart.llm import queries
from playmart.llm.token_counts import (
    EDITS_TYPE,
    TokenCounter,
    apply_edits,
    with_token_trees,
)
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    load_shared_texts,
)
from tests.support import get_executed_plan, to_sorted_rows, get_shared_data_dir

PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"  \n\t\r'.,!sdt1é語。\u00a0\x1c_",
    "'ll",
    " the",
    "ing",
    "🙂",
    "   ",
    "42",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def count(vocabulary):
    lines = map(bytes.split, vocabulary.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def generate_random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    offsets = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 4)))
    edits = [
        (start, rng.choice([start, min(start + 1, end), end]), "".join(fragments))
        for start, end in zip(offsets[::2], offsets[1::2])
        for fragments in [
            rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 2, 40]))
        ]
    ]
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return edits, text


def test_query_counts_match_tokenizer_before_and_after_cleaning(spark, count):
    def clean_text(text):
        for pattern, template in queries.CLEANING_REPLACEMENTS.items():
            text = re.sub(pattern, template, text or "")
        return text

    texts = load_shared_texts()
    result = queries.cleaned_token_counts(spark, get_shared_data_dir(SCALE_FACTOR))
    actual = to_sorted_rows(
        result, "doc_id", "tokens", "tokens_after_edits", "recounted_chars"
    )
    expected = sorted(
        (n, count(text), count(clean_text(text))) for n, text in texts.items()
    )
    assert [row[:3] for row in actual] == expected
    assert (
        0
        < sum(row[3] for row in actual)
        < 0.2 * sum(len(text or "") for text in texts.values())
    )
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("leaf_chars", [1, 12])
def test_counts_remain_exact_across_multiple_edit_batches(
    spark, vocabulary, count, leaf_chars
):
    rng = random.Random(leaf_chars)
    rows = []
    expected = []
    for doc_id in range(1500):
        original_text = text = "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 80))
        )
        edit_batches = []
        for _ in range(3):
            edits, text = generate_random_edits(rng, text)
            edit_batches.append(edits)
        rows.append((doc_id, original_text, edit_batches))
        expected.append((doc_id, text, count(text)))
    counter = TokenCounter(vocabulary, leaf_chars)
    docs = with_token_trees(
        make_corpus(spark, rows, f", series array<{EDITS_TYPE}>"), counter
    )
    for batch_index in range(3):
        docs = apply_edits(docs, col("series")[batch_index], counter)
    assert to_sorted_rows(docs, "doc_id", "text", "tokens") == expected


def test_persisted_tree_recounts_only_edited_leaves(spark, vocabulary, count, tmp_path):
    text = generate_text(1, 200_000)
    counter = TokenCounter(vocabulary)
    with_token_trees(make_corpus(spark, [(1, text)]), counter).write.parquet(
        str(tmp_path / "trees")
    )
    edit = expr("array(struct(500000, 500003, ' and so on'))")
    row = apply_edits(
        spark.read.parquet(str(tmp_path / "trees")), edit, counter
    ).first()
    assert row.tokens == count(f"{text[:500_000]} and so on{text[500_003:]}")
    assert row.recounted_chars < 600


def test_counts_tokens_in_very_long_whitespace_run(vocabulary):
    assert list(TokenCounter(vocabulary).leaves(" " * 2_000_000 + "x")) == [
        (2_000_001, 2_000_000)
    ]


def test_handles_edge_case_texts_and_edits(spark, vocabulary, count):
    cases = [
        *(
            (text, None, text)
            for text in [*EDGE_CASE_TEXTS, "<|endoftext|>", "a" * 20_000]
        ),
        (None, [(0, 0, "new")], "new"),
        ("abcdef", [(4, 99, None), (-5, 1, "X")], "Xbcd"),
        ("abcdef", [(1, 4, "-"), (2, 5, "+"), (3, 2, "!")], "a-+!f"),
        ("abc", [None, (None, 2, "x"), (0, 3, "")], ""),
    ]
    counter = TokenCounter(vocabulary)
    docs = make_corpus(
        spark,
        [(None, *case) for case in cases * 2],
        f", edits {EDITS_TYPE}, wanted string",
    )
    edited_rows = apply_edits(
        with_token_trees(docs, counter), col("edits"), counter
    ).collect()
    assert len(edited_rows) == 2 * len(cases)
    assert all(
        (row.text, row.tokens) == (row.wanted, count(row.wanted)) for row in edited_rows
    )
    assert with_token_trees(make_corpus(spark, []), counter).collect() == []

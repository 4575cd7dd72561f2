"""Test PII detection against reference regexes and held-out examples. All PII is synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playmart.llm import queries
from playmart.llm.pii import find_personal_data, redact, train_span_model
from playmart.llm.pii_examples import generate_synthetic_examples
from playmart.llm.pii_patterns import find_pattern_spans
from playmart.llm.semi_crf import viterbi_decode, compute_expected_counts
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    load_shared_texts,
)
from tests.support import get_shared_data_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]
        luhn = sum(
            sum(map(int, str(digit * (1 + n % 2)))) for n, digit in enumerate(digits)
        )
        return {
            "email": True,
            "ip": all(int(octet) <= 255 for octet in re.findall("[0-9]+", candidate)),
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_segmentations(num_tokens: int, max_length: int, num_labels: int):
    if not num_tokens:
        yield []
    for start in range(max(num_tokens - max_length, 0), num_tokens):
        for prefix in enumerate_segmentations(start, max_length, num_labels):
            yield from (
                [*prefix, (start, num_tokens, label)] for label in range(num_labels)
            )


@pytest.fixture(scope="module")
def model(spark):
    docs = queries.read_table(spark, get_shared_data_dir(SCALE_FACTOR), "documents")
    return train_span_model(generate_synthetic_examples(docs))


def test_query_preserves_base_spans_and_does_not_flag_clean_documents(spark):
    texts = load_shared_texts()
    result = queries.personal_data_spans(
        spark, get_shared_data_dir(SCALE_FACTOR)
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        text = texts[row.doc_id] or ""
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        counts = Counter(span.partition(":")[0] for span in base_spans)
        assert row[1:5] == tuple(counts[kind] for kind in PATTERNS)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert bool(row.spans) == bool(base_spans or re.search(r"\b[0-9]{16}\b", text))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+-( é", "1.2", "255", "0256", "b.c", "4111 1111", "1111"]
        )
    )
)
def test_linear_search_matches_reference_regexes(fragments):
    text = "".join(fragments)
    assert list(find_pattern_spans(text)) == reference_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 1:, 0] = -np.inf
    by_segment = np.zeros_like(scores)
    by_transition = np.zeros_like(transitions)
    weights = {}
    for segments in enumerate_segmentations(6, 3, 3):
        indices = [(end - 1, end - start - 1, label) for start, end, label in segments]
        label_pairs = list(pairwise([0, *(label for *_, label in segments), 0]))
        weight = np.exp(
            sum(scores[i] for i in indices) + sum(transitions[p] for p in label_pairs)
        )
        weights[tuple(segments)] = weight
        np.add.at(by_segment, tuple(zip(*indices)), weight)
        np.add.at(by_transition, tuple(zip(*label_pairs)), weight)
    assert tuple(viterbi_decode(scores, transitions)) == max(weights, key=weights.get)
    for actual, totals in zip(
        compute_expected_counts(scores, transitions), (by_segment, by_transition)
    ):
        assert np.allclose(actual, totals / sum(weights.values()))


def test_model_predicts_exact_span_boundaries_and_labels_on_held_out_examples(
    spark, model
):
    held_out_docs = make_corpus(spark, [(n, generate_text(n, 30)) for n in range(300)])
    examples = generate_synthetic_examples(held_out_docs, 2000).collect()[1500:]
    expected = {(row.text, *span) for row in examples for span in row.spans}
    predicted = {
        (row.text, *span) for row in examples for span in model.spans(row.text)
    }
    assert len(predicted & expected) >= 0.93 * max(len(expected), len(predicted))


def test_model_detects_pii_missed_by_regexes(spark, model):
    expected = {
        "write to una [at] example [dot] org today": "write to [EMAIL] today",
        "🙂 ring (020) 555-0142 or +1 (020) 555-0143, please": "🙂 ring [PHONE] or [PHONE], please",
        "cards 4111111111111111 4111111111111112 expired": "cards [CARD] [CARD] expired",
        "ask Dr. Una Example of 12 Sample Street about it": "ask [NAME] of [ADDRESS] about it",
        "since version 2.0 of 1998 it costs $12.50": "since version 2.0 of 1998 it costs $12.50",
    }
    result = find_personal_data(make_corpus(spark, enumerate(expected)), model)
    assert (
        dict(result.select("text", redact(col("text"), col("spans"))).collect())
        == expected
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    suffix = " una@example.org"
    long_texts = [generate_text(1, 100_000), "a" * 300_000, "7" * 300_000, "1, " * 1500]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *EDGE_CASE_TEXTS[:-1],
        *(text + suffix for text in long_texts),
    ]
    rows = find_personal_data(
        make_corpus(spark, [(None, text) for text in texts]), model
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        length = len(row.text or "")
        expected = (
            [("email", length - len(suffix) + 1, length)] if length > 1000 else []
        )
        assert (
            list(map(tuple, row.spans)) == list(map(tuple, row.base_spans)) == expected
        )


def test_training_handles_empty_corpus_and_empty_training_set(spark):
    examples = generate_synthetic_examples(make_corpus(spark, []), 5)
    assert examples.count() == 5
    empty_model = train_span_model(examples.limit(0))
    assert list(empty_model.spans("call 020-555-0142")) == []
    assert find_personal_data(make_corpus(spark, []), empty_model).collect() == []

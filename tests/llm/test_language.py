"""Tests for language identification on held-out documents, and its Bloom filters against exact sets."""

from __future__ import annotations

import random
from zlib import crc32

import pytest

from playmart.llm import queries
from playmart.llm.language import (
    FilterConfig,
    identify_language,
    keep_known_languages,
    train_filters,
)
from tests.llm.corpus import SCALE_FACTOR, make_corpus, generate_text, shared_rows
from tests.support import to_sorted_rows, get_shared_data_dir


def generate_text_in_alphabet(alphabet_id: int, seed: int, num_words: int = 300) -> str:
    """Generate synthetic text in the six-letter alphabet selected by ``alphabet_id``."""
    rng = random.Random(seed)
    letters = [chr(0x4E00 + 6 * alphabet_id + n) for n in range(6)]
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(num_words))


def make_labelled_corpus(spark, rows):
    return make_corpus(spark, [(None, *row) for row in rows], ", lang string")


def test_predicts_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in shared_rows("documents")}
    result = queries.document_languages(
        spark, get_shared_data_dir(SCALE_FACTOR)
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)


def test_bitmasks_support_more_than_eight_languages(spark):
    filters = train_filters(
        make_labelled_corpus(
            spark, [(generate_text_in_alphabet(n, 0), f"l{n}") for n in range(19)]
        )
    )
    assert all(
        filters.classify(generate_text_in_alphabet(n, 1))[0] == f"l{n}"
        for n in range(19)
    )


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    diverse_text = " ".join(generate_text_in_alphabet(n, 0) for n in range(1, 25))
    config = FilterConfig(cells=1 << 14, probes=2)
    filters = train_filters(
        make_labelled_corpus(
            spark, [(generate_text_in_alphabet(0, 0), "plain"), (diverse_text, "rich")]
        ),
        config,
    )
    assert filters.false_positive_rates[1] > 0.7

    def extract_ngrams(text):
        return [ngram for block in config.grams(text) for ngram in block.tolist()]

    text = " ".join(generate_text_in_alphabet(n, 1) for n in (0, 0, 50, 51))
    training_ngrams = set(extract_ngrams(generate_text_in_alphabet(0, 0)))
    hit_rate = sum(ngram in training_ngrams for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )
    assert hit_rate < 0.5 and filters.classify(text) == (
        "plain",
        pytest.approx(hit_rate, abs=0.03),
    )


def test_classifies_full_text_and_breaks_ties_by_language_order(spark):
    rows = [
        (generate_text(0, 2000), "b"),
        (generate_text(0, 2000), "a"),
        (generate_text_in_alphabet(0, 0), "c"),
    ]
    filters = train_filters(
        make_labelled_corpus(spark, [*rows, (None, "d"), ("12", "e"), ("xyz", None)])
    )
    assert filters.languages == ["a", "b", "c"]
    long_text = f"{generate_text(1, 60_000)} {generate_text_in_alphabet(0, 1, 120_000)}"
    texts = [None, "", "12 !?", generate_text(2, 20).upper(), long_text, "ωψχ φυτ"]
    docs = make_corpus(spark, enumerate(texts))
    predictions = to_sorted_rows(
        identify_language(docs, filters), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "a",
        "c",
        predictions[5][1],
    ]
    assert predictions[5][1] in filters.languages
    assert [score > 0 for *_, score in predictions] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert to_sorted_rows(keep_known_languages(docs, filters)) == to_sorted_rows(
        docs.filter("doc_id IN (3, 4)")
    )


def test_untrained_filters_predict_und_and_drop_only_texts_without_letters(spark):
    filters = train_filters(make_labelled_corpus(spark, []))
    docs = make_corpus(spark, [(1, "words"), (2, "123"), (3, None)])
    assert (
        to_sorted_rows(identify_language(docs, filters), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert to_sorted_rows(keep_known_languages(docs, filters), "doc_id") == [(1,)]

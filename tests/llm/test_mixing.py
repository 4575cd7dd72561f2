"""Tests that source mixing matches a pure-Python reference and interleaves sources evenly."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from playmart.llm import queries
from playmart.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    build_mix_blocks,
    mix_documents,
    plan_mix,
)
from playmart.session import create_local_df
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    shared_rows,
)
from tests.support import get_executed_plan, to_sorted_rows, get_shared_data_dir

SOURCES = ["b"] * 6 + ["Z", "é", "c", "d"]
ROWS = [
    *((n, generate_text(n, 5 + n % 40), SOURCES[n % 10]) for n in range(300)),
    *((300 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (400, "few words only", "A"),
    (401, None, "empty"),
    (None, generate_text(1, 20_000), "c"),
]


def mixed(spark, rows=ROWS, config=MixConfig(block_words=16)):
    docs = make_corpus(spark, rows, ", source string")
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), config)


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: float(scale * weight) for name, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_mix_matches_targets(result, rows):
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    targets = reference_targets(source_sizes)
    actual = result.collect()
    assert Counter((row.doc_id, row.source) for row in actual) == Counter(
        row[::2] for row in rows
    )
    for row in actual:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_query_matches_target_word_counts(spark):
    result = queries.source_mix(spark, get_shared_data_dir(SCALE_FACTOR))
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in shared_rows("documents")
    ]
    assert_mix_matches_targets(result, rows)
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_caps_small_null_and_empty_sources_and_deduplicates_rows(spark):
    assert_mix_matches_targets(mixed(spark, ROWS + ROWS[:50]).taken(), ROWS)


def test_blocks_are_fixed_size_evenly_interleaved_and_deterministic(spark, settings):
    pieces = sorted(mixed(spark).pieces.collect(), key=lambda piece: piece[:2])
    blocks = defaultdict(list)
    for piece in pieces:
        blocks[piece.slot, piece.origin.source].append(piece)
    assert len({slot for slot, _ in blocks}) == len(blocks)
    for source in {source for _, source in blocks}:
        source_blocks = [block for (_, name), block in blocks.items() if name == source]
        for block in source_blocks[:-1]:
            assert [p.offset for p in block] + [16] == [
                0,
                *accumulate(p.words for p in block),
            ]
        running_counts = accumulate(name == source for _, name in blocks)
        share = len(source_blocks) / len(blocks)
        assert (
            max(
                abs(count - share * n)
                for n, count in enumerate(running_counts, start=1)
            )
            < 5
        )

    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted(mixed(spark, ROWS[::-1]).pieces.collect(), key=lambda piece: piece[:2])
        == pieces
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_block_contents_match_mix_plan(spark, rows):
    rows = rows and [*rows, (402, "\n two\n\nlines" + " " * 200_000, "A")]
    docs = make_corpus(spark, rows + rows[:50], ", source string")
    config = MixConfig(block_words=16)
    texts = {doc_id: text for doc_id, text, _ in rows}
    expected = defaultdict(list)
    for piece in sorted(
        mixed(spark, rows, config).pieces.collect(), key=lambda piece: piece[:2]
    ):
        words = (
            texts[piece.document.doc_id]
            .encode()
            .split()[piece.first_word :][: piece.words]
        )
        expected[piece.slot, piece.origin.source].append((piece.document.doc_id, words))
    result = build_mix_blocks(docs, assign_cyclic_weights(docs, (5, 2, 1)), config)
    for block in result.collect():
        actual = [(part.doc_id, part.text.encode().split()) for part in block.parts]
        assert actual == expected.pop((block.slot, block.source))
        assert block.words == sum(len(words) for _, words in actual)
        assert all(part.text in texts[part.doc_id] for part in block.parts)
    assert not expected and "Python" not in get_executed_plan(result)


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = [
        (n, generate_text(n, 10), source)
        for n, source in enumerate("a" * 10 + "b" * 40 + "c" * 10)
    ]
    docs = make_corpus(spark, rows, ", source string")
    weights = create_local_df(
        spark, [("a", 9.0), ("b", 1.0)], "source string, weight double"
    )
    result = mix_documents(docs, weights)
    assert result.columns == docs.columns
    row_counts = Counter(to_sorted_rows(result, "doc_id", "text", "source"))
    assert row_counts.keys() <= set(rows)
    assert Counter((row[2], count) for row, count in row_counts.items()) == {
        ("a", 3): 10,
        ("b", 1): 30,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["empty", "blank"]
)
def test_samples_no_words_from_empty_or_blank_corpus(spark, rows):
    assert to_sorted_rows(mixed(spark, rows).taken(), "target", "taken") == [
        (0.0, 0)
    ] * len(rows)

"""Tests for the lattice encoder against the SentencePiece reference implementation."""

from __future__ import annotations

import random
from itertools import batched

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from playmart.llm import queries
from playmart.llm.piece_model import PieceModel
from playmart.llm.pieces import decode, encode, segment_words
from playmart.session import create_local_df
from tests.llm.corpus import (
    SCALE_FACTOR,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    load_shared_texts,
)
from tests.support import get_executed_plan, to_sorted_rows, get_shared_data_dir


@pytest.fixture(scope="module", params=["merges", "unigram"])
def model_file(request, tmp_path_factory):
    """Return the path to the public model or a unigram variant with synthetic log probabilities."""
    path = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    if request.param == "unigram":
        proto = ModelProto.FromString(path.read_bytes())
        rng = random.Random(0)
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece in proto.pieces:
            piece.score = -rng.randint(16, 128) / 8
        path = tmp_path_factory.mktemp("models") / "unigram.model"
        path.write_bytes(proto.SerializeToString())
    return path


def concat_random_pieces(
    processor: SentencePieceProcessor, num_texts: int
) -> list[str]:
    """Build texts from random pieces. The encoder must recover or improve on their segmentation."""
    rng = random.Random(1)
    ids = (rng.randrange(259, rng.choice([700, 32_000])) for _ in range(12 * num_texts))
    return [processor.decode(list(batch)) for batch in batched(ids, 12)]


def test_query_matches_sentencepiece_ids_without_shuffling_text(spark):
    processor = SentencePieceProcessor(
        model_file=str(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    result = queries.document_pieces(spark, get_shared_data_dir(SCALE_FACTOR))
    expected_ids = {
        doc_id: processor.encode(text) for doc_id, text in load_shared_texts().items()
    }
    assert to_sorted_rows(result) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected_ids.items()
    )
    assert "Bucketed: true" in get_executed_plan(result)
    assert "hashpartitioning(block" not in get_executed_plan(result)


def test_lattice_segmentation_matches_sentencepiece(spark, model_file):
    model = PieceModel(model_file)
    runs = [symbol * count for symbol in " a=-.s" for count in range(1, 50)]
    words = set(
        model.words(
            [*concat_random_pieces(model.processor, 3000), *runs]
        ).values.to_pylist()
    )
    result = segment_words(create_local_df(spark, zip(words), "word string"), model)
    assert dict(result.collect()) == {
        word: model.word_processor.encode(word) for word in words
    }


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model_file):
    model = PieceModel(model_file)
    processor = SentencePieceProcessor(model_file=str(model_file))
    long_texts = [generate_text(1, 3000), "ab" * 2000, " " * 300 + "x"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *long_texts,
        " ",
        "  a  ",
        "<s> </s> <0x41>",
        *concat_random_pieces(processor, 200),
    ]
    docs = make_corpus(spark, [(None, text) for text in texts]).repartition(3)
    encoded = encode(docs, model, keep=["text", "block", "row"], block_bytes=3000)
    rows = encoded.withColumn("decoded", decode(col("ids"), model)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == (None if row.text is None else processor.encode(row.text))
        assert (
            row.round_trip
            and row.decoded == row.text
            and row.block == row.row == "theirs"
        )


def test_merges_consecutive_unknown_pieces_without_byte_fallback(
    spark, model_file, tmp_path
):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.byte_fallback, proto.normalizer_spec.remove_extra_whitespaces = (
        False,
        True,
    )
    del proto.pieces[3:259]
    (tmp_path / "plain.model").write_bytes(proto.SerializeToString())
    model = PieceModel(tmp_path / "plain.model")
    texts = [" one  \n\n\t two\n", "plain words"]
    encoded = to_sorted_rows(encode(make_corpus(spark, enumerate(texts)), model))
    assert encoded == [
        (n, model.processor.encode(text), n == 1) for n, text in enumerate(texts)
    ]


def test_invalid_ids_decode_to_null_and_empty_corpus_returns_no_rows(spark):
    model = PieceModel(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    id_lists = [
        None,
        [None],
        [-1],
        [32_000],
        [],
        [1, 272, 2],
        [0, 272],
        [3 + 0xE2, 272],
        [28705, 272],
    ]
    ids_df = create_local_df(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = [
        text
        for _, text in to_sorted_rows(ids_df.select("n", decode(col("ids"), model)))
    ]
    assert decoded == [None] * 4 + [model.processor.decode(ids) for ids in id_lists[4:]]
    assert encode(make_corpus(spark, []), model).collect() == []

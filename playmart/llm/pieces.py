"""SentencePiece encoding and decoding, with the lattice built from DataFrame operations.

Each distinct word in the corpus is segmented once. Its substrings are joined to the piece table,
the resulting edges are grouped by word, and ``aggregate`` evaluates the Viterbi recurrence over
them. The ids match those produced by the SentencePiece library.

The full text is never shuffled. It is stored in blocks, with each word dictionary-encoded against
its block's vocabulary. Only the vocabularies are segmented, and the resulting ids are shuffled back
to each block's partition. Blocks largely share their most frequent words, so these are taken from
one block, segmented first and broadcast to all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from playmart.llm.columns import batch_by_size, unpack_row_struct
from playmart.llm.piece_model import PieceModel
from playmart.operators.ordering import top_per_group
from playmart.storage.scratch import materialize, materialize_bucketed

# The Viterbi aggregation is quadratic in word length, so longer words are encoded separately.
MAX_WORD_LENGTH = 128

_WORDS_PER_TASK = 50_000

# Limits on the number and character length of the words that are collected and broadcast.
_MAX_COMMON_WORDS = 500_000
_MAX_COMMON_WORD_LENGTH = 24

# Each stored row holds a run of consecutive documents and a slice of their block's vocabulary.
_RUN_BYTES = 1 << 19
_RUN_SCHEMA = (
    "block bigint, sizes array<int>, numbers binary, first int, words array<string>"
)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``word`` with the ``ids`` on the best path through its lattice.

    Words must be normalized and distinct. A word with no complete path is dropped or has null ids.
    If the input is partitioned by ``word``, no edges are shuffled. The piece table is broadcast,
    as its size is bounded by the model's vocabulary.
    """
    max_len = pc.max(pc.utf8_length(model.edges["piece"])).as_py()
    substrings = (
        words.select("word", monotonically_increasing_id().alias("serial"))
        .selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*", f"explode(sequence(greatest(stop - {max_len}, 0), stop - 1)) AS start"
        )
        .withColumn("piece", expr("substring(word, start + 1, stop - start)"))
    )
    piece_table = words.sparkSession.createDataFrame(model.edges)
    edges = substrings.join(broadcast(piece_table), "piece")
    edge = struct("stop", "start", *piece_table.columns[1:])
    # Spark sorts the edges to group them. With `serial` as the leading key, they are presorted.
    lattices = edges.groupBy("serial", "word").agg(collect_list(edge).alias("edges"))
    fields = edges.select(edge.alias("edge")).schema["edge"].dataType
    initial_edge = struct(
        *(lit(0).cast(field.dataType).alias(field.name) for field in fields)
    )
    relax = _relax_bpe_edge if model.merges else _relax_unigram_edge
    ids = _viterbi(sort_array("edges"), F.length("word"), initial_edge, relax)
    return lattices.select("word", ids.alias("ids"))


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[Column | str] = ("doc_id",),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Encode each full ``text``, returning the ``keep`` columns and ``ids`` for every input row.

    ``round_trip`` indicates whether the ids decode back to the original text. Null text yields null
    ids and empty text yields an empty array. Document ids are not used, so they may be null or
    duplicated. Any ``keep`` column with the same name as a new column is overwritten.

    Words with no lattice path, which fall back to bytes or the unknown piece, and words longer than
    ``MAX_WORD_LENGTH`` are encoded by the SentencePiece library. ``block_bytes`` limits per-task
    memory and does not affect the result.
    """
    passthrough = struct(
        struct(*keep).alias("row"), xxhash64("text").alias("text_hash")
    )
    rows = docs.select(passthrough.alias("carried"), "text")
    run_field = StructField("carried", ArrayType(rows.schema["carried"].dataType))
    run_schema = StructType([run_field, *StructType.fromDDL(_RUN_SCHEMA)])
    runs = rows.mapInArrow(
        partial(_dictionary_encode_words, model, block_bytes), run_schema
    )
    blocks = materialize_bucketed(runs, "block", "word-blocks")

    common_ids, rare_ids = _segment_block_vocabularies(blocks, model)
    doc_field = StructField("carried", blocks.schema["carried"].dataType.elementType)
    doc_schema = StructType(
        [doc_field, *StructType.fromDDL("ids array<int>, decoded_hash bigint")]
    )
    encoded = (
        blocks.groupBy("block")
        .cogroup(rare_ids.groupBy("asked_by"))
        .applyInArrow(
            lambda block, ids: _expand_to_piece_ids(model, common_ids, block, ids),
            doc_schema,
        )
    )
    round_trip = "ids IS NULL OR decoded_hash = carried.text_hash AS round_trip"
    return unpack_row_struct(
        encoded.selectExpr("carried.row", "ids", round_trip), "ids", "round_trip"
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids to text, or to null if it is null or contains an invalid id.

    This inverts ``encode`` up to the model's normalization. A whitespace marker (U+2581) in the
    original text decodes to a space, and invalid UTF-8 bytes decode to U+FFFD.
    """
    decode_udf = arrow_udf(
        lambda id_lists: model.spell(id_lists).cast(pa.binary()), "binary"
    )
    return make_valid_utf8(decode_udf(ids).cast("string"))


def _segment_block_vocabularies(
    blocks: DataFrame, model: PieceModel
) -> tuple[pa.Table, DataFrame]:
    """Return piece ids for common words, keyed by word, and for rare words, by block and index."""
    vocab_sizes = blocks.groupBy("block").agg(F.max("first").alias("words"))
    largest_block, total_words = vocab_sizes.agg(
        max_by("block", "words"), F.sum("words")
    ).first()
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    vocab = (
        blocks.select("block", "first", posexplode("words").alias("place", "word"))
        .filter(F.length("word") <= MAX_WORD_LENGTH)
        .selectExpr("word", "block", "first + place AS number")
    )
    is_common = (
        f"number < {_MAX_COMMON_WORDS} AND length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    )
    frequent = vocab.filter(col("block") == largest_block).filter(is_common)
    frequent = frequent.repartition(
        max(_MAX_COMMON_WORDS // _WORDS_PER_TASK, cores), "word"
    )
    common_ids = materialize(segment_words(frequent, model), "common-words")

    rare = vocab.join(broadcast(common_ids.select("word")), "word", "left_anti")
    occurrences = rare.repartition(
        max((total_words or 0) // _WORDS_PER_TASK, cores), "word"
    )
    # Deduplicating by first occurrence needs the same columns as the join, so they share a shuffle.
    segmented = segment_words(
        top_per_group(occurrences, ["word"], ["block", "number"], 1), model
    )
    rare_ids = occurrences.join(segmented.hint("shuffle_hash"), "word")
    return common_ids.toArrow(), rare_ids.selectExpr(
        "block AS asked_by", "number", "ids"
    )


def _relax_unigram_edge(best: Column, edge: Column) -> Column:
    """Record ``edge`` as the best at its end position if its path has the highest score so far."""
    score = get(best, edge["start"])["score"] + edge["score"]
    is_better = coalesce(
        score > get(best, edge["stop"])["score"], F.size(best) == edge["stop"]
    )
    updated = concat(
        F.slice(best, 1, edge["stop"]), array(edge.withField("score", score))
    )
    return when(is_better, updated).otherwise(best)


def _relax_bpe_edge(best: Column, edge: Column) -> Column:
    """Record ``edge`` if it is the first, and therefore longest, valid edge at its end position."""
    state = get(best, edge["stop"] - edge["back"])["state"]
    is_better = (
        (F.size(best) == edge["stop"])
        & (state <= edge["high"])
        & (state >= edge["low"])
    )
    return when(is_better, concat(best, array(edge))).otherwise(best)


def _viterbi(
    edges: Column,
    length: Column,
    initial_edge: Column,
    relax: Callable[[Column, Column], Column],
) -> Column:
    """Find the best edge at each position, then backtrack. Edges must be sorted by end position."""

    def backtrack(best: Column) -> Column:
        def step(stops: Column, _: Column) -> Column:
            start = best[stops[0]]["start"]
            return when(start > 0, concat(array(start), stops)).otherwise(stops)

        stops = aggregate(best, array(length), step)
        return when(
            F.size(best) > length, transform(stops, lambda stop: best[stop]["id"])
        )

    return aggregate(edges, array(initial_edge), relax, backtrack)


def _dictionary_encode_words(
    model: PieceModel, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into runs and blocks, and dictionary-encode their words."""
    run_bytes = min(_RUN_BYTES, block_bytes)
    runs = (
        run for batch in batches for run in _split_into_runs(model, batch, run_bytes)
    )
    blocks = batch_by_size(runs, lambda run: run_bytes, block_bytes)
    for block_id, block_runs in zip(
        count(TaskContext.get().partitionId() << 32), blocks
    ):
        yield from _build_block_rows(block_id, *zip(*block_runs))
        block_runs.clear()
    pa.default_memory_pool().release_unused()


def _split_into_runs(
    model: PieceModel, batch: pa.RecordBatch, run_bytes: int
) -> Iterator[tuple]:
    """Yield each run's passthrough columns, per-document word counts and encoded words."""
    offset = 0
    for texts in batch_by_size(
        batch["text"], lambda text: len(text.as_buffer() or b"") + 1, run_bytes
    ):
        run = batch.slice(offset, len(texts))
        offset = offset + len(texts)
        words = model.words([text.as_py() or "" for text in texts])
        is_null = run["text"].is_null().to_numpy(zero_copy_only=False)
        word_counts = pa.array(
            words.value_lengths().to_numpy(), pa.int32(), mask=is_null
        )
        # Copy the column so the batch's buffer, which also holds the texts, can be freed.
        yield pa.concat_arrays(
            [run["carried"]]
        ), word_counts, words.values.dictionary_encode()


def _build_block_rows(
    block_id: int,
    passthrough: Sequence[pa.Array],
    word_counts: Sequence[pa.Array],
    words: Sequence[pa.Array],
) -> Iterator[pa.RecordBatch]:
    """Yield a block's rows, assigning the lowest dictionary indices to the most frequent words."""
    merged = pa.concat_arrays([run.dictionary for run in words]).dictionary_encode()
    ends = np.cumsum([len(run.dictionary) for run in words])
    index_maps = np.split(merged.indices.to_numpy(), ends)
    frequencies = np.zeros(len(merged.dictionary), np.int64)
    for merged_indices, run in zip(index_maps, words):
        frequencies[merged_indices] += np.bincount(run.indices.to_numpy())
    by_frequency = np.argsort(-frequencies, kind="stable")
    vocab = merged.dictionary.take(by_frequency).cast(pa.string())
    ranks = np.argsort(by_frequency).astype("<u4")
    slice_size = -(-len(vocab) // len(words))
    for run in range(len(words)):
        merged_indices = index_maps[run].take(words[run].indices.to_numpy())
        yield pa.record_batch(
            {
                "carried": _to_singleton_list_array(passthrough[run]),
                "block": [block_id],
                "sizes": _to_singleton_list_array(word_counts[run]),
                "numbers": [_compress_indices(ranks.take(merged_indices))],
                "first": pa.array([run * slice_size], pa.int32()),
                "words": _to_singleton_list_array(
                    vocab[run * slice_size : (run + 1) * slice_size]
                ),
            }
        )


def _compress_indices(indices: np.ndarray) -> bytes:
    """Pack one byte per index, then the byte planes of indices >= 255, compressing each stream."""
    overflow_planes = indices[indices >= 255].view(np.uint8).reshape(-1, 4).T
    streams = [np.minimum(indices, 255).astype(np.uint8), *overflow_planes]
    return b"".join(pa.compress(stream.tobytes(), "zstd") for stream in streams)


def _decompress_indices(packed: pa.Buffer, size: int) -> np.ndarray:
    values = np.frombuffer(pa.input_stream(packed, "zstd").read(), np.uint8)
    indices = values[:size].astype("<u4")
    indices[indices == 255] = values[size:].reshape(4, -1).T.ravel().view("<u4")
    return indices


def _to_singleton_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _expand_to_piece_ids(
    model: PieceModel, common_ids: pa.Table, block: pa.Table, rare_ids: pa.Table
) -> pa.Table:
    """Expand a block's word indices to piece ids, and hash each document's decoded text."""
    id_lookup = _build_piece_id_lookup(model, common_ids, block, rare_ids)
    tables = []
    pa.default_memory_pool().release_unused()
    for passthrough, word_counts, packed in zip(
        block["carried"], block["sizes"], block["numbers"]
    ):
        offsets = np.append(0, np.cumsum(word_counts.values.fill_null(0).to_numpy()))
        word_pieces = id_lookup.take(
            _decompress_indices(packed.as_buffer(), offsets[-1])
        )
        ids = pa.ListArray.from_arrays(
            word_pieces.offsets.take(offsets),
            word_pieces.values,
            mask=word_counts.values.is_null(),
        )
        digests = [
            xxhash.xxh64_intdigest(text or b"", 42)
            for text in model.spell(ids).to_pylist()
        ]
        hashes = np.array(digests, np.uint64).view(np.int64)
        tables.append(
            pa.table(
                {"carried": passthrough.values, "ids": ids, "decoded_hash": hashes}
            )
        )
    return pa.concat_tables(tables)


def _build_piece_id_lookup(
    model: PieceModel, common_ids: pa.Table, block: pa.Table, rare_ids: pa.Table
) -> pa.ListArray:
    vocab = (
        block.select(["first", "words"])
        .sort_by("first")["words"]
        .combine_chunks()
        .flatten()
    )
    ids_type = pa.list_(pa.int32())
    id_arrays = [
        table["ids"].cast(ids_type).combine_chunks() for table in (common_ids, rare_ids)
    ]
    ids = pa.concat_arrays([*id_arrays, pa.nulls(1, ids_type)])
    indices = np.array(pc.index_in(vocab, common_ids["word"]).fill_null(len(ids) - 1))
    indices[rare_ids["number"].to_numpy()] = len(common_ids) + np.arange(len(rare_ids))

    missing = np.flatnonzero(ids.is_null().take(indices))
    fallback_ids = [
        model.word_processor.encode(word) for word in vocab.take(missing).to_pylist()
    ]
    indices[missing] = len(ids) + np.arange(len(missing))
    return pa.concat_arrays([ids, pa.array(fallback_ids, ids_type)]).take(indices)

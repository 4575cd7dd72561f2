"""Predefined corpus queries. Each applies one operator to a full table in a dataset directory."""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from playmart.llm import (
    exact_dedup,
    language,
    mixing,
    neighbours,
    pieces,
    pii,
    sharding,
    simhash,
    token_counts,
)
from playmart.llm.piece_model import PieceModel
from playmart.llm.pii_examples import generate_synthetic_examples
from playmart.llm.pii_patterns import PATTERN_KINDS
from playmart.storage.scratch import materialize

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

# Light cleaning: collapse repeated symbols and spaces, and mask long numbers.
CLEANING_REPLACEMENTS = {
    r"([!#$%&*=_~])\1+": r"\1",
    r"  +": " ",
    r"[0-9]{9,}": "[NUMBER]",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a dataset directory."""
    return spark.read.parquet(posixpath.join(str(data_dir), f"{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard with 41."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        expr("coalesce(octet_length(text), 0) + 16L").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = sharding.shard_of(col("doc_id"), SHARDS + 1)
    sharded = sharding.assign_shards(materialize(docs, "sizes"), SHARDS)
    return sharded.withColumn("grown_shard", new_shard)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group.

    Groups are connected components of fingerprints linked by a Hamming distance of at most 2.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def cleaned_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after cleaning, and the characters re-encoded."""
    counter = token_counts.TokenCounter(resolve_tokenizer_path(BYTE_VOCABULARY))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        token_counts.find_regex_edits(col("text"), CLEANING_REPLACEMENTS).alias(
            "edits"
        ),
    )
    counted = token_counts.with_token_trees(docs, counter).withColumn(
        "before", col("tokens")
    )
    return token_counts.apply_edits(counted, col("edits"), counter).selectExpr(
        "doc_id",
        "before AS tokens",
        "size(edits) AS edits",
        "tokens AS tokens_after_edits",
        "recounted_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken from each document for a mix with source weights 5, 2, 1, 5, ..."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.taken().drop("document")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).drop("document")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(
        docs, pii.train_span_model(generate_synthetic_examples(docs))
    )

    def count_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    filters = language.train_filters(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokenize_with_round_trip_check(read_table(spark, data_dir, "documents"))


def tokenize_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``ids`` and ``round_trip``. Null text has zero pieces."""
    encoded = pieces.encode(docs, PieceModel(resolve_tokenizer_path(PIECE_MODEL)))
    piece_count = coalesce(array_size("ids"), lit(0))
    return encoded.select("doc_id", piece_count.alias("n_pieces"), "ids", "round_trip")

"""Exact deduplication using content-defined chunking.

Each text is split into chunks at content-defined boundaries. Identical chunks get the same ID,
which is verified against their bytes, and a text's *recipe* is the ordered list of its chunk IDs.
Two texts are equal if and only if their recipes are. Only distinct chunks are shuffled, once; all
later aggregations and joins shuffle recipes, which are about 1% of the size of the text.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    flatten,
    least,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from playmart.llm.columns import WHITE_SPACE, let
from playmart.llm.documents import document_key, select_documents
from playmart.operators.joins import null_safe_join
from playmart.storage.scratch import IterationCheckpoint, materialize

# A segment is 25 to 256 bytes ending at an anchor byte. One byte value in 16 is an anchor, so
# anchors occur in any script.
_ANCHORS = "".join(f"\\x{high:x}4" for high in range(16))
_SEGMENT_PATTERN = f"(?s).{{1,24}}+[^{_ANCHORS}]{{0,231}}+.?"

# Maximum segments per chunk, as a multiple of the average. Forces a boundary regardless of content.
_MAX_CHUNK_FACTOR = 8


def split_content_chunks(text: Column, stretches: int = 32) -> Column:
    """Split a text's UTF-8 bytes into chunks averaging ``stretches`` segments of about 40 bytes.

    A chunk ends after a segment whose hash is divisible by ``stretches``, so an edit changes only
    the chunks around it. An empty text has no chunks.
    """
    max_segments = lit(_MAX_CHUNK_FACTOR * stretches)

    def build_chunks(segments: Column) -> Column:
        def get_boundary(segment: Column, index: Column) -> Column:
            is_boundary = (xxhash64(segment) % stretches == 0) | (
                index + 1 == size(segments)
            )
            return when(is_boundary, index + 1)

        def chunk_range(start: Column, end: Column) -> Column:
            return transform(
                sequence(start, end - 1, max_segments),
                lambda i: array_join(
                    F.slice(segments, i + 1, least(end - i, max_segments)), ""
                ),
            )

        def split_at_boundaries(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, size(ends))
            return flatten(zip_with(starts, ends, chunk_range))

        return let(
            array_compact(transform(segments, get_boundary)), split_at_boundaries
        )

    # Latin-1 maps each byte to one character, which lets the regex match on bytes.
    byte_text = decode(text.cast("binary"), "ISO-8859-1")
    chunks = let(regexp_extract_all(byte_text, lit(_SEGMENT_PATTERN), 0), build_chunks)
    return transform(chunks, lambda chunk: encode(chunk, "ISO-8859-1"))


def find_duplicate_groups(
    docs: DataFrame, stretches: int = 32, hash_bits: int = 64
) -> DataFrame:
    """Return one row per input row, identifying the row to keep from its duplicate group.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Each group keeps the longest original text, breaking ties by smallest ``doc_id``, nulls last.
    Identical rows count as duplicates too, so each group has exactly one ``kept`` row. Other
    columns are ignored, and empty input gives empty output. ``stretches`` and ``hash_bits`` do not
    affect the groups.

    Output columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text
    without whitespace), ``chunks`` (the chunk count) and the ``document`` key.
    """
    # Checkpointing the recipes deletes the stored chunks, which are nearly as large as the corpus.
    checkpoint = IterationCheckpoint("recipes")
    row_count = count("*")
    chunked, _ = checkpoint.save(
        _chunk_documents(docs, stretches, hash_bits), rows=row_count
    )
    recipes, _ = checkpoint.save(
        _build_chunk_recipes(chunked, hash_bits), rows=row_count
    )
    sort_key = struct((-col("length")).alias("shortness"), "document", "row")
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return null_safe_join(recipes, groups, ["recipe"]).selectExpr(
        "document.doc_id",
        "keeper.document.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
        "size(recipe) AS chunks",
        "document",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all their columns."""
    return select_documents(
        docs, document_key("text"), find_duplicate_groups(docs).filter("kept")
    )


def _chunk_hash(chunk: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(chunk), 64 - bits)


def _chunk_documents(docs: DataFrame, stretches: int, hash_bits: int) -> DataFrame:
    """Chunk each row. Hashes get their own column so they can be read without the chunks."""
    text = coalesce("text", lit(""))
    normalized = docs.select(
        document_key("text").alias("document"),
        length(text).alias("length"),
        regexp_replace(text, f"[{WHITE_SPACE}]+", "").alias("squeezed"),
    )
    chunked = normalized.select(
        "document",
        "length",
        sha2("squeezed", 256).alias("text_sha256"),
        split_content_chunks(col("squeezed"), stretches).alias("chunks"),
    )
    hashes = transform("chunks", lambda chunk: _chunk_hash(chunk, hash_bits))
    return chunked.withColumns({"hashes": hashes, "row": monotonically_increasing_id()})


def _build_chunk_recipes(chunked: DataFrame, hash_bits: int) -> DataFrame:
    """Build each row's ``recipe``. A chunk ID is a hash plus a variant number for collisions."""
    recipe = transform(
        "hashes",
        lambda chunk_hash, position: struct(
            chunk_hash.alias("hash"),
            coalesce(try_element_at("variants", position), lit(1)).alias("variant"),
        ),
    )
    return chunked.join(
        _resolve_hash_collisions(chunked, hash_bits), "row", "left"
    ).select("row", "document", "length", "text_sha256", recipe.alias("recipe"))


def _resolve_hash_collisions(chunked: DataFrame, hash_bits: int) -> DataFrame:
    """Return a map from chunk position to variant number for each row with a hash collision."""
    hash_col = {"hash": _chunk_hash(col("chunk"), hash_bits)}
    chunks = chunked.select("row", posexplode("chunks").alias("position", "chunk"))
    hash_counts = (
        chunks.select("chunk").distinct().withColumns(hash_col).groupBy("hash").count()
    )
    colliding_hashes = materialize(
        hash_counts.filter("count > 1").select("hash"), "shared-hashes"
    )
    collisions = null_safe_join(
        chunks.withColumns(hash_col), colliding_hashes, ["hash"], "left_semi"
    )
    variant = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variants = (
        collisions.select("hash", "chunk").distinct().withColumn("variant", variant)
    )
    return (
        null_safe_join(collisions, variants, ["hash", "chunk"])
        .groupBy("row")
        .agg(
            map_from_entries(collect_list(struct("position", "variant"))).alias(
                "variants"
            )
        )
    )

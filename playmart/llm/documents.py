"""Join per-document results back to the source rows.

Operators work on narrow tables that omit the text. These tables key each document by its ID and a
content hash, so rows with a null or duplicate ID remain distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, isnull, struct, xxhash64


def document_key(*content_cols: str) -> Column:
    """Build a non-null document key that sorts by ``doc_id`` with null IDs last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(*content_cols).alias("content"),
    )


def select_documents(docs: DataFrame, key: Column, selected_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, per ``document`` key in ``selected_df``."""
    return join_document_rows(docs, key, selected_df.select("document")).select("row.*")


def join_document_rows(
    docs: DataFrame, key: Column, selected_df: DataFrame
) -> DataFrame:
    """Join each ``document`` key in ``selected_df`` to its row of ``docs``, as the ``row`` struct.

    Rows with the same key are treated as one document. They are deduplicated map-side, and the text
    is shuffled only once.
    """
    # Cast up front: an implicit cast in the join would shuffle the text a second time.
    key = key.cast(selected_df.schema["document"].dataType)
    keyed_df = docs.select(key.alias("document"), struct("*").alias("row"))
    deduplicated_df = keyed_df.groupBy("document").agg(first("row").alias("row"))
    return deduplicated_df.join(selected_df, "document")

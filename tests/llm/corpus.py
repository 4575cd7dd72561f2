"""Helpers for building small test corpora and loading the shared datasets as Python rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.session import create_local_df
from tests.support import get_shared_data_dir

SCALE_FACTOR = "sf0.01"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two",
    "ÉCOLE école İstanbul ß",
    "no\u00a0break\u2003em\x1cseparator\x85next",
    "日本語のテキストです。区切りはありません、たぶん",
    "🙂🙂 a\u0301 \x00 \U0010ffff",
    "1234 5678 !!! ...",
]

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "size",
    "score",
    "kept",
    "draw",
    "block",
    "_slice",
    "a.b",
)


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, f"doc_id bigint, text string {extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ta", "do", "ri", "en", "st", "ul", "ma", "é", "ko", "th"]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


@cache
def shared_rows(table: str) -> list[dict]:
    return pq.read_table(
        f"{get_shared_data_dir(SCALE_FACTOR)}/{table}.parquet"
    ).to_pylist()


def load_shared_texts() -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in shared_rows("documents")}

"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored cell by cell, one bit per language, so the bitwise AND of an n-gram's cells
is the mask of all languages that contain it. A text is assigned the language with the highest hit
rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from playmart.llm.columns import apply_row_udf
from playmart.session import create_local_df
from playmart.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# 2 ** 64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_LETTERS_PER_BATCH = 1 << 18
_NGRAMS_PER_BATCH = 1 << 22
_CELLS_PER_PAGE = 1 << 14


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection thresholds and Bloom filter size."""

    orders: tuple[int, ...] = (2, 4)
    min_rate: float = 2e-6
    """Minimum relative frequency of an n-gram in a language. Its inverse caps a filter's entries."""
    min_relative_rate: float = 0.2
    """Minimum ratio to the n-gram's highest rate in any language. Excludes quoted foreign text."""
    cells: int = 1 << 22
    probes: int = 3

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))

    def grams(self, text: str | None) -> Iterator[np.ndarray]:
        """Yield n-gram hashes of the lowercased text, with a space around each run of letters."""
        codepoints = np.frombuffer(
            f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32
        )
        is_letter = self._is_letter.take(codepoints)
        if not is_letter.any():
            return
        keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
        codepoints = np.where(is_letter, codepoints, ord(" "))[keep_mask]
        for start in range(0, len(codepoints), _LETTERS_PER_BATCH):
            window = codepoints[
                start : start + _LETTERS_PER_BATCH + max(self.orders)
            ].astype(np.uint64)
            hashes = window * _HASH_MULTIPLIER
            for order in range(1, max(self.orders) + 1):
                if order in self.orders:
                    yield hashes[:_LETTERS_PER_BATCH]
                hashes = (hashes[:-1] ^ window[order:]) * _HASH_MULTIPLIER

    def cells_of(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cell indices of the n-grams, one array per hash function."""
        hashes = ngrams ^ (ngrams >> 32)
        for _ in range(self.probes):
            hashes = hashes * _HASH_MULTIPLIER
            yield (((hashes >> 32) * self.cells) >> 32).view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters. Bit *n* of each row of ``masks`` corresponds to language *n*."""

    rules: FilterConfig
    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and the estimated fraction of n-grams that match it."""
        hits, total = np.zeros(8 * self.masks.shape[1]), 0
        for ngrams in self.rules.grams(text):
            probe_masks = [
                self.masks.take(cells, axis=0) for cells in self.rules.cells_of(ngrams)
            ]
            hits += _popcounts(np.bitwise_and.reduce(probe_masks))
            total += len(ngrams)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        fp_rates = self.false_positive_rates
        scores = (hits[: len(fp_rates)] / total - fp_rates) / np.maximum(
            1 - fp_rates, 1e-12
        )
        return self.languages[scores.argmax()], min(max(float(scores.max()), 0.0), 1.0)


def train_filters(
    docs: DataFrame, rules: FilterConfig = FilterConfig()
) -> LanguageFilters:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Only the final filters are collected to the driver: ``cells`` bytes per eight languages, for up
    to ``MAX_LANGUAGES`` languages. A language whose texts contain no letters is skipped.
    """
    labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
    task_counts = labelled.mapInArrow(
        partial(_count_ngrams, rules), "lang string, gram long, uses long"
    )
    counts = materialize(
        task_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")), "grams"
    )
    totals = sorted(counts.groupBy("lang").sum("uses").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    lang_rows = [(lang, total, bit) for bit, (lang, total) in enumerate(totals)]
    languages = create_local_df(
        docs.sparkSession, lang_rows, "lang string, total long, bit int"
    )
    frequent_ngrams = (
        counts.join(broadcast(languages), "lang")
        .selectExpr("gram", "bit", "uses / total AS rate")
        .filter(col("rate") >= rules.min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= rules.min_relative_rate * col("highest"))
    )
    masks = _build_filter_masks(
        frequent_ngrams.select("gram", "bit"), rules, width=max(len(totals) + 7, 8) // 8
    )
    fill_ratios = _popcounts(masks)[: len(totals)] / rules.cells
    return LanguageFilters(
        rules, [lang for lang, _ in totals], masks, fill_ratios**rules.probes
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each row's full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    filters contain no languages. Ties go to the first language in code point order. Existing
    columns with the same names are replaced. Returns one row per input row, without a shuffle.
    """
    prediction = apply_row_udf(filters.classify, "lang string, score double", "text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Return the rows that match a trained language with at least ``min_score``, unchanged.

    If the filters contain no languages, only texts without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), filters
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_known).select("row.*")


def _popcounts(masks: np.ndarray) -> np.ndarray:
    """Count how many masks have each language's bit set."""
    return np.concatenate(
        [np.bincount(byte, minlength=256) @ _BITS_OF_BYTE for byte in masks.T]
    )


def _count_ngrams(
    rules: FilterConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, using a bounded buffer."""
    buffers, num_buffered = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, arrays = buffers.popitem()
            ngrams, counts = np.unique(
                np.concatenate(arrays).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(counts)), "gram": ngrams, "uses": counts}
            )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for ngrams in rules.grams(text.as_py()):
                buffers[lang].append(ngrams)
                num_buffered += len(ngrams)
                if num_buffered >= _NGRAMS_PER_BATCH:
                    yield from flush_counts()
                    num_buffered = 0
    yield from flush_counts()


def _build_filter_masks(
    ngrams: DataFrame, rules: FilterConfig, width: int
) -> np.ndarray:
    """Set each language's ``bit`` in the cells of each ``gram``, page by page on the executors."""

    def locate_cells(batches):
        for batch in batches:
            for cells in rules.cells_of(batch["gram"].to_numpy().view(np.uint64)):
                page, cell = np.divmod(cells, _CELLS_PER_PAGE)
                yield pa.record_batch({"page": page, "cell": cell, "bit": batch["bit"]})

    def pack_page(entries):
        bits = np.zeros((_CELLS_PER_PAGE, 8 * width), bool)
        bits[entries["cell"].to_numpy(), entries["bit"].to_numpy()] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"page": entries["page"][:1], "masks": [packed]})

    bit_positions = ngrams.mapInArrow(locate_cells, "page long, cell long, bit int")
    pages = bit_positions.groupBy("page").applyInArrow(
        pack_page, "page long, masks binary"
    )
    masks = np.zeros(
        (-(-rules.cells // _CELLS_PER_PAGE), _CELLS_PER_PAGE * width), np.uint8
    )
    for page, packed in pages.collect():
        masks[page] = np.frombuffer(packed, np.uint8)
    return masks.reshape(-1, width)[: rules.cells]

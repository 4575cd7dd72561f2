"""PII detection using regex patterns and a semi-Markov conditional random field (CRF).

The patterns produce the *base* spans. The model adds what they miss, such as obfuscated addresses,
local phone numbers, mistyped card numbers and names with titles. It scores whole candidate segments
on shape, digit count and checksum as well as boundaries and context, and Viterbi decoding jointly
selects the boundaries and kinds of all entities.

An entity has at most ``MAX_ENTITY_TOKENS`` tokens and must include an *anchor* token. Text far from
any anchor cannot contain an entity, so it is skipped.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from playmart.llm.columns import apply_row_udf
from playmart.llm.pii_features import (
    ANCHOR,
    MAX_ENTITY_TOKENS,
    Candidates,
    FeatureIndexer,
    Tokens,
)
from playmart.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from playmart.llm.semi_crf import (
    OUTSIDE,
    Segment,
    viterbi_decode,
    compute_expected_counts,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_TOKENS_PER_BATCH = 512
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Semi-CRF weights per feature and label. Label *n* >= 1 corresponds to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    features: np.ndarray
    """Sorted feature keys, one per row of weights. The first is 0, used for unknown features."""
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the entity spans of the highest-scoring segmentation."""
        tokens = Tokens(text)
        for region in tokens.regions():
            scores = (
                Candidates(tokens, region.start, end_tokens, self._feature_ids).scores(
                    self.weights
                )
                for offset in range(0, len(region), _TOKENS_PER_BATCH)
                for end_tokens in [region[offset : offset + _TOKENS_PER_BATCH]]
            )
            for start, end, label in viterbi_decode(
                chain.from_iterable(scores), self.transitions
            ):
                if label != OUTSIDE:
                    char_offsets = (
                        tokens.starts[region[start]],
                        tokens.ends[region[end - 1]],
                    )
                    yield self.kinds[label - 1], *char_offsets

    def _feature_ids(self, keys: np.ndarray) -> np.ndarray:
        indices = self.features.searchsorted(keys, "right") - 1
        return np.where(self.features[indices] == keys, indices, 0)


def train_span_model(
    examples: DataFrame, max_rows: int = 5000, epochs: int = 3
) -> SpanModel:
    """Train a model on short ``text`` rows and their ``spans``, maximizing likelihood with AdaGrad.

    Training uses at most ``max_rows`` rows, sampled by hash. Spans that are too long, lack an
    anchor or are misaligned with token boundaries are not candidates and count as ``OUTSIDE``.
    """
    valid = examples.filter("text IS NOT NULL").selectExpr(
        "text", "array_compact(spans) AS spans"
    )
    rows = valid.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    kinds = tuple(
        sorted({span.kind for row in rows for span in row.spans or []} - {None})
    )
    features = defaultdict(count(1).__next__)

    def index_features(keys: np.ndarray) -> np.ndarray:
        ids = map(features.__getitem__, keys.ravel().tolist())
        return np.fromiter(ids, np.int32).reshape(keys.shape)

    samples = [
        sample
        for row in rows
        for sample in _iter_training_examples(
            row.text, row.spans or [], kinds, index_features
        )
    ]
    n_labels = len(kinds) + 1
    weights = np.zeros((len(features) + 1, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    weight_accum = np.ones_like(weights)
    transition_accum = np.ones_like(transitions)
    for epoch in range(epochs):
        random.Random(epoch).shuffle(samples)
        for candidates, gold_segments in samples:
            segment_grad, transition_grad = compute_expected_counts(
                candidates.scores(weights), transitions
            )
            for start, end, label in gold_segments:
                segment_grad[end - 1, end - start - 1, label] -= 1
            for pair in pairwise(
                [OUTSIDE, *(label for *_, label in gold_segments), OUTSIDE]
            ):
                transition_grad[pair] -= 1
            active_ids, weight_grad = candidates.by_feature(segment_grad)
            weight_accum[active_ids] += weight_grad**2
            weights[active_ids] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[active_ids])
            )
            transition_accum += transition_grad**2
            transitions -= _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
    keys = np.array([0, *features], np.uint64)
    retained_ids = np.flatnonzero(weights.any(axis=1) | (keys == 0))
    retained_ids = retained_ids[keys[retained_ids].argsort()]
    return SpanModel(kinds, keys[retained_ids], weights[retained_ids], transitions)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each full ``text`` and add ``base_spans`` (pattern matches) and ``spans`` (all matches).

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    by kind, pattern kinds first, then by start. Base spans are always kept; a model span is added
    unless a base span contains it, or overlaps it and has the same kind. Null and empty texts have
    no spans. Returns one row per input row without a shuffle, overwriting any existing columns with
    the same names.
    """
    kind_order = [*PATTERN_KINDS, *model.kinds]

    def detect_spans(text: str | None) -> tuple[list[Span], list[Span]]:
        if not ANCHOR.search(text or ""):
            return [], []
        base_spans = list(find_pattern_spans(text))
        all_spans = base_spans + _exclude_known_spans(model.spans(text), base_spans)
        return base_spans, sorted(
            all_spans, key=lambda span: (kind_order.index(span[0]), span[1])
        )

    detected = apply_row_udf(
        detect_spans, f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}", "text"
    )
    return docs.withColumns({name: detected[name] for name in ("base_spans", "spans")})


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``, merging overlapping spans."""

    def redact_row(value: str | None, row_spans: list[dict] | None) -> str | None:
        parts, offset = [], 0
        for span in sorted(row_spans or [], key=lambda span: span["start"]):
            if span["start"] >= offset:
                parts += [
                    (value or "")[offset : span["start"]],
                    f"[{span['kind'].upper()}]",
                ]
            offset = max(offset, span["end"])
        return value and "".join([*parts, value[offset:]])

    return apply_row_udf(redact_row, "string", text, spans)


def _exclude_known_spans(
    spans: Iterator[Span], base_spans: Sequence[Span]
) -> list[Span]:
    by_kind = [
        [span for span in base_spans if span[0] == kind] for kind in PATTERN_KINDS
    ]

    def is_duplicate(kind: str, start: int, end: int, group: list[Span]) -> bool:
        index = bisect_right(group, start, key=lambda span: span[2])
        return any(
            (
                base_start < end
                if base_kind == kind
                else base_start <= start and end <= base_end
            )
            for base_kind, base_start, base_end in group[index : index + 1]
        )

    return [
        span
        for span in spans
        if not any(is_duplicate(*span, group) for group in by_kind)
    ]


def _iter_training_examples(
    text: str,
    spans: Sequence[Span],
    kinds: Sequence[str],
    index_features: FeatureIndexer,
) -> Iterator[tuple[Candidates, list[Segment]]]:
    """Yield the candidates and gold segmentation for each region of a labeled text."""
    tokens = Tokens(text)
    stop_by_offset = {end: index + 1 for index, end in enumerate(tokens.ends)}
    entities = {
        start: (stop_by_offset.get(end, 0), kinds.index(kind) + 1)
        for kind, start, end in spans
        if kind
    }
    for region in tokens.regions():
        gold_segments, first = [], region.start
        while first < region.stop:
            stop, label = entities.get(tokens.starts[first], (0, OUTSIDE))
            if stop > first + MAX_ENTITY_TOKENS or tokens.anchors.isdisjoint(
                range(first, stop)
            ):
                stop, label = first + 1, OUTSIDE
            gold_segments.append((first - region.start, stop - region.start, label))
            first = stop
        yield Candidates(tokens, region.start, region, index_features), gold_segments

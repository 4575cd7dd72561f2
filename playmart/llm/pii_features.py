"""Candidate generation and feature extraction for the PII span model.

Each feature is identified by a 64-bit key. Span-level keys are derived from prefix sums, so all
candidates in a token window are featurized in one vectorized pass, regardless of their length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import xxhash

from playmart.llm.pii_patterns import extract_digits, is_ip_address, passes_luhn
from playmart.llm.semi_crf import OUTSIDE

MAX_ENTITY_TOKENS = 16

# Matches digits, a literal or obfuscated at sign, the word "dot", or an honorific.
ANCHOR = re.compile(
    r"[0-9]+|@|[\[(]at[\])]|\b(?:dot|Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\b"
)

_TOKEN = re.compile(r"[^\W_]+|\S")
_STRIP_WORD_SHAPES = str.maketrans("", "", "aAUx9")
_DOTTED_QUAD_SHAPE = "9.9.9.9"

# Polynomial hash base. It is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_AND_INVERSE = np.array(
    [[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64
)

FeatureIndexer = Callable[[np.ndarray], np.ndarray]


class Tokens:
    """A text tokenized into alphanumeric runs and individual symbols."""

    def __init__(self, text: str):
        self.text = text
        offsets = [match.span() for match in _TOKEN.finditer(text)]
        self.starts = [start for start, _ in offsets]
        self.ends = [end for _, end in offsets]
        self.anchors = {
            bisect_right(self.starts, m.start()) - 1 for m in ANCHOR.finditer(text)
        }

    def regions(self) -> list[range]:
        """Return the token ranges close enough to an anchor to contain an entity."""
        regions = []
        for anchor in sorted(self.anchors):
            start = max(anchor - MAX_ENTITY_TOKENS + 1, 0)
            if regions and start <= regions[-1].stop:
                start = regions.pop().start
            regions.append(
                range(start, min(anchor + MAX_ENTITY_TOKENS, len(self.starts)))
            )
        return regions

    def describe(self, index: int) -> tuple[str, str, str]:
        """Return a token's preceding whitespace, shape and text (masked if it contains digits)."""
        if not 0 <= index < len(self.starts):
            return "\n", "", ""
        token = self.text[self.starts[index] : self.ends[index]]
        gap = self.text[self.ends[index - 1] : self.starts[index]] if index else "\n"
        gap = "\n" if "\n" in gap else gap and " "
        if token.isalpha():
            return (
                gap,
                "a" if token.islower() else "A" if token.istitle() else "U",
                token.lower(),
            )
        if token.isdigit():
            token = "9" * min(len(token), 20)
        elif token.isalnum():
            token = "x" if len(token) <= 8 else "xx"
        return gap, token, token


class Candidates:
    """Candidate entity spans whose last token is in ``end_tokens``, with their feature ids."""

    def __init__(
        self,
        tokens: Tokens,
        min_start: int,
        end_tokens: range,
        index_features: FeatureIndexer,
    ):
        base = max(min_start, end_tokens.start - MAX_ENTITY_TOKENS + 1)
        window = _TokenWindow(tokens, range(base, end_tokens.stop))
        anchor_counts = _prefix_sums(
            [i in tokens.anchors for i in range(base, end_tokens.stop)]
        )
        stops = np.arange(end_tokens.start, end_tokens.stop)[:, None] - base + 1
        starts = stops - 1 - np.arange(MAX_ENTITY_TOKENS)
        is_anchored = anchor_counts[stops] > anchor_counts.take(starts, mode="clip")
        self._tokens = len(end_tokens)
        self._places = np.nonzero(is_anchored & (starts >= 0))

        first = starts[self._places]
        stop = stops[self._places[0], 0]
        start_features, end_features = index_features(window.border_keys())
        span_features = index_features(window.span_keys(first, stop))
        self._features = np.hstack(
            [start_features[first], end_features[stop - 1], span_features]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the segment scores. A token outside any entity scores zero."""
        scores = np.full((self._tokens, MAX_ENTITY_TOKENS, weights.shape[1]), -np.inf)
        scores[self._places] = weights.take(self._features.T, axis=0).sum(axis=0)
        scores[:, :, OUTSIDE] = -np.inf
        scores[:, 0, OUTSIDE] = 0
        return scores

    def by_feature(self, segment_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum segment values by feature, returning the active feature ids and their sums."""
        values = segment_values[self._places]
        is_significant = np.abs(values[:, OUTSIDE + 1 :]).sum(axis=1) > 1e-6
        active_ids, rows = np.unique(
            self._features[is_significant], return_inverse=True
        )
        sums = np.zeros((len(active_ids), values.shape[1]))
        np.add.at(sums, rows, values[is_significant][:, None, :])
        return active_ids, sums


class _TokenWindow:
    """A window of tokens, indexed from 0, with two extra context tokens on each side."""

    def __init__(self, tokens: Tokens, run: range):
        self._text = tokens.text
        self._starts = tokens.starts[run.start : run.stop]
        self._ends = tokens.ends[run.start : run.stop]
        token_attrs = [
            tokens.describe(index) for index in range(run.start - 2, run.stop + 2)
        ]
        self._gaps, self._shapes, self._words = zip(*token_attrs)
        self._coarse = [
            g + (w if w in ("at", "dot") else s[:1]) for g, s, w in token_attrs
        ]

    def border_keys(self) -> np.ndarray:
        """Return the boundary feature keys for starting and for ending a span at each token."""
        gaps = self._gaps
        shapes = self._shapes
        words = self._words
        coarse = self._coarse

        def hash_boundary_features(
            side: str, inner: int, outer: int, gap: str
        ) -> list[int]:
            features = (
                f"{side} word {words[inner]}",
                f"{side} shape {shapes[inner]}\t{gap}",
                f"{side} next word {words[outer]}\t{gap}",
                f"{side} next shapes {gap}\t{coarse[outer]}\t{coarse[2 * outer - inner]}",
            )
            return [xxhash.xxh64_intdigest(feature.encode()) for feature in features]

        token_indices = range(2, len(gaps) - 2)
        start_keys = [
            hash_boundary_features("start", i, i - 1, gaps[i]) for i in token_indices
        ]
        end_keys = [
            hash_boundary_features("end", i, i + 1, gaps[i + 1]) for i in token_indices
        ]
        return np.array([start_keys, end_keys], np.uint64)

    def span_keys(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the span-level feature keys for each span.

        These cover coarse shape, full shape, punctuation, token count, digit count and validation.
        """
        gaps = self._gaps[2:-2]
        shapes = self._shapes[2:-2]
        coarse = self._coarse[2:-2]
        gap_sums = _prefix_sums(map(len, gaps))
        digit_sums = _prefix_sums(shape.count("9") for shape in shapes)
        n_digits = digit_sums[stop] - digit_sums[first]
        n_gaps = gap_sums[stop] - gap_sums[first + 1]

        def hash_spans(strings: Sequence[str]) -> np.ndarray:
            offsets = _prefix_sums(map(len, strings))
            start_offsets = offsets[first] + gap_sums[first + 1] - gap_sums[first]
            return _substring_hashes("".join(strings), start_offsets, offsets[stop])

        values = [
            hash_spans(coarse),
            hash_spans([gap + shape for gap, shape in zip(gaps, shapes)]),
            hash_spans([shape.translate(_STRIP_WORD_SHAPES) for shape in coarse]),
            (stop - first) * MAX_ENTITY_TOKENS + n_gaps,
            n_digits * MAX_ENTITY_TOKENS + n_gaps,
            self._checks(first, stop, n_digits),
        ]
        keys = np.stack(values, axis=1, dtype=np.uint64, casting="unsafe")
        return keys * 8 + np.arange(1, len(values) + 1, dtype=np.uint64)

    def _checks(
        self, first: np.ndarray, stop: np.ndarray, n_digits: np.ndarray
    ) -> np.ndarray:
        """Validate each span: 1 for a Luhn-valid card, 2 for a dotted quad, 3 for an IP, else 0."""
        codes = np.zeros(len(first), np.int64)
        starts = self._starts
        ends = self._ends
        if len(cards := np.flatnonzero((n_digits >= 13) & (n_digits <= 19))):
            digits = [
                extract_digits(self._text[start:end])
                for start, end in zip(starts, ends)
            ]
            spans = zip(first[cards].tolist(), stop[cards].tolist())
            is_valid = cache(passes_luhn)
            codes[cards] = [is_valid("".join(digits[a:b])) for a, b in spans]
        quads = np.flatnonzero(stop - first == len(_DOTTED_QUAD_SHAPE))
        for index, a, b in zip(quads, first[quads].tolist(), stop[quads].tolist()):
            if "".join(self._coarse[a + 2 : b + 2]).lstrip() == _DOTTED_QUAD_SHAPE:
                codes[index] = 2 + is_ip_address(self._text[starts[a] : ends[b - 1]])
        return codes


def _prefix_sums(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(accumulate(values, initial=0), np.int64)


def _substring_hashes(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute position-independent polynomial hashes of substrings, modulo 2 ** 64."""
    code_points = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32) + 1
    powers, inverses = _HASH_BASE_AND_INVERSE.repeat(len(code_points), axis=1).cumprod(
        axis=1
    )
    sums = (code_points * powers).cumsum()
    return (sums[ends] - sums[starts]) * inverses[starts]

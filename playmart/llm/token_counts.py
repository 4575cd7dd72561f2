"""Incremental token counting that avoids re-encoding the whole text after an edit.

Byte-level BPE encodes each pre-token independently, so counts are additive across pre-token
boundaries. Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes
store the character and token counts of their subtrees. The character counts locate the leaves an
edit affects. Only those leaves, plus a neighbour if the edit touches a boundary, are re-encoded,
and their ancestors' sums are updated.

The trees are ordinary columns, about 5% of the size of the text. Persist them with the corpus to
keep later edits cheap. Neither building nor editing requires a shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import zip_longest
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playmart.llm.columns import apply_row_udf

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Consuming whitespace 64 characters at a
# time gives the same matches and keeps a million spaces from overflowing the regex engine.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    r"|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"
)

# Positions where the two adjacent characters guarantee a pre-token boundary in any context.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[^\W_])(?=[!-/:-@。、，])")

TOKEN_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"

Edit = tuple[int, int, str]
Leaf = tuple[int, int]


class TokenCounter:
    """Token counter backed by a ``.tiktoken`` vocabulary. Special tokens count as ordinary text."""

    def __init__(self, path: str | Path, leaf_chars: int = 256):
        self._stored = Path(path).read_bytes()
        self._leaf_chars = leaf_chars

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._stored.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def leaves(self, text: str) -> Iterator[Leaf]:
        """Yield ``(chars, tokens)`` counts, splitting at the first boundary after ``leaf_chars``."""
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self._leaf_chars)
            end = boundary.start() if boundary else len(text)
            yield end - start, len(self._encoding.encode_ordinary(text[start:end]))
            start = end


def with_token_trees(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add a ``token_tree`` and a total ``tokens`` count for each ``text``.

    Null and empty texts have zero tokens. The row count is unchanged, and existing columns with
    these names are overwritten.
    """
    tree = apply_row_udf(
        lambda text: vars(_SegmentTree.over(list(counter.leaves(text or "")))),
        TOKEN_TREE_TYPE,
        "text",
    )
    return docs.withColumn("token_tree", tree).withColumn(
        "tokens", _total("token_tree")
    )


def apply_edits(docs: DataFrame, edits: Column, counter: TokenCounter) -> DataFrame:
    """Edit the output of ``with_token_trees``, updating ``text``, ``token_tree`` and ``tokens``.

    Each edit replaces the code point range ``[start, end)`` of the original text. Edits are applied
    by ``start``, with ties in list order. Ranges are clamped to the text and to the end of the
    previous edit. A null replacement deletes the range, an edit with a null position is skipped,
    and null text stays null unless something is inserted. ``recounted_chars`` is the number of
    characters re-encoded.
    """
    result_schema = f"text string, token_tree {TOKEN_TREE_TYPE}, recounted_chars bigint"
    edited = apply_row_udf(
        partial(_edit_and_recount, counter),
        result_schema,
        "text",
        "token_tree",
        edits.cast(EDITS_TYPE),
    )
    updated_cols = {
        name: edited[name] for name in ("text", "token_tree", "recounted_chars")
    }
    return docs.withColumns(updated_cols).withColumn("tokens", _total("token_tree"))


def find_regex_edits(text: Column, replacements: Mapping[str, str]) -> Column:
    """Return an edit for each match of each Python regex, expanding templates like ``re.sub``."""
    rules = [
        (re.compile(pattern), template) for pattern, template in replacements.items()
    ]

    def find_edits(value: str | None) -> list[Edit]:
        return [
            (match.start(), match.end(), match.expand(template))
            for pattern, template in rules
            for match in pattern.finditer(value or "")
        ]

    return apply_row_udf(find_edits, EDITS_TYPE, text)


def _total(tree_col: str) -> Column:
    return col(tree_col)["tokens"][1].cast("bigint")


class _SegmentTree:
    """Sums in heap layout: node 1 is the root, and the second half of each list holds the leaves."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> _SegmentTree:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        padded = (
            [(0, 0)] * capacity + list(leaves) + [(0, 0)] * (capacity - len(leaves))
        )
        tree = cls(*map(list, zip(*padded)))
        tree._sum_above(capacity, 2 * capacity - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return ``(node, start, end)`` for the leaf containing, or nearest to, ``position``."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while (node := 2 * node) < len(self.chars):
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node // 2, start, start + self.chars[node // 2]

    def replaced(self, changes: Sequence[tuple[int, int, list[Leaf]]]) -> _SegmentTree:
        """Return the tree with the given leaf ranges replaced. The ranges must be sorted.

        The tree is updated in place if the new leaves fit, and otherwise rebuilt from leaf counts.
        """
        if all(len(leaves) <= last - first + 1 for first, last, leaves in changes):
            for first, last, leaves in changes:
                for node, leaf in zip_longest(
                    range(first, last + 1), leaves, fillvalue=(0, 0)
                ):
                    self.chars[node], self.tokens[node] = leaf
                self._sum_above(first, last)
            return self
        nodes, new_leaves, cursor = (
            list(zip(self.chars, self.tokens)),
            [],
            len(self.chars) // 2,
        )
        for first, last, leaves in changes:
            new_leaves += nodes[cursor:first] + leaves
            cursor = last + 1
        return self.over([leaf for leaf in new_leaves + nodes[cursor:] if leaf[0]])

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _edit_and_recount(
    counter: TokenCounter, text: str | None, sums: dict, edits: list[dict | None] | None
) -> tuple[str | None, dict, int]:
    old_text, tree = text or "", _SegmentTree(**sums)
    parts, changes, cursor = [], [], 0
    for (first, start), (last, end), region_edits in _find_edited_regions(
        tree, _sort_and_clamp_edits(edits, len(old_text))
    ):
        region = _patch_text(old_text, start, end, region_edits)
        changes.append((first, last, list(counter.leaves(region))))
        parts += [old_text[cursor:start], region]
        cursor = end
    new_text = "".join([*parts, old_text[cursor:]])
    recounted_chars = sum(map(len, parts[1::2]))
    return (
        text if new_text == old_text else new_text,
        vars(tree.replaced(changes)),
        recounted_chars,
    )


def _sort_and_clamp_edits(
    edits: list[dict | None] | None, text_length: int
) -> Iterator[Edit]:
    valid_edits = [
        edit
        for edit in edits or []
        if edit and None not in (edit["start"], edit["end"])
    ]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        yield start, end, edit["replacement"] or ""


def _find_edited_regions(tree: _SegmentTree, edits: Iterator[Edit]) -> list[list]:
    """Group edits into leaf ranges, each ``[(first leaf, start), (last leaf, end), edits]``.

    Each range includes the character on either side of its edits, so its endpoints remain
    pre-token boundaries.
    """
    regions = []
    for edit in edits:
        (first, start, _), (last, _, end) = tree.locate(edit[0] - 1), tree.locate(
            edit[1]
        )
        if not regions or first > regions[-1][1][0]:
            regions.append([(first, start), None, []])
        regions[-1][1] = last, end
        regions[-1][2].append(edit)
    return regions


def _patch_text(text: str, start: int, end: int, edits: Sequence[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])

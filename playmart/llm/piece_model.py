"""Load a SentencePiece model file into the lookup tables used to build the lattice."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# Hash width in bits for character pair lookups. A collision is harmless: it only skips a split.
_PAIR_BITS = 20


class PieceModel:
    """A unigram or BPE model, loaded once on the driver and serialized with the tasks.

    Attributes:
        merges: Whether this is a BPE model.
        edges: The piece table: each ``piece`` and ``id``, with its ``score`` or merge conditions.
    """

    def __init__(self, path: str | Path):
        self._stored = Path(path).read_bytes()
        proto = schema.ModelProto.FromString(self._stored)
        types = proto.SentencePiece
        trainer = proto.trainer_spec
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError("only unigram and BPE models have a lattice")
        if any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in proto.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if trainer.treat_whitespace_as_suffix:
            raise ValueError(
                "models that put the space mark after a word are not supported"
            )
        self.merges = trainer.model_type == trainer.BPE
        ids = {
            p.piece: index
            for index, p in enumerate(proto.pieces)
            if p.type == types.NORMAL
        }
        scores = {
            piece: proto.pieces[piece_id].score for piece, piece_id in ids.items()
        }
        if self.merges:
            values = _build_merge_conditions(scores)
            columns = dict.fromkeys(("back", "state", "low", "high"), pa.int32())
        else:
            values, columns = {piece: (scores[piece],) for piece in ids}, {
                "score": pa.float32()
            }
        rows = [
            (piece, ids[piece], *piece_values) for piece, piece_values in values.items()
        ]
        columns = {"piece": pa.string(), "id": pa.int32(), **columns}
        self.edges = pa.table(list(map(list, zip(*rows))), schema=pa.schema(columns))
        self._is_spanned = np.zeros(1 << _PAIR_BITS, bool)
        for pair in {pair for piece in ids for pair in pairwise(piece)}:
            self._is_spanned[_pair_hashes(_code_points("".join(pair)))] = True
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        self._alphabet = (
            None if trainer.byte_fallback else np.unique(_code_points("".join(ids)))
        )

        def get_surface_bytes(piece) -> bytes:
            if piece.type == types.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            special_surfaces = {types.CONTROL: "", types.UNKNOWN: trainer.unk_surface}
            return special_surfaces.get(piece.type, piece.piece).encode()

        self._surfaces = pa.array(
            map(get_surface_bytes, proto.pieces), pa.large_binary()
        )
        normalizer = proto.normalizer_spec
        self._prefix = SPACE_MARK if normalizer.add_dummy_prefix else ""
        self._only_marks_spaces = normalizer.escape_whitespaces and not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        normalizer.precompiled_charsmap = b""
        self._stored_without_normalizer = proto.SerializeToString()

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The SentencePiece processor for this model."""
        return SentencePieceProcessor(model_proto=self._stored)

    @cached_property
    def word_processor(self) -> SentencePieceProcessor:
        """A processor for encoding single words that are already normalized."""
        return SentencePieceProcessor(model_proto=self._stored_without_normalizer)

    def words(self, texts: Sequence[str]) -> pa.LargeListArray:
        """Normalize each text and split it between characters that are never adjacent in a piece.

        For typical models, this splits before each space and around digits and punctuation.
        """
        normalized = list(map(self._normalized, texts))
        joined = "".join(normalized)
        code_points = _code_points(joined)
        starts = np.ones(len(code_points) + 1, bool)
        starts[1:-1] = ~self._is_spanned.take(_pair_hashes(code_points))
        if self._alphabet is not None:
            is_known = np.isin(code_points, self._alphabet)
            starts[1:-1] &= is_known[1:] | is_known[:-1]
        text_starts = np.cumsum([0, *map(len, normalized)])
        starts[text_starts] = True
        starts = np.flatnonzero(starts)

        data = joined.encode() + b"."
        offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80).take(
            starts
        )
        buffers = map(pa.py_buffer, (offsets, data))
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, text_starts), words
        )

    def spell(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, or to null if it is null or contains an invalid id."""
        vocab_size = len(self._surfaces)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = np.where(
            (0 <= flat_ids) & (flat_ids < vocab_size), flat_ids, vocab_size
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        non_empty = np.append(
            np.flatnonzero(self._has_surface.take(indices)), len(indices)
        )
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        indices[first_non_empty[first_non_empty < offsets[1:]]] += vocab_size + 1
        surfaces = self._spellings.take(indices)
        parts = pa.LargeListArray.from_arrays(offsets, surfaces, mask=ids.is_null())
        return pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))

    @cached_property
    def _has_surface(self) -> np.ndarray:
        return np.append(pc.binary_length(self._surfaces).to_numpy() > 0, True)

    @cached_property
    def _spellings(self) -> pa.LargeBinaryArray:
        """The decoding table: each piece's bytes and a null, then their start-of-text variants."""
        surfaces = [*self._surfaces.to_pylist(), None]
        leading = [
            surface and surface.removeprefix(self._prefix.encode())
            for surface in surfaces
        ]
        return pc.replace_substring(
            pa.array(surfaces + leading, pa.large_binary()), SPACE_MARK, " "
        )

    def _normalized(self, text: str) -> str:
        if self._only_marks_spaces:
            return text and self._prefix + text.replace(" ", SPACE_MARK)
        return self.processor.normalize(text)


def _build_merge_conditions(
    scores: dict[str, float],
) -> dict[str, tuple[int, int, int, int]]:
    """Compute ``back``, ``state``, ``low`` and ``high`` for each piece of a BPE model.

    BPE scores are merge ranks, so summing them is meaningless. Instead, a text ends in the longest
    *valid* piece: one whose left half ends the text preceding its right half and has not been
    consumed by an earlier merge. In a forest where each piece is a child of its right half, with
    later merges first, the preceding pieces that satisfy this form a contiguous preorder range. An
    edge is therefore valid if the best edge ending ``back`` characters before it has a ``state``
    between ``low`` and ``high``, inclusive.
    """
    merge_pairs = {
        piece: pair for piece in scores if (pair := _find_last_merge(piece, scores))
    }
    children = defaultdict(list)
    for piece in sorted(merge_pairs, key=scores.get):
        children[merge_pairs[piece][1]].append(piece)
    state, subtree_end = {}, {}

    def assign_preorder(piece: str) -> None:
        state[piece] = len(state) + 1
        for child in children[piece]:
            assign_preorder(child)
        subtree_end[piece] = len(state)

    chars = [piece for piece in scores if len(piece) == 1]
    for char in chars:
        assign_preorder(char)
    conditions = {char: (1, state[char], 0, len(state)) for char in chars}
    for piece, (left, right) in merge_pairs.items():
        later_merges = [
            child for child in children[left] if scores[child] < scores[piece]
        ]
        high = subtree_end[later_merges[-1]] if later_merges else state[left]
        conditions[piece] = len(right), state[piece], state[left], high
    return conditions


def _find_last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the pair whose merge produces ``piece``, or None if no merge does."""
    parts, prev_score = list(piece), float("inf")
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, float("-inf")) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores)
        if best_score == float("-inf"):
            break
        if best_score > prev_score:
            raise ValueError(
                f"a merge towards {piece!r} ranks before one that it builds on"
            )
        if len(parts) == 2:
            return parts[0], parts[1]
        index = pair_scores.index(best_score)
        prev_score = best_score
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return None


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_hashes(code_points: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(2654435761)
    return ((code_points[:-1] * multiplier + code_points[1:]) * multiplier) >> (
        32 - _PAIR_BITS
    )

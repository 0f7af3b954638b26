"""A SentencePiece model stored as flat arrays for vectorised lookups."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1
_SPACE_MARK = "▁"
_CODE_BITS = 21


class PieceVocabulary:
    """Vocabulary of a unigram or BPE model with byte fallback and no input normalisation.

    ``model_path`` defaults to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable, and is
    read only on the driver. Other kinds of model cannot be decoded losslessly and raise ValueError.
    """

    def __init__(self, model_path: str | None = None):
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = SentencePieceProcessor(model_file=model_path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (
            self.unknown in self.byte_ids
            or model.normalize("ﬁ  A ").replace(_SPACE_MARK, " ") != " ﬁ  A "
        ):
            raise ValueError(
                "The model must have byte fallback, a dummy prefix and no other normalisation."
            )
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("The model has pieces that span words.")

        self.scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        self.spellings = [b""] * len(piece_ids)
        self.lengths = np.ones(len(piece_ids), np.int32)
        for piece, piece_id in pieces.items():
            self.spellings[piece_id], self.lengths[piece_id] = piece.encode(), len(
                piece
            )
        for byte, piece_id in enumerate(self.byte_ids):
            self.spellings[piece_id] = bytes([byte])
        self.merges = None if _is_unigram(model) else MergeOrder(pieces, self.scores)
        self._levels = list(
            _prefix_levels(self.merges.reachable if self.merges else pieces)
        )

    def lattice(self, codes: np.ndarray, remaining_chars: np.ndarray) -> np.ndarray:
        """Return the id of the piece of each length (row 0: one character) ending at each character, or `NO_PIECE`.

        ``remaining_chars`` is the distance from each position to the end of its word. A substring's hash combines
        its last character with the slot of its prefix, so hashes are collision-free.
        """
        rows = []
        start = np.arange(len(codes))
        slot = np.zeros(len(codes), np.int64)
        for depth, (keys, piece_ids) in enumerate(self._levels):
            hashes = slot << _CODE_BITS | codes[start + depth]
            slot = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            found = keys[slot] == hashes
            rows.append(np.full(len(codes), NO_PIECE, np.int32))
            rows[-1][start[found] + depth] = piece_ids[slot[found]]
            active = found & (remaining_chars[start] > depth + 1)
            start, slot = start[active], slot[active]
            if not len(start):
                break
        rows[0][rows[0] == NO_PIECE] = self.unknown
        return np.stack(rows)


class MergeOrder:
    """Determine which pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if the same is true of every adjacent pair. A pair
    qualifies if no cross-boundary merge ever takes priority while both pieces are merged from their characters.
    """

    _CACHE_BITS = 22

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        self._size, self.reachable = len(scores), {}
        merge_scores = {
            pieces[piece[:split]] * self._size + pieces[piece[split:]]: scores[piece_id]
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        merge_scores[self._size**2] = -np.inf
        self._join_keys, self._join_scores = map(
            np.array, zip(*sorted(merge_scores.items()))
        )

        # A stage represents a partially merged piece as (leftmost symbol, rightmost symbol, next merge score).
        stages = [(piece_id, piece_id, -np.inf) for piece_id in range(self._size)]
        self._first_stage = np.arange(self._size)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in pieces.items()
        }
        for piece, piece_id in pieces.items():
            history = list(_merge_history(piece, piece_scores))
            if history[-1][0] == piece and all(char in pieces for char in piece):
                self.reachable[piece], self._first_stage[piece_id] = piece_id, len(
                    stages
                )
                stages += [
                    (pieces[left], pieces[right], score)
                    for left, right, score in history
                ]
        self._leftmost, self._rightmost, self._next_score = map(np.array, zip(*stages))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent. Results are stored in a fixed-size cache."""
        pair_key = left.astype(np.int64) * self._size + right
        slot = (pair_key * 0x9E3779B1 >> 16) & (len(self._answers) - 1)
        entry = self._answers[slot]
        misses = np.flatnonzero(entry >> 1 != pair_key)
        if len(misses):
            entry[misses] = 2 * pair_key[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            self._answers[slot[misses]] = entry[misses]
        return entry & 1 == 1

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(1 << self._CACHE_BITS, -1, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(pending):
            boundary_key = self._rightmost[left] * self._size + self._leftmost[right]
            slot = np.searchsorted(self._join_keys, boundary_key)
            cross_score = np.where(
                self._join_keys[slot] == boundary_key, self._join_scores[slot], -np.inf
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # On equal scores, the leftmost merge takes priority.
            crosses = (cross_score > left_score) & (cross_score >= right_score)
            left_next = left_score >= right_score
            is_compatible[pending[crosses]] = False
            active = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            left = (left + left_next)[active]
            right = (right + ~left_next)[active]
        return is_compatible


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _merge_history(
    piece: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    symbols = list(piece)
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(scores, default=-np.inf)
        yield symbols[0], symbols[-1], best_score
        if best_score == -np.inf:
            return
        merge_idx = scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]


def _prefix_levels(
    pieces: Mapping[str, int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one trie level per prefix length: the sorted prefix hashes and their piece ids (or `NO_PIECE`)."""
    slots = {"": 0}
    for length in range(1, max(map(len, pieces)) + 1):
        prefixes = {piece[:length] for piece in pieces if len(piece) >= length}
        entries = sorted(
            (slots[prefix[:-1]] << _CODE_BITS | ord(prefix[-1]), prefix)
            for prefix in prefixes
        )
        slots = {prefix: slot for slot, (_, prefix) in enumerate(entries)}
        piece_ids = [pieces.get(prefix, NO_PIECE) for prefix in slots]
        yield np.array([key for key, _ in entries]), np.array(piece_ids, np.int32)

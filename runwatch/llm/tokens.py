"""Vectorized tokenization of a batch of texts into hashed tokens."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex

# Character classes. Letters and digits form runs; each ideograph, sign or punctuation mark is a separate token.
SPACE, LETTER, DIGIT, IDEOGRAPH, SIGN, PUNCTUATION = range(6)
_KIND_PATTERNS = {
    SPACE: r"[\s\p{Z}\p{Cc}\p{Cf}]+",
    LETTER: r"[\p{L}\p{M}]+",
    DIGIT: r"\p{N}+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
    SIGN: r"[\p{Sc}%‰°]+",
}
_BASE = 0x9E3779B97F4A7C15
# Longer than a single space, so tokens from different texts are never treated as adjacent.
_SEPARATOR = "\n\n"


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_arrays(*arrays: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays element-wise into well-distributed 64-bit hashes."""
    hashes = np.zeros(1, np.uint64)
    for array in arrays:
        hashes = (hashes + np.asarray(array).astype(np.uint64, copy=False)) * np.uint64(
            0xBF58476D1CE4E5B9
        )
        hashes ^= hashes >> np.uint64(31)
    return hashes


class RollingHash:
    """A polynomial rolling hash that hashes any slice of an array in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        self._sums = prefix_sums(powers[:-1] * values, np.uint64)
        self._falling_powers = powers[::-1]
        self._unscale = np.uint64(pow(_BASE, -len(powers), 1 << 64))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return hash_arrays(
            (self._sums[end] - self._sums[start])
            * self._falling_powers[start]
            * self._unscale
        )


def prefix_sums(values: np.ndarray, dtype: type = np.int32) -> np.ndarray:
    """Return cumulative sums with a leading zero, so that ``sums[end] - sums[start]`` is the sum of a slice."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=sums[1:], dtype=dtype)
    return sums


class Tokens:
    """The tokens of a batch of concatenated texts, stored as parallel arrays.

    ``start`` and ``end`` are code point offsets from the start of the batch, ``text`` is the index of each token's
    text, and ``word`` is a case-insensitive hash of the token.
    """

    def __init__(
        self,
        texts: Sequence[str],
        punctuation: bool = False,
        split_digits: bool = False,
    ):
        kind_table, lowercase_table = _character_tables()
        self.codes = code_points(_SEPARATOR.join(texts) + _SEPARATOR)
        self.char_kind, lowercase_codes = kind_table.take(
            self.codes
        ), lowercase_table.take(self.codes)
        self.is_upper = lowercase_codes != self.codes
        self.hashes = RollingHash(lowercase_codes)
        self.origin = prefix_sums(
            np.fromiter(map(len, texts), np.int64, len(texts)) + len(_SEPARATOR),
            np.int64,
        )

        kinds = (
            self.char_kind
            if split_digits
            else np.where(self.char_kind == DIGIT, LETTER, self.char_kind)
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] > DIGIT)])
        )
        run_kinds = self.char_kind[boundaries]
        token_runs = np.flatnonzero(
            (run_kinds != SPACE) & (punctuation | (run_kinds != PUNCTUATION))
        )
        self.start = boundaries[token_runs]
        self.end = boundaries[token_runs + 1]
        self.kind = run_kinds[token_runs]
        self.first = np.searchsorted(self.start, self.origin)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.word = self.hashes.of(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each token span, as code point offsets within its own text."""
        text_start = self.origin[self.text[first]]
        return self.start[first] - text_start, self.end[last] - text_start

    def is_any_of(self, words: Iterable[str]) -> np.ndarray:
        return lookup_indices(word_hashes(words), self.word) >= 0

    def opens_text(self) -> np.ndarray:
        return np.diff(self.text, prepend=-1) != 0


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return the distinct ``Tokens.word`` hashes of the given single-token words."""
    return np.unique(Tokens(list(words), punctuation=True).word)


def lookup_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in a vocabulary of distinct hashes, or -1 if it is missing."""
    return (
        pd.Index(vocabulary)
        .get_indexer(hashes.ravel())
        .reshape(hashes.shape)
        .astype(np.int32)
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = lowercase_table.tobytes().decode("utf-32-le", "surrogatepass")
    kind_table = np.full(len(lowercase_table), PUNCTUATION, np.uint8)
    for kind, pattern in _KIND_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            kind_table[match.start() : match.end()] = kind
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase_table[ord(upper_char)] = ord(upper_char.lower()[0])
    return kind_table, lowercase_table

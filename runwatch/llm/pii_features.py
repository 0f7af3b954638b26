"""Segment-level feature extraction for the PII model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd

from runwatch.llm.tokens import (
    DIGIT,
    IDEOGRAPH,
    RollingHash,
    Tokens,
    hash_arrays,
    prefix_sums,
)

MAX_ENTITY_TOKENS = 16
# Email marker tokens that are counted per segment.
MARKS = ("@", "dot")
# Ids of the feature templates that depend on a segment's first token, on its last token, and on both.
OPENING = range(5)
CLOSING = range(5, 9)
INNER = range(9, 19)
TEMPLATES = INNER.stop
# Inner templates whose values are identical for all segments with the same `SpanFeatures.segment_groups` id.
SHAPE_TEMPLATES = (9, 10, 11, 13, 14, 15, 16)
# Granularity levels of a segment's shape signature, from finest to coarsest. Each determines the coarser ones.
_SHAPES, _SORTS, _SKELETON = range(3)
_TEMPLATE_BITS = 5
_LENGTH_STEPS = (2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 21, 28, 40)


class SpanFeatures:
    """Tokenizes a batch of texts and computes one feature hash per template for any segment.

    ``text`` is the index of a token's text, ``rank`` its position in that text, and ``start`` and ``end`` its offsets.
    """

    def __init__(self, texts: Sequence[str]):
        tokens = Tokens(texts, punctuation=True)
        is_digit = tokens.char_kind == DIGIT
        start = tokens.start
        length = tokens.end - tokens.start
        digits_before = prefix_sums(is_digit)
        capitals_before = prefix_sums(tokens.is_upper)
        n_digits = digits_before[tokens.end] - digits_before[start]
        n_capitals = capitals_before[tokens.end] - capitals_before[start]
        is_bracketed_at = tokens.is_any_of(["at"]) & np.isin(
            tokens.codes[tokens.end], [ord("]"), ord(")")]
        )
        self._marks = prefix_sums(tokens.is_any_of(MARKS) | is_bracketed_at)

        index = np.arange(len(tokens))
        is_first = tokens.opens_text()
        self.text, (self.start, self.end) = tokens.text, tokens.offsets(index, index)
        self.rank = index - tokens.first[tokens.text]
        self._word = tokens.word
        is_word = tokens.kind <= IDEOGRAPH

        # Separator before each token: none (0), spaces (1) or a line break (2).
        no_gap = ~is_first & (self.start == np.roll(self.end, 1))
        gap = np.select([no_gap, tokens.codes[start - 1] == ord("\n")], [0, 2], 1)
        n_letters = length - n_digits
        case = np.select(
            [
                n_letters == 0,
                n_capitals == 0,
                n_capitals == n_letters,
                tokens.is_upper[start],
            ],
            [0, 1, 2, 3],
            4,
        )
        # A word that occurs three or more times in a row gets its own token class, regardless of case.
        is_repeat = ~is_first & (self._word == np.roll(self._word, 1)) & (n_digits == 0)
        is_mid_run = is_repeat & np.roll(is_repeat, -1)
        case[is_mid_run | np.roll(is_mid_run, 1) | np.roll(is_mid_run, -1)] = 5
        self._sort = np.where(is_word, hash_arrays(case, n_digits > 0), self._word)
        self._shape = hash_arrays(
            self._sort, np.where(n_letters == 0, np.minimum(length, 20), 0)
        )
        coarse_shape = np.where(is_word, np.uint64(1), self._word)
        self._outlines = [
            (shapes, RollingHash(hash_arrays(gap, shapes)))
            for shapes in (self._shape, self._sort, coarse_shape)
        ]
        self._spaces = prefix_sums(gap > 0)

        self._closes = is_last = np.roll(is_first, -1)
        self._left = hash_arrays(gap, np.roll(self._sort, 1) * ~is_first)
        self._right = (
            hash_arrays(
                np.roll(gap, -1),
                np.roll(self._sort, -1),
                np.roll(no_gap, -1) & np.roll(no_gap, -2),
            )
            * ~is_last
        )
        last_word_idx = np.maximum.accumulate(np.where(is_word, index, -1))
        self._word_before = np.where(
            ~is_first & (np.roll(last_word_idx, 1) >= index - self.rank),
            np.roll(last_word_idx, 1),
            -1,
        )

        digit_values = (tokens.codes[is_digit].astype(np.int64) - ord("0")) % 10
        self._first_digit = digits_before[start]
        self._last_digit = digits_before[tokens.end]
        doubled = digit_values * 2 - 9 * (digit_values > 4)
        is_odd = np.arange(len(digit_values)) % 2
        self._luhn = np.stack(
            [
                prefix_sums(np.where(is_odd == parity, doubled, digit_values))
                for parity in (0, 1)
            ]
        )
        above_octet = n_digits > 3
        three_digit_idx = np.flatnonzero(n_digits == 3)
        above_octet[three_digit_idx] = (
            digit_values[self._first_digit[three_digit_idx, None] + np.arange(3)]
            @ [100, 10, 1]
            > 255
        )
        self._above_octet = prefix_sums(above_octet)
        self._counts = prefix_sums(
            hash_arrays(n_digits, above_octet, np.diff(self._marks)), np.uint64
        )

    def describe(
        self,
        first: np.ndarray,
        last: np.ndarray,
        templates: Sequence[int] = range(TEMPLATES),
    ) -> np.ndarray:
        """Return feature hashes with a row per segment and a column per template. Only ``templates`` are computed."""

        def segment_sum(cumulative: np.ndarray, skip: int = 0) -> np.ndarray:
            return cumulative[last + 1] - cumulative[first + skip]

        def word_hash(token: np.ndarray) -> np.ndarray:
            return self._word[token] * (token >= 0)

        prev_word_idx = self._word_before[first]
        class_signature = cache(lambda: self._outline(first, last, _SORTS))
        digit_count = cache(
            lambda: np.minimum(self._last_digit[last] - self._first_digit[first], 35)
        )
        start_features = [
            lambda: (self._shape[first],),
            lambda: (self._word[first],),
            lambda: (self._left[first],),
            lambda: (word_hash(prev_word_idx),),
            lambda: (
                word_hash(
                    np.where(prev_word_idx >= 0, self._word_before[prev_word_idx], -1)
                ),
                word_hash(prev_word_idx),
            ),
        ]
        end_features = [
            lambda: (self._shape[last],),
            lambda: (self._word[last],),
            lambda: (self._right[last],),
            lambda: (word_hash(np.where(self._closes[last], -1, last + 1)),),
        ]
        inner_features = [
            lambda: (self._outline(first, last, _SHAPES),),
            lambda: (class_signature(),),
            lambda: (self._outline(first, last, _SKELETON),),
            lambda: (
                class_signature(),
                np.searchsorted(
                    _LENGTH_STEPS, self.end[last] - self.start[first], "right"
                ),
            ),
            lambda: (class_signature(), segment_sum(self._above_octet) > 0),
            lambda: (last - first,),
            lambda: (digit_count(),),
            lambda: (
                segment_sum(self._spaces, skip=1),
                np.minimum(segment_sum(self._marks), 3),
                digit_count() > 0,
            ),
            lambda: (self._card_check(first, last),),
            lambda: (word_hash(prev_word_idx), class_signature()),
        ]
        features = start_features + end_features + inner_features
        return np.array(
            [_hash_features(template, *features[template]()) for template in templates]
        ).T

    def token_groups(self) -> Iterator[tuple[np.ndarray, Sequence[int]]]:
        """Yield (group ids, templates) pairs, where single tokens in the same group share those templates' values.

        Each template appears exactly once.
        """
        index = np.arange(len(self.rank))
        n_chars = np.minimum(self.end - self.start, _LENGTH_STEPS[-1])
        shape_key = hash_arrays(
            self._shape,
            self._left,
            self._right,
            n_chars,
            np.diff(self._counts),
            self._card_check(index, index),
        )
        yield pd.factorize(shape_key)[0], (0, 2, 5, 7, *range(9, 18))
        word_ids = pd.factorize(self._word)[0] + 1
        yield word_ids, (1, 6)
        yield word_ids[self._word_before] * (self._word_before >= 0), (3,)
        yield np.roll(word_ids, -1) * ~self._closes, (8,)
        yield index, (4, 18)

    def segment_groups(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Assign group ids by shape and by counts of digits, numbers above 255 and email markers, ignoring the words."""
        return pd.factorize(
            self._outline(first, last, _SHAPES)
            + self._counts[last + 1]
            - self._counts[first]
        )[0]

    def _outline(
        self, first: np.ndarray, last: np.ndarray, granularity: int
    ) -> np.ndarray:
        shapes, rolling_hash = self._outlines[granularity]
        return hash_arrays(shapes[first], rolling_hash.of(first + 1, last + 1))

    def _card_check(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return 2 if a segment has 13 to 19 digits that pass the Luhn check, 1 if they fail, and 0 for other counts."""
        low = self._first_digit[first]
        high = self._last_digit[last]
        status = np.zeros(len(first), np.int8)
        candidates = np.flatnonzero((high - low >= 13) & (high - low <= 19))
        low, high = low[candidates], high[candidates]
        status[candidates] = 1 + (
            (self._luhn[high % 2, high] - self._luhn[high % 2, low]) % 10 == 0
        )
        return status


def template_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TEMPLATE_BITS)).astype(np.int64)


def _hash_features(template: int, *parts: np.ndarray) -> np.ndarray:
    """Hash the feature values and store the template id in the highest bits."""
    return hash_arrays(template + 1, *parts) >> _TEMPLATE_BITS | template << (
        64 - _TEMPLATE_BITS
    )

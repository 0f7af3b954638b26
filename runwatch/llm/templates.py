"""Sliding token windows over texts, both verbatim and as templates with typed slots for numbers, names and units."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from runwatch.llm.batches import group_records_by_text
from runwatch.llm.tokens import (
    DIGIT,
    LETTER,
    SIGN,
    RollingHash,
    Tokens,
    prefix_sums,
    word_hashes,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and data. The full names also match with a plural "s".
UNIT_ABBREVIATIONS = "mm cm km ft feet yd mi inches mg kg lb lbs oz ml ms sec min hr hrs mph kph usd eur gbp kb mb gb".split()
UNIT_NAMES = """
    millimeter centimeter meter metre kilometer kilometre inch foot yard mile gram kilogram ton tonne ounce pound
    milliliter liter litre cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee
    percent degree
""".split()
# Single letters treated as units only when they directly follow a number.
UNIT_LETTERS = "m g l s h".split()
# English words that often start sentences and questions. They are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there it he she they we you his her their its our your my
    how what when where which who why if is are was were do does did can will in on at for from to of by with after
    before and but or so then suppose given let find compute calculate solve
""".split()

WINDOWS_SCHEMA = (
    "windows array<struct<templated:boolean, key:long, at:int, first_token:int, last_token:int,"
    " start:int, end:int, slots:array<long>>>, n_tokens int"
)


@dataclass(frozen=True)
class SymbolSequence:
    """A batch of texts as a flat sequence of symbols. Symbol i covers tokens ``first[i]`` to ``last[i]``.

    ``slot`` is the hash of a placeholder's value, or 0 for a literal word.
    """

    templated: bool
    symbol: np.ndarray
    slot: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def verbatim(cls, tokens: Tokens) -> SymbolSequence:
        index = np.arange(len(tokens))
        return cls(False, tokens.word, np.zeros_like(tokens.word), index, index)

    @classmethod
    def template(cls, tokens: Tokens) -> SymbolSequence:
        """Build the templated sequence, merging adjacent slots of the same type, as in "1,250.5" or "Mary Ann"."""
        types = slot_types(tokens)
        is_continuation = (
            (types[1:] == types[:-1])
            & (types[1:] != LITERAL)
            & (tokens.start[1:] - tokens.end[:-1] <= 1)
        )
        first = np.flatnonzero(np.append(True, ~is_continuation)[: len(tokens)])
        last = np.append(first, len(tokens))[1:] - 1
        symbol = tokens.word[first]
        slot = np.zeros(len(first), np.uint64)
        slot_indices = np.flatnonzero(types[first])
        slot[slot_indices] = tokens.hashes.of(
            tokens.start[first[slot_indices]], tokens.end[last[slot_indices]]
        )
        symbol[slot_indices] = types[first[slot_indices]]
        return cls(True, symbol, slot, first, last)


def slot_types(tokens: Tokens) -> np.ndarray:
    """Return each token's slot type. A name starts with an uppercase letter followed by a lowercase letter."""
    words_by_type = {
        LITERAL: SENTENCE_STARTERS,
        NUMBER: NUMBER_WORDS,
        UNIT: [*UNIT_ABBREVIATIONS, *UNIT_NAMES, *(f"{u}s" for u in UNIT_NAMES)],
    }
    second_char = tokens.start + 1
    is_capitalised = (
        tokens.is_upper[tokens.start]
        & (tokens.char_kind[second_char] == LETTER)
        & ~tokens.is_upper[second_char]
    )
    types = np.select(
        [tokens.kind == DIGIT, tokens.kind == SIGN, is_capitalised],
        [NUMBER, UNIT, NAME],
        LITERAL,
    )
    for slot_type, words in words_by_type.items():
        types[tokens.is_any_of(words)] = slot_type
    after_number = (
        np.flatnonzero(
            (types[:-1] == NUMBER) & (tokens.start[1:] - tokens.end[:-1] <= 1)
        )
        + 1
    )
    types[
        after_number[np.isin(tokens.word[after_number], word_hashes(UNIT_LETTERS))]
    ] = UNIT
    return types


def text_windows(
    texts: Sequence[str],
    widths: Sequence[int],
    min_literals: int,
    window_filter: Callable[[np.ndarray, int | np.ndarray, np.ndarray], np.ndarray],
    nested: bool = True,
) -> tuple[pa.Array, np.ndarray]:
    """Return the `WINDOWS_SCHEMA` columns for the verbatim and templated forms of the texts.

    A window must have at least ``min_literals`` literal words and pass ``window_filter(keys, width, symbols in its text)``.
    Maximum-width windows with too few literals are expanded until they have enough, so slot-dense spans are covered too.
    If ``nested`` is false, only the longest of the windows that expand to the same word is kept, as it contains the rest.
    """
    tokens = Tokens(texts, split_digits=True)
    parts = []
    slots = []
    for sequence in (SymbolSequence.verbatim(tokens), SymbolSequence.template(tokens)):
        text_ids = tokens.text[sequence.first]
        hashes = RollingHash(sequence.symbol)
        literal_sums = prefix_sums(sequence.slot == 0)
        text_lengths = np.bincount(text_ids)[text_ids]
        spans = []
        for width in widths:
            n_windows = max(len(text_ids) - width + 1, 0)
            starts, lasts, ends = (
                slice(shift, shift + n_windows) for shift in (0, width - 1, width)
            )
            keys = hashes.of(starts, ends)
            in_same_text = text_ids[starts] == text_ids[lasts]
            has_min_literals = literal_sums[ends] - literal_sums[starts] >= min_literals
            positions = np.flatnonzero(
                in_same_text
                & has_min_literals
                & window_filter(keys, width, text_lengths[starts])
            )
            spans.append((positions, positions + width))
            if width == max(widths):
                positions, end = _expand_windows(
                    np.flatnonzero(in_same_text & ~has_min_literals),
                    width,
                    text_ids,
                    literal_sums,
                    min_literals,
                    nested,
                )
                keep_mask = window_filter(
                    hashes.of(positions, end), end - positions, text_lengths[positions]
                )
                spans.append((positions[keep_mask], end[keep_mask]))

        positions, end = (np.concatenate(bounds) for bounds in zip(*spans))
        templated = np.full(len(positions), sequence.templated)
        offsets = prefix_sums(end - positions)
        parts.append(
            (
                templated,
                hashes.of(positions, end).view(np.int64),
                positions - np.searchsorted(text_ids, text_ids[positions]),
            )
        )
        parts[-1] += (sequence.first[positions], sequence.last[end - 1])
        values = sequence.slot[
            np.repeat(positions - offsets[:-1], end - positions)
            + np.arange(offsets[-1])
        ]
        slots.append(pa.ListArray.from_arrays(offsets, values.view(np.int64)))

    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.argsort(columns[3], kind="stable")
    templated, key, positions, first, last = (column[order] for column in columns)
    text_ids, (start, end) = tokens.text[first], tokens.offsets(first, last)
    windows = group_records_by_text(
        text_ids,
        len(texts),
        templated=templated,
        key=key,
        at=positions,
        first_token=first - tokens.first[text_ids],
        last_token=last - tokens.first[text_ids],
        start=start,
        end=end,
        slots=pa.concat_arrays(slots).take(order),
    )
    return windows, np.diff(tokens.first)


def _expand_windows(
    starts: np.ndarray,
    width: int,
    text_ids: np.ndarray,
    literal_sums: np.ndarray,
    min_literals: int,
    nested: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each window once forward and once backward to ``min_literals`` within its text. Return starts and ends."""
    forward = np.stack(
        [starts, np.searchsorted(literal_sums, literal_sums[starts] + min_literals)]
    )
    backward = np.stack(
        [
            np.searchsorted(
                literal_sums, literal_sums[starts + width] - min_literals, "right"
            )
            - 1,
            starts + width,
        ]
    )
    forward, backward = (
        forward[:, forward[1] <= len(text_ids)],
        backward[:, backward[0] >= 0],
    )
    forward, backward = (
        bounds[:, text_ids[bounds[0]] == text_ids[bounds[1] - 1]]
        for bounds in (forward, backward)
    )
    if not nested:
        forward, backward = (
            forward[:, np.diff(forward[1], prepend=-1) != 0],
            backward[:, np.diff(backward[0], append=-1) != 0],
        )
    return tuple(np.unique(np.hstack([forward, backward]), axis=1))

"""SentencePiece encoding and decoding. Encoding uses a batched Viterbi search in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.batches import arrow_function, map_texts
from runwatch.llm.piece_vocabulary import NO_PIECE, PieceVocabulary
from runwatch.llm.tokens import code_points, prefix_sums

# Each distinct word is encoded once per batch, so large batches save work. Memory use is about 40 bytes per character.
BATCH_CHARS = 2 << 20
_SPACE = ord(" ")


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, the encoding of each full text without BOS or EOS tokens. Requires no shuffle.

    Null and empty texts produce no pieces. Out-of-vocabulary characters fall back to UTF-8 bytes. The ids match the
    SentencePiece library, except that a literal U+2581 also falls back to bytes and so does not decode to a space.
    Ties between unigram paths go to the path with the shorter last piece.

    If ``verify`` is set, also decode the ids in the same pass and add ``round_trip``, true if they match the input.
    """

    def encode_batch(texts: list[str]) -> list[pa.Array]:
        ids = encode(texts, vocabulary)
        return (
            [ids, pc.equal(decode(ids, vocabulary), pa.array(texts, pa.binary()))]
            if verify
            else [ids]
        )

    schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return map_texts(docs, text_col, encode_batch, schema, BATCH_CHARS)


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids losslessly into a ``decoded`` column. An empty array gives ``""`` and null gives null.

    Null, out-of-range and control token ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_udf = arrow_function(
        df.sparkSession,
        lambda batches: (decode(ids, vocabulary) for ids in batches),
        "binary",
    )
    return df.withColumn(
        "decoded", F.make_valid_utf8(decode_udf(F.col(ids_col)).cast("string"))
    )


def encode(texts: Sequence[str], vocabulary: PieceVocabulary) -> pa.ListArray:
    """Encode each text as piece ids, word by word. A word is a run of spaces plus everything up to the next space."""
    prefixed = [b" " + text.encode() if text else b"" for text in texts]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_offsets = prefix_sums(np.array([len(text) for text in prefixed]))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_word_start[text_offsets] = True
    offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ).dictionary_encode()
    encoded = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(offsets, text_offsets)), encoded.values
    )


def decode(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    id_to_bytes = pa.array([*vocabulary.spellings, b""], pa.binary())
    chunks = [pa.array([], pa.binary())]
    offsets = prefix_sums(ids.value_lengths().fill_null(0).to_numpy(), np.int64)
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // BATCH_CHARS, prepend=-1))
    for start, end in zip(batch_starts, [*batch_starts[1:], len(ids)]):
        batch = ids[start:end].flatten().fill_null(NO_PIECE).to_numpy()
        pieces = id_to_bytes.take(
            np.where(
                (batch >= 0) & (batch < len(id_to_bytes)), batch, len(id_to_bytes) - 1
            )
        )
        bounds = (offsets[start : end + 1] - offsets[start]).astype(np.int32)
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(bounds, pieces, mask=ids[start:end].is_null()), b""
        )
        chunks.append(
            pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
        )
    return pa.concat_arrays(chunks)


def _encode_words(words: pa.StringArray, vocabulary: PieceVocabulary) -> pa.ListArray:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    codes = code_points(joined)
    lengths = pc.utf8_length(words).to_numpy()
    remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(len(codes))
    pieces_by_end = _segment(vocabulary.lattice(codes, remaining_chars), vocabulary)

    # One output slot per byte: a piece uses the first byte of its last character; an unknown character uses every byte.
    data = np.frombuffer(joined.encode(), np.uint8)
    is_char_start = data & 0xC0 != 0x80
    piece = pieces_by_end[is_char_start.cumsum() - 1]
    ids = np.where(
        piece == vocabulary.unknown,
        vocabulary.byte_ids[data],
        np.where(is_char_start, piece, NO_PIECE),
    )
    valid = ids != NO_PIECE
    return pa.ListArray.from_arrays(
        prefix_sums(valid)[prefix_sums(pc.binary_length(words).to_numpy())], ids[valid]
    )


def _segment(lattice: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """Return the id of the selected piece ending at each character, or `NO_PIECE` inside a piece.

    Words are also split at every boundary that no piece spans, which keeps segments short in scripts without spaces.
    """
    n_chars = lattice.shape[1]
    is_boundary = np.ones(n_chars + 1, bool)
    spans_boundary = np.zeros(n_chars, bool)
    for lookback in range(len(lattice) - 2, -1, -1):
        spans_boundary |= lattice[lookback + 1] != NO_PIECE
        is_boundary[: n_chars - lookback] &= ~spans_boundary[lookback:]
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.diff(boundaries)
    piece_ids = np.empty(n_chars, np.int32)
    for length in np.unique(lengths):
        positions = np.arange(length)[:, None] + boundaries[:-1][lengths == length]
        piece_ids[positions] = _viterbi(
            lattice[:length].take(positions, axis=1), vocabulary
        )
    return piece_ids


def _viterbi(lattice: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """Segment a batch of equal-length words. The lattice is indexed by piece length, end position and word.

    For a unigram model, a path's score is the sum of its piece scores. For BPE, two pieces may be adjacent only if BPE
    would not merge across them, which leaves exactly one path. The last piece of each best path is its backpointer.
    """
    _, length, n_words = lattice.shape
    words = np.arange(n_words)
    best = np.zeros((length + 1, n_words))
    backptr = np.full((length + 1, n_words), vocabulary.unknown, np.int32)
    for end in range(length):
        candidates = lattice[: end + 1, end]
        lookback, word_idx = np.nonzero(candidates != NO_PIECE)
        pieces = candidates[lookback, word_idx]
        if vocabulary.merges:
            allowed = vocabulary.merges.compatible(
                backptr[end - lookback, word_idx], pieces
            )
            lookback = lookback[allowed]
            word_idx = word_idx[allowed]
            pieces = pieces[allowed]
        path_scores = np.full((n_words, len(candidates)), -np.inf)
        path_scores[word_idx, lookback] = (
            best[end - lookback, word_idx] + vocabulary.scores[pieces]
        )
        best_idx = path_scores.argmax(axis=1)
        best[end + 1], backptr[end + 1] = (
            path_scores[words, best_idx],
            candidates[best_idx, words],
        )

    piece_ids = np.full((length, n_words), NO_PIECE, np.int32)
    ends = np.full(n_words, length)
    while len(words):
        piece_ids[ends - 1, words] = pieces = backptr[ends, words]
        ends = ends - vocabulary.lengths[pieces]
        words, ends = words[ends > 0], ends[ends > 0]
    return piece_ids

"""Tests that the NumPy encoder matches the SentencePiece library and round-trips through the decoder."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from runwatch.llm import queries
from runwatch.llm.piece_codec import decode, decode_pieces, encode
from runwatch.llm.piece_vocabulary import DEFAULT_MODEL, PieceVocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_column, prose

TEXTS = st.lists(
    st.text() | st.text(" aeinrst=-.\r", max_size=80), min_size=1, max_size=20
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def copy_model_with_settings(
    processor: SentencePieceProcessor, path: Path, overrides: bytes
) -> str:
    """Write a copy of the model with ``overrides`` appended. In protobuf, a later field overrides an earlier one."""
    path.write_bytes(processor.serialized_model_proto() + overrides)
    return str(path)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
@example(EDGE_CASE_TEXTS[1:])
@example([""])
@example([" " * 77 + "x ", " ", "<s> <unk> <0x41>", "▁a ▁"])
def test_encoding_matches_sentencepiece_and_round_trips(vocabulary, library, texts):
    encoded = encode(texts, vocabulary)
    assert decode(encoded, vocabulary).to_pylist() == [text.encode() for text in texts]
    assert all(
        ids == library.encode(text)
        for text, ids in zip(texts, encoded.to_pylist())
        if "▁" not in text
    )


def test_unigram_model_selects_highest_scoring_segmentation(library, tmp_path):
    path = copy_model_with_settings(
        library, tmp_path / "unigram.model", b"\x12\x02\x18\x01"
    )
    unigram = PieceVocabulary(path)
    texts = [prose(30, seed) for seed in range(40)]
    piece_scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(len(library))
    }

    def score_segmentations(suffix: str) -> list[float]:
        prefixes = (
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_scores
        )
        totals = [
            piece_scores[prefix] + score
            for prefix in prefixes
            for score in score_segmentations(suffix[len(prefix) :])
        ]
        return totals if suffix else [0]

    encoded = encode(texts, unigram).to_pylist()
    best_scores = [
        sum(max(score_segmentations(f"▁{word}")) for word in text.split())
        for text in texts
    ]
    assert [unigram.scores[ids].sum() for ids in encoded] == best_scores
    assert library.decode(encoded) == texts and encoded != library.encode(texts)


def test_rejects_model_that_collapses_whitespace(library, tmp_path):
    with pytest.raises(ValueError, match="normalisation"):
        PieceVocabulary(
            copy_model_with_settings(
                library, tmp_path / "lossy.model", b"\x1a\x02\x20\x01"
            )
        )


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [library.bos_id(), *word_ids, None, -5, 10**6],
        [int(vocabulary.byte_ids[0xFF])],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    ).coalesce(1)
    assert collect_ordered_column(decode_pieces(df, vocabulary), "decoded") == [
        None,
        "",
        "word",
        "\ufffd",
    ]


def test_query_encodes_every_document(spark, data_root, library):
    data_dir = str(data_root / "odd")
    texts = collect_ordered_column(
        queries.read_table(spark, data_dir, "documents"), "text"
    )
    rows = sorted(queries.piece_encoding(spark, data_dir).collect())
    assert [row.piece_ids for row in rows] == library.encode(
        [text or "" for text in texts]
    )
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)

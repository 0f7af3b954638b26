"""Compression-based quality classifier: score each text by which class's zstandard dictionary compresses it better."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from runwatch.llm.batches import map_texts
from runwatch.llm.training import SampleLimits, fit_logistic, labelled_sample, sigmoid

# Compress texts in independent chunks. Otherwise a long text would mostly match against itself, not the dictionary.
CHUNK_BYTES = 512
# Smoothing term added to every length, so that a difference of a few bytes has little effect on a very short text.
PRIOR_BYTES = 64
COMPRESSION_LEVEL = 3
FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and logistic regression weights that score the size difference."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(_compression_features(self.dictionaries, texts) @ self.weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(chars=3_000_000),
    dictionary_bytes: int = 256 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on a sample, bounded by ``limits``, of the documents labelled 1 (good) or 0 (bad) in ``labels``.

    A dictionary overfits its training texts, so the logistic regression is fitted on out-of-fold compressed sizes.
    If either class has no examples, every text scores the smoothed fraction of good examples (0.5 if both are empty).
    """
    sample = labelled_sample(docs, labels, label_col, limits, id_col, text_col)
    bad, good = sample.get(0, []), sample.get(1, [])
    if not bad or not good:
        return QualityModel(
            (b"", b""), np.array([0, 0, 0, np.log((len(good) + 1) / (len(bad) + 1))])
        )

    texts = np.array(bad + good, object)
    is_good = np.repeat([False, True], [len(bad), len(good)])

    def train_dictionaries(train_mask: np.ndarray | bool) -> tuple[bytes, bytes]:
        texts_by_class = _remove_shared_lines(
            texts[train_mask & ~is_good], texts[train_mask & is_good]
        )
        return tuple(
            _train_dictionary(class_texts, dictionary_bytes)
            for class_texts in texts_by_class
        )

    folds = [np.arange(len(texts)) % FOLDS == fold for fold in range(FOLDS)]
    features = np.concatenate(
        [
            _compression_features(train_dictionaries(~fold), texts[fold])
            for fold in folds
        ]
    )
    weights = fit_logistic(
        features, np.concatenate([is_good[fold] for fold in folds]), ridge=1e-3
    )
    return QualityModel(train_dictionaries(True), weights)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is of good quality. No shuffle is required.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts have no compressed
    size difference and get the calibrated score for the shortest texts.
    """
    return map_texts(
        docs, text_col, lambda texts: [model.scores(texts)], "quality_score double"
    )


def _split_chunks(text: str) -> list[bytes]:
    encoded = text.encode()
    return [
        encoded[start : start + CHUNK_BYTES]
        for start in range(0, len(encoded), CHUNK_BYTES)
    ]


def _remove_shared_lines(*texts_by_class: Sequence[str]) -> list[list[str]]:
    """Remove boilerplate lines found in every class. They carry no signal but would favour any dictionary containing them."""
    shared_lines = set.intersection(
        *(
            {line for text in texts for line in text.split("\n")}
            for texts in texts_by_class
        )
    )

    def strip_boilerplate(text: str) -> str:
        return "\n".join(line for line in text.split("\n") if line not in shared_lines)

    return [list(map(strip_boilerplate, texts)) for texts in texts_by_class]


def _train_dictionary(texts: Sequence[str], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, level=COMPRESSION_LEVEL, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:size]


def _compression_features(
    dictionaries: tuple[bytes, bytes], texts: Sequence[str]
) -> np.ndarray:
    """Return per text: bytes saved by the good dictionary per raw and per compressed byte, the prior's share, and a bias term."""
    chunked_texts = [_split_chunks(text) for text in texts]
    raw_sizes = (
        np.array([sum(map(len, chunks)) for chunks in chunked_texts]) + PRIOR_BYTES
    )
    bad_sizes, good_sizes = (
        _compressed_sizes(dictionary, chunked_texts) for dictionary in dictionaries
    )
    bytes_saved = bad_sizes - good_sizes
    compressed_sizes = (bad_sizes + good_sizes) / 2 + PRIOR_BYTES
    return np.column_stack(
        [
            bytes_saved / raw_sizes,
            bytes_saved / compressed_sizes,
            PRIOR_BYTES / raw_sizes,
            np.ones(len(texts)),
        ]
    )


def _compressed_sizes(
    dictionary: bytes, chunked_texts: Sequence[list[bytes]]
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, chunks))) for chunks in chunked_texts], float
    )

"""Language identification with a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from runwatch.llm.batches import map_texts
from runwatch.llm.training import Adam, SampleLimits, labelled_sample

UNDETERMINED = "und"
WINDOW_BYTES = 96
# Windows per batch; small enough for the activations to fit in the CPU cache.
BATCH_WINDOWS = 64

_PADDING = ord(" ")
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """CNN with byte embeddings, filters of several widths, per-window max pooling, and a softmax over languages.

    All filters are stored in one matrix, zero-padded beyond each filter's width.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def overlap(self) -> int:
        """Overlap in bytes between consecutive windows, so that the widest filter covers every position."""
        return len(self.filters) // self.embedding.shape[1] - 1

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top language and its probability, averaged over windows weighted by letter count."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, text_offsets = _byte_windows(texts, self.overlap)
        batches = np.split(windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS))
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        letter_counts = _IS_LETTER_BYTE[windows[:, :WINDOW_BYTES]].sum(
            axis=1, keepdims=True
        )
        scores = np.add.reduceat(
            self._classify(pooled)[1] * letter_counts, text_offsets
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        confidence = np.divide(
            scores.max(axis=1),
            scores.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_letters,
        )
        return (
            np.where(
                has_letters,
                np.array(self.languages)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            confidence,
        )

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy loss over labelled windows and its gradients, in `parameters` order."""
        patches, activations = self._convolve(windows)
        rows = np.arange(len(windows))
        max_idx = activations.argmax(axis=0)
        hidden, probs = self._classify(activations.max(axis=0))
        d_logits = (
            probs - np.eye(len(self.languages), dtype=probs.dtype)[labels]
        ) / len(windows)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        d_filters = np.einsum("wfp,wf->pf", patches[max_idx, rows[:, None]], d_pooled)
        patch_bytes = sliding_window_view(windows, self.overlap + 1, axis=1)[
            rows[:, None], max_idx
        ].ravel()
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(
            len(patch_bytes), -1
        )
        d_embedding = np.column_stack(
            [np.bincount(patch_bytes, column, 256) for column in d_patches.T]
        )
        loss = -np.log(probs[rows, labels] + 1e-30).mean()
        return loss, [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.embedding.shape[1]
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    limits: SampleLimits = SampleLimits(documents=1_000, chars=1_000_000),
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 800,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Train on a sample of the labelled documents, bounded by ``limits``. Training is deterministic.

    The default model size suits about ten languages. With no training examples, every prediction is undetermined.
    """
    sample = labelled_sample(docs, docs, label_col, limits, id_col, text_col)
    rng = np.random.default_rng(0)
    filter_widths = np.repeat(widths, filters_per_width)
    filter_mask = (np.arange(max(widths) * embedding_size) // embedding_size)[
        :, None
    ] < filter_widths
    model = LanguageModel(
        languages=tuple(map(str, sample)),
        embedding=rng.standard_normal((256, embedding_size), np.float32) * 0.5,
        filters=rng.standard_normal(filter_mask.shape, np.float32) * 0.2 * filter_mask,
        filter_bias=np.zeros(len(filter_widths), np.float32),
        output=rng.standard_normal((len(filter_widths), len(sample)), np.float32) * 0.1,
        output_bias=np.zeros(len(sample), np.float32),
    )
    if not sample:
        return model

    windows_by_language = [
        _byte_windows(texts, model.overlap)[0] for texts in sample.values()
    ]
    windows = np.concatenate(windows_by_language)
    counts = np.array([len(part) for part in windows_by_language])
    optimizer = Adam(model.parameters(), rate=0.02, steps=steps)
    for _ in range(steps):
        labels = rng.integers(len(sample), size=BATCH_WINDOWS)
        batch = windows[
            (counts.cumsum() - counts)[labels] + rng.integers(counts[labels])
        ]
        # Randomly truncate most windows so the network also learns to classify texts of only a word or two.
        lengths = np.exp(
            rng.uniform(np.log(6), np.log(2 * WINDOW_BYTES), (BATCH_WINDOWS, 1))
        )
        batch[np.arange(batch.shape[1]) > lengths] = _PADDING
        _, (d_embedding, d_filters, *other_grads) = model.loss_and_gradients(
            batch, labels
        )
        optimizer.descend([d_embedding, d_filters * filter_mask, *other_grads])
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, computed over the full text. Requires no shuffle.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts first.
    """
    return map_texts(
        docs, text_col, model.predict, "lang_pred string, lang_score double"
    )


def _byte_windows(texts: Sequence[str], overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as space-padded byte windows, and the index of each text's first window."""
    encoded = [f" {text.lower()}".encode() for text in texts]
    counts = np.array([-(-(len(text) + overlap) // WINDOW_BYTES) for text in encoded])
    padded = (
        b"".join(
            text.ljust(count * WINDOW_BYTES) for text, count in zip(encoded, counts)
        )
        + b" " * overlap
    )
    windows = sliding_window_view(
        np.frombuffer(padded, np.uint8), WINDOW_BYTES + overlap
    )[::WINDOW_BYTES].copy()
    windows[counts.cumsum() - 1, WINDOW_BYTES:] = _PADDING
    return windows, counts.cumsum() - counts

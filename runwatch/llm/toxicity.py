"""Toxicity scoring and toxic span detection with a word-level linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from runwatch.llm.batches import batched_texts, group_records_by_text, map_texts
from runwatch.llm.chain_crf import ChainCrf, fit_chain_crf
from runwatch.llm.tokens import Tokens, hash_arrays, lookup_indices
from runwatch.llm.training import SampleLimits, fit_logistic, labelled_sample, sigmoid

# Word prefixes are separate features, so the weights learned for a stem generalise to its other forms.
STEM_LENGTHS = (4, 5, 6, 7)
# A cue is a word or stem at least this many times more frequent in toxic texts than in clean ones.
CUE_LIFT = 25
# Maximum number of mentions of a cue counted per text.
MENTIONS_PER_TEXT = 3

_ABSENT = 0
_OWN_FEATURES = 1 + len(STEM_LENGTHS)
_NON_TOXIC_WEIGHTS = np.array([0, 0, 0, -10.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of features seen on toxic tokens, a CRF over them, and weights that pool marginals into a text score."""

    features: np.ndarray
    crf: ChainCrf
    pooling: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and its spans of consecutive tokens with a toxicity probability of at least 0.5."""
        tokens = Tokens(texts)
        is_text_start = tokens.opens_text()
        lengths = np.diff(tokens.first)
        marginals = self.crf.chances(
            lookup_indices(self.features, _token_features(tokens)), is_text_start
        )
        scores = sigmoid(
            _pool_marginals(marginals, tokens.text, lengths) @ self.pooling
        ) * (lengths > 0)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        span_starts = np.flatnonzero(
            (np.diff(toxic_indices, prepend=-2) > 1) | is_text_start[toxic_indices]
        )
        start, end = tokens.offsets(
            toxic_indices[span_starts], np.maximum.reduceat(toxic_indices, span_starts)
        )
        max_probs = np.maximum.reduceat(marginals[toxic_indices], span_starts)
        return scores, group_records_by_text(
            tokens.text[toxic_indices[span_starts]],
            len(texts),
            start=start,
            end=end,
            probability=max_probs,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample, bounded by ``limits``, of the documents labelled 1 (toxic) or 0 in ``labels``.

    Token labels are derived from the document labels: only mentions of cues in toxic texts are labelled toxic.
    Toxic texts without a cue are excluded from CRF training. If no cues are found, the model flags nothing as toxic.
    """
    sample = labelled_sample(docs, labels, label_col, limits, id_col, text_col)
    clean_texts = sample.get(0, [""])
    toxic_texts = sample.get(1, [])
    batches = [
        (_token_features(tokens), np.diff(tokens.first))
        for tokens in map(Tokens, batched_texts(clean_texts + toxic_texts))
    ]
    features, lengths = (np.concatenate(part, axis=-1) for part in zip(*batches))
    del batches
    text = np.repeat(np.arange(len(lengths)), lengths)
    tags = _label_tokens(features[:_OWN_FEATURES], text, text >= len(clean_texts))

    toxic_features, counts = np.unique(features[:, tags], return_counts=True)
    vocabulary = toxic_features[(counts > 1) & (toxic_features != _ABSENT)]
    train_mask = (text < len(clean_texts)) | np.isin(text, text[tags])
    features, is_text_start = (
        np.stack([lookup_indices(vocabulary, row) for row in features]),
        np.diff(text, prepend=-1) != 0,
    )
    crf = fit_chain_crf(
        features[:, train_mask],
        is_text_start[train_mask],
        tags[train_mask],
        len(vocabulary),
    )

    pooled_features = _pool_marginals(
        crf.chances(features, is_text_start), text, lengths
    )
    pooling_weights = (
        _fit_pooling(pooled_features, np.arange(len(lengths)) >= len(clean_texts))
        if tags.any()
        else _NON_TOXIC_WEIGHTS
    )
    return ToxicityModel(vocabulary, crf, pooling_weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity_score`` and ``toxic_spans`` (code point offsets, end exclusive) without a shuffle.

    The score pools the marginals of all tokens in a text; the weight of an isolated mention is learned from the labels.
    It depends only on the text, so duplicate rows get the same score. A text that is null or has no words scores 0.
    """
    output_schema = "toxicity_score double, toxic_spans array<struct<start:int, end:int, probability:double>>"
    return map_texts(docs, text_col, model.predict, output_schema)


def _token_features(tokens: Tokens) -> np.ndarray:
    """Return one row of hashes per feature type: the word, its stems, the previous word and the next word."""
    features = np.full((_OWN_FEATURES + 2, len(tokens)), _ABSENT, np.uint64)
    features[0] = tokens.word
    for row, length in enumerate(STEM_LENGTHS, 1):
        indices = np.flatnonzero(tokens.end - tokens.start >= length)
        features[row, indices] = hash_arrays(
            row, tokens.hashes.of(tokens.start[indices], tokens.start[indices] + length)
        )
    has_previous = ~tokens.opens_text()[1:]
    features[-2, 1:] = hash_arrays(-2, tokens.word[:-1]) * has_previous
    features[-1, :-1] = hash_arrays(-1, tokens.word[1:]) * has_previous
    return features


def _pool_marginals(
    marginals: np.ndarray, text: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return per-text features: maximum marginal, log sum of squares, maximum times log length, and an intercept.

    Marginals are squared before summing so that many low probabilities do not inflate the score of a long text.
    """
    max_probs = np.zeros(len(lengths))
    np.maximum.at(max_probs, text, marginals)
    sum_squares = np.bincount(text, marginals**2, len(lengths))
    return np.column_stack(
        [
            max_probs,
            np.log1p(sum_squares),
            max_probs * np.log1p(lengths),
            np.ones(len(lengths)),
        ]
    )


def _fit_pooling(pooled_features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit weights for `_pool_marginals`, constrained so that text length can lower a score but never raise it."""
    weights = fit_logistic(pooled_features, is_toxic, ridge=0.1)
    return (
        weights
        if weights[2] <= 0
        else fit_logistic(pooled_features * [1, 1, 0, 1], is_toxic, ridge=0.1)
    )


def _label_tokens(
    features: np.ndarray, text: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Tag the mentions of cues in toxic texts.

    Each iteration excludes the texts that already contain a cue, which makes rarer cues easier to detect in the rest.
    """
    tags, remaining_mask = np.zeros(len(text), bool), in_toxic_text.copy()
    counters = [_MentionCounts(row, text, in_toxic_text) for row in features]
    while remaining_mask.any() and not in_toxic_text.all():
        is_cue = in_toxic_text & np.logical_or.reduce(
            [counter.cues(remaining_mask) for counter in counters]
        )
        if not is_cue.any():
            break
        tags |= is_cue
        remaining_mask &= ~np.isin(text, text[is_cue])
    return tags


class _MentionCounts:
    """Value counts for one feature type, used to find values significantly overrepresented in toxic texts."""

    def __init__(self, hashes: np.ndarray, text: np.ndarray, in_toxic_text: np.ndarray):
        self._value, unique_hashes = pd.factorize(hashes)
        mention_index = (
            pd.Series(text)
            .groupby(text * len(unique_hashes) + self._value, sort=False)
            .cumcount()
            .to_numpy()
        )
        self._counted = (mention_index < MENTIONS_PER_TEXT) & (hashes != _ABSENT)
        self._clean = np.bincount(
            self._value[self._counted & ~in_toxic_text], minlength=len(unique_hashes)
        )
        self._clean_tokens = np.count_nonzero(~in_toxic_text)

    def cues(self, toxic_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens whose value passes a likelihood-ratio test, corrected for multiple comparisons."""
        toxic_counts = np.bincount(
            self._value[self._counted & toxic_mask], minlength=len(self._clean)
        )
        clean_counts = self._clean
        base_rate = toxic_mask.sum() / (toxic_mask.sum() + self._clean_tokens)
        observed_rate = (
            toxic_counts / np.maximum(toxic_counts + clean_counts, 1)
        ).clip(1e-9, 1 - 1e-9)
        log_likelihood_ratio = toxic_counts * np.log(
            observed_rate / base_rate
        ) + clean_counts * np.log((1 - observed_rate) / (1 - base_rate))
        has_min_lift = toxic_counts / base_rate >= CUE_LIFT * clean_counts / (
            1 - base_rate
        )
        return (
            has_min_lift
            & (toxic_counts > MENTIONS_PER_TEXT)
            & (log_likelihood_ratio > np.log(100 * len(clean_counts)))
        )[self._value]

"""A linear-chain conditional random field with two tags, over concatenated sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from runwatch.llm.training import Adam


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``weights`` holds each feature's contribution to the logit of tag 1. The last entry, for feature -1, is always zero.
    ``transitions`` scores a tag (column) after tag 0, after tag 1, and at the start of a sequence (rows).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Compute P(previous tag, current tag) per token, shape (2, 2, tokens), by the forward-backward algorithm.

        ``features`` has a column of feature indices per token. ``start_mask`` marks the first token of each sequence.
        """
        logit = np.clip(self.weights[features].sum(axis=0), -60, 60)
        transition_potentials = np.exp(self.transitions)[:, :, None]
        potentials = np.where(
            start_mask, transition_potentials[2], transition_potentials[:2]
        )
        potentials[:, 1] *= np.exp(logit)
        forward = _forward_messages(potentials)
        backward = _forward_messages(potentials.swapaxes(0, 1)[:, :, ::-1])[:, ::-1]
        joint = forward[:, None] * potentials * backward
        return joint / joint.sum(axis=(0, 1))

    def chances(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1."""
        return self.marginals(features, start_mask)[:, 1].sum(axis=0).clip(0, 1)


def fit_chain_crf(
    features: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    steps: int = 300,
    l2_penalty: float = 0.01,
) -> ChainCrf:
    """Maximise the conditional likelihood of ``tags`` with Adam, on mini-batches of contiguous token windows."""
    crf = ChainCrf(np.zeros(feature_count + 1), np.zeros((3, 2)))
    crf.transitions[:, 1] = np.log((tags.sum() + 0.01) / (len(tags) + 1))
    if not tags.any():
        return crf
    rng = np.random.default_rng(0)
    optimizer = Adam([crf.weights[:-1], crf.transitions], rate=0.15, steps=steps)
    window_size = min(64, len(tags))
    for _ in range(steps):
        batch = (
            (rng.integers(len(tags), size=(256, 1)) + np.arange(window_size))
            % len(tags)
        ).ravel()
        batch_features = features[:, batch]
        batch_tags = tags[batch].astype(int)
        is_start = start_mask[batch]
        is_start[::window_size] = True
        residuals = crf.marginals(batch_features, is_start)
        residuals[np.roll(batch_tags, 1), batch_tags, np.arange(len(batch))] -= 1
        d_transitions = np.vstack(
            [residuals @ ~is_start, (residuals @ is_start).sum(axis=0)]
        )
        d_weights = np.bincount(
            batch_features.ravel() + 1,
            np.tile(residuals[:, 1].sum(axis=0), len(batch_features)),
            len(crf.weights),
        )
        optimizer.descend(
            [
                d_weights[1:] + l2_penalty * len(batch) / len(tags) * crf.weights[:-1],
                d_transitions,
            ]
        )
    return crf


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute normalised forward messages: exclusive prefix products of the 2 x 2 matrices, from a uniform start.

    Matrix multiplication is associative, so this multiplies adjacent pairs and recurses on the half-length chain.
    That takes linear work and a logarithmic number of array operations for any sequence length.
    """
    length = potentials.shape[2]
    messages = np.full((2, length), 0.5)
    if length > 1:
        even = potentials[:, :, 0::2]
        odd = potentials[:, :, 1::2]
        left = even[:, :, : length // 2]
        pair_products = even.copy()
        pair_products[:, :, : length // 2] = left[:, :1] * odd[0] + left[:, 1:] * odd[1]
        messages[:, 0::2] = even_messages = _forward_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        odd_messages = (
            even_messages[0, : length // 2] * left[0]
            + even_messages[1, : length // 2] * left[1]
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages

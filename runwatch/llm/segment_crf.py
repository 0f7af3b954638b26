"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over a batch of concatenated sequences.

Each sequence is split into labelled segments of bounded length. Label 0 means "no entity" and always covers one token.
Segments are indexed by their last token and by ``offset``, the distance back to their first token (length minus one).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from runwatch.llm.training import Adam

# Number of tokens whose segments are scored at once. Bounds memory usage on long sequences.
BLOCK_TOKENS = 4096
_IMPOSSIBLE_SCORE = -1e4
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Candidates:
    """Candidate entity segments ending at a set of tokens, and the feature indices of the scored segments.

    ``allowed`` is a mask indexed by last token and offset. ``features`` has one row per true value in `scored`.
    """

    allowed: np.ndarray
    features: np.ndarray

    @property
    def scored(self) -> np.ndarray:
        return scored_segments(self.allowed)


def scored_segments(allowed: np.ndarray) -> np.ndarray:
    """Return a mask of the segments to score: candidate entities and all single-token segments."""
    return allowed | (np.arange(allowed.shape[1]) == 0)


class TokenScores(NamedTuple):
    """Each token's non-entity score, and upper bounds on its contribution as an entity's first or last token.

    ``single`` is an upper bound on the contribution of the remaining features to a single-token entity.
    """

    plain: np.ndarray
    opening: np.ndarray
    closing: np.ndarray
    single: np.ndarray


@dataclass(frozen=True)
class SegmentCrf:
    """A CRF with ``weights`` by feature and label, and label ``transitions``. Feature -1 (the last row) has zero weight."""

    weights: np.ndarray
    transitions: np.ndarray

    def weigh(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights per label for each row of feature indices."""
        total = np.zeros((len(features), len(self.transitions)))
        for column in features.T:
            total += self.weights.take(column, axis=0)
        return total

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return segment scores indexed by last token, offset and label."""
        scores = np.full(
            (*candidates.allowed.shape, len(self.transitions)), _IMPOSSIBLE_SCORE
        )
        scores[candidates.scored] = self.weigh(candidates.features)
        scores[~candidates.allowed, 1:] = _IMPOSSIBLE_SCORE
        scores[:, 1:, 0] = _IMPOSSIBLE_SCORE
        return scores

    def contenders(
        self,
        rank: np.ndarray,
        max_length: int,
        token_scores: TokenScores,
        loose_bound: float,
        tight_bound_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return a mask, by last token and offset, of the segments that can be entities in an optimal segmentation.

        ``score_fn(first, last)`` returns a segment's score per label. A segment is pruned only if its tokens score
        higher as non-entities regardless of the neighbouring labels. Dropping such an entity improves any
        segmentation, so pruning does not change the optimum.

        Most segments are pruned without being scored. Excluding its opening and closing scores, a multi-token segment
        has two upper bounds: ``loose_bound``, and the tighter but more expensive ``tight_bound_fn(first, last)``.
        """
        transitions = self.transitions
        outside_transition = self.transitions[0, 0]
        outside_sums = np.append(0, np.cumsum(token_scores.plain + outside_transition))
        tolerance = _ROUNDING_TOLERANCE + max_length * np.spacing(
            np.abs(outside_sums).max()
        )
        boundary_gain = (
            (transitions - transitions[:, :1]).max(axis=0)
            + (transitions - transitions[0]).max(axis=1)
            + outside_transition
            + tolerance
        )
        start_bound = outside_sums[:-1] + token_scores.opening + boundary_gain[1:].max()
        end_threshold = outside_sums[1:] - token_scores.closing
        upper_bound = start_bound + loose_bound

        allowed = np.zeros((len(rank), max_length), bool)
        allowed[:, 0] = start_bound + token_scores.single >= end_threshold
        for offset in range(1, max_length):
            first = np.flatnonzero(
                (upper_bound[:-offset] >= end_threshold[offset:])
                & (rank[offset:] >= offset)
            )
            last = first + offset
            allowed[
                last[
                    start_bound[first] + tight_bound_fn(first, last)
                    >= end_threshold[last]
                ],
                offset,
            ] = True

        remaining = np.flatnonzero(allowed)
        for block in np.split(
            remaining, range(BLOCK_TOKENS, len(remaining), BLOCK_TOKENS)
        ):
            last, offset = np.divmod(block, max_length)
            entity_bound = (score_fn(last - offset, last) + boundary_gain)[:, 1:].max(
                axis=1
            )
            allowed[last, offset] = (
                entity_bound >= outside_sums[last + 1] - outside_sums[last - offset]
            )
        return allowed

    def decode(
        self, rank: np.ndarray, get_candidates: Callable[[np.ndarray], Candidates]
    ) -> np.ndarray:
        """Run Viterbi decoding and return the entities as sorted (first token, last token, label) rows.

        ``rank`` is each token's position in its sequence. All sequences are decoded together, one position at a time.
        """
        shape = len(rank), len(self.transitions)
        end_scores = np.zeros(shape)
        best_offsets = np.zeros(shape, np.int8)
        prev_labels = np.zeros(shape, np.int8)
        start_scores = np.zeros(shape)
        rank_order = np.argsort(rank, kind="stable")
        for block in np.split(rank_order, range(BLOCK_TOKENS, len(rank), BLOCK_TOKENS)):
            scores = self.scores(get_candidates(block))
            for step in _steps(rank[block]):
                indices = block[step]
                incoming_scores = (
                    _previous_totals(end_scores, indices, rank)[:, :, None]
                    + self.transitions
                )
                start_scores[indices], prev_labels[indices] = incoming_scores.max(
                    axis=1
                ), incoming_scores.argmax(axis=1)
                totals = (
                    start_scores[_segment_starts(indices, rank, scores.shape[1])]
                    + scores[step]
                )
                end_scores[indices], best_offsets[indices] = totals.max(
                    axis=1
                ), totals.argmax(axis=1)

        last = np.flatnonzero(_closes(rank))
        label = end_scores[last].argmax(axis=1)
        segments = [np.zeros((0, 3), int)]
        while len(last):
            first = last - best_offsets[last, label]
            segments.append(np.column_stack([first, last, label])[label > 0])
            last = (first - 1)[rank[first] > 0]
            label = prev_labels[first, label][rank[first] > 0]
        return np.unique(np.concatenate(segments), axis=0)

    def expectations(
        self, rank: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each labelled segment and the expected count of each transition."""
        n_tokens, max_length, n_labels = scores.shape
        starts = _segment_starts(np.arange(n_tokens), rank, max_length)
        is_sequence_end = _closes(rank)
        rank_order = np.argsort(rank, kind="stable")
        steps = [rank_order[step] for step in _steps(rank[rank_order])]
        end_scores = np.zeros((n_tokens, n_labels))
        start_scores = np.zeros((n_tokens, n_labels))
        transition_probs = np.zeros((n_tokens, n_labels, n_labels))
        segment_probs = np.zeros_like(scores)
        for indices in steps:
            start_scores[indices], transition_probs[indices] = _logsumexp_and_softmax(
                _previous_totals(end_scores, indices, rank)[:, :, None]
                + self.transitions
            )
            end_scores[indices], segment_probs[indices] = _logsumexp_and_softmax(
                start_scores[starts[indices]] + scores[indices]
            )

        # Backward pass: propagate marginals from each sequence's end using the forward pass's softmax weights.
        end_probs = np.zeros((n_tokens, n_labels))
        start_probs = np.zeros((n_tokens, n_labels))
        end_probs[is_sequence_end] = _logsumexp_and_softmax(
            end_scores[is_sequence_end]
        )[1]
        for position, indices in reversed(list(enumerate(steps))):
            segment_probs[indices] *= end_probs[indices, None]
            start_probs[starts[indices, : position + 1]] += segment_probs[
                indices, : position + 1
            ]
            transition_probs[indices] *= start_probs[indices, None]
            if position:
                end_probs[indices - 1] = transition_probs[indices].sum(axis=2)
        return segment_probs, transition_probs.sum(axis=0)


@dataclass(frozen=True)
class LabelledBatch:
    """Sequences with ground-truth ``segments`` as sorted (first token, last token, label) rows, including label 0."""

    rank: np.ndarray
    candidates: Candidates
    segments: np.ndarray


def fit_segment_crf(
    batches: list[LabelledBatch], feature_count: int, labels: int, epochs: int = 3
) -> SegmentCrf:
    """Fit a CRF by maximising the conditional likelihood of the ground-truth segmentations with mini-batch Adam."""
    crf = SegmentCrf(np.zeros((feature_count + 1, labels)), np.zeros((labels, labels)))
    optimizer = Adam(
        [crf.weights[:-1], crf.transitions], rate=0.12, steps=epochs * len(batches)
    )
    for batch in batches * epochs:
        d_scores, d_transitions = crf.expectations(
            batch.rank, crf.scores(batch.candidates)
        )
        first, last, label = batch.segments.T
        d_scores[last, last - first, label] -= 1
        np.subtract.at(
            d_transitions, (np.roll(label, 1) * (batch.rank[first] > 0), label), 1
        )
        features, label_gradients = (
            batch.candidates.features,
            d_scores[batch.candidates.scored].T,
        )
        bins = features.ravel().astype(np.intp) + 1
        d_weights = [
            np.bincount(bins, gradient.repeat(features.shape[1]), feature_count + 1)
            for gradient in label_gradients
        ]
        optimizer.descend([np.column_stack(d_weights)[1:], d_transitions])
    return crf


def _steps(sorted_ranks: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(np.diff(sorted_ranks, prepend=-1))
    return map(slice, starts, [*starts[1:], len(sorted_ranks)])


def _closes(rank: np.ndarray) -> np.ndarray:
    return np.roll(rank, -1) == 0


def _segment_starts(last: np.ndarray, rank: np.ndarray, max_length: int) -> np.ndarray:
    """Return the index of each segment's first token, clipped to the start of its sequence."""
    return last[:, None] - np.minimum(np.arange(max_length), rank[last, None])


def _previous_totals(
    totals: np.ndarray, at: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Return the cumulative scores per label at the previous token. Sequences start from label 0 (no entity)."""
    if rank[at[0]] > 0:
        return totals[at - 1]
    return np.tile(
        np.where(np.arange(totals.shape[1]) == 0, 0, _IMPOSSIBLE_SCORE), (len(at), 1)
    )


def _logsumexp_and_softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and the softmax along axis 1."""
    max_logit = logits.max(axis=1, keepdims=True)
    terms = np.exp(np.maximum(logits - max_logit, -50))
    total = terms.sum(axis=1, keepdims=True)
    return (max_logit + np.log(total)).squeeze(1), terms / total

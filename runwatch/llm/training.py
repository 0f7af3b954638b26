"""Bounded sampling of training data, and optimizers for model fitting."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runwatch.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training data collected into one process: documents and characters per label, and label count."""

    documents: int = 2_000
    chars: int = 4_000_000
    labels: int = 256


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str,
    text_col: str,
) -> dict[object, list[str]]:
    """Sample whole texts per label by a hash of their id, so the result is independent of partitioning.

    Null ids, null labels and empty texts are dropped. Near-duplicates within a label are also dropped, so that a
    heavily duplicated document cannot bias the model. Only the sampled texts are shuffled.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")
    ).dropna()
    label_counts = labels_df.groupBy("label").count().limit(limits.labels + 1).collect()
    if len(label_counts) > limits.labels:
        raise ValueError(f"{label_col} has more than {limits.labels} values.")
    if not label_counts:
        return {}
    hashed_df = labels_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53
    )
    fractions = {label: 2 * limits.documents / count for label, count in label_counts}
    sampled_ids_df = _limit_to_budget(
        hashed_df.filter(F.col("draw") < _lookup_by_label(fractions)).distinct(),
        F.lit(1),
        limits.documents,
    )

    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sampled_df = (
        texts_df.join(F.broadcast(sampled_ids_df), "id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sampled_df = materialize(
        sampled_df.filter(F.length("text").between(1, limits.chars))
    )
    texts_by_label = defaultdict(list)
    for _, label, text in sorted(
        _limit_to_budget(sampled_df, F.length("text"), limits.chars).collect()
    ):
        texts_by_label[label].append(text)
    return {
        label: list(_skip_near_duplicates(texts_by_label[label]))
        for label in sorted(texts_by_label)
    }


class Adam:
    """Adam optimizer that updates arrays in place, with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps. The ridge penalty keeps weights finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge * weights
        )
    return weights


def _limit_to_budget(df: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Keep each label's rows in ``draw`` order while their total cost fits the budget. The row count must be bounded."""
    total_cost, max_draw = Counter(), {}
    for draw, label, row_cost in sorted(df.select("draw", "label", cost).collect()):
        total_cost[label] += row_cost
        if total_cost[label] <= budget:
            max_draw[label] = draw
    return (
        df.filter(F.col("draw") <= _lookup_by_label(max_draw))
        if max_draw
        else df.limit(0)
    )


def _lookup_by_label(values: Mapping[object, float]) -> Column:
    return F.create_map(*(F.lit(part) for entry in values.items() for part in entry))[
        F.col("label")
    ]


def _skip_near_duplicates(texts: Iterable[str]) -> Iterator[str]:
    """Yield each text unless more than half of its eight lowest shingle hashes appear in earlier texts' sketches."""
    seen: set[int] = set()
    for text in texts:
        words = text.encode().split()
        shingles = map(b" ".join, zip(*(words[shift:] for shift in range(5))))
        sketch = heapq.nsmallest(8, set(map(xxh64_intdigest, shingles)))
        if 2 * len(seen.intersection(sketch)) <= len(sketch):
            yield text
        seen.update(sketch)

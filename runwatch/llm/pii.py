"""PII detection using validated regex patterns, plus a semi-Markov conditional random field (CRF) for what they miss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.batches import arrow_function, map_texts
from runwatch.llm.pii_examples import synthetic_examples
from runwatch.llm.pii_features import (
    CLOSING,
    INNER,
    MAX_ENTITY_TOKENS,
    OPENING,
    SHAPE_TEMPLATES,
    TEMPLATES,
    SpanFeatures,
    template_of,
)
from runwatch.llm.pii_patterns import KINDS, Span, find_pattern_spans
from runwatch.llm.segment_crf import (
    Candidates,
    LabelledBatch,
    SegmentCrf,
    TokenScores,
    fit_segment_crf,
    scored_segments,
)
from runwatch.llm.training import SampleLimits, labelled_sample

BATCH_EXAMPLES = 48
# Batch size for computing score upper bounds of same-length segments. Limits memory use without affecting results.
SEARCH_TOKENS = 4096
# Minimum number of gold segments a feature must occur in to get its own weights. Excludes words seen in only one example.
MIN_SUPPORT = 3


@dataclass(frozen=True)
class PiiModel:
    """A vocabulary of span-level feature hashes and the CRF that scores them. Label n is ``KINDS[n - 1]``.

    The weights of these features are followed by one fallback row per template, shared by all of its rare values.
    """

    features: np.ndarray
    crf: SegmentCrf

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in each text's best segmentation, in order. Each has at most `MAX_ENTITY_TOKENS` tokens."""
        span_features = SpanFeatures(texts)
        entities = [[] for _ in texts]
        allowed = self.crf.contenders(
            span_features.rank,
            MAX_ENTITY_TOKENS,
            self._token_scores(span_features),
            self._most[INNER].sum(axis=0)[1:].max(),
            partial(self._inner_ceilings, span_features),
            partial(self._scores, span_features),
        )
        tokens, positions = _candidate_tokens(span_features.rank, allowed)

        def get_candidates(idx: np.ndarray) -> Candidates:
            return Candidates(
                allowed[tokens[idx]],
                self._numbers(
                    _segment_features(span_features, tokens[idx], allowed[tokens[idx]])
                ),
            )

        segments = self.crf.decode(positions, get_candidates)
        for (first, last), label in zip(tokens[segments[:, :2]], segments[:, 2]):
            entities[span_features.text[first]].append(
                Span(
                    KINDS[label - 1],
                    int(span_features.start[first]),
                    int(span_features.end[last]),
                )
            )
        return entities

    def _token_scores(self, span_features: SpanFeatures) -> TokenScores:
        """Compute each token's non-entity score and entity upper bounds, looking up features once per token group."""
        non_entity_weights = self.crf.weights[:, 0]
        max_entity_weights = self.crf.weights[:, 1:].max(axis=1)
        non_entity_scores, *upper_bounds = np.zeros((4, len(span_features.rank)))
        for group_ids, shared_templates in span_features.token_groups():
            representatives = _representative_indices(group_ids)
            for template_range, upper_bound in zip(
                (OPENING, CLOSING, INNER), upper_bounds
            ):
                if templates := [
                    template
                    for template in shared_templates
                    if template in template_range
                ]:
                    feature_ids = self._numbers(
                        span_features.describe(
                            representatives, representatives, templates
                        )
                    )
                    non_entity_scores += non_entity_weights[feature_ids].sum(axis=1)[
                        group_ids
                    ]
                    upper_bound += max_entity_weights[feature_ids].sum(axis=1)[
                        group_ids
                    ]
        return TokenScores(non_entity_scores, *upper_bounds)

    def _inner_ceilings(
        self, span_features: SpanFeatures, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each segment's entity score from inner features, scoring one segment per group."""
        group_ids = span_features.segment_groups(first, last)
        representatives = _representative_indices(group_ids)
        upper_bounds = []
        non_shape_bound = sum(
            self._most[template]
            for template in INNER
            if template not in SHAPE_TEMPLATES
        )
        for idx in np.split(
            representatives, range(SEARCH_TOKENS, len(representatives), SEARCH_TOKENS)
        ):
            upper_bounds.append(
                (
                    self._weigh(span_features, first[idx], last[idx], SHAPE_TEMPLATES)
                    + non_shape_bound
                )[:, 1:].max(axis=1)
            )
        return np.concatenate(upper_bounds)[group_ids]

    def _scores(
        self, span_features: SpanFeatures, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Score each segment per label. A boundary token is scored once for all segments that start or end on it."""
        scores = self._weigh(span_features, first, last, INNER)
        for tokens, templates in ((first, OPENING), (last, CLOSING)):
            group_ids, unique_tokens = pd.factorize(tokens)
            scores += self._weigh(
                span_features, unique_tokens, unique_tokens, templates
            ).take(group_ids, axis=0)
        return scores

    def _weigh(
        self,
        span_features: SpanFeatures,
        first: np.ndarray,
        last: np.ndarray,
        templates: Sequence[int],
    ) -> np.ndarray:
        return self.crf.weigh(
            self._numbers(span_features.describe(first, last, templates))
        )

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        return _feature_numbers(self._index, hashes)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    @cached_property
    def _most(self) -> np.ndarray:
        """Maximum feature weight per template and label."""
        templates = np.append(template_of(self.features), range(TEMPLATES))
        return np.array(
            [
                self.crf.weights[:-1][templates == template].max(axis=0)
                for template in range(TEMPLATES)
            ]
        )


def fit_pii_model(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiModel:
    """Train on short annotated texts. Spans longer than `MAX_ENTITY_TOKENS` are split into consecutive entities."""
    batches = []
    gold_hashes = [np.zeros(0, np.uint64)]
    for start in range(0, len(examples), BATCH_EXAMPLES):
        texts, annotations = zip(*examples[start : start + BATCH_EXAMPLES])
        span_features = SpanFeatures(texts)
        first, last, _ = (segments := _gold_segments(span_features, annotations)).T
        gold_hashes.append(span_features.describe(first, last).ravel())
        batches.append((span_features, segments))
    unique_hashes, counts = np.unique(np.concatenate(gold_hashes), return_counts=True)
    known = pd.Index(unique_hashes[counts >= MIN_SUPPORT])
    labelled_batches = []
    for span_features, segments in batches:
        allowed = np.arange(MAX_ENTITY_TOKENS) <= span_features.rank[:, None]
        feature_ids = _feature_numbers(
            known, _segment_features(span_features, np.arange(len(allowed)), allowed)
        ).astype(np.int32)
        labelled_batches.append(
            LabelledBatch(
                span_features.rank, Candidates(allowed, feature_ids), segments
            )
        )
    return PiiModel(
        known.to_numpy(),
        fit_segment_crf(labelled_batches, len(known) + TEMPLATES, len(KINDS) + 1),
    )


def bootstrap_pii_model(
    docs: DataFrame,
    examples: int = 6_000,
    limits: SampleLimits = SampleLimits(documents=300, chars=500_000),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PiiModel:
    """Train without annotations by inserting synthetic entities into a corpus sample bounded by ``limits``."""
    dummy_labels = docs.select(id_col, F.lit(0).alias("label"))
    texts = labelled_sample(docs, dummy_labels, "label", limits, id_col, text_col).get(
        0, []
    )
    return fit_pii_model(synthetic_examples(texts, examples))


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add ``pii_spans``: kind, start and exclusive end in code points, and whether a pattern matched the span.

    Pattern spans are always kept, and those of different kinds may overlap. Model spans are added only if they overlap
    no pattern span. Spans are sorted by start, then kind. Null or empty texts have no spans. No shuffle is required.
    """

    def detect_spans(texts: list[str]) -> list[list]:
        return [
            [
                _merge_with_pattern_spans(text, model_spans)
                for text, model_spans in zip(texts, model.spans(texts))
            ]
        ]

    schema = "pii_spans array<struct<kind:string, start:int, end:int, pattern:boolean>>"
    return map_texts(docs, text_col, detect_spans, schema)


def redact_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span in the output of `find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, are unchanged.
    """

    def redact_batch(rows: pa.StructArray) -> pa.Array:
        return pa.array([_redact_text(**row.as_py()) for row in rows], pa.string())

    to_redact = F.when(F.size("pii_spans") > 0, F.col(text_col).cast("binary"))
    redact_udf = arrow_function(
        docs.sparkSession, lambda batches: map(redact_batch, batches), "string"
    )
    udf_input = F.struct(to_redact.alias("encoded"), F.col("pii_spans").alias("spans"))
    return docs.withColumn(text_col, F.coalesce(redact_udf(udf_input), text_col))


def _redact_text(encoded: bytes | None, spans: list[dict]) -> str | None:
    if encoded is None:
        return None
    text = encoded.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _merge_with_pattern_spans(
    text: str, model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    non_overlapping = [
        span for span in model_spans if not covered[span.start : span.end].any()
    ]
    is_pattern_match = dict.fromkeys(pattern_spans, True) | dict.fromkeys(
        non_overlapping, False
    )
    return [
        (*span, is_pattern_match[span])
        for span in sorted(is_pattern_match, key=lambda span: span.order)
    ]


def _feature_numbers(known: pd.Index, hashes: np.ndarray) -> np.ndarray:
    """Map hashes (one column per template) to weight row indices. Unknown hashes use their template's fallback row."""
    feature_ids = known.get_indexer(hashes.T.ravel()).reshape(hashes.T.shape).T
    return np.where(feature_ids < 0, len(known) + template_of(hashes[:1]), feature_ids)


def _representative_indices(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of one member for each group id up to the maximum, or 0 for an empty group."""
    representatives = np.zeros(group_ids.max(initial=-1) + 1, np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    return representatives


def _segment_features(
    span_features: SpanFeatures, end_tokens: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Return a row of feature hashes for each scored segment that ends at one of ``end_tokens``."""
    rows, offsets = np.nonzero(scored_segments(allowed))
    return span_features.describe(end_tokens[rows] - offsets, end_tokens[rows])


def _candidate_tokens(
    positions: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens in or directly after an allowed segment, and their positions within each contiguous run.

    All other tokens are non-entities in the best segmentation, so each run can be decoded independently.
    """
    (last, offsets), size = np.nonzero(allowed), len(positions) + 2
    coverage = (
        np.bincount(last - offsets, minlength=size)
        - np.bincount(last + 2, minlength=size)
    ).cumsum()
    tokens = np.flatnonzero(coverage[: len(positions)])
    index = np.arange(len(tokens))
    is_run_start = (np.diff(tokens, prepend=-2) > 1) | (positions[tokens] == 0)
    return tokens, index - np.maximum.accumulate(index * is_run_start)


def _gold_segments(
    span_features: SpanFeatures, annotations: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return sorted (first token, last token, label) rows for the annotated entities and every non-entity token."""
    is_outside = np.ones(len(span_features.rank), bool)
    segments = []
    for text_idx, entities in enumerate(annotations):
        for kind, start, end in sorted(entities, key=lambda span: span[1]):
            entity_tokens = np.flatnonzero(
                (span_features.text == text_idx)
                & (span_features.end > start)
                & (span_features.start < end)
                & is_outside
            )
            for first in entity_tokens[::MAX_ENTITY_TOKENS]:
                segments.append(
                    (
                        first,
                        min(first + MAX_ENTITY_TOKENS - 1, entity_tokens[-1]),
                        KINDS.index(kind) + 1,
                    )
                )
            is_outside[entity_tokens] = False
    segments += [(token, token, 0) for token in np.flatnonzero(is_outside)]
    return np.array(sorted(segments), int).reshape(-1, 3)

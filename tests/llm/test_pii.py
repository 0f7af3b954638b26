"""Tests for regex and semi-Markov CRF PII detection. All personal data and credentials here are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runwatch.llm import pii, queries, segment_crf
from runwatch.llm.pii import PiiModel, find_pii, fit_pii_model, redact_pii
from runwatch.llm.pii_examples import synthetic_examples
from runwatch.llm.pii_features import (
    MAX_ENTITY_TOKENS,
    SHAPE_TEMPLATES,
    TEMPLATES,
    SpanFeatures,
)
from runwatch.llm.pii_patterns import Span, find_pattern_spans
from runwatch.llm.segment_crf import Candidates, SegmentCrf, scored_segments
from tests.llm.corpus import documents, collect_ordered_column, prose

FRAGMENTS = [
    "a",
    "_",
    "@b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "255",
    "256",
    "1.2.",
    "4111 1111 ",
    "1111",
    "😀",
    "٣",
]
# Tokens that have the same shape but differ in exactly one other feature.
NEAR_MATCHES = [
    " 255 ",
    " 256 ",
    " 4111111111111111 ",
    " 4111111111111112 ",
    " a12 ",
    " ab1 ",
    " dot ",
    " dog ",
    "[at]",
]
NEAR_MATCHES += [
    "[an]",
    " Kim\nLee ",
    " Kim Lee ",
    " no no no ",
    "x" * 39,
    "x" * 40,
    "漢字",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    text = "a" * 500_000 + "@ " + "1" * 500_000 + ".2 " + "0" * 5_000 + "1.2.3.4"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_decoding_and_marginals_match_brute_force(monkeypatch):
    monkeypatch.setattr(segment_crf, "BLOCK_TOKENS", 4)
    rng = np.random.default_rng(3)
    rank = np.array([0, 1, 2, 3, 4, 0, 0, 1, 2])
    allowed = (np.arange(3) <= rank[:, None]) & (rng.random((9, 3)) < 0.8)
    features = rng.integers(-1, 12, (9, 3, 2))
    crf = SegmentCrf(
        np.vstack([rng.standard_normal((12, 3)), np.zeros(3)]),
        rng.standard_normal((3, 3)),
    )

    def get_candidates(indices: np.ndarray) -> Candidates:
        return Candidates(
            allowed[indices], features[indices][scored_segments(allowed[indices])]
        )

    def iter_segmentations(first: int, prev_label: int):
        if first == len(rank):
            yield 0, []
        for last in range(first, min(first + 3, len(rank))):
            for label in range(3):
                if allowed[last, last - first] if label else last == first:
                    segment_score = crf.weights[
                        features[last, last - first], label
                    ].sum()
                    segment_score += crf.transitions[
                        prev_label if rank[first] else 0, label
                    ]
                    for score, rest in iter_segmentations(last + 1, label):
                        yield segment_score + score, [[first, last, label], *rest]

    segmentations = list(iter_segmentations(0, 0))
    expected = np.zeros((9, 3, 3))
    for score, segments in segmentations:
        for first, last, label in segments:
            expected[last, last - first, label] += np.exp(score)
    marginals, _ = crf.expectations(rank, crf.scores(get_candidates(np.arange(9))))
    assert marginals == pytest.approx(
        expected / sum(np.exp(score) for score, _ in segmentations)
    )
    assert crf.decode(rank, get_candidates).tolist() == [
        segment for segment in max(segmentations)[1] if segment[2]
    ]


def test_model_detects_pii_missed_by_patterns(spark, pii_model):
    cases = {
        "😀 write to jo.do@mail.example.com now": [
            ("email", "jo.do@mail.example.com", True)
        ],
        "write to kim.lee [at] postbox [dot] org today": [
            ("email", "kim.lee [at] postbox [dot] org", False)
        ],
        f"{prose(30_000)} or ring (202) 555-0147.": [
            ("phone", "(202) 555-0147", False)
        ],
        "ask Dr. Robin Quill about 219-09-9999": [
            ("name", "Robin Quill", False),
            ("ssn", "219-09-9999", False),
        ],
        "she lives at 42 Larkspur Road in town": [
            ("address", "42 Larkspur Road", False)
        ],
        "use password=9f3c11d0aa7be44210 here": [
            ("secret", "9f3c11d0aa7be44210", False)
        ],
        "+4222 2222 2222 22": [("phone", "+4222 2222 2222 22", True)],
        "Version 2.0 came out on 2021-03-04 at 12:30 and cost $1,200 (see page 17).": [],
        "7 " * 3_000: [],
    }
    detected_spans = collect_ordered_column(
        find_pii(documents(spark, cases), pii_model), "pii_spans"
    )
    actual = [
        [(span.kind, text[span.start : span.end], span.pattern) for span in spans]
        for text, spans in zip(cases, detected_spans)
    ]
    assert actual == list(cases.values())


def test_detects_entities_without_cue_words_digits_or_symbols(pii_model):
    cases = {
        "Robin Quill wrote to us": [("name", "Robin Quill")],
        f"{prose(5_000)} Robin Quill wrote {prose(50, 1)}": [("name", "Robin Quill")],
        "Herr Weber": [("name", "Weber")],
        "Mme Dupont": [("name", "Dupont")],
        "jane at example.com": [("email", "jane at example.com")],
        "it is available at example.com under the Apache License": [],
    }
    detected_spans = pii_model.spans(list(cases))
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(cases, detected_spans)
    ]
    assert actual == list(cases.values())


def test_model_learns_arbitrary_entity_formats():
    examples = [
        ("thanks to robin quill again", [Span("name", 10, 21)]),
        ("it opens with #sesame! today", [Span("secret", 14, 22)]),
    ]
    assert fit_pii_model(examples * 200).spans([text for text, _ in examples]) == [
        spans for _, spans in examples
    ]


@pytest.mark.parametrize("noise", [0, 0.5, 3])
def test_pruned_search_matches_exhaustive_decoding(pii_model, monkeypatch, noise):
    rng, crf = np.random.default_rng(5), pii_model.crf
    perturbed_params = (
        values + noise * rng.standard_normal(values.shape)
        for values in (crf.weights, crf.transitions)
    )
    model = PiiModel(pii_model.features, SegmentCrf(*perturbed_params))
    texts = [text for text, _ in synthetic_examples([prose(500, 7)], 100)]
    texts += ["", "x", prose(300), " ".join(texts[:30])]
    monkeypatch.setattr(pii, "SEARCH_TOKENS", 100)
    detected_spans = model.spans(texts)
    monkeypatch.setattr(
        SegmentCrf,
        "contenders",
        lambda _, rank, max_len, *scores: np.arange(max_len) <= rank[:, None],
    )
    assert any(detected_spans) and detected_spans == model.spans(texts)


def test_pruned_search_skips_most_feature_lookups(pii_model, monkeypatch):
    lookup_sizes = []
    original_lookup = pii._feature_numbers

    def record_lookup(known_hashes, hashes):
        lookup_sizes.append(hashes.size)
        return original_lookup(known_hashes, hashes)

    monkeypatch.setattr(pii, "_feature_numbers", record_lookup)
    (detected_spans,) = pii_model.spans([f"{prose(20_000)} or ring (202) 555-0147."])
    assert [span.kind for span in detected_spans] == ["phone"]
    assert sum(lookup_sizes) < 20_000 * TEMPLATES / 4


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + NEAR_MATCHES), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_grouped_tokens_and_segments_share_features_scored_per_group(texts):
    spans = SpanFeatures([*texts, *NEAR_MATCHES, ""])
    covered_templates = []

    def is_constant_per_group(group_ids: np.ndarray, features: np.ndarray) -> bool:
        _, first_indices, inverse = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        return np.array_equal(features, features[first_indices[inverse]])

    token_indices = np.arange(len(spans.rank))
    for group_ids, templates in spans.token_groups():
        assert is_constant_per_group(
            group_ids, spans.describe(token_indices, token_indices)[:, templates]
        )
        covered_templates += templates
    assert sorted(covered_templates) == list(range(TEMPLATES))
    last, offset = np.nonzero(np.arange(MAX_ENTITY_TOKENS) <= spans.rank[:, None])
    assert is_constant_per_group(
        spans.segment_groups(last - offset, last),
        spans.describe(last - offset, last)[:, SHAPE_TEMPLATES],
    )


def test_texts_without_tokens_have_no_entities(pii_model):
    assert pii_model.spans(["", " \n"]) == [[], []]


def test_redaction_replaces_pii_with_entity_type(spark, pii_model):
    cases = {
        "😀 mail jo.do@mail.example.com from 192.0.2.7.": "😀 mail [EMAIL] from [IP].",
        "so root@192.0.2.7 overlaps": "so [EMAIL] overlaps",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    assert collect_ordered_column(
        redact_pii(find_pii(documents(spark, cases), pii_model)), "text"
    ) == list(cases.values())


def test_query_keeps_all_pattern_spans_and_does_not_flag_plain_prose(spark, data_root):
    folder = str(data_root / "odd")
    texts = collect_ordered_column(
        queries.read_table(spark, folder, "documents").fillna(""), "text"
    )
    for text, row in zip(
        texts, sorted(queries.personal_data(spark, folder).collect()), strict=True
    ):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9@]", text) or not row.spans

"""Tests for the numerical correctness and held-out accuracy of the quality, language and toxicity models."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from runwatch.llm import queries
from runwatch.llm.chain_crf import ChainCrf
from runwatch.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from runwatch.llm.quality_classifier import fit_quality_model, score_quality
from runwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import documents, collect_ordered_column, labels, prose

# Label column -> (query, label table, remainder, divisor). The last two define the held-out fold.
CLASSIFIER_CASES = {
    "quality": (queries.quality_scores, "labels", 1, 3),
    "toxic": (queries.toxicity_scores, "labels", 0, 5),
    "lang": (queries.document_languages, "documents", 0, 5),
}


@pytest.mark.parametrize(
    ("label", "least_recall"), [("quality", 0.99), ("toxic", 0.88), ("lang", 0.98)]
)
def test_per_class_recall_on_held_out_documents(spark, data_root, label, least_recall):
    query, table, remainder, divisor = CLASSIFIER_CASES[label]
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(
        queries.read_table(spark, data_dir, table).select("doc_id", label).collect()
    )
    rows = query(spark, data_dir).withColumnRenamed("lang_pred", "predicted").collect()
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % divisor == remainder)
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    for value in set(true_labels.values()):
        is_correct = [
            row.predicted == value
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean(is_correct) >= least_recall
    if label != "lang":
        errors = [
            (row.score - true_labels[row.doc_id]) ** 2
            for row in rows
            if row.held_out and row.doc_id in true_labels
        ]
        assert np.mean(errors) < 0.015


@pytest.mark.parametrize("label", CLASSIFIER_CASES)
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, label):
    query, _, remainder, divisor = CLASSIFIER_CASES[label]
    data_dir = str(data_root / "odd")
    for name in ("documents", "labels"):
        df = queries.read_table(spark, data_dir, name)
        if label in df.columns:
            wrong_label = "'xx'" if label == "lang" else f"1 - {label}"
            is_held_out = f"crc32(string(doc_id)) % {divisor} = {remainder}"
            df = df.withColumn(
                label, F.expr(f"IF({is_held_out}, {wrong_label}, {label})")
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = collect_ordered_column(query(spark, data_dir), "score")
    assert collect_ordered_column(
        query(spark, str(tmp_path)), "score"
    ) == pytest.approx(expected, abs=1e-6)


def test_quality_score_uses_full_text(spark):
    def noisy_text(words: int, seed: int) -> str:
        # Deliberately corrupted text.
        return prose(words, seed).upper().replace(" ", "!!! ")

    examples = [
        generate(80, seed)
        for seed in range(120)
        for generate in [noisy_text if seed % 2 else prose]
    ]
    model = fit_quality_model(
        documents(spark, examples), labels(spark, "quality", [1, 0] * 60)
    )
    texts = [
        prose(50_000, 500),
        prose(300, 501) + noisy_text(50_000, 502),
        noisy_text(300, 503) + prose(50_000, 504),
    ]
    scores = collect_ordered_column(
        score_quality(documents(spark, texts), model), "quality_score"
    )
    assert [score >= 0.5 for score in scores] == [True, False, True]


def test_conflicting_labels_give_neutral_quality_score(spark):
    docs = documents(spark, [prose(30)] * 2)
    scored = score_quality(
        docs, fit_quality_model(docs, labels(spark, "quality", [0, 1]))
    )
    assert collect_ordered_column(scored, "quality_score") == pytest.approx([0.5, 0.5])


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([1, 1], 0.75), ([0, None], 1 / 3)]
)
def test_quality_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, [prose(30, 1), prose(30, 2), None])
    scored = score_quality(
        docs, fit_quality_model(docs, labels(spark, "quality", marks))
    )
    assert collect_ordered_column(scored, "quality_score") == pytest.approx([score] * 3)


def test_predicts_dominant_language_or_undetermined_without_letters(spark):
    to_greek = str.maketrans("abcdefghijklmnopqrstu", "αβγδεζηθικλμνξοπρστυφ")
    rows = [
        (
            seed,
            prose(100, seed).translate(to_greek if seed % 2 else {}),
            ("en", "el")[seed % 2],
        )
        for seed in range(20)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), steps=150
    )
    texts = [
        prose(500) + prose(5000).translate(to_greek),
        prose(5).upper(),
        None,
        "",
        "12 € …",
    ]
    predictions = identify_language(documents(spark, texts), model)
    assert collect_ordered_column(predictions, "lang_pred") == [
        "el",
        "en",
        "und",
        "und",
        "und",
    ]
    assert collect_ordered_column(predictions, "lang_score")[2:] == [0, 0, 0]
    uniform_model = replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert [part.tolist() for part in uniform_model.predict(["tie"])] == [["el"], [0.5]]


def test_language_model_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = LanguageModel(
        ("a", "b", "c"), *map(rng.standard_normal, [(256, 2), (6, 4), 4, (4, 3), 3])
    )
    batch = rng.integers(0, 6, (5, 12)).astype(np.uint8), rng.integers(0, 3, 5)
    loss, gradients = model.loss_and_gradients(*batch)
    for param, gradient in zip(model.parameters(), gradients):
        delta = rng.standard_normal(param.shape) * 1e-7
        param += delta
        assert model.loss_and_gradients(*batch)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        param -= delta


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 4, 2]])
def test_crf_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(2)
    num_tokens = sum(lengths)
    crf = ChainCrf(np.append(rng.standard_normal(5), 0), rng.standard_normal((3, 2)))
    features = rng.integers(-1, 5, (2, num_tokens))
    is_start = np.concatenate([np.arange(n) == 0 for n in lengths])
    tags = np.array(list(product([0, 1], repeat=num_tokens)))
    transition_scores = crf.transitions[
        np.where(is_start, 2, np.roll(tags, 1, axis=1)), tags
    ].sum(axis=1)
    potentials = np.exp(transition_scores + tags @ crf.weights[features].sum(axis=0))
    assert crf.chances(features, is_start) == pytest.approx(
        potentials @ tags / potentials.sum()
    )


def test_detects_toxic_spans_in_unseen_forms_and_at_end_of_long_texts(spark):
    # "grobnak" is an insult made up for this test.
    def toxic_text(seed: int) -> str:
        return f"{prose(30, seed)} grobnak{'aeiou'[seed % 5]} {prose(30 * (seed % 40), seed + 1000)} grobnak"

    examples = [
        toxic_text(seed) if seed % 3 == 0 else prose(20 * (1 + seed % 40), seed)
        for seed in range(180)
    ]
    model = fit_toxicity_model(
        documents(spark, examples), labels(spark, "toxic", [1, 0, 0] * 60)
    )
    texts = [
        "😀 You Grobnakish, GROBNAK!",
        f"{prose(40_000, 300)} grobnak grobnaka",
        prose(40_000, 300),
        "",
        None,
    ]
    scored = score_toxicity(documents(spark, texts), model)
    toxic_spans = collect_ordered_column(scored, "toxic_spans")
    span_texts = [
        [text[span.start : span.end] for span in spans]
        for text, spans in zip(texts, toxic_spans)
    ]
    assert span_texts == [["Grobnakish, GROBNAK"], ["grobnak grobnaka"], [], [], []]
    scores = collect_ordered_column(scored, "toxicity_score")
    assert min(scores[:2]) > 0.5 > scores[2] and scores[3:] == [0, 0]

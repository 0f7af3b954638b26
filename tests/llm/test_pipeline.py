"""Tests that each pipeline stage filters the expected documents and handles edge-case input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runwatch.llm.piece_codec import decode_pieces
from runwatch.llm.queries import read_table
from runwatch.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support.builders import collect_by_key

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def test_each_stage_removes_expected_documents(spark, folder):
    high_quality_labels = read_table(spark, folder, "labels").filter("quality = 1")
    high_quality_docs = read_table(spark, folder, "documents").join(
        high_quality_labels, "doc_id"
    )
    benchmark_texts = [
        row.text for row in read_table(spark, folder, "benchmark").collect()
    ]
    words = [
        word
        for row in sorted(high_quality_docs.collect())
        for word in reversed(row.text.split())
    ]
    text_a, text_b, text_c, passage = (
        " ".join(words[start:40_000:4]) for start in range(4)
    )
    # The second text is deliberately corrupted.
    texts = [
        text_a,
        text_a.upper().replace(" ", "!! "),
        passage,
        f"{text_b}\n{passage}",
        f"{text_a} more",
        f"{text_c} {benchmark_texts[0]}",
    ]
    docs = spark.createDataFrame(
        [(n, text, None, None, len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        stage_outputs[name] = collect_by_key(docs, "doc_id", "text", "n_chars")
    assert list(map(sorted, stage_outputs.values())) == [
        [0, 2, 3, 4, 5],
        [0, 2, 3, 4, 5],
        [0, 2, 3, 5],
        [0, 2, 3],
        [0, 2, 3],
    ]
    assert stage_outputs["line_dedup"][3] == (text_b, len(text_b))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, folder, name, stage
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    ]
    extra_columns = ("row", "doc", "quality_score", "n_removed_lines", "fingerprint")
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )
    result_df = materialize(stage(spark, docs, folder))
    added_columns = (
        ["piece_ids", "n_pieces"] if stage is corpus_pipeline.tokenize else []
    )
    assert result_df.drop(*added_columns).dtypes == docs.dtypes
    assert all(
        set(row) == {"mine"} for row in result_df.select(*extra_columns).collect()
    )
    if name != "quality_classifier":
        assert result_df.count() == (7 if name == "simhash_near_dedup" else 10)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_pipeline_retains_most_documents_and_tokens_round_trip(
    spark, data_root, vocabulary
):
    rows = decode_pieces(
        corpus_pipeline.run(spark, str(data_root / "odd")), vocabulary
    ).collect()
    assert 700 < len(rows) == len({row.text for row in rows}) < 850
    assert all(row.decoded == (row.text or "") for row in rows)

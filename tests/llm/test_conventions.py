"""Tests every operator on nulls, empty and very long texts, duplicate rows, empty tables and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from runwatch.llm.decontamination import drop_contaminated, flag_contaminated
from runwatch.llm.frames import SaltedGroups
from runwatch.llm.language_id import fit_language_model, identify_language
from runwatch.llm.line_dedup import remove_repeated_runs
from runwatch.llm.piece_codec import decode_pieces, encode_pieces
from runwatch.llm.pii import find_pii
from runwatch.llm.quality_classifier import fit_quality_model, score_quality
from runwatch.llm.quality_rules import apply_quality_rules
from runwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from runwatch.llm.training import SampleLimits, labelled_sample
from runwatch.llm.url_filter import classify_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, prose

# Names that collide with the operators' intermediate columns.
PASSTHROUGH_COLUMNS = (
    "doc",
    "DOC_",
    "found",
    "fields",
    "salt",
    "key",
    "lines",
    "id",
    "label",
    "windows",
    "a.b",
)
# One output column to check for each operator.
RESULT_COLUMNS = {
    "quality": "quality_score",
    "flag": "contaminated",
    "drop": "doc_id",
    "pieces": "piece_ids",
    "language": "lang_score",
    "urls": "verdict",
    "toxicity": "toxicity_score",
    "pii": "pii_spans",
    "rules": "kept",
    "lines": "n_removed_lines",
}


@pytest.fixture(scope="module")
def operators(spark, vocabulary, pii_model):
    benchmark = spark.createDataFrame(
        [(1, prose(20, 7)), (None, None), (2, "")], "item_id long, text string"
    )
    rules = spark.createDataFrame(
        [("com", "/", "block"), (None, None, None)], ["host", "path", "verdict"]
    )
    labels_df = labels(spark, "mark", [0, 1, None, 1, 0, 1, 0, 1])
    return {
        "quality": lambda docs: score_quality(
            docs, fit_quality_model(docs, labels_df, "mark")
        ),
        "flag": lambda docs: flag_contaminated(docs, benchmark),
        "drop": lambda docs: drop_contaminated(docs, benchmark),
        "pieces": lambda docs: decode_pieces(
            encode_pieces(docs, vocabulary), vocabulary
        ),
        "language": lambda docs: identify_language(
            docs, fit_language_model(docs, "label", steps=5)
        ),
        "urls": lambda docs: classify_urls(
            docs, rules, rules.selectExpr("host AS domain"), url_col="text"
        ),
        "toxicity": lambda docs: score_toxicity(
            docs, fit_toxicity_model(docs, labels_df, "mark")
        ),
        "pii": lambda docs: find_pii(docs, pii_model),
        "rules": apply_quality_rules,
        "lines": remove_repeated_runs,
    }


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(60, 1)),
        (None, None),
        *[(20, prose(60, 2))] * 2,
        (20, "same id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(name).alias(name) for name in PASSTHROUGH_COLUMNS))


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_preserves_edge_case_rows_and_passthrough_columns(operators, odd_docs, name):
    result_col = RESULT_COLUMNS[name]
    input_df = (
        odd_docs
        if result_col in odd_docs.columns
        else odd_docs.withColumn(result_col.upper(), F.lit("stale"))
    )
    result = operators[name](input_df)
    rows = result.collect()
    assert result.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert Counter(row[: len(odd_docs.columns)] for row in rows) == Counter(
        map(tuple, odd_docs.collect())
    )
    assert "stale" not in rows[0]
    assert all(
        row[result_col] is not None and row[result_col] == row[result_col]
        for row in rows
        if row.doc_id is not None
    )
    first, second = (row for row in rows if row.text == prose(60, 2))
    assert first == second


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_empty_input_returns_empty_result(spark, operators, odd_docs, name):
    result = operators[name](spark.createDataFrame([], odd_docs.schema))
    assert result.collect() == [] and RESULT_COLUMNS[name] in result.columns


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_handles_invalid_utf8_and_all_null_batch(spark, operators, name):
    # Deliberately corrupted text.
    docs = spark.sql(
        "SELECT * FROM VALUES (1L, string(X'61FF20C3'), 'en'), (2L, NULL, NULL) AS t(doc_id, text, label)"
    )
    assert (
        len(operators[name](docs).select(RESULT_COLUMNS[name]).dropna().collect()) == 2
    )


def test_salting_distributes_hot_key_across_partitions(spark, configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": "32"})
    groups = SaltedGroups(
        spark.range(60_000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id)")),
        "key",
        "id",
    )
    aggregates = groups.summarise(F.count("*").alias("size"))
    partition_stats = (
        groups.join(aggregates)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 60_000
        and max(row[2] for row in partition_stats) == 20_000
    )
    assert max(row[1] for row in partition_stats) < 0.08 * 60_000
    assert aggregates.agg(F.sum(F.size("salts"))).first()[0] == 40_000 + 32


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = [prose(30, seed) for seed in range(200)]
    docs = documents(spark, texts)
    labels_df = labels(spark, "mark", [0] * 190 + [1] * 5 + [None] * 5)

    def sample(df, **limits):
        return labelled_sample(
            df, labels_df, "mark", SampleLimits(**limits), "doc_id", "text"
        )

    count_limited = sample(docs, documents=20)
    assert (len(count_limited[0]), sorted(count_limited[1])) == (
        20,
        sorted(texts[190:195]),
    )
    assert sample(docs.union(docs).repartition(3), documents=20) == count_limited
    assert 800 < sum(map(len, sample(docs, chars=1000)[0])) <= 1000
    with pytest.raises(ValueError, match="more than 1 values"):
        sample(docs, labels=1)


def test_sample_removes_near_duplicates(spark):
    docs = documents(spark, [f"{prose(200)} {index}" for index in range(50)])
    sample = labelled_sample(
        docs, labels(spark, "mark", [1] * 50), "mark", SampleLimits(), "doc_id", "text"
    )
    assert len(sample[1]) == 1

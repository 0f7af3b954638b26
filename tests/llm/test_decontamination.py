"""Tests that verbatim and re-parameterised benchmark items are detected without false positives on similar text."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from runwatch.llm import queries
from runwatch.llm.decontamination import (
    TemplateMatch,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import documents, collect_ordered_column, prose

# A synthetic word problem written for these tests.
PROBLEM_TEMPLATE = (
    "{0} walks {4} {6} to school and meets {1} near the gate, where {2} hands over {5} stamps while {3} counts "
    "{4} coins. How far did {7} walk before meeting {8} there?"
)
ORIGINAL = PROBLEM_TEMPLATE.format(
    "Alice", "Bob", "Alice", "Bob", 3, 12, "miles", "Alice", "Bob"
)
RENAMED = PROBLEM_TEMPLATE.format(
    "Mary Ann",
    "Émile",
    "Mary Ann",
    "Émile",
    "1,250.5",
    "twenty-one",
    "km",
    "Mary Ann",
    "Émile",
)
INCONSISTENTLY_RENAMED = PROBLEM_TEMPLATE.format(
    "Carol", "Dan", "Eve", "Frank", 5, 8, "meters", "Gina", "Hal"
)
SHORT_PROBLEM = "which river flows through both capitals"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (None, SHORT_PROBLEM),
        (3, "What is 12 + 7?"),
        (4, None),
    ]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("match", [TemplateMatch(), TemplateMatch(max_filter_bytes=8)])
def test_flags_verbatim_and_reparameterised_items_but_not_inconsistent_slots(
    spark, benchmark, as_if_large, match
):
    prefix = f"{prose(20_000)} 😀. "
    cases = {
        prefix + ORIGINAL: [(1, False)],
        ORIGINAL.upper().replace(" ", " |\n"): [(1, False)],
        ORIGINAL.lower(): [(1, False)],
        ORIGINAL.replace("hands over", "quietly gives away"): [(1, False)],
        RENAMED: [(1, True)],
        f"Say, {SHORT_PROBLEM}?": [(None, False)],
        INCONSISTENTLY_RENAMED: [],
        ORIGINAL[:50]: [],
        "What is 3 + 4?": [],
        prose(500, 1): [],
    }
    flagged = (
        flag_contaminated(documents(spark, cases), benchmark, match)
        .orderBy("doc_id")
        .collect()
    )
    overlaps = [
        [(overlap.item_id, overlap.reparameterised) for overlap in row.overlaps]
        for row in flagged
    ]
    assert overlaps == list(cases.values())
    assert [row.contaminated for row in flagged] == list(map(bool, cases.values()))
    (verbatim,), (renamed,) = flagged[0].overlaps, flagged[4].overlaps
    assert (verbatim.start, verbatim.end) == (len(prefix), len(prefix + ORIGINAL) - 1)
    assert verbatim.coverage == renamed.coverage == 1


@pytest.mark.parametrize("match", [TemplateMatch(), TemplateMatch(max_filter_bytes=8)])
def test_flags_reparameterised_short_and_slot_dense_questions(spark, match):
    # Synthetic questions with slots concentrated at the start, at the end, and throughout the text.
    items = [
        "Alice drives 120 km in 2 hours. What is her average speed?",
        "Find the median of 3, 9, 4, 1, 7, 8, 2",
        "Ann has 3 kg, Bob has 5 kg, Ann adds 7 kg, Bob adds 9 kg",
    ]
    cases = {
        "Alice drives 90 km in 3 hours. What is her average speed?": [0],
        f"{prose(40)} 7, 8, Omar drives 90 miles in 3 days. What is her average speed? {prose(40, 1)}": [
            0
        ],
        "Find the median of 13, 19, 14, 11, 17, 18, 12": [1],
        "Eve has 2 lb, Dan has 4 lb, Eve adds 6 lb, Dan adds 8 lb": [2],
        "Eve has 2 lb, Dan has 4 km, Kim adds 6 oz, Joe adds 8 ml": [],
        "she walks 90 km in 3 hours. What is her average speed?": [],
        "Find the median of 13, 19, 14, 11": [],
        "1, " * 3_000: [],
    }
    flagged = flag_contaminated(
        documents(spark, cases), documents(spark, items).toDF("item_id", "text"), match
    )
    overlaps = collect_ordered_column(flagged, "overlaps")
    assert [[overlap.item_id for overlap in row] for row in overlaps] == list(
        cases.values()
    )
    assert all(
        overlap.coverage == 1 and overlap.reparameterised
        for row in overlaps
        for overlap in row
    )


def test_template_has_full_coverage_for_any_slot_layout(spark):
    layouts = [
        layout
        for layout in product([True, False], repeat=11)
        if sum(layout) >= TemplateMatch().min_literals
    ]

    def render_templates(base: int) -> list[str]:
        return [
            ", ".join(
                word if layout[i] else str(base + i)
                for i, word in enumerate(prose(11, seed).split())
            )
            for seed, layout in enumerate(layouts)
        ]

    docs = documents(spark, [f"1, 2, {text}, 3, 4" for text in render_templates(500)])
    flagged = flag_contaminated(
        docs, documents(spark, render_templates(100)).toDF("item_id", "text")
    )
    assert flagged.filter(
        "exists(overlaps, o -> o.item_id = doc_id AND o.coverage = 1)"
    ).count() == len(layouts)


def test_duplicate_items_and_documents_do_not_cause_join_fanout(spark):
    duplicates = spark.range(5, 5_005).withColumn("text", F.lit(ORIGINAL))
    flagged = flag_contaminated(
        duplicates.toDF("doc_id", "text"), duplicates.toDF("item_id", "text")
    )
    assert flagged.groupBy("overlaps.item_id").count().collect() == [([5], 5_000)]


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    docs = documents(spark, [ORIGINAL, None])
    assert collect_ordered_column(
        drop_contaminated(docs, benchmark.limit(0)), "text"
    ) == [ORIGINAL, None]
    assert collect_ordered_column(drop_contaminated(docs, benchmark), "text") == [None]


def test_query_matches_substring_search(spark, data_root):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = queries.read_table(spark, data_dir, table).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", (row.text or "").lower()), ""])
            for row in rows
        }

    data_dir = str(data_root / "odd")
    items = read_normalized_texts("benchmark")
    expected = {
        (doc, item)
        for doc, text in read_normalized_texts("documents").items()
        for item in items
        if items[item] in text
    }
    actual = queries.benchmark_contamination(spark, data_dir).selectExpr(
        "doc_id", "explode(overlaps.item_id)"
    )
    assert expected and set(map(tuple, actual.collect())) == expected

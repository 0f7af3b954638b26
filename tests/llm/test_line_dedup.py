"""Tests that winnowing-based deduplication removes the same lines as a brute-force search over all line runs."""

from __future__ import annotations

from random import Random

import pytest

from runwatch.llm import queries
from runwatch.llm.line_dedup import LineRunThreshold, remove_repeated_runs
from runwatch.llm.statements import DEDUPLICATED_LINES_SQL
from tests.llm.corpus import documents, collect_ordered_column, prose, run_reference_sql
from tests.support.builders import assert_same_rows, collect_rows


def reference_remove_repeated_runs(
    texts: list[str], threshold: LineRunThreshold
) -> list[str]:
    seen, cleaned = set(), []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end])
                if run in seen and (
                    end - start >= threshold.lines
                    or len(run.split()) >= threshold.words
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        cleaned.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    return cleaned


@pytest.mark.parametrize(
    "long_run", [LineRunThreshold(), LineRunThreshold(5, 70), LineRunThreshold(1, 1)]
)
def test_matches_brute_force_reference(spark, long_run):
    rng = Random(4)
    lines = [
        prose(words, seed)
        for seed, words in enumerate([1, 1, 2, 3, 5, 8, 20, 25, 30, 49, 50, 80])
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 25))) for _ in range(80)]
    cleaned = remove_repeated_runs(documents(spark, texts), long_run)
    assert collect_ordered_column(cleaned, "text") == reference_remove_repeated_runs(
        texts, long_run
    )


def test_keeps_first_occurrence_and_short_duplicates(spark):
    passage = prose(51)
    cases = {
        f"a\nb\nc\n{passage}": (f"a\nb\nc\n{passage}", 0),
        "top\n\nmore\n a\r\n\nb\nc\nend": ("top\n\nmore\nend", 3),
        "a\nb\nother\n\n": ("a\nb\nother\n\n", 0),
        f"intro\n{passage}\noutro": ("intro\noutro", 1),
        f"a\nb\nc\n{passage}\n": ("", 4),
        "x\n" * 5_000: ("x", 4_999),
    }
    cleaned = remove_repeated_runs(documents(spark, cases))
    assert list(
        zip(
            collect_ordered_column(cleaned, "text"),
            collect_ordered_column(cleaned, "n_removed_lines"),
        )
    ) == list(cases.values())


def test_removes_duplicate_run_whose_lines_first_occur_elsewhere(spark):
    cleaned = remove_repeated_runs(
        documents(spark, ["c\nb\na", "a\nb\nc", "z\na\nb\nc"])
    )
    assert collect_ordered_column(cleaned, "text") == ["c\nb\na", "a\nb\nc", "z"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, tables):
    actual = queries.deduplicated_lines(spark, str(data_root / tables))
    assert_same_rows(
        collect_rows(actual),
        run_reference_sql(data_root / tables, DEDUPLICATED_LINES_SQL),
    )

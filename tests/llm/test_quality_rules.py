"""Tests for quality rule metrics and thresholds."""

from __future__ import annotations

import re

import pytest

from runwatch.llm import queries
from runwatch.llm.quality_rules import Threshold, apply_quality_rules
from runwatch.llm.statements import QUALITY_RULE_VERDICTS_SQL
from tests.llm.corpus import (
    documents,
    collect_ordered_column,
    get_physical_plan,
    prose,
    run_reference_sql,
)
from tests.support.builders import assert_same_rows, collect_by_key, collect_rows


def test_counts_match_expected_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "\n \n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\x0bc A b c": (10, 10, 0, 0, 6),
        "😀\u00a0<é>\n#\n#\n# \n#": (5, 9, 6, 2, 4),
    }
    metrics_df = apply_quality_rules(documents(spark, expected))
    assert (
        collect_by_key(
            metrics_df,
            "text",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        == expected
    )


def test_reports_failed_rules_by_name(spark):
    lines = [prose(12, seed) for seed in range(10)]
    # Deliberately corrupted texts.
    expected = {
        prose(50): [],
        prose(49): ["n_words"],
        prose(200).replace("a", "a" * 20): ["mean_word_length"],
        prose(200).replace(" ", " #", 21): ["symbol_ratio"],
        prose(200) + "!" * 41: ["exclamation_ratio"],
        prose(200).replace(" ", "x "): ["stop_word_ratio"],
        f"{prose(30)} {prose(30)}": ["repeat_word_ratio"],
        f"menu\n{prose(200)}\nmenu": ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "... \n".join(lines): ["ellipsis_line_ratio"],
    }
    assert collect_ordered_column(
        apply_quality_rules(documents(spark, expected)), "failed_rules"
    ) == list(expected.values())


def test_thresholds_are_configurable(spark):
    docs = documents(spark, ["one", "one two", "one two three"])
    assert collect_ordered_column(
        apply_quality_rules(docs, [Threshold("n_words", 2, 2)]), "kept"
    ) == [False, True, False]
    assert (
        collect_ordered_column(apply_quality_rules(docs, [], stop_words=()), "kept")
        == [True] * 3
    )
    with pytest.raises(ValueError, match="charm"):
        apply_quality_rules(docs, [Threshold("charm", low=1)])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql_without_shuffle_or_python_udf(
    spark, data_root, tables
):
    verdicts_df = queries.quality_rule_verdicts(spark, str(data_root / tables))
    assert not re.search("Exchange|Python|Generate", get_physical_plan(verdicts_df))
    assert get_physical_plan(verdicts_df).count("sort_array") == 1
    assert_same_rows(
        collect_rows(verdicts_df),
        run_reference_sql(data_root / tables, QUALITY_RULE_VERDICTS_SQL),
    )

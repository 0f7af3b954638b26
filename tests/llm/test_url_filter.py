"""Tests for Bloom filter cascade exactness and URL rule matching by host and path."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from runwatch.llm import queries
from runwatch.llm.bloom_cascade import build_cascade
from runwatch.llm.statements import URL_VERDICTS_SQL
from runwatch.llm.url_filter import ENTRIES_PER_PASS, classify_urls
from tests.llm.corpus import get_physical_plan, run_reference_sql
from tests.support.builders import assert_same_rows, collect_by_key, collect_rows


def test_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(400_000).withColumn("key", F.col("id").cast("string"))
    members_df = universe_df.filter("id % 20 = 0")
    cascade = build_cascade(members_df, universe_df)
    assert (
        len(cascade.levels) > 1
        and sum(len(level.bitmap) for level in cascade.levels) < 60_000
    )
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != F.expr("id % 20 = 0")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(members_df, universe_df, max_bytes=10_000)


@pytest.mark.parametrize("entries_per_pass", [ENTRIES_PER_PASS, 2])
def test_applies_longest_matching_rule_and_falls_back_to_blocklist(
    spark, entries_per_pass
):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x://É.net/fr/\nhttp://a.com/": (
            "É.net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "http://a.spam.com": ("a.spam.com", "", None, "block"),
        "http://a.spam.com/": ("a.spam.com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*queries.URL_RULES, ("tie.org", "/", "allow"), ("TIE.org", "/", "block")]
    verdicts_df = classify_urls(
        spark.createDataFrame([(url,) for url in cases], "url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame([("spam.com",), ("",)], "domain string"),
        entries_per_pass=entries_per_pass,
    )
    assert (
        collect_by_key(verdicts_df, "url", "host", "path", "rule", "verdict") == cases
    )


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    empty_df = spark.createDataFrame(
        [], "host string, path string, verdict string, domain string"
    )
    assert (
        classify_urls(spark.sql("SELECT 'http://a.com/' AS url"), empty_df, empty_df)
        .first()
        .verdict
        == "allow"
    )


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_query_matches_reference_sql_without_join_or_python_udf(
    spark, data_root, tables
):
    verdicts_df = queries.url_verdicts(spark, str(data_root / tables))
    assert not re.search("Join|Exchange|Python", get_physical_plan(verdicts_df))
    assert_same_rows(
        collect_rows(verdicts_df),
        run_reference_sql(data_root / tables, URL_VERDICTS_SQL),
    )

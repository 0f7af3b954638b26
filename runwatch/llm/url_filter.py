"""URL allowlist and blocklist filtering. Lists are built into Bloom filter cascades, so matching needs no join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.bloom_cascade import build_cascade
from runwatch.llm.frames import let, unique_column_name, with_fields
from runwatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Maximum number of shapes (host label count, path length) per list. A URL gets one candidate key per shape.
MAX_SHAPES = 4096
# Each entry adds under 16 bytes to a cascade regardless of corpus size, so this keeps a cascade under 32 MB.
ENTRIES_PER_PASS = 2_000_000


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    url_col: str = "url",
    entries_per_pass: int = ENTRIES_PER_PASS,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule`` and ``blocked_domain``, and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` (including the leading slash) and ``verdict``. A rule matches its host
    and all subdomains if its path is a prefix of the page's path. The longest match applies; ties go to the rule with
    more host labels, then to a blocking rule. If no rule matches, a page is blocked if it belongs to a ``domain`` in
    ``blocked_domains``, and allowed otherwise. Rules and domains containing nulls are ignored.

    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed. The cascades are built over all
    candidate keys of ``pages``, so they are exact only for this input. They are sent to every executor, so a list
    larger than ``entries_per_pass`` is hash-partitioned and applied one partition per pass, with the pages
    materialized between passes.
    """
    parsed_col, rule_col, domain_col = (
        unique_column_name(pages, name) for name in ("parts", "by_rule", "by_domain")
    )
    domain_rules = blocked_domains.selectExpr(
        "domain AS host", "'' AS path", f"'{BLOCK}' AS verdict"
    )
    pages = pages.withColumn(parsed_col, split_url(F.col(url_col)))
    for output_col, entries in ((rule_col, rules), (domain_col, domain_rules)):
        pages = _with_longest_match(
            pages, F.col(parsed_col), entries, output_col, entries_per_pass
        )
    rule_match = F.col(rule_col)
    domain_match = F.col(domain_col)
    classification = F.struct(
        F.col(parsed_col)["host"].alias("host"),
        F.col(parsed_col)["path"].alias("path"),
        rule_match["key"].alias("rule"),
        domain_match["key"].alias("blocked_domain"),
        F.when(F.coalesce(rule_match["blocks"], domain_match["blocks"]), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
    )
    return with_fields(pages, classification).drop(parsed_col, rule_col, domain_col)


def split_url(url: Column) -> Column:
    """Parse a URL into its host (from the first ``://`` to ``/``, ``?`` or ``#``) and path (up to ``?`` or ``#``)."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _with_longest_match(
    pages: DataFrame, url: Column, entries: DataFrame, output_col: str, per_pass: int
) -> DataFrame:
    """Add each URL's longest matching entry, as a struct with its ``key`` and a ``blocks`` flag."""
    entries = (
        entries.select(_ascii_lower("host").alias("host"), "path", "verdict")
        .dropna()
        .filter("host != ''")
    )
    shapes = entries.select(F.size(F.split("host", r"\.")), F.length("path")).distinct()
    shapes = sorted(shapes.limit(MAX_SHAPES + 1).collect())
    if len(shapes) > MAX_SHAPES:
        raise ValueError(
            f"A list may hold {MAX_SHAPES} combinations of host labels and path length."
        )
    blocks = F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    entry_keys = materialize(
        entries.groupBy(F.concat("host", "path").alias("key")).agg(blocks)
    )
    universe = pages.select(
        F.inline(let(url, lambda parsed_url: _candidate_keys(parsed_url, shapes)))
    )

    num_passes = max(1, math.ceil(entry_keys.count() / per_pass))
    for pass_index in range(num_passes):
        longest_match = let(
            url,
            _ListPartition(
                entry_keys, universe, shapes, pass_index, num_passes
            ).longest,
        )
        if pass_index:
            pages = materialize(pages)
            longest_match = F.greatest(output_col, longest_match)
        pages = pages.withColumn(output_col, longest_match)
    return pages


class _ListPartition:
    """One hash partition of a list's keys, stored as a cascade over the same partition of the key universe."""

    def __init__(
        self,
        entries: DataFrame,
        universe: DataFrame,
        shapes: Sequence[tuple[int, int]],
        number: int,
        num_parts: int,
    ):
        self._shapes = shapes
        self._number = number
        self._parts = num_parts
        entries, universe = (
            df.filter(self._owns(F.col("key"))) for df in (entries, universe)
        )
        self._listed = build_cascade(entries, universe)
        self._allowing = build_cascade(entries.filter("NOT blocks"), entries)

    def longest(self, url: Column) -> Column:
        matches = F.filter(
            _candidate_keys(url, self._shapes),
            lambda candidate: self._holds(candidate["key"]),
        )
        return let(
            F.array_max(matches),
            lambda best: best.withField(
                "blocks", ~self._allowing.contains(best["key"])
            ),
        )

    def _holds(self, key: Column) -> Column:
        return self._owns(key) & self._listed.contains(key)

    def _owns(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._parts)) == self._number


def _candidate_keys(url: Column, shapes: Sequence[tuple[int, int]]) -> Column:
    """Truncate the URL to each shape (host label count, path length), skipping shapes it is too short for."""

    def build_candidate(labels: Column, chars: Column) -> Column:
        key = F.concat(
            F.call_function("substring_index", url["host"], F.lit("."), -labels),
            F.left(url["path"], chars),
        )
        long_enough = (F.size(F.split(url["host"], r"\.")) >= labels) & (
            F.length(url["path"]) >= chars
        )
        return F.when(
            long_enough,
            F.struct(
                F.length(key).alias("length"), labels.alias("labels"), key.alias("key")
            ),
        )

    label_counts, path_lengths = (
        F.lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
    )
    return F.array_compact(F.zip_with(label_counts, path_lengths, build_candidate))


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)

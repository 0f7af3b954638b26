"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.batches import map_texts
from runwatch.llm.frames import document_key, unique_column_name, join_findings
from runwatch.llm.templates import WINDOWS_SCHEMA, text_windows
from runwatch.operators.keyed import lookup
from runwatch.sources.scratch import materialize


@dataclass(frozen=True)
class TemplateMatch:
    """Settings for matching benchmark items to documents. Case, whitespace and punctuation are always ignored."""

    # Window size in symbols. A shorter item forms a single window.
    window: int = 8
    # Minimum literal words per window, as placeholders alone match too broadly. Windows are extended to reach it.
    min_literals: int = 4
    # Minimum number of item tokens covered by matching windows. Shorter items must be fully covered.
    min_tokens: int = 13
    # Minimum fraction of an alignment's repeated slot values that must repeat in both the item and the document.
    min_consistency: float = 0.5
    # Size limit for the broadcast Bloom filter of benchmark windows. A low limit is slower but never loses matches.
    max_filter_bytes: int = 32 << 20


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    match: TemplateMatch = TemplateMatch(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item ``(item_id, text)`` found in it.

    Each row has the document key ``doc``, ``item_id``, the item's token ``coverage``, a ``reparameterised`` flag,
    and the ``start`` and ``end`` offsets of the matches in code points. Items that are null, empty or shorter than
    ``min_literals`` never match, and items with fewer literal words than that only match verbatim. Duplicate
    documents count once. Items are deduplicated by text, keeping the lowest id, to avoid a many-to-many join
    between duplicates in the benchmark and in the corpus.
    """

    def build_item_windows(texts: list[str]):
        widths = range(min(match.min_literals, match.window), match.window + 1)
        return text_windows(
            texts,
            widths,
            match.min_literals,
            lambda _, width, n: width >= np.minimum(n, match.window),
            nested=False,
        )

    unique_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_windows = materialize(
        _extract_windows(unique_items, "item", "item_id", "text", build_item_windows)
    )
    counts_by_width = dict(item_windows.groupBy(F.size("slots")).count().collect())
    bloom = _KeyBloomFilter(
        item_windows, sum(counts_by_width.values()), match.max_filter_bytes
    )
    widths = sorted({min(width, match.window) for width in counts_by_width}) or [
        match.window
    ]
    max_width = max(counts_by_width, default=0)

    def build_candidate_windows(texts: list[str]):
        return text_windows(
            texts,
            widths,
            match.min_literals,
            lambda keys, width, _: (width <= max_width) & bloom.may_hold(keys),
        )

    candidates = _extract_windows(
        docs, "doc", id_col, text_col, build_candidate_windows
    )
    candidates = candidates.selectExpr(
        "doc", "templated", "key", "at AS doc_at", "start", "end", "slots AS doc_slots"
    )
    hits = lookup(
        candidates,
        item_windows.drop("start", "end"),
        ["templated", "key"],
        spread_by=["doc"],
    )

    matched_tokens = _consistent_alignments(hits, match).withColumn(
        "token", F.explode("tokens")
    )
    overlaps = matched_tokens.groupBy("doc", "item", "n_tokens").agg(
        F.count_distinct("token").alias("matched"),
        F.bool_or("reparameterised").alias("reparameterised"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return overlaps.filter(
        F.col("matched") >= F.least("n_tokens", F.lit(match.min_tokens))
    ).selectExpr(
        "doc",
        "item.id AS item_id",
        "matched / n_tokens AS coverage",
        "reparameterised",
        "start",
        "end",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    match: TemplateMatch = TemplateMatch(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and ``overlaps``, sorted by item. Null and empty texts are clean (no overlaps)."""
    overlaps = find_overlaps(docs, benchmark, match, id_col, text_col)
    overlaps_agg = F.sort_array(
        F.collect_list(F.struct(*overlaps.drop("doc").columns))
    ).alias("overlaps")

    def build_fields(finding: Column) -> Column:
        doc_overlaps = F.coalesce(finding["overlaps"], F.array())
        return F.struct(
            finding.isNotNull().alias("contaminated"), doc_overlaps.alias("overlaps")
        )

    return join_findings(
        docs,
        document_key(id_col, text_col),
        overlaps.groupBy("doc").agg(overlaps_agg),
        build_fields,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    match: TemplateMatch = TemplateMatch(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return rows that contain no benchmark item, unchanged. Duplicates and null or empty texts are kept."""
    key_col = unique_column_name(docs, "doc")
    keys = (
        find_overlaps(docs, benchmark, match, id_col, text_col)
        .select(F.col("doc").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key(id_col, text_col))
        .join(materialize(keys), key_col, "left_anti")
        .drop(key_col)
    )


def _extract_windows(
    df: DataFrame, key_col: str, id_col: str, text_col: str, window_fn
) -> DataFrame:
    texts = df.select(
        document_key(id_col, text_col).alias(key_col), F.col(text_col).alias("text")
    )
    return map_texts(texts, "text", window_fn, WINDOWS_SCHEMA).select(
        key_col, "n_tokens", F.inline("windows")
    )


def _consistent_alignments(hits: DataFrame, match: TemplateMatch) -> DataFrame:
    """Group hits by document, item and relative offset, and keep alignments with consistent slot substitutions.

    A substitution is consistent if a value that repeats on one side repeats at the same positions on the other.
    The number of hits per alignment is bounded by the item's window count.
    """
    pairs = F.expr(
        "transform(slots, (old, i) -> struct(at + i AS at, old AS old, doc_slots[i] AS new))"
    )
    alignments = hits.groupBy(
        "doc", "item", "n_tokens", "templated", F.col("doc_at") - F.col("at")
    ).agg(
        F.array_distinct(
            F.flatten(F.collect_set(F.filter(pairs, lambda slot: slot["old"] != 0)))
        ).alias("slots"),
        F.array_distinct(
            F.flatten(F.collect_set(F.sequence("first_token", "last_token")))
        ).alias("tokens"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    old, new = F.col("slots.old"), F.col("slots.new")
    n_repeats = F.size("slots") - F.least(
        F.size(F.array_distinct(old)), F.size(F.array_distinct(new))
    )
    n_consistent = F.size("slots") - F.size(
        F.array_distinct(F.zip_with(old, new, lambda a, b: F.xxhash64(a, b)))
    )
    changed = F.exists("slots", lambda slot: slot["old"] != slot["new"])
    return alignments.filter(
        n_consistent >= match.min_consistency * n_repeats
    ).withColumn("reparameterised", changed)


class _KeyBloomFilter:
    """Bloom filter of window keys, built in Spark and probed in numpy. Each key sets three bits of one 64-bit word."""

    _BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18

    def __init__(self, windows: DataFrame, n_keys: int, max_bytes: int):
        n_words = 1 << (max(1, min(8 * n_keys, max_bytes // 8)).bit_length() - 1)
        word_idx = (
            F.shiftrightunsigned("key", self._WORD_SHIFT)
            .bitwiseAND(n_words - 1)
            .alias("word")
        )
        mask = " | ".join(
            f"shiftleft(1L, CAST(shiftright(key, {shift}) & 63 AS INT))"
            for shift in self._BIT_SHIFTS
        )
        word_masks = (
            windows.groupBy(word_idx)
            .agg(F.bit_or(F.expr(mask)).alias("bits"))
            .toArrow()
        )
        self._words = np.zeros(n_words, np.uint64)
        self._words[word_masks["word"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self._words[
            ((keys >> self._WORD_SHIFT) & (len(self._words) - 1)).view(np.int64)
        ]
        all_bits_set = np.ones(len(keys), np.uint64)
        for shift in self._BIT_SHIFTS:
            all_bits_set &= words >> ((keys >> shift) & 63)
        return all_bits_set != 0

"""Deduplicate runs of lines by winnowing over line hashes (Schleimer et al., 2003).

Uses only built-in Spark functions. Matching shuffles hashes; the text is shuffled once, to apply the deletions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.frames import SaltedGroups, document_key, let, join_findings
from runwatch.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class LineRunThreshold:
    """Minimum size for a run of lines to be deduplicated. Reaching either the line or the word count is enough."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if self.lines < 1 or self.words < 1:
            raise ValueError("A run needs at least one line and one word.")

    def fits(self, run: Column) -> Column:
        n_words = F.aggregate(run, F.lit(0), lambda acc, line: acc + line["words"])
        return (F.size(run) >= self.lines) | (n_words >= self.words)


def remove_repeated_runs(
    docs: DataFrame,
    long_run: LineRunThreshold = LineRunThreshold(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate runs of lines that meet the ``long_run`` threshold, and add an ``n_removed_lines`` count.

    Runs are ordered by document, then by starting line, so the first occurrence of a line is always kept.
    Lines are trimmed for comparison. Blank lines neither count towards nor interrupt a run, and are removed along
    with the deleted lines around them. Duplicates below the threshold, such as a single heading, are kept.

    No rows are dropped. Texts without duplicates, including nulls, are unchanged, and a fully duplicated text becomes
    empty. Rows with the same id and text count as one document and are not deduplicated against each other.
    """
    key = document_key(id_col, text_col)
    hashed = docs.select(
        key.alias("doc"), _hashed_lines(F.col(text_col), long_run).alias("lines")
    )
    winnowed = hashed.select(
        "doc",
        F.inline(
            let(F.col("lines"), lambda lines: _winnow_fingerprints(lines, long_run))
        ),
    )

    # Aggregate by fingerprint instead of self-joining, which would produce too many pairs for common lines.
    positions = SaltedGroups(materialize(winnowed), "fingerprint", spread_by="doc")
    matched = positions.join(
        positions.summarise(F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    runs = SaltedGroups(
        materialize(_extend_matches(matched, long_run)), "run", spread_by="position"
    )
    run_stats = runs.summarise(
        F.min("position").alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = runs.join(run_stats.filter("copies > 1")).filter("position > earliest")

    lines_to_remove = duplicates.groupBy(F.col("position.doc").alias("doc")).agg(
        F.array_distinct(F.flatten(F.collect_set("numbers"))).alias("numbers")
    )

    def apply_deletions(finding: Column) -> Column:
        text = F.nvl2(
            finding, _remove_lines(F.col(text_col), finding["numbers"]), F.col(text_col)
        )
        n_removed = F.coalesce(F.array_size(finding["numbers"]), F.lit(0))
        return F.struct(text.alias(text_col), n_removed.alias("n_removed_lines"))

    return join_findings(docs, key, lines_to_remove, apply_deletions)


def _hashed_lines(text: Column, long_run: LineRunThreshold) -> Column:
    """Return each non-blank line's number, two independent hashes, and word count (capped at the threshold)."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(
                line_number.alias("number"),
                F.xxhash64(line).alias("hash"),
                F.xxhash64(F.lit(1), line).alias("check"),
                F.size(F.split(line, r"\s+", long_run.words)).alias("words"),
            ),
        )

    return F.array_compact(
        F.transform(F.transform(F.split(text, "\n"), _trim_whitespace), hash_line)
    )


def _minimal_windows(lines: Column, long_run: LineRunThreshold) -> Column:
    """Return the runs that meet the threshold but would fall below it without their first or their last line.

    Each window includes the index of its minimum hash. Windows cover every run that meets the threshold. A window and
    its minimum depend only on its own lines, so all occurrences of a run select the same fingerprints.
    """

    def window(start: Column, size: int) -> Column:
        def build_window_struct(run: Column) -> Column:
            is_minimal = ~long_run.fits(F.slice(run, 1, size - 1)) | ~long_run.fits(
                F.slice(run, 2, size - 1)
            )
            min_hash_idx = (
                start
                + F.array_position(run["hash"], F.array_min(run["hash"])).cast("int")
                - 1
            )
            is_window = (F.size(run) == size) & long_run.fits(run) & is_minimal
            return F.when(
                is_window, F.struct(min_hash_idx.alias("lowest"), run.alias("lines"))
            )

        return let(F.slice(lines, start + 1, size), build_window_struct)

    sizes = range(1, long_run.lines + 1)
    return F.array_compact(
        F.flatten(
            F.transform(
                lines, lambda _, start: F.array(*(window(start, n) for n in sizes))
            )
        )
    )


def _winnow_fingerprints(lines: Column, long_run: LineRunThreshold) -> Column:
    """Select the minimum-hash line of each window, with its context lines (``around``) and its ``offset`` in them."""
    context_size = long_run.lines - 1

    def build_fingerprint(index: Column) -> Column:
        offset = F.least(index, F.lit(context_size))
        context = F.slice(lines, index - offset + 1, offset + 1 + context_size).alias(
            "around"
        )
        return F.struct(
            F.get(lines, index)["hash"].alias("fingerprint"),
            context,
            offset.alias("offset"),
        )

    return F.transform(
        F.array_distinct(_minimal_windows(lines, long_run)["lowest"]), build_fingerprint
    )


def _extend_matches(matched: DataFrame, long_run: LineRunThreshold) -> DataFrame:
    """Extend each matched line in both directions to every window that selected it as its fingerprint.

    Together, the overlapping windows cover the entire duplicate run, regardless of its length.
    """
    windows = F.filter(
        _minimal_windows(F.col("around"), long_run),
        lambda window: window["lowest"] == F.col("offset"),
    )
    lines = F.col("lines")
    return matched.select(
        "doc", "fingerprint", F.explode(windows["lines"]).alias("lines")
    ).select(
        F.struct("fingerprint", F.xxhash64(lines["check"]).alias("check")).alias("run"),
        F.struct("doc", lines["number"][0].alias("number")).alias("position"),
        lines["number"].alias("numbers"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text, along with blocks of blank lines adjacent only to removed lines."""
    sorted_line_numbers = F.sort_array(line_numbers)

    def rebuild_text(lines: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(sorted_line_numbers, -1),
            F.array_append(sorted_line_numbers, F.size(lines)),
            lambda prev_idx, next_idx: F.array_join(
                F.slice(lines, prev_idx + 2, next_idx - prev_idx - 1), "\n"
            ),
        )
        return F.array_join(
            F.filter(segments, lambda segment: _trim_whitespace(segment) != ""), "\n"
        )

    return let(F.split(text, "\n"), rebuild_text)


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))

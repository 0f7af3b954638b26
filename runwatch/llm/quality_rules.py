"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.frames import let, with_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦▪]\s"


class Threshold(NamedTuple):
    """Inclusive bounds for a count or ratio. None leaves that side unbounded."""

    measure: str
    low: float | None = None
    high: float | None = None


# Maps each ratio to its numerator and denominator count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Thresholds for web prose, modelled on the Gopher rules (Rae et al., 2021).
PROSE_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbol_ratio", high=0.1),
    Threshold("exclamation_ratio", high=0.2),
    Threshold("stop_word_ratio", low=0.05),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("dup_line_ratio", high=0.3),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this from are have not
    der die das und in zu den von mit ist im für auf des nicht ein eine dem sich
    de la le et les des en un une du que est pour qui dans par au sur pas avec
    de la que el en y a los se del las un por con no una su para es al lo
    """.split())


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the count columns used by `RATIOS`, ``failed_rules`` (out-of-range measures) and ``kept`` (no rule failed).

    Each row is evaluated independently on its full text, without a shuffle. Null, empty or blank texts have no
    words, and a ratio with a zero denominator is 0. Raises ValueError for an unknown measure.
    """
    count_names = list(
        dict.fromkeys(name for pair in RATIOS.values() for name in reversed(pair))
    )
    if unknown := {threshold.measure for threshold in thresholds} - {
        *count_names,
        *RATIOS,
    }:
        raise ValueError(f"There are no measures named {sorted(unknown)}.")

    def evaluate_rules(counts: Column) -> Column:
        violations = (
            F.when(~_holds(threshold, counts), threshold.measure)
            for threshold in thresholds
        )
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        count_cols = (counts[name].cast("long").alias(name) for name in count_names)
        return F.struct(
            *count_cols,
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    text = F.coalesce(F.col(text_col), F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = let(
        tokenized,
        lambda parts: _counts(text, parts["words"], parts["lines"], stop_words),
    )
    return with_fields(docs, let(counts, evaluate_rules))


def _holds(threshold: Threshold, counts: Column) -> Column:
    if threshold.measure in RATIOS:
        value = F.coalesce(
            F.try_divide(*(counts[name] for name in RATIOS[threshold.measure])),
            F.lit(0.0),
        )
    else:
        value = counts[threshold.measure]
    meets_lower_bound = F.lit(True) if threshold.low is None else value >= threshold.low
    meets_upper_bound = (
        F.lit(True) if threshold.high is None else value <= threshold.high
    )
    return meets_lower_bound & meets_upper_bound


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return let(
            F.rtrim(line, F.lit(" \t\r")),
            lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
        )

    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        F.size(F.filter(words, lambda word: word.isin(stop_word_forms))).alias(
            "n_stop_words"
        ),
        _repeated_trigram_words(words).alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))).alias(
            "n_bullet_lines"
        ),
        F.size(F.filter(lines, ends_with_ellipsis)).alias("n_ellipsis_lines"),
    )


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent.

    The last two trigrams are incomplete, so they never match another.
    """

    def build_trigram(word: Column, index: Column) -> Column:
        joined = F.concat_ws(
            " ", word, F.get(words, index + 1), F.get(words, index + 2)
        )
        return F.struct(joined.alias("words"), index.alias("start"))

    def count_repeated_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                F.get(sorted_trigrams, index - 1)["words"],
                F.get(sorted_trigrams, index + 1)["words"],
            )

        starts = F.filter(sorted_trigrams, is_repeated)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda start: F.array(start, start + 1, start + 2)
                    )
                )
            )
        )

    return let(F.sort_array(F.transform(words, build_trigram)), count_repeated_words)

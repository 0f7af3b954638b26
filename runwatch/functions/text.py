"""String column helpers for null handling, templating and error message normalization."""

from __future__ import annotations

from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", text)


def first_non_empty(*texts: Column) -> Column:
    """Return the first string that is neither null nor empty. Each expression is evaluated only once."""
    return F.get(
        F.array_remove(F.array(*(fill_null(text, "") for text in texts)), ""), 0
    )


def fill_null(text: Column | str, fallback: str) -> Column:
    return F.coalesce(text, F.lit(fallback))


def to_yn_flag(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, and ``N`` if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the given value or the column of that name; null if any is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values[name] if name in values else F.col(name))
    return F.concat(*parts)


def error_signature(message: Column | str) -> Column:
    """Normalize a message's first line: mask numbers, lowercase ASCII letters and collapse whitespace."""
    first_line = F.regexp_extract(fill_null(message, ""), r"\A[^\r\n]*", 0)
    masked_line = F.regexp_replace(
        F.translate(first_line, ascii_uppercase, ascii_lowercase), "[0-9]+", "#"
    )
    return F.trim(F.regexp_replace(masked_line, r"[ \t]+", " "))


def words(message: Column | str) -> Column:
    """Extract lowercased words from the full message in order, skipping numbers, paths, hosts and identifiers."""
    word_pattern = r"""(?<!\S)["'(\[]*+(\p{L}[\p{L}\p{M}'-]*+)["')\].,:;!?]*+(?!\S)"""
    return F.regexp_extract_all(F.lower(message), F.lit(word_pattern), 1)


def extract_error_names(message: Column | str) -> Column:
    """Extract lowercased exception names, symbolic codes and error numbers from a message."""
    exception_pattern = r"[A-Z]\w*(?:Error|Exception|Fault)"
    code_pattern = r"[A-Z]{2,}(?:_[A-Z0-9]+)+|[A-Z]{2,}-?\d{3,}"
    number_pattern = r"(?i:(?:error|errno|code|status|sqlstate)\W{1,3}\d\w*)"
    matches = F.regexp_extract_all(
        message,
        F.lit(rf"\b(?:{exception_pattern}|{code_pattern}|{number_pattern})\b"),
        0,
    )
    return F.transform(matches, lambda name: F.lower(name))


def tokenize(message: Column | str) -> Column:
    """Split a message into lowercase tokens of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(message), F.lit(r"[\p{L}\p{M}\p{N}_]+"), 0)

"""PII kinds, and rule-based detection using regex patterns and validators."""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name", "address")
PATTERN_KINDS = KINDS[:4]


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int

    @property
    def order(self) -> tuple[int, int]:
        return self.start, KINDS.index(self.kind)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches for each of `PATTERN_KINDS`, sorted by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _PATTERNS.items()
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.order)


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_valid_ipv4(match: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in match.split(".")
    )


# Per kind: a cheap prefilter, the full pattern, and a match validator. The optional domain and the lookbehind do not
# affect results. They prevent the regex from rescanning a long run of letters or digits from each character.
_PATTERNS = {
    "email": (
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (
        re.compile(r"\.[0-9]"),
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_valid_ipv4,
    ),
    "card": (
        re.compile("[0-9]"),
        re.compile("[0-9](?:[ -]?[0-9])+"),
        lambda match: 14 <= len(digits := _extract_digits(match)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        re.compile(r"\+"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}

"""Synthetic training data for unlabelled corpora: random PII and hard negatives inserted into corpus passages."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from runwatch.llm.pii_patterns import Span, passes_luhn

# Templates for each PII kind, with the entity delimited by guillemets. {a|b} picks one alternative, {d3-5} draws three
# to five characters from an alphabet in _ALPHABETS, and the other fields are generated by _TemplateFiller.
ENTITY_TEMPLATES = {
    "email": (
        "«{word}{|.|_|-}{word}@{word}.{top}»",
        "«{word}{|.}{d1-4}@{word}{d0-1}.{word}.{top}»",
        "«{word}{|.}{word}{ [at] | (at) |[at]|(at)}{word}{ [dot] | (dot) |[dot]|.}{top}»",
        "«{word} {at|AT|@} {word} {dot|DOT} {top}»",
        "«{word} {at|at|AT} {word}.{top}»",
        "«{word}{.|_}{word} {at|at|AT} {word}.{top}»",
    ),
    "ip": (
        "«{octet}.{octet}.{octet}.{octet}»{||:8080|/24}",
        "«{octet}[.]{octet}[.]{octet}[.]{octet}»",
        "«{x4}:{x3-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x4}»",
        "«{2001|2a02|fe80|2607}:{x3-4}::{x1-4}:{x4}»",
    ),
    "card": ("{|card |Visa: }«{card}»",),
    "phone": (
        "«+{d1-2} ({d3}) {d3}-{d4}»",
        "«+{d1-2} {d2-4} {d3-4} {d4}»",
        "{|call |phone: }«({d3}) {d3}-{d4}»",
        "{|call |tel. }«{d3}-{d3}-{d4}»",
        "{|fax }«{d3}.{d3}.{d4}»",
        "{call|phone|Phone:|tel.|Tel:|mobile|fax} «0{d2-4}{ |/|-|}{d3-4}{ |}{d4}»",
    ),
    "ssn": ("{|SSN |SSN: |social security number }«{d3}-{d2}-{d4}»", "SSN{|:} «{d9}»"),
    "iban": (
        "{|IBAN }«{U2}{d18-24}»",
        "{|IBAN: }«{U2}{d2} {d4} {d4} {d4} {d4} {d2-4}»",
    ),
    "secret": (
        '{token|secret|api_key|key|password}{ = |=|: }"«{x16-64}»"',
        "{token|secret|api_key|password|passwd|pwd}{=|: | = }«{x11-40}{d1}»",
        "{password|passwd|pwd|Password}{=|: | is }«{m5-14}{d1-3}»",
        "{Bearer |token=|key: }«{m24-48}»",
        "«AKIA{N16}»",
    ),
    "name": (
        "{Mr|Mrs|Ms|Dr|Prof}{.|} «{Word}»",
        "{Mr|Mrs|Ms|Dr|Prof}{.|} «{Word} {Word}»",
        "{my name is|My name is|Name:} «{Word} {Word}»",
        "{Herr|Frau|Mme|Mlle|Monsieur|Madame|Señor|Señora|Sr.|Sra.} «{Word}»",
        "{Herr|Frau|Mme|Mlle|Monsieur|Madame|Señor|Señora|Sr.|Sra.} «{Word} {Word}»",
        "«{Word} {Word}»",
        "«{Word} {Word}» {wrote|said|says|asked|called|told|lives|schrieb|sagte|écrit|dit|escribió|dijo}",
        "{Dear|From:|Regards,|by|contact|ask|met|von|par|por} «{Word} {Word}»",
        "«{Word} {U1}. {Word}»",
        "«{Word} {Word}{ |-}{Word}»",
    ),
    "address": (
        "«{d1-4} {Word} {Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard}»",
        "«{d1-4} {Word} {Word} {Street|Avenue|Road}»",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "{|page |in |No. |Chapter }{d1-4}",
    "{d1-4} {Word} {Word}",
    "{d1-3} {d1-4} {d1-3} {d1-2} {d1-3}",
    "{version |Version |v|BY-NC |}{d1}.{d1-2}{|.0|.12}",
    "{19|20}{d2}-{d2}-{d2}{||T08:15:00Z| 12:30}",
    "{d1-2}/{d1-2}/20{d2}",
    "{d2}.{d2}.20{d2}",
    "{d1-2}:{d2}{|:00| pm}",
    "{$|€|}{d1-3},{d3}{|.50|,000}",
    "({d1-4})",
    "{d1-4}-{d2-4}",
    "{d1-2}.{d3-9}{|%}",
    "{|order |id=|#}{d5-13}",
    "{not_card}",
    "ISBN 978-{d1}-{d3}-{d5}-{d1}",
    "{octet}.{3|5|9}{d2}.{d1-3}.{d1-3}",
    "{commit|sha256:|checksum|revision} {x7-64}",
    "{x8}-{x4}-{x4}-{x4}-{x12}",
    "{word}{d1-3}",
    "{U1-4}{|-}{d1-4}",
    "{U8-22}",
    "{word}{=| = |: }{d1-5}",
    "@{word}",
    "{the name of|name|password|token|secret|key|the key is|a dot|at the dot|Dr|ms} {word}",
    "{www.|https://}{word}.{top}/{d1-4}",
    "{available|online|hosted|found|more|us|it|look} at {word}.{top}",
    "{common} at {word}.{top}",
    "{Plain} {Plain}",
    "{Plain} {Plain} {Plain}",
    "{The|A|In|On|At|From|This|Der|Die|Das|Le|La|Les|El|Los|New|North|South|San|Lake} {Word}",
    "{|the }{Word} {License|Public License|University|Company|Foundation|Bank|River|City|Times|Inc|Ltd}",
    "{|in |near }{Word}",
    "{word} {plain}{.|,} {Word}",
    "{Word}{.|,} {Word}",
    "{stutter}",
)
# Oversample names, since only their words and context distinguish them from other capitalised text.
_SAMPLED_KINDS = (*ENTITY_TEMPLATES, "name", "name")
_ALPHABETS = {
    "d": digits,
    "x": "0123456789abcdef",
    "U": ascii_uppercase,
    "N": ascii_uppercase + digits,
    "m": ascii_letters + digits,
}
_ENDINGS = ("", "", "", "", ".", ",", "!!", ";", ")", "***", "...")


def synthetic_examples(
    texts: Sequence[str], count: int
) -> list[tuple[str, list[Span]]]:
    """Generate short passages from ``texts``, each with two random insertions and any PII spans. Output is deterministic.

    Source words containing a digit or an @ are skipped, since they could be real, unlabelled PII.
    """
    words = [
        word
        for text in texts
        for word in text.split()
        if len(word) < 30 and not re.search("[0-9@]", word)
    ]
    filler, examples = _TemplateFiller(words), []
    rng = filler.random
    for _ in range(count):
        text, spans = "", []
        for should_insert in (True, True, False):
            start = rng.randrange(len(words) + 1)
            text += "".join(
                f"{word} " for word in words[start : start + rng.randrange(4)]
            )
            if should_insert:
                kind = rng.choice(_SAMPLED_KINDS)
                template = rng.choice(
                    ENTITY_TEMPLATES[kind]
                    if rng.random() < 0.55
                    else HARD_NEGATIVE_TEMPLATES
                )
                prefix, *rest = re.split("[«»]", filler.fill(template))
                if rest:
                    spans.append(
                        Span(kind, len(text + prefix), len(text + prefix + rest[0]))
                    )
                text += "".join(
                    [prefix, *rest, rng.choice(_ENDINGS), rng.choice("     \n")]
                )
        examples.append((text, spans))
    return examples


class _TemplateFiller:
    """Fills template fields with random values. ``plain`` is any lowercase corpus word, ``common`` a frequent one."""

    def __init__(self, words: Sequence[str]):
        self.random = random.Random(0)
        lowercase_words = [
            word for word in words if word.isalpha() and word.islower()
        ] or ["the"]
        common_words = [word for word, _ in Counter(lowercase_words).most_common(30)]
        self._fields = {
            "word": self._word,
            "Word": lambda: self._word().capitalize(),
            "plain": lambda: self.random.choice(lowercase_words),
            "common": lambda: self.random.choice(common_words),
            "Plain": lambda: self.random.choice(lowercase_words).capitalize(),
            "stutter": lambda: " ".join(
                [self._value(self._value("word|Word|plain"))]
                * self.random.randint(3, 20)
            ),
            "top": lambda: self.random.choice(
                ["com", "org", "net", "edu", "io", "de", "fr", "es"]
            ),
            "octet": lambda: str(self.random.randrange(256)),
            "card": lambda: self._card(valid=True),
            "not_card": lambda: self._card(valid=False),
        }

    def fill(self, template: str) -> str:
        return re.sub(r"\{(.*?)\}", lambda match: self._value(match[1]), template)

    def _value(self, field: str) -> str:
        if "|" in field:
            return self.random.choice(field.split("|"))
        if field in self._fields:
            return self._fields[field]()
        length_bounds = [int(bound) for bound in field[1:].split("-")]
        return "".join(
            self.random.choices(
                _ALPHABETS[field[0]],
                k=self.random.randint(length_bounds[0], length_bounds[-1]),
            )
        )

    def _word(self) -> str:
        return "".join(
            self.random.choices(ascii_lowercase, k=self.random.randint(2, 9))
        )

    def _card(self, valid: bool) -> str:
        payload = self.fill("{d14-15}")
        number = self.random.choice(
            [
                payload + check_digit
                for check_digit in digits
                if passes_luhn(payload + check_digit) == valid
            ]
        )
        return self.random.choice(["", "", " ", "-", "."]).join(
            re.findall(".{1,4}", number)
        )

"""High-confidence regex patterns for personal data, and weaker cue patterns used to label training examples."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A rule that extracts group 1 of each `regex` match validated by `accepts`. Texts are prefiltered by `screen`."""

    kind: str
    screen: str
    regex: str
    accepts: Callable[[str], bool] = bool


def _digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _digits(found)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The optional domain and the lookbehind do not affect results. They keep matching linear-time on long character runs.
HIGH_CONFIDENCE_PATTERNS = (
    Pattern(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?)",
        lambda found: "@" in found,
    ),
    Pattern(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])([0-9]+(?:\.[0-9]+){3})",
        _is_ip_address,
    ),
    Pattern(
        "card", r"[0-9](?:[ -]?[0-9]){13}", r"([0-9](?:[ -]?[0-9])+)", _is_card_number
    ),
    Pattern(
        "phone",
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda found: 10 <= len(_digits(found)) <= 15,
    ),
)

_CREDENTIAL = (
    r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)) ?[=:] ?[\"']?([^\s\"']{6,})"
)
_KEY_LIKE = r"\b([A-Z][A-Z0-9]{19}|[0-9a-f]{32,64})\b"
_NAME_CUE = r"\b(?:(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?|[Nn]ame is) ([A-Z][a-z]+(?: [A-Z][a-z]+)?)\b"
_CARD_LIKE = r"\b([0-9]{15,16})\b"

CUE_PATTERNS = (
    Pattern("secret", _CREDENTIAL, _CREDENTIAL),
    Pattern("secret", _KEY_LIKE, _KEY_LIKE, lambda found: not found.isalpha()),
    Pattern("person", _NAME_CUE, _NAME_CUE),
    Pattern("account", _CARD_LIKE, _CARD_LIKE),
)


def match_patterns(
    texts: pa.Array, patterns: Sequence[Pattern]
) -> dict[int, list[Span]]:
    """Return spans by row index, omitting rows with none. Each pattern's matches are leftmost and non-overlapping."""
    prefilter = "|".join(f"(?:{pattern.screen})" for pattern in patterns)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    candidates = texts.take(rows)
    spans = defaultdict(list)
    for pattern in patterns:
        mask = pc.match_substring_regex(candidates, pattern.screen)
        for row, text in zip(
            rows.filter(mask).to_pylist(), candidates.filter(mask).to_pylist()
        ):
            for match in re.finditer(pattern.regex, text):
                if pattern.accepts(match[1]):
                    spans[row].append(Span(pattern.kind, *match.span(1)))
    return dict(spans)

"""Regex-based detection of PII in standard formats."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn")
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_EMAIL_RE = re.compile(rf"{_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the start of a run of local-part characters finds the same matches in linear time.
_NEXT_EMAIL_RE = re.compile(rf"(?<!{_LOCAL_PART_PATTERN}){_EMAIL_RE.pattern}")
_NUMERIC_PII_REGEXES = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# All numeric PII lies within a match of this prefilter, so one scan covers all three kinds.
_NUMERIC_CANDIDATE_RE = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_NON_DIGIT_RE = re.compile("[^0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by kind and then start.

    IP address octets must be at most 255. A card number must have 16 to 19 digits and, with
    `check_cards`, pass the Luhn check. A phone number must have 8 to 15 digits. Matches that fail
    validation are not retried.
    """
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    for candidate in _NUMERIC_CANDIDATE_RE.finditer(text):
        for kind, pattern in _NUMERIC_PII_REGEXES.items():
            for match in pattern.finditer(text, *candidate.span()):
                if _is_valid(kind, match[0], check_cards):
                    spans.append(Span(kind, *match.span()))
    return sort_spans(spans)


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by kind in PII_KINDS order, then by position."""
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NON_DIGIT_RE.sub("", text)


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while text.find("@", pos) >= 0:
        match = _EMAIL_RE.match(text, pos) or _NEXT_EMAIL_RE.search(text, pos)
        if not match:
            return
        yield match
        pos = match.end()


def _is_valid(kind: str, value: str, check_cards: bool) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = extract_digits(value)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return 16 <= len(digits) <= 19 and (not check_cards or _passes_luhn(digits))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0

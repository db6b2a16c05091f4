"""Regex-based detection of structured PII, and span redaction."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


# Maps each kind to (required character, regex, match validator).
# A run that cannot start an email is consumed whole and discarded, and an IP never starts inside a
# number. This gives the same matches as the naive patterns, without quadratic time on long runs.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        ".",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}

# Match card and phone numbers at every possible start position within a longer run of numbers.
_EMBEDDED_PATTERNS = (
    (
        re.compile(r"[0-9](?<![0-9]{2})(?=([0-9]{3}(?:[ -]?[0-9]{4}){3})(?![0-9]))"),
        _is_card_number,
    ),
    (re.compile(r"\+(?=([0-9](?:[ ().-]{0,2}[0-9]){7,14})(?![0-9]))"), bool),
)

PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "name", "number")

# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_embedded_spans(text: str, matched_spans: Iterable[Span]) -> list[Span]:
    """Find card and phone numbers that ``matched_spans`` missed because of an adjacent number."""
    covered = bytearray(len(text))
    for _, start, end in matched_spans:
        covered[start:end] = b"\1" * (end - start)
    return [
        Span("number", match.start(), match.end(1))
        for pattern, is_valid in _EMBEDDED_PATTERNS
        for match in pattern.finditer(text)
        if not covered[match.start()] and is_valid(match[0] + match[1])
    ]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as ``<EMAIL>``, merging overlaps under the first tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

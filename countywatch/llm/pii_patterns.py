"""Detect PII in common formats using regular expressions and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns are written to scan long non-matching runs in linear time.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``, containing PII of the given ``kind``."""

    start: int
    end: int
    kind: str


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation.

    Spans are sorted by start, then by kind in ``PII_KINDS`` order.
    """
    matches = []
    if "@" in text:
        matches += [
            ("email", match) for match in EMAIL_PATTERN.finditer(text) if match[1]
        ]
    if DIGIT_PATTERN.search(text):
        matches += [
            ("ip", match)
            for match in IP_PATTERN.finditer(text)
            if match[1] and _is_ip(match[0])
        ]
        matches += [
            ("card", match)
            for match in CARD_PATTERN.finditer(text)
            if _is_card(match[0])
        ]
        matches += [
            ("phone", match)
            for match in PHONE_PATTERN.finditer(text)
            if _is_phone(match[0])
        ]
    return sort_spans([Span(*match.span(), kind) for kind, match in matches])


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, preserving the input order of ties."""
    return sorted(spans, key=lambda span: span.start)


def placeholder(kind: str) -> str:
    """Return the token that replaces masked PII of this kind."""
    return f"[{kind.upper()}]"


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += (text[cursor:start], placeholder(kind))
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(text))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(DIGIT_PATTERN.findall(text)) <= 15

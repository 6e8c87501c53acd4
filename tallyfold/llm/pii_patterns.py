"""Detect high-confidence PII in linear time, using regex patterns and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text span given by code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]+", "", text)


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def is_dotted_quad(text: str) -> bool:
    """Return whether every octet of a dotted-quad IPv4 address is at most 255."""
    octets = (part.lstrip("0") for part in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# Regex and validator for each kind. A match counts only if its capture group matched. An optional
# group lets the regex consume a non-matching run in one step instead of retrying at each character.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), is_dotted_quad),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), is_card_number),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 9 < len(extract_digits(text)) < 16,
    ),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, grouped by kind."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]

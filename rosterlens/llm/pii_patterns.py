"""Regex patterns and validators for PII: email and IP addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII match of a given kind, covering ``[start, end)`` in code points."""

    kind: str
    start: int
    end: int


def _digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_email(match: re.Match) -> bool:
    return bool(match[1])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_digits(match)) <= 15


# The email and IP patterns make their suffix optional, and the validators reject matches without
# it. This finds the same spans as a required suffix but in linear time, because a failed match is
# not retried from every character.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)
# Prefilter: every valid match contains at least one of these characters.
TRIGGER_CHARS = "0123456789@"


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, grouped by kind."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]

"""Rule-based detection of PII that can be reliably identified with a regex and a validator."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    checksum_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(checksum_terms) % 10 == 0


# Regex and validator for each PII kind. To avoid rescanning long runs of letters or digits, the email pattern
# also consumes runs that are not part of an address, and the ip pattern uses a negative lookbehind.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches that pass validation, ordered by kind and then by start.

    Matches of the same kind never overlap. A match that fails validation is discarded entirely.
    """
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]

"""Detect PII in standard formats using regex patterns and validators."""

from __future__ import annotations

import re
from collections.abc import Iterator

Span = tuple[str, int, int]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def is_ip_address(text: str) -> bool:
    """Return whether the text is an IPv4 address in dotted-decimal notation."""
    octets = [re.fullmatch("0*([0-9]{1,3})", part) for part in text.split(".")]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


# Maps each kind to (required character, regex, validator). A match counts only if its capture group
# matched. Partial matches are consumed whole rather than rescanned, which keeps the search time
# linear.
_RULES = {
    "email": ("@", r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?", bool),
    "ip": (".", r"[0-9]+((?:\.[0-9]+){3})?", is_ip_address),
    "card": ("", r"([0-9](?:[\x20-]?[0-9])++)", _is_card),
    "phone": ("+", r"(\+[0-9][\x20().0-9-]+[0-9])", _is_phone),
}

PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    for kind, (required_char, pattern, is_valid) in _RULES.items():
        if required_char in text:
            for match in re.finditer(pattern, text):
                if match[1] and is_valid(match[0]):
                    yield kind, match.start(), match.end()

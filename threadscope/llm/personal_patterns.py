"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# _EMAIL consumes a local part even if no domain follows, and _IP cannot start inside a number. This finds the same
# matches as trying every start position, but in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class TextSpan(NamedTuple):
    """A labelled span of text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[TextSpan]:
    """Return each kind's leftmost non-overlapping matches, dropping invalid ones. Different kinds may overlap."""
    spans = []
    if "@" in text:
        spans += [
            TextSpan("email", *match.span())
            for match in _EMAIL.finditer(text)
            if match[1]
        ]
    if has_digit(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_valid_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, is_phone),
        ):
            spans += [
                TextSpan(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15

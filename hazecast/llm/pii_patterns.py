"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers.

Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped, and
no part of it is rescanned. All searches run in time linear in the text length.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

# (PII kind, start, end), with offsets in code points and the end exclusive.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Each digit's contribution to the Luhn checksum at a doubled position.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the fixed-format PII spans, ordered by `PATTERN_KINDS`, then by start."""
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    numeric_spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, extending left from each ``@`` to avoid trying every start position."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    reversed_digits = _extract_digits(match)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]

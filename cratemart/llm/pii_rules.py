"""Rules for PII that a regex and a validation check can identify unambiguously."""

from collections.abc import Callable
from dataclasses import dataclass

import regex


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether `text` has 14 to 19 digits and passes the Luhn check."""
    digits = _digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


@dataclass(frozen=True)
class PiiRule:
    """A regex rule whose leftmost, non-overlapping matches are filtered by `valid`."""

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool


# The lookbehinds don't affect the matches; they avoid retrying at every position of a long run.
RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    ),
    PiiRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    PiiRule("card", r"[0-9](?:[\x20-]?[0-9]++)++", _is_card_number),
    PiiRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def rule_spans(text: str) -> list[dict]:
    """Return the `kind`, `start` and `end` of all valid matches, sorted by start, then by rule."""
    if not any(char in text for char in "@0123456789"):
        return []
    spans = (
        {"kind": rule.kind, "start": match.start(), "end": match.end()}
        for rule in RULES
        for match in regex.finditer(rule.pattern, text)
        if rule.valid(match[0])
    )
    return sorted(spans, key=lambda span: span["start"])

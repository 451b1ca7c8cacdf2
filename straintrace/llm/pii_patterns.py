"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from collections.abc import Callable

import regex

from straintrace.llm.span_tagger import Span


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each kind to its prefilter characters (a match needs at least one), pattern and validator.
# A match can start only at the beginning of a run of its leading characters or at the end of the
# previous match. This gives the same results as trying every position, in linear time on long runs.
_FORMATS: dict[str, tuple[str, regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": ("0123456789", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": ("0123456789", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_FORMATS)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping those that fail validation."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _FORMATS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]

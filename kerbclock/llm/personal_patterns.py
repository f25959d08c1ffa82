"""Regex patterns for structured personal data (PII), and context cues for names and secrets."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "person")


class Span(NamedTuple):
    """A labelled text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


# Maps each kind to (prefilter, pattern, validator). A match counts only if its capture group matched.
# Making the group optional consumes a non-matching run in one step, keeping the scan linear.
_PATTERNS = {
    "email": ("@", r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?", bool),
    "ip": ("[0-9]", r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?", _is_ip_address),
    "card": ("[0-9]", r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+", r"\+([0-9][ ().0-9-]+[0-9])", _is_phone),
}
_DIGIT_OR_AT_SIGN = re.compile("[0-9@]")

# Context cues that capture a secret or name in group 1. Must be valid Python and Java regexes.
CUES = {
    "secret": (
        r"(?:(?i:password|passwd|secret|token|api_?key) ?[=:] ?\"?|\b(?=AKIA[A-Z0-9]{16}\b))"
        r"([A-Za-z0-9_/+-]{8,})"
    ),
    "person": (
        r"\b(?:(?:Dear )?(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?|Dear|[Mm]y name is) "
        r"([A-Z][a-z]+(?: [A-Z][a-z]+)?)\b"
    ),
}


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _PATTERNS.items()
        if re.search(prefilter, text)
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[0])
    ]
    return sort_spans(spans)


def find_cue_spans(text: str) -> Iterator[Span]:
    """Yield a span for every occurrence of a word captured by a cue anywhere in the text."""
    for kind, cue in CUES.items():
        words = {
            word for captured in re.findall(cue, text) for word in captured.split()
        }
        if words:
            token_matches = re.finditer(r"[\w/+-]+", text)
            yield from (
                Span(kind, *match.span())
                for match in token_matches
                if match[0] in words
            )

"""Extraction of PII mentions from one text: rule matches and identifiers that can only be classified by context.

Every regular expression here runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
IDENTIFIER_LENGTHS = range(6, 129)
CONTEXT_CHARS = 80

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches digit groups joined by common separators, or a token containing a digit or "@".
_IDENTIFIER = re.compile(
    r"""(?<![\w.@/+-])(?=[\w.@/+-]*?[0-9@])
        (?: \+?[0-9]++(?:[ ()/.-]{1,2}[0-9]++\b)++ | \w++(?:[.@/+-]\w++)*+ )""",
    re.VERBOSE,
)
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")
_DIGIT_NORMALIZATION_TABLE = str.maketrans(string.digits, "9" * 10)


class Mention(NamedTuple):
    """The span of an identifier, in code points with ``end`` exclusive. ``kind`` is set if a rule matched it."""

    start: int
    end: int
    kind: str | None


def find_rule_mentions(text: str) -> list[Mention]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_mentions = [
        Mention(*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_mentions]


def find_all_mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus every other identifier that does not overlap one."""
    rule_mentions = find_rule_mentions(text)
    covered = bytearray(len(text))
    for start, end, _ in rule_mentions:
        covered[start:end] = b"\1" * (end - start)
    spans = (match.span() for match in _IDENTIFIER.finditer(text))
    uncovered_spans = (
        (start, end)
        for start, end in spans
        if end - start in IDENTIFIER_LENGTHS and not any(covered[start:end])
    )
    return rule_mentions + [Mention(start, end, None) for start, end in uncovered_spans]


def get_value_shape(value: str) -> str:
    """Return a value's shape, keeping punctuation and encoding each alphanumeric run.

    A run of letters becomes ``a``, a run of digits ``d`` plus its length, and a mixed run ``x`` plus its length.
    """

    def encode_run(run: re.Match) -> str:
        return (
            "a"
            if run[0].isalpha()
            else f"{'d' if run[0].isdecimal() else 'x'}{len(run[0])}"
        )

    return _ALPHANUMERIC_RUN.sub(encode_run, value)


def normalize_context(text: str) -> str:
    """Normalize text for use in patterns by lowercasing it and replacing every ASCII digit with 9."""
    return text.lower().translate(_DIGIT_NORMALIZATION_TABLE)


def extract_patterns(text: str, mention: Mention) -> list[str]:
    """Return a mention's lexical patterns. ``<*>`` matches any identifier, ``<shape>`` only those of that shape."""
    left_words = normalize_context(
        text[max(mention.start - CONTEXT_CHARS, 0) : mention.start]
    ).split()
    right_words = normalize_context(
        text[mention.end : mention.end + CONTEXT_CHARS]
    ).split()
    slot = f"<{get_value_shape(text[mention.start : mention.end])}>"
    patterns = [f"{word} {slot}" for word in left_words[-1:]] + [
        f"{slot} {word}" for word in right_words[:1]
    ]
    if left_words and right_words:
        patterns.append(f"{left_words[-1]} <*> {right_words[0]}")
    if len(left_words) > 1:
        patterns.append(f"{left_words[-2]} {left_words[-1]} <*>")
    return patterns


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by scanning outwards from the "@"; a left-to-right search would be quadratic on a long word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Mention(start, domain.end(), "email")
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check for 14 to 19 digits with a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15

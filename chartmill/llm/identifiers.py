"""Detects direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The email and IP suffixes are optional so that an incomplete match is consumed once instead of
# being retried from each of its characters. Matches without the suffix are discarded.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Every identifier contains a match for this pattern, in both Java and Python regex syntax.
PREFILTER_PATTERN = "[0-9@]"

_NON_DIGIT_PATTERN = re.compile("[^0-9]+")
_IP_OCTET_PATTERN = re.compile("0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")


class Identifier(NamedTuple):
    """A match over code points [`start`, `end`). Equivalent formats share a normalised `entity`."""

    kind: str
    start: int
    end: int
    entity: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start, then kind.

    Invalid matches are dropped without retrying their substrings. Different kinds may overlap.
    """
    identifiers = (
        identifier for kind in KINDS for identifier in _find_by_kind(kind, text)
    )
    return sorted(identifiers, key=lambda identifier: identifier.start)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_by_kind(kind: str, text: str) -> Iterator[Identifier]:
    if kind == "email" and "@" not in text:
        return
    for match in PATTERNS[kind].finditer(text):
        if value := _normalize_identifier(kind, match[0]):
            yield Identifier(kind, *match.span(), f"{kind}:{value}")


def _normalize_identifier(kind: str, raw_value: str) -> str | None:
    if kind == "email":
        return raw_value.lower() if "@" in raw_value else None
    if kind == "ip":
        octets = raw_value.split(".")
        is_valid = len(octets) == 4 and all(map(_IP_OCTET_PATTERN.fullmatch, octets))
        return (
            ".".join(octet.lstrip("0") or "0" for octet in octets) if is_valid else None
        )
    digits = _NON_DIGIT_PATTERN.sub("", raw_value)
    if kind == "card":
        return digits if 12 <= len(digits) <= 19 and passes_luhn(digits) else None
    return digits if 9 <= len(digits) <= 15 else None

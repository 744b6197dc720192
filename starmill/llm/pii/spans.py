"""PII patterns: strict patterns whose matches are always accepted, and high-recall candidate generators.

Every search runs in time linear in the length of the text, regardless of its content.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A text range given by code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}(?:[\w-]{{1,63}}+{_DOT}){{1,8}}[^\W\d_]{{2,24}})\b",
    ),
    (
        "email",
        r"(?<![\w.%+-])([\w.%+-]{1,64}+ at (?:[\w-]{1,63}+ dot ){1,8}[a-z]{2,24})\b",
    ),
    ("ip", r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
    ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{20,}+={0,2})"),
    ("secret", r"""[:=] ?["']?([^\s"',;]{8,200})"""),
)
_CANDIDATE_REGEXES = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]
_NUMBER_RE = re.compile(r"[+(]?[0-9]++(?:\)?[./-]?\(?[0-9]++)*+\)?")
_DIGITS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_KINDS_BY_DIGITS = {
    n: [kind for kind, allowed in _DIGITS_BY_KIND.items() if n in allowed]
    for n in range(20)
}
_MAX_GROUPS = 6
_PREFILTER_RE = re.compile(r"[0-9@:=\[(]")


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start, then by kind in ``PII_KINDS`` order, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn check."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of lines that could contain a match. No pattern matches across a newline."""
    start = 0
    for line in text.split("\n"):
        if _PREFILTER_RE.search(line) or " dot " in line:
            yield start, start + len(line)
        start += len(line) + 1


def _find_strict_emails(text: str, start: int, end: int) -> Iterator[Span]:
    # Scan backwards from the @ sign to find the leftmost match without retrying at every position of a long word.
    cursor = start
    for match in _DOMAIN_RE.finditer(text, start, end):
        span_start = cursor + len(
            text[cursor : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if span_start < match.start():
            yield Span("email", span_start, match.end())
        cursor = match.end() if span_start < match.start() else match.start()


def find_strict_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each strict pattern's leftmost matches that pass validation, without retrying parts of invalid matches."""
    yield from _find_strict_emails(text, start, end)
    for match in _IP_RE.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_RE.finditer(text, start, end):
        if 12 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_RE.finditer(text, start, end):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_numeric_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each run of numbers separated by single spaces, once for every kind that allows its digit count."""
    run: list[tuple[int, int]] = []
    cursor = start
    for match in _NUMBER_RE.finditer(text, start, end):
        if match.start() != cursor + 1 or text[cursor] != " ":
            run = []
        run = [*run[1 - _MAX_GROUPS :], (match.start(), len(extract_digits(match[0])))]
        cursor = match.end()
        span_end = cursor - match[0].endswith(")")
        total_digits = 0
        for span_start, digit_count in reversed(run):
            total_digits += digit_count
            span_start += (
                text[span_start] == "(" and ")" not in text[span_start:span_end]
            )
            for kind in _KINDS_BY_DIGITS.get(total_digits, ()):
                yield Span(kind, span_start, span_end)


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the distinct candidate spans in a line. Spans may overlap, and most are not PII."""
    yield from {
        Span(kind, *m.span(1))
        for kind, pattern in _CANDIDATE_REGEXES
        for m in pattern.finditer(text, start, end)
    }
    yield from _find_numeric_candidates(text, start, end)

"""Feature extraction for PII candidates: the value's format, and the surrounding characters and words.

A numeric table can produce more candidates than it has characters, so features are computed in vectorized batches.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence

import numpy as np

from starmill.llm.pii.spans import PII_KINDS, Span

CONTEXT_CHARS = 40
CONTEXT_WORDS = 4
# Cue words that typically precede each PII kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "server", "client", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "security", "taxpayer", "passport"),
    "secret": (
        "password",
        "passwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
# Cue words that typically precede a non-PII number or code.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "ean",
        "sku",
        "ref",
        "patent",
        "timestamp",
        "total",
    ),
    *(
        "version",
        "build",
        "commit",
        "checksum",
        "sha",
        "md",
        "hash",
        "uuid",
        "bestellung",
        "commande",
        "pedido",
    ),
)
UNITS = ("usd", "eur", "dollars", "euros", "bytes", "km", "kg", "ms", "people", "views")

_PUNCTUATION = " -./:(+@[_"
_DATE_RE = re.compile(
    r"(?:19|20)\d\d([./-]?)[01]\d\1[0-3]\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d"
)
_WORD_RE = re.compile(r"[^\W\d_]+")
_NO_CUE_DISTANCE = 9
_CUES_BEFORE = [frozenset(cues) for cues in (*map(CUES.get, PII_KINDS), NON_PII_CUES)]
_CUES_AFTER = [frozenset(UNITS)]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN of at most 40 alphanumeric characters; 1 means valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _character_class(char: str) -> int:
    classes = (
        char in "\n ",
        char in "\"'",
        char in ".,:/-",
        char.isalpha(),
        char.isdigit(),
    )
    return classes.index(True) if any(classes) else -1


def _cue_distances(cue_sets: Sequence[frozenset[str]], words: list[str]) -> list[int]:
    """Return the position of each cue set's first match in the context window, or ``_NO_CUE_DISTANCE`` if none."""
    distances = [_NO_CUE_DISTANCE] * len(cue_sets)
    for position, word in reversed(list(enumerate(words[:CONTEXT_WORDS]))):
        distances = [
            position if word in cues else distance
            for cues, distance in zip(cue_sets, distances, strict=True)
        ]
    return distances


def _left_context_features(before: str) -> list[int]:
    is_assignment = before.rstrip(" \"'").endswith(("=", ":"))
    cue_distances = _cue_distances(_CUES_BEFORE, _WORD_RE.findall(before.lower())[::-1])
    return [
        _character_class(before[-1:]),
        _character_class(before[-2:-1]),
        is_assignment,
        *cue_distances,
    ]


def _right_context_features(after: str) -> list[int]:
    unit_distances = _cue_distances(_CUES_AFTER, _WORD_RE.findall(after.lower()))
    return [_character_class(after[:1]), _character_class(after[1:2]), *unit_distances]


def _featurize_contexts(
    featurize: Callable[[str], list[int]], contexts: list[str]
) -> np.ndarray:
    """Featurize all contexts, computing each distinct one only once because overlapping candidates share them."""
    row_by_context = {
        context: row for row, context in enumerate(dict.fromkeys(contexts))
    }
    return np.array(list(map(featurize, row_by_context)))[
        list(map(row_by_context.get, contexts))
    ]


class _FlatCodePoints:
    """The concatenated code points of non-empty strings. ``owner`` maps each code point to its string's index."""

    def __init__(self, values: Sequence[str]):
        self.codes = np.frombuffer("".join(values).encode("utf-32-le"), "<i4")
        self.lengths = np.array(list(map(len, values)))
        self.starts = self.lengths.cumsum() - self.lengths
        self.owner = np.repeat(np.arange(len(values)), self.lengths)
        self.is_digit = (self.codes >= ord("0")) & (self.codes <= ord("9"))

    def total(self, per_character: np.ndarray) -> np.ndarray:
        """Sum a per-character array within each value."""
        return np.add.reduceat(per_character, self.starts, dtype=np.int64)

    def entropy(self) -> np.ndarray:
        """Return each value's Shannon entropy in bits per character, rounded to be independent of summation order."""
        keys, counts = np.unique(self.owner << 32 | self.codes, return_counts=True)
        probabilities = counts / self.lengths[keys >> 32]
        return np.bincount(keys >> 32, -probabilities * np.log2(probabilities)).round(
            12
        )

    def pass_luhn(self) -> np.ndarray:
        """Return whether each value's digits pass the Luhn check."""
        digits_after = (
            self.total(self.is_digit).cumsum()[self.owner] - self.is_digit.cumsum()
        )
        weighted = (self.codes - ord("0")) * self.is_digit * (1 + digits_after % 2)
        return self.total(weighted - 9 * (weighted > 9)) % 10 == 0

    def digit_groups(self) -> np.ndarray:
        """Return seven feature rows describing the digit runs in each value.

        The rows are the run count; the first, last, minimum and maximum run length; the first digit, or -1 if there
        is none; and whether every run, truncated to its first four digits, is at most 255.
        """
        continues_run = np.append(False, self.is_digit[:-1]) & self.is_digit
        continues_run[self.starts] = False
        run_starts = np.flatnonzero(self.is_digit & ~continues_run)
        run_lengths = (
            np.flatnonzero(self.is_digit & ~np.append(continues_run[1:], False))
            - run_starts
            + 1
        )
        digits = self.codes - ord("0")
        prefixes = np.zeros(len(run_starts), int)
        for pos in range(4):
            prefixes = np.where(
                pos < run_lengths,
                10 * prefixes + digits.take(run_starts + pos, mode="clip"),
                prefixes,
            )
        value_indices, first_runs, run_counts = np.unique(
            self.owner[run_starts], return_index=True, return_counts=True
        )
        run_features = np.repeat(
            [[0], [0], [0], [0], [0], [-1], [1]], len(self.lengths), axis=1
        )
        run_features[:, value_indices] = [
            run_counts,
            run_lengths[first_runs],
            run_lengths[first_runs + run_counts - 1],
            np.minimum.reduceat(run_lengths, first_runs),
            np.maximum.reduceat(run_lengths, first_runs),
            digits[run_starts[first_runs]],
            np.maximum.reduceat(prefixes, first_runs) <= 255,
        ]
        return run_features


def _format_features(kinds: np.ndarray, values: Sequence[str]) -> list[np.ndarray]:
    characters = _FlatCodePoints(values)
    codes = characters.codes
    lengths = characters.lengths
    sum_per_value = characters.total
    digit_counts = sum_per_value(characters.is_digit)
    is_valid_iban = np.zeros(len(values), bool)
    for row in np.flatnonzero(kinds == PII_KINDS.index("iban")):
        is_valid_iban[row] = iban_remainder(values[row].replace(" ", "")) == 1
    return [
        *(kinds == kind for kind in range(len(PII_KINDS))),
        *(sum_per_value(codes == ord(char)) for char in _PUNCTUATION),
        lengths,
        digit_counts,
        digit_counts / lengths,
        sum_per_value(np.strings.isupper(codes.view("<U1"))) / lengths,
        sum_per_value(np.isin(codes, list(string.hexdigits.encode()))) / lengths,
        characters.entropy(),
        *characters.digit_groups(),
        (kinds == PII_KINDS.index("card")) & characters.pass_luhn(),
        is_valid_iban,
        np.array([bool(_DATE_RE.match(value)) for value in values]),
        np.array(["::" in value for value in values]),
    ]


def features(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Build a feature matrix with one row per ``(text, span)`` candidate. Requires at least one candidate."""
    kinds = np.array([PII_KINDS.index(span.kind) for _, span in candidates])
    values = [text[start:end] for text, (_, start, end) in candidates]
    left_contexts = [
        text[max(0, start - CONTEXT_CHARS) : start]
        for text, (_, start, _) in candidates
    ]
    right_contexts = [
        text[end : end + CONTEXT_CHARS] for text, (_, _, end) in candidates
    ]
    char_features, pii_cues, non_pii_cue = np.hsplit(
        _featurize_contexts(_left_context_features, left_contexts),
        [-len(_CUES_BEFORE), -1],
    )
    context_features = [
        char_features,
        pii_cues[np.arange(len(kinds)), kinds],
        non_pii_cue,
        _featurize_contexts(_right_context_features, right_contexts),
    ]
    return np.column_stack([*_format_features(kinds, values), *context_features])

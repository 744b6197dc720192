"""Vectorized word tokenization. Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from starmill.llm.tasks import flatten_bytes

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Fibonacci hashing multiplier (2**64 divided by the golden ratio), which is odd and mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[bytes]:
    """Split a single text into normalized words."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class WordBatch:
    """Tokenized texts with batch-wide word indices; text ``i`` spans ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = flatten_bytes(texts)
        self._data = (
            np.insert(data, byte_offsets, _SPACE)
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
            + b" " * 8
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self._starts, byte_offsets + np.arange(len(byte_offsets))
        )

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the index range ``[start, stop)``."""
        return (
            self._data[self._starts[start] : self._ends[stop - 1]].split()
            if start < stop
            else []
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def within_one_text(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Filter ``starts`` to the n-grams that do not cross a text boundary."""
        return starts[starts + ngram_size <= self.bounds[self.text_of(starts) + 1]]

    @cached_property
    def _hashes(self) -> np.ndarray:
        windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = (self._ends - self._starts).view(np.uint64)
        shift = (8 - np.minimum(lengths, 8)) << 3
        head, tail = (
            windows[i] << shift >> shift
            for i in (self._starts, np.maximum(self._ends - 8, self._starts))
        )
        hashes = (head + lengths) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32 ^ tail) * _HASH_MULTIPLIER
        return hashes ^ hashes >> 29

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the word n-gram starting at each position, including n-grams that cross text boundaries.

        Only a word's length and its first and last eight bytes are hashed, so verify matches against the actual words.
        """
        num_ngrams = max(0, len(self._hashes) - ngram_size + 1)
        ngram_hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes += self._hashes[offset : offset + num_ngrams]
            ngram_hashes *= _HASH_MULTIPLIER
        return ngram_hashes

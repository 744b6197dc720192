"""Encoding of full texts into token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmill.llm.tasks import WordCache, to_binary_array, flatten_bytes

# Token ids are stored in binary columns as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# A tokenizer with these steps lowercases, drops whitespace and never merges a letter with the punctuation after it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
_IS_PUNCTUATION = bytes(chr(byte) in '.,;:!?)"' for byte in range(256))
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_WORDS_PER_CALL = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", t["content"]) and not t["normalized"]
            for t in config["added_tokens"]
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span. Return the words and the word offsets that delimit each text."""
    raw_bytes, bounds = flatten_bytes(texts)
    padded = bytearray(raw_bytes).translate(_WHITESPACE_TO_SPACE) + b"   "
    data = np.frombuffer(padded, np.uint8)
    split_points = data[:-2] == ord(" ")
    punct_positions = np.flatnonzero(
        np.frombuffer(padded.translate(_IS_PUNCTUATION), bool)
    )
    split_points[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    split_points[bounds] = True
    split_points = np.flatnonzero(split_points)
    # Lowercase each word's first letter, unless a combining accent may follow that composes with only one of its cases.
    word_starts = split_points + (data[split_points] == ord(" "))
    upper_positions = word_starts[data[word_starts] - ord("A") < 26]
    data[upper_positions[data[upper_positions + 1] < 128]] += ord("a") - ord("A")
    return to_binary_array(data, split_points), np.searchsorted(split_points, bounds)


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer encodes words independently, results are cached per word to avoid re-encoding repeated words.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        use_word_cache = _encodes_word_by_word(self._tokenizer)
        self._word_ids = (
            WordCache(self._encode_words, pa.large_binary()) if use_word_cache else None
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in batches, using "0" as the separator because a digit is always its own token."""
        (sep_id,) = self._ids(b"0")
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids(b"0".join([*map(bytes.lstrip, batch, repeat(b" ")), b""]))
            ends = (
                np.flatnonzero(ids == sep_id)[
                    np.cumsum([word.count(b"0") + 1 for word in batch]) - 1
                ]
                * ids.itemsize
            )
            data, starts = ids.tobytes(), [0, *(ends[:-1] + ids.itemsize).tolist()]
            yield from [
                data[start:end]
                for start, end in zip(starts, ends.tolist(), strict=True)
            ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, appending ``end_id`` to each.

        Return the concatenated ids in the smallest suitable dtype, and the offsets that delimit each text.
        """
        if self._word_ids:
            words, text_bounds = _split_into_words(texts)
            data, word_bounds = flatten_bytes(self._word_ids(words))
            bounds = word_bounds[text_bounds]
        else:
            encoded_texts = [
                self._ids(text).tobytes()
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            data, bounds = flatten_bytes(pa.array(encoded_texts, pa.large_binary()))
        ids = data.view(self._id_type).astype(
            np.promote_types(self._id_type, np.min_scalar_type(end_id)), copy=False
        )
        bounds = bounds // self._id_type.itemsize
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a tokenizer file, cached per Python worker."""
    return Encoder(path)

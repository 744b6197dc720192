"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recurrence then tracks just two values
per position: the score of the best segmentation up to that position, and its token count.

The counts match those of a ``tokenizers`` Unigram model. Scores are summed left to right in double precision, and
ties are broken in favour of the longest last piece. An out-of-vocabulary character scores 10 less than the
lowest-scoring piece. With byte fallback it counts as one token per UTF-8 byte; otherwise consecutive
out-of-vocabulary characters count as one unknown token.

A ``tokenizers`` file splits text into words with its own normalizer and pre-tokenizer. A SentencePiece model applies
its own normalization, and the text is then split only at boundaries no token can span. Added tokens are not matched.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from starmill.llm.tasks import Columns, WordCache, select_id_and_text, apply_text_udf

# Splits each text into a list of words.
Splitter = Callable[[pa.Array], pa.ListArray]

WORD_BOUNDARY_MARKER = "\u2581"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens for a vocabulary of pieces and their scores."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, True))
        self._pieces.make_automaton()
        self._word_counts = WordCache(
            lambda words: map(self.count_word, words), pa.int64()
        )

    def _with_unknowns(self, word: str):
        """Yield piece matches, adding one for each out-of-vocabulary character after the matches that end on it."""
        matches = self._pieces.iter(word)
        match = next(matches, None)
        for index, character in enumerate(word):
            while match and match[0] == index:
                yield match
                match = next(matches, None)
            if character not in self._alphabet:
                yield index, (1, self._unknown_score, False)

    def count_word(self, word: str) -> int:
        """Return the number of tokens in the best segmentation of ``word``."""
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        unknown_end = -1
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties as the tokenizer does.
        matches = (
            self._pieces.iter(word)
            if self._alphabet.issuperset(word)
            else self._with_unknowns(word)
        )
        for last_index, (length, score, in_vocab) in matches:
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if in_vocab:
                    token_counts[end] = token_counts[end - length] + 1
                elif self._byte_fallback:
                    token_counts[end] = token_counts[last_index] + len(
                        word[last_index].encode()
                    )
                else:
                    token_counts[end], unknown_end = (
                        token_counts[last_index] + (unknown_end != last_index),
                        end,
                    )
        return token_counts[-1]

    def count(self, words: pa.ListArray) -> np.ndarray:
        """Return the number of tokens in each list of words."""
        prefix_sums = np.concatenate(
            [[0], self._word_counts(words.flatten()).to_numpy().cumsum()]
        )
        return np.diff(prefix_sums[words.offsets.to_numpy()])


def read_vocabulary(path: str) -> tuple[dict[str, float], bool]:
    """Return the scores of the pieces that can match text, and whether the model uses byte fallback.

    ``path`` is a SentencePiece model, or the JSON file of a ``tokenizers`` Unigram model.
    """
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, which has no piece scores"
            )
        pieces = (
            entry
            for index, entry in enumerate(model["vocab"])
            if index != model["unk_id"]
        )
        return dict(pieces), model.get("byte_fallback", False)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        index for index in ids if not any(check(index) for check in reserved_checks)
    ]
    return {
        model.id_to_piece(index): model.get_score(index) for index in normal_ids
    }, any(map(model.is_byte, ids))


def make_tokenizer_splitter(tokenizer: Tokenizer) -> Splitter:
    """Build a splitter that applies the tokenizer's normalizer and pre-tokenizer."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def split_words(text: str) -> list[str]:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    return lambda texts: pa.array(
        list(map(split_words, texts.to_pylist())), pa.list_(pa.string())
    )


def make_sentencepiece_splitter(
    normalize: Callable[[str], str], pieces: Collection[str]
) -> Splitter:
    """Build a splitter that normalizes texts and splits them before each run of word boundary markers.

    Texts are left unsplit if a token could span such a boundary.
    """
    spans_words = WORD_BOUNDARY_MARKER not in pieces or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) or " " in piece
        for piece in pieces
    )

    def split(texts: pa.Array) -> pa.ListArray:
        normalized = map(normalize, texts.to_pylist())
        if spans_words:
            return pa.array([[text] for text in normalized], pa.list_(pa.string()))
        # Normalization replaced every space with a marker, so a space is safe to use as the delimiter.
        delimited = [
            text.replace(WORD_BOUNDARY_MARKER, f" {WORD_BOUNDARY_MARKER}").replace(
                f"{WORD_BOUNDARY_MARKER} ", WORD_BOUNDARY_MARKER
            )
            for text in normalized
        ]
        return pc.split_pattern(pa.array(delimited, pa.string()), " ")

    return split


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> tuple[Splitter, UnigramCounter]:
    scores, byte_fallback = read_vocabulary(path)
    if path.endswith(".json"):
        split = make_tokenizer_splitter(Tokenizer.from_file(path))
    else:
        split = make_sentencepiece_splitter(
            sentencepiece.SentencePieceProcessor(model_file=path).normalize, scores
        )
    return split, UnigramCounter(scores, byte_fallback)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``n_bytes`` for each document's full text, without a shuffle.

    A null or empty text has no tokens. Duplicate rows are counted separately; rows with a null id are dropped.
    """

    def count_batch(texts: pa.Array) -> Columns:
        split, counter = _load_tokenizer(tokenizer_path)
        return {"n_tokens": counter.count(split(texts))}

    n_tokens = apply_text_udf(docs.sparkSession, count_batch, "n_tokens long")[
        "n_tokens"
    ]
    n_bytes = octet_length("text").cast("long")
    return select_id_and_text(docs).select(
        "doc_id", n_tokens.alias("n_tokens"), n_bytes.alias("n_bytes")
    )

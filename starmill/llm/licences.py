"""Detect licence texts and notices in documents, tolerating filled-in names and edited sentences.

A single generalised suffix automaton is built from the words of all templates. Streaming a document through it gives
the longest template match at each word. Long matches that occur in the same order in the document and a template
are chained, and a chain with sufficient template coverage identifies the licence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.llm.licence_texts import PHRASES, TEMPLATES
from starmill.llm.suffix_automaton import ROOT, SuffixAutomaton
from starmill.llm.tasks import Columns, select_id_and_text, apply_text_udf
from starmill.llm.words import WordBatch, split_words

LabelledTexts = Sequence[tuple[str, str]]

# Lengths and gaps are measured in words. Short templates, up to about a sentence, must match in full.
MIN_MATCH = 3
MAX_GAP = 20
SHORT_TEMPLATE_WORDS = 12
MIN_COVERAGE = 0.8
_SEED_BITS = 20

_RESULT_SCHEMA = """n_words long, phrases array<struct<label: string, start: long>>, spans array<struct<
    label: string, start: long, end: long, template_start: long, template_end: long, coverage: double>>"""


class MatchChain(NamedTuple):
    """A chain of matches in the same order in a document and a template, with the number of words covered."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def chain_matches(matches: Sequence[MatchChain]) -> list[MatchChain]:
    """Return the best chain ending at each match. ``matches`` must belong to one template and be sorted by ``end``."""
    chains: list[MatchChain] = []
    for match in matches:
        best = match
        for prev in reversed(chains):
            if match.start - prev.end > MAX_GAP:
                break
            gain = min(
                match.covered,
                match.end - prev.end,
                match.template_end - prev.template_end,
            )
            can_extend = (
                gain > 0 and match.template_start - prev.template_end <= MAX_GAP
            )
            if can_extend and prev.covered + gain > best.covered:
                best = prev._replace(
                    end=match.end,
                    template_end=match.template_end,
                    covered=prev.covered + gain,
                )
        chains.append(best)
    return chains


class LicenceScanner:
    """Matches texts against licence phrases and templates using a suffix automaton."""

    def __init__(
        self, phrases: LabelledTexts, templates: LabelledTexts, min_coverage: float
    ):
        self._labels, texts = zip(*phrases, *templates, strict=True)
        sequences = [split_words(text) for text in texts]
        self._lengths = [len(words) for words in sequences]
        if not all(self._lengths):
            raise ValueError("every phrase and template needs a word")
        self._phrase_count = len(phrases)
        self._min_coverage = min_coverage
        self._shortest = min(MIN_MATCH, *self._lengths)
        self._automaton = SuffixAutomaton(sequences)
        self._seeds = np.zeros(1 << _SEED_BITS, bool)
        self._seeds[self._seed_slots(WordBatch(pa.array(texts)))] = True

    def _seed_slots(self, words: WordBatch) -> np.ndarray:
        return (words.gram_hashes(self._shortest) >> 64 - _SEED_BITS).view(np.int64)

    def _stretches(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, stop) for every candidate range that could contain a long enough match."""
        seeds = words.within_one_text(
            np.flatnonzero(self._seeds[self._seed_slots(words)]), self._shortest
        )
        run_starts = seeds[np.diff(seeds, prepend=-2) != 1]
        run_ends = seeds[np.diff(seeds, append=-2) != 1]
        for first, last in zip(run_starts.tolist(), run_ends.tolist(), strict=True):
            for text_idx in range(words.text_of(first), words.text_of(last) + 1):
                yield text_idx, max(first, words.bounds[text_idx]), min(
                    last + self._shortest, words.bounds[text_idx + 1]
                )

    def _stream(
        self,
        words: list[bytes],
        start: int,
        phrase_hits: list,
        matches: dict[int, list[MatchChain]],
    ) -> None:
        """Append the phrase hits and maximal matches in ``words``, which begin at word offset ``start`` of the text."""
        match_stats = chain(self._automaton.matching_statistics(words), [(ROOT, 0)])
        for end, ((state, longest), (_, next_longest)) in enumerate(
            pairwise(match_stats), start + 1
        ):
            for (template_idx, stop), length in self._automaton.occurrences(
                state, longest, self._shortest
            ).items():
                if (
                    template_idx < self._phrase_count
                    and length == self._lengths[template_idx]
                ):
                    phrase_hits.append((self._labels[template_idx], end - length))
                if next_longest <= longest or stop == self._lengths[template_idx]:
                    matches[template_idx].append(
                        MatchChain(end - length, end, stop - length, stop, length)
                    )

    def _spans(self, matches: dict[int, list[MatchChain]], n_words: int) -> list[tuple]:
        """Return spans of chains with enough coverage, resolving overlaps by highest covered minus missing words."""
        candidates = []
        for template_idx, template_matches in matches.items():
            length = self._lengths[template_idx]
            min_covered = (
                length
                if length <= SHORT_TEMPLATE_WORDS
                else self._min_coverage * length
            )
            candidates += [
                (length - 2 * c.covered, template_idx, c)
                for c in chain_matches(template_matches)
                if c.covered >= min_covered
            ]
        spans, is_assigned = [], np.zeros(n_words, bool)
        for _, template_idx, best in sorted(candidates):
            if not is_assigned[best.start : best.end].any():
                is_assigned[best.start : best.end] = True
                spans.append(
                    (
                        self._labels[template_idx],
                        *best[:-1],
                        best.covered / self._lengths[template_idx],
                    )
                )
        return sorted(spans, key=lambda span: span[1])

    def scan(self, texts: pa.Array) -> Columns:
        """Return ``n_words``, ``phrases`` and ``spans`` for each text."""
        words = WordBatch(texts)
        word_counts = np.diff(words.bounds)
        phrase_hits: list[list] = [[] for _ in word_counts]
        matches: dict[int, dict[int, list[MatchChain]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for text_idx, start, stop in self._stretches(words):
            self._stream(
                words.between(start, stop),
                int(start - words.bounds[text_idx]),
                phrase_hits[text_idx],
                matches[text_idx],
            )
        spans = [
            self._spans(matches[i], n_words) if i in matches else []
            for i, n_words in enumerate(word_counts)
        ]
        return {"n_words": word_counts, "phrases": phrase_hits, "spans": spans}


@lru_cache(maxsize=1)
def _load_scanner(
    phrases: LabelledTexts, templates: LabelledTexts, min_coverage: float
) -> LicenceScanner:
    return LicenceScanner(phrases, templates, min_coverage)


def scan_licences(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full text without a shuffle, returning ``doc_id``, ``n_words``, ``phrases`` and ``spans``.

    ``phrases`` lists the ``label`` and ``start`` of every contiguous phrase match. ``spans`` lists the detected
    licences: ``label``, the word ranges in the text and the template (zero-based, end exclusive), and the
    template ``coverage``. Ties between templates go to the one listed first.
    Null or empty text gives zero words and empty arrays. Duplicate rows are kept; rows with a null id are dropped.
    """
    scanner_args = tuple(phrases), tuple(templates), min_coverage
    scan_result = apply_text_udf(
        docs.sparkSession,
        lambda texts: _load_scanner(*scanner_args).scan(texts),
        _RESULT_SCHEMA,
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", scan_result.alias("found"))
        .select("doc_id", "found.*")
    )

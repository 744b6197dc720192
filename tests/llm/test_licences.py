"""Tests for matching statistics, checked against brute force, and for licence detection in modified notices."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.licence_texts import PHRASES, TEMPLATES
from starmill.llm.licences import MIN_COVERAGE, LicenceScanner, scan_licences
from starmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_stored_rows,
    split_words,
)

SCANNER = LicenceScanner(PHRASES, TEMPLATES, MIN_COVERAGE)
FULL_TEXT = dict(reversed(TEMPLATES))


def scan_spans(text):
    return SCANNER.scan(pa.array([text]))["spans"][0]


def expected_phrase_positions(text):
    words = split_words(text)
    phrases = [(label, split_words(phrase)) for label, phrase in PHRASES]
    return [
        (label, start)
        for start in range(len(words))
        for label, phrase_words in phrases
        if words[start : start + len(phrase_words)] == phrase_words
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_return_longest_suffix_and_occurrences(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected_matches = {
            (sequence_index, stop): size
            for sequence_index, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
            for size in range(1, min(stop, end) + 1)
            if sequence[stop - size : stop] == text[end - size : end]
        }
        assert length == max(expected_matches.values(), default=0)
        assert automaton.occurrences(state, length, 1) == expected_matches


@pytest.mark.parametrize(
    ("label", "text"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_distinguishes_each_template_from_similar_licences(label, text):
    num_words = len(split_words(text))
    assert scan_spans(f"one two {text} three") == [
        (label, 2, 2 + num_words, 0, num_words, 1.0)
    ]


def test_match_chaining_tolerates_modified_words():
    # The company name is fictional.
    modified_text = (
        FULL_TEXT["bsd-3-clause"]
        .replace("the copyright holder", "Example Widgets Ltd")
        .replace("\n", "\n * ")
    )
    ((label, start, end, _, _, coverage),) = scan_spans(
        modified_text.replace("met:", "met: 1.")
    )
    assert (label, start, end) == (
        "bsd-3-clause",
        0,
        len(split_words(modified_text)) + 1,
    ) and 0.9 < coverage < 1


def test_fragments_and_unknown_versions_do_not_match():
    words = split_words(FULL_TEXT["mit"])
    reordered_text = " ".join(
        word for start in range(len(words), -1, -5) for word in words[start : start + 5]
    )
    for text in (
        " ".join(words[:30]),
        reordered_text,
        "GNU General Public License, version 1",
    ):
        assert scan_spans(text) == []


def test_finds_all_phrase_occurrences_in_edge_case_rows(spark):
    rng = Random(5)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "sa",
        "under the",
        "MIT license",
        "Apache License",
        "Version 2",
        "é",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 100_000)} cc by nc",
        "under the",
        "mit license",
        FULL_TEXT["apache-2"],
    ]
    texts += [" ".join(rng.choices(fragments, k=30)) for _ in range(100)]
    results = collect_by_id(
        scan_licences(documents(spark, [*enumerate(texts), (None, "cc by nc")]))
    )
    for doc_id, text in enumerate(texts):
        assert (results[doc_id].n_words, results[doc_id].phrases) == (
            len(split_words(text)),
            expected_phrase_positions(text),
        )
    assert scan_licences(documents(spark, [(1, "a")] * 2)).count() == 2
    assert scan_licences(documents(spark, [])).collect() == []


def test_licence_report_includes_phrase_matches_and_labels(spark, sample):
    report = collect_by_id(queries.licence_report(spark, sample))
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        matches, row = expected_phrase_positions(text), report[doc_id]
        starts = [start for _, start in matches]
        labels = sorted({label for label, _ in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(split_words(text)),
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert any("gpl-3" in row.labels for row in report.values())

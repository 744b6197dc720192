"""Tests for strict PII patterns, the boosted-tree detector and redaction. All PII in this file is synthetic."""

from __future__ import annotations

import re
import time
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.boosting import BoostedTrees
from starmill.llm.pii.detector import calibrate, default_detector
from starmill.llm.pii.examples import generate_synthetic_examples
from starmill.llm.pii.features import features
from starmill.llm.pii.redaction import find_pii_spans, redact, redact_pii_spans
from starmill.llm.pii.spans import Span, find_candidate_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, read_stored_rows
from tests.support import collect_sorted_rows


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    weighted = (
        digit * (1 + index % 2) for index, digit in enumerate(digits(text)[::-1])
    )
    return (
        12 <= len(digits(text)) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def expected_matches(text):
    matches = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def detect_and_redact(text):
    return redact(text, *default_detector().detect([text]))


TEXT_FRAGMENTS = [
    *"a@@..-+ (\né_%",
    "b.c",
    "1.2",
    "0255",
    "256",
    "4111 1111",
    "11111111",
    "+49",
    "000000",
    "😀",
]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_are_leftmost_valid_matches(text):
    (detected,) = default_detector().detect([text])
    assert [
        span for span, score in detected.items() if score is None
    ] == expected_matches(text)


def test_card_features_match_hand_computed_values():
    (row,) = features(
        [("order by visa: 4111 1111 1111 1111, 5 usd", Span("card", 15, 34))]
    ).tolist()
    entropy = -sum(count / 19 * np.log2(count / 19) for count in (1, 3, 15))
    kind_one_hot = [0, 0, 1, 0, 0, 0, 0]
    punctuation_counts = [3, *[0] * 9]
    shape = [19, 16, 16 / 19, 0, 16 / 19, entropy]
    groups = [4, 4, 4, 4, 4, 4, 0]
    checks = [1, 0, 0, 0]
    left_context = [0, 2, 1, 0, 2]
    right_context = [2, 0, 0]
    assert row == pytest.approx(
        kind_one_hot
        + punctuation_counts
        + shape
        + groups
        + checks
        + left_context
        + right_context
    )


def test_features_are_independent_of_batching():
    texts = [text for text, _ in generate_synthetic_examples(100, seed=4)] + [
        "é😀@b.org 1 22 333 4444 55555 0255"
    ]
    candidates = [
        (text, span)
        for text in texts
        for span in find_candidate_spans(text, 0, len(text))
    ]
    assert np.array_equal(
        features(candidates),
        np.vstack([features([candidate]) for candidate in candidates]),
    )


def test_candidate_spans_are_generated_lazily():
    text = "123 " * 500_000
    tracemalloc.start()
    next(iter(find_candidate_spans(text, 0, len(text))))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)


def test_boosted_trees_learn_feature_interaction():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)
    model = BoostedTrees.fit(rows[:2000], labels[:2000], count=20, depth=3)
    assert np.mean((model.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.96


def test_calibrated_threshold_separates_classes():
    assert (
        0.7
        < calibrate(
            np.array([0.1, 0.7, 0.9, 0.95]), np.array([False, False, True, True])
        )
        < 0.9
    )
    assert calibrate(np.array([]), np.array([], bool)) == 0.5


def test_recall_and_precision_on_held_out_examples():
    texts, ground_truth = zip(*generate_synthetic_examples(800, seed=9), strict=True)
    pairs = list(zip(ground_truth, default_detector().detect(texts), strict=True))

    def is_covered(span, others):
        return any(
            other.start <= span.start and span.end <= other.end for other in others
        )

    assert (
        np.mean(
            [
                is_covered(span, detected)
                for expected, detected in pairs
                for span in expected
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                is_covered(span, expected)
                for expected, detected in pairs
                for span in detected
                if detected[span]
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Call me on (212) 555-0188 tomorrow.", "Call me on <PHONE> tomorrow."),
        ("write to jane [at] example [dot] com", "write to <EMAIL>"),
        ("Demandez à hélène@example.org merci", "Demandez à <EMAIL> merci"),
        ("My SSN is 078-05-1120.", "My SSN is <NATIONAL_ID>."),
        ('token = "9fceb02d0ae598e95dc970b74767f19372d61af8"', 'token = "<SECRET>"'),
        ("pay to DE89 3704 0044 0532 0130 00 soon", "pay to <IBAN> soon"),
        ("from 192.0.2.173 4111111111111111 again", "from <IP> <CARD> again"),
        ("commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixes it", None),
        ("Released 2021-03-04 in version 10.2.3, order 1234567890.", None),
        (
            "The key: understanding why pi is 3.14159265358, see ISBN 978-3-16-148410-0",
            None,
        ),
    ],
)
def test_redaction_depends_on_format_and_context(text, wanted):
    assert detect_and_redact(text) == (wanted or text)


@pytest.mark.parametrize("unit", ["a", "7", "a.", "+1", "@", "1.", ":", "a@b"])
def test_repetitive_input_avoids_catastrophic_backtracking(unit):
    default_detector()
    start_time = time.process_time()
    detect_and_redact(unit * 100_000 + " 1")
    assert time.process_time() - start_time < 20


def test_redaction_preserves_edge_case_texts(spark):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(50, "😀 a@b.org")] * 2, (None, "no id")]
    )
    spans = {
        (row.doc_id, *span)
        for row in find_pii_spans(docs).collect()
        for span in row.spans
    }
    assert spans == {(50, "email", 2, 9, True, None)}
    expected_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(50, "😀 <EMAIL>")] * 2]
    )
    assert collect_sorted_rows(redact_pii_spans(docs)) == collect_sorted_rows(
        expected_df
    )
    assert find_pii_spans(documents(spark, [])).collect() == []


def test_pii_report_includes_strict_and_model_detected_spans(spark, sample):
    report = collect_by_id(queries.personal_data_report(spark, sample))
    extra_span_count = 0
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        strict_spans = [":".join(map(str, span)) for span in expected_matches(text)]
        counts = [sum(span.startswith(kind) for span in strict_spans) for kind in RULES]
        assert report[doc_id][1:6] == (
            *counts,
            sha256(",".join(strict_spans).encode()).hexdigest(),
        )
        spans = report[doc_id].spans.split(",")
        assert [span for span in spans if span in strict_spans] == strict_spans
        extra_span_count += len(set(spans) - {"", *strict_spans})
    assert extra_span_count

"""Classify candidate spans as PII using boosted trees and one calibrated threshold per kind."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, islice

import numpy as np

from starmill.llm.boosting import BoostedTrees
from starmill.llm.pii.examples import Example, generate_synthetic_examples
from starmill.llm.pii.features import features
from starmill.llm.pii.spans import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    sort_spans,
    find_strict_spans,
    find_candidate_lines,
)

MAX_EXAMPLES = 6000
# Weight of recall relative to precision (beta) in the F-beta score that the thresholds maximise.
RECALL_WEIGHT = 1.5
_CANDIDATE_BATCH_SIZE = 8192


def calibrate(
    scores: np.ndarray, labels: np.ndarray, recall_weight: float = RECALL_WEIGHT
) -> float:
    """Return the median of the thresholds with a near-optimal F-beta score, so no single example determines it."""
    thresholds = np.linspace(0.01, 0.99, 99)
    predicted = scores >= thresholds[:, None]
    f_scores = (predicted & labels).sum(axis=1) / np.maximum(
        recall_weight**2 * labels.sum() + predicted.sum(axis=1), 1
    )
    return float(
        np.quantile(thresholds[f_scores >= 0.99 * f_scores.max()], 0.5, method="lower")
    )


def _build_training_set(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and kind of every candidate in the examples."""
    samples = [
        ((text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for line in find_candidate_lines(text)
        for span in sort_spans(find_candidate_spans(text, *line))
    ]
    if not samples:
        raise ValueError("too few examples hold a candidate")
    candidates, labels, kinds = zip(*samples, strict=True)
    return features(candidates), np.array(labels), np.array(kinds)


def _exclude_contained_spans(
    candidates: Iterable[Span], strict_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield the candidates not contained in any strict span. ``strict_spans`` must be sorted by start."""
    starts = [span.start for span in strict_spans]
    max_ends = [0, *accumulate((span.end for span in strict_spans), max)]
    return (
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.start + 1)] < span.end
    )


@dataclass
class PiiDetector:
    """A boosted-tree classifier for candidate spans, with a score threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(
        cls, examples: Iterable[Example], max_examples: int = MAX_EXAMPLES
    ) -> PiiDetector:
        """Fit the trees on two thirds of at most ``max_examples`` labelled texts, and calibrate on the rest."""
        examples = list(islice(examples, max_examples))
        trees = BoostedTrees.fit(
            *_build_training_set(examples[0::3] + examples[1::3])[:2]
        )
        holdout_features, labels, kinds = _build_training_set(examples[2::3])
        scores = trees.predict(holdout_features)
        return cls(
            trees,
            {
                kind: calibrate(scores[kinds == kind], labels[kinds == kind])
                for kind in PII_KINDS
            },
        )

    def detect(self, texts: Sequence[str]) -> list[dict[Span, float | None]]:
        """Return each text's sorted PII spans mapped to their scores, or to ``None`` for strict matches.

        Overlaps between accepted candidates are resolved by highest score, then longest span, then earliest start.
        """
        detections: list[dict[Span, float | None]] = [{} for _ in texts]

        def scan_texts() -> Iterable[tuple[int, Span]]:
            for index, text in enumerate(texts):
                for line in find_candidate_lines(text):
                    strict_spans = sort_spans(find_strict_spans(text, *line))
                    detections[index].update(dict.fromkeys(strict_spans))
                    yield from (
                        (index, span)
                        for span in _exclude_contained_spans(
                            find_candidate_spans(text, *line), strict_spans
                        )
                    )

        accepted, candidates = [], scan_texts()
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            scores = self.trees.predict(
                features([(texts[index], span) for index, span in batch])
            )
            for (index, span), score in zip(batch, scores.tolist(), strict=True):
                if score >= self.thresholds[span.kind]:
                    accepted.append(
                        (-score, span.start - span.end, span.start, span, index)
                    )

        covered = {
            index: np.zeros(len(texts[index]), bool)
            for index in {entry[-1] for entry in accepted}
        }
        for neg_score, _, _, span, index in sorted(accepted):
            if not covered[index][span.start : span.end].any():
                covered[index][span.start : span.end] = True
                detections[index][span] = -neg_score
        return [
            {span: scores[span] for span in sort_spans(scores)} for scores in detections
        ]


@cache
def default_detector() -> PiiDetector:
    """Return a detector trained deterministically on synthetic sentences."""
    return PiiDetector.train(generate_synthetic_examples(MAX_EXAMPLES))

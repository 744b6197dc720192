"""Detect or redact PII in a corpus in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starmill.llm.pii.detector import PiiDetector, default_detector
from starmill.llm.pii.spans import Span
from starmill.llm.tasks import (
    Columns,
    select_id_and_text,
    drop_null_ids,
    apply_text_udf,
)

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, strict: boolean, score: double>>"


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in ``text`` with a tag such as ``<EMAIL>``.

    ``spans`` must be sorted by start. Overlapping spans are merged under the first span's tag.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_pii_spans(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each document's full text, ordered by start and then by kind.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. It is either a ``strict`` match, which
    is always accepted, or a candidate whose ``score`` meets its kind's threshold. Spans may overlap. A null or empty
    text has no spans. Duplicate rows are each searched; rows with a null id are dropped.
    """
    detector = detector or default_detector()

    def detect_batch(texts: pa.Array) -> Columns:
        detections = detector.detect(texts.to_pylist())
        return {
            "spans": [
                [(*span, score is None, score) for span, score in spans.items()]
                for spans in detections
            ]
        }

    return select_id_and_text(docs).select(
        "doc_id",
        apply_text_udf(docs.sparkSession, detect_batch, _SPANS_SCHEMA)["spans"].alias(
            "spans"
        ),
    )


def redact_pii_spans(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Replace the spans that ``find_pii_spans`` detects with tags.

    Texts without PII, null texts and all other columns are unchanged.
    """
    detector = detector or default_detector()

    def redact_batch(texts: pa.Array) -> Columns:
        texts = texts.to_pylist()
        pairs = zip(texts, detector.detect(texts), strict=True)
        return {
            "redacted": [
                redact(text, spans) if spans else None for text, spans in pairs
            ]
        }

    redacted = apply_text_udf(docs.sparkSession, redact_batch, "redacted string")[
        "redacted"
    ]
    return drop_null_ids(docs).withColumn("text", coalesce(redacted, "text"))

"""Reassemble web archive (WARC) records into transactions, with one nested row per capture.

Crawlers differ in which direction ``WARC-Concurrent-To`` points and may split a transaction across files. Records
are therefore joined on their ids in both directions, without relying on record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    sort_array,
    struct,
    when,
)

from starmill.operators.joins import balanced_join, lookup
from starmill.storage.scratch import materialize

CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
_CONTENT_COLUMNS = (
    "record_type",
    "refers_to",
    "start_line",
    "fields",
    "payload",
    "payload_bytes",
    "payload_digest",
    "intact",
)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Resolve ``capture_id`` for each record linked to a capture record, directly or through one other record."""
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "record_id"))

    def propagate_ids(capture_ids: DataFrame) -> DataFrame:
        joined = balanced_join(links, capture_ids.toDF("other", "capture_id"), "other")
        return joined.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))

    direct_ids = materialize(
        propagate_ids(
            records.filter(col("record_type").isin(*CAPTURE_RECORD_TYPES)).select(
                "record_id", "record_id"
            )
        )
    )
    combined_ids = direct_ids.join(
        propagate_ids(direct_ids).toDF("record_id", "indirect"), "record_id", "full"
    )
    return combined_ids.select(
        "record_id", coalesce("capture_id", "indirect").alias("capture_id")
    )


def _collect_records_of_type(record_type: str, *columns: str) -> Column:
    return sort_array(
        collect_list(
            when(col("record_type") == record_type, struct("record_id", *columns))
        )
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the capture that each revisit refers to. Only revisit rows are looked up."""
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    details = struct(
        "capture_id",
        "url",
        "date",
        "response.payload_bytes",
        "response.payload_digest",
        "metadata",
    )
    originals = captures.filter(~is_revisit).select(
        col("capture_id").alias("refers_to"), details.alias("original")
    )
    revisits = captures.filter(is_revisit).withColumn(
        "refers_to", col("response.refers_to")
    )
    resolved = lookup(revisits, {"refers_to": originals}).drop("refers_to")
    return captures.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record in the output of ``warc.read_records``.

    Each row has ``capture_id``, ``url``, ``date``, ``response``, the arrays ``requests`` and ``metadata`` sorted by
    record id and, for revisits, ``original`` (null if missing from the input). A record linked to several captures
    is assigned to the one with the smallest id. An unlinked record gets its own row with a null ``response``.
    Records are deduplicated, and those with a null id or any other record type are dropped.
    """
    valid_records = records.filter(
        col("record_id").isNotNull()
        & col("record_type").isin(*CAPTURE_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    )
    materialized = materialize(
        valid_records.select(
            "record_id", "url", "date", "concurrent_to", *_CONTENT_COLUMNS
        )
    )
    deduplicated = materialized.drop("concurrent_to").dropDuplicates(
        ["record_id", "record_type"]
    )
    is_capture = col("record_type").isin(*CAPTURE_RECORD_TYPES)

    capture_records = deduplicated.filter(is_capture).select(
        col("record_id").alias("capture_id"),
        "url",
        "date",
        struct(*_CONTENT_COLUMNS).alias("response"),
    )
    auxiliary_records = (
        deduplicated.filter(~is_capture)
        .join(_resolve_capture_ids(materialized), "record_id", "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.min("url").alias("asked_url"),
            F.min("date").alias("asked_at"),
            _collect_records_of_type(
                "request", "start_line", "fields", "payload"
            ).alias("requests"),
            _collect_records_of_type("metadata", "fields", "payload").alias("metadata"),
        )
    )
    captures = capture_records.join(auxiliary_records, "capture_id", "full").select(
        "capture_id",
        coalesce("url", "asked_url").alias("url"),
        coalesce("date", "asked_at").try_cast("timestamp").alias("date"),
        "response",
        *(coalesce(name, array()).alias(name) for name in ("requests", "metadata")),
    )
    return _resolve_revisits(materialize(captures))


def get_metadata_field(metadata_col: str, name: str) -> Column:
    """Return the first value of the field ``name`` in a column of metadata records, or null if it is missing."""
    return get(
        F.filter(
            flatten(f"{metadata_col}.fields"), lambda field: field["name"] == name
        ),
        0,
    )["value"]

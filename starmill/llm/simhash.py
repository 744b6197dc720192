"""Near-duplicate document detection using SimHash (Charikar, STOC 2002).

The search shuffles only fingerprints. They are deduplicated first, so documents that share one add a single row.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from starmill.llm.anchors import BUCKET_SIZE, choose_code, cluster_fingerprints
from starmill.llm.tasks import (
    Columns,
    select_id_and_text,
    drop_null_ids,
    apply_text_udf,
)
from starmill.operators.joins import lookup
from starmill.storage.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 65535


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    def hash_texts(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return apply_text_udf(docs.sparkSession, hash_texts, "fingerprint long")[
        "fingerprint"
    ].alias("fingerprint")


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id`` and the SimHash ``fingerprint`` of its full text.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    A null text or one with no words has fingerprint 0. A tie in the majority vote leaves the bit unset.
    """
    return select_id_and_text(docs).select(
        "doc_id", _fingerprint_column(docs, shingle_words)
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its cluster's ``leader``: the smallest ``doc_id`` and its fingerprint."""
    distinct, count = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = cluster_fingerprints(
        distinct, max_distance, choose_code(max_distance, count), bucket_size
    )
    doc_key = struct("doc_id", "fingerprint")
    leaders = (
        components.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min(doc_key).alias("smallest"))
    )
    assignments = distinct.join(
        lookup(components, {"component": materialize(leaders)}), "fingerprint", "left"
    )
    return assignments.select(
        "fingerprint", coalesce("smallest", doc_key).alias("leader")
    )


def _deduplicate_representatives(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts with no words count as duplicates of each other. Duplicate
    rows are preserved; rows with a null id are dropped.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    component_ids = _find_representatives(
        fingerprints, max_distance, bucket_size
    ).selectExpr("fingerprint", "leader.doc_id AS component_id")
    return lookup(fingerprints, {"fingerprint": component_ids}).select(
        "doc_id", "fingerprint", "component_id"
    )


def _one_row_each(docs: DataFrame, leaders: DataFrame, shingle_words: int) -> DataFrame:
    """For each leader with a non-unique id, select one row with its fingerprint, breaking ties by a full-row hash."""
    candidates = docs.join(leaders, docs["doc_id"] == leaders["doc_id"], "left_semi")
    keyed = candidates.select(
        "doc_id", _fingerprint_column(docs, shingle_words), struct("*").alias("row")
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return (
        keyed.join(leaders, leaders.columns, "left_semi")
        .groupBy(leaders.columns)
        .agg(min_hash_row)
        .select("row.*")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each near-duplicate cluster, preserving all columns.

    Rows that share an id are clustered independently by their text. Ties within a cluster are broken
    deterministically. Rows with a null id are dropped. Texts are shuffled only if the set of ids to remove is too
    large for Spark to broadcast.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    leaders = (
        _find_representatives(fingerprints, max_distance)
        .filter("fingerprint = leader.fingerprint")
        .select("leader.*")
    )
    id_counts = fingerprints.groupBy("doc_id").count().join(leaders, "doc_id", "left")
    excluded_ids = materialize(
        id_counts.filter("fingerprint IS NULL OR count > 1").drop("count")
    )
    unique_docs = drop_null_ids(docs).join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    ambiguous_leaders, count = materialize_with_count(excluded_ids.dropna())
    return (
        unique_docs.union(_one_row_each(docs, ambiguous_leaders, shingle_words))
        if count
        else unique_docs
    )

"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

In each window of words, the k-gram with the smallest hash is selected as a fingerprint. Identical windows select
the same k-gram, so joining documents and benchmark items on fingerprint finds every shared window. Each
fingerprint stores its words and their context, so a match can be expanded to the few windows that contain it, which
are then compared exactly. Both steps join against deduplicated keys, so a passage shared by many items is matched
once rather than once per item. Neither side of the join needs to be broadcast. Only a fixed-size bitmap filter is,
and it drops nearly all fingerprints of clean text before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
)

from starmill.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    drop_null_ids,
    map_batches,
    iter_document_slices,
)
from starmill.llm.words import WordBatch
from starmill.operators.joins import balanced_join, lookup
from starmill.storage.scratch import materialize

WINDOW_WORDS = 10
# Number of low-order fingerprint bits used to index the bitmap filter, giving a 16 MB bitmap.
FILTER_BITS = 27

_FINGERPRINTS_SCHEMA = """n_words long, prints array<struct<
    fingerprint: long, window: int, position: long, gram: binary, before: array<binary>, after: array<binary>>>"""


def choose_kgram_size(window: int) -> int:
    """Return the k-gram size for ``window`` words: long enough to be rare, short enough to keep fingerprints sparse."""
    return window - window // 3


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the minimum hash, including ties, in each sliding window of ``width`` hashes."""
    num_windows = max(0, len(hashes) - width + 1)
    shifted = [hashes[offset : offset + num_windows] for offset in range(width)]
    min_hashes = reduce(np.minimum, shifted)
    is_selected = np.zeros(len(hashes), bool)
    for offset, offset_hashes in enumerate(shifted):
        is_selected[offset : offset + num_windows] |= offset_hashes == min_hashes
    return np.flatnonzero(is_selected)


def _iter_fingerprints(
    words: WordBatch, window: int, bitmap: np.ndarray | None = None
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint) pairs, filtered by ``bitmap`` if one is given."""
    kgram_size = choose_kgram_size(window)
    context_size = window - kgram_size
    hashes = words.gram_hashes(kgram_size).view(np.int64)
    starts = winnow(hashes, context_size + 1)
    if bitmap is not None:
        bits = hashes[starts] & (1 << FILTER_BITS) - 1
        starts = starts[bitmap[bits >> 6] >> (bits & 63) & 1 == 1]
    starts = words.within_one_text(starts, kgram_size)
    bounds = words.bounds.tolist()
    text_indices = words.text_of(starts).tolist()
    for text_idx, start, hash_value in zip(
        text_indices, starts.tolist(), hashes[starts].tolist(), strict=True
    ):
        stop = start + kgram_size
        before = words.between(max(bounds[text_idx], start - context_size), start)[::-1]
        after = words.between(stop, min(bounds[text_idx + 1], stop + context_size))
        yield text_idx, (
            hash_value,
            window,
            start - bounds[text_idx],
            b" ".join(words.between(start, stop)),
            before,
            after,
        )


def _fingerprint_items(batches: Batches, window: int) -> Iterator[Columns]:
    for item_ids, texts in iter_document_slices(batches):
        words = WordBatch(texts)
        window_sizes = np.minimum(np.diff(words.bounds), window)
        fingerprints = [[] for _ in window_sizes]
        for window_size in set(window_sizes.tolist()) - {0}:
            for text_idx, fingerprint in _iter_fingerprints(words, window_size):
                if window_sizes[text_idx] == window_size:
                    fingerprints[text_idx].append(fingerprint)
        yield {
            "item_id": item_ids,
            "n_words": np.diff(words.bounds),
            "prints": fingerprints,
        }


def _fingerprint_documents(
    batches: Batches, windows: Sequence[int], bitmap: Broadcast
) -> Iterator[Columns]:
    for doc_ids, texts in iter_document_slices(batches):
        words = WordBatch(texts)
        fingerprints = [[] for _ in range(len(texts))]
        for window in windows:
            for text_idx, fingerprint in _iter_fingerprints(
                words, window, bitmap.value
            ):
                fingerprints[text_idx].append(fingerprint)
        yield {
            "doc_id": doc_ids,
            "n_words": np.diff(words.bounds),
            "prints": fingerprints,
        }


def _build_bitmap_filter(prints: DataFrame) -> np.ndarray:
    bits = prints.select(
        col("fingerprint").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("bit")
    )
    blocks: pa.Table = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap


def _extend(prints: DataFrame, id_col: str) -> DataFrame:
    """Expand each fingerprint to all windows containing its k-gram, as ``phrase``, ``start`` and exclusive ``end``."""
    context_size = "int(window div 3)"
    offsets_expr = f"filter(sequence(0, {context_size}), lead -> lead <= size(before) AND {context_size} - lead <= size(after))"
    words_expr = f"concat(reverse(slice(before, 1, lead)), array(gram), slice(after, 1, {context_size} - lead))"
    return prints.withColumn("lead", explode(expr(offsets_expr))).selectExpr(
        id_col,
        f"array_join(cast({words_expr} AS array<string>), ' ') AS phrase",
        "position - lead AS start",
        "position - lead + window AS end",
    )


def _spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping hits into ``spans``. The array size is bounded by the document's word count."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.select("doc_id", "start", "end")
        .distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def _aggregate_hits_by_document(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return ``n_hit``, ``spans`` and ``item_ids`` for each document that shares a window with a benchmark item.

    Each hit stores only a digest of the list of items containing its window. The list itself, which is bounded by
    the benchmark size, is looked up once per document.
    """
    items_by_phrase = item_windows.groupBy("phrase").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    phrases = materialize(
        items_by_phrase.withColumn("digest", unhex(sha2(to_json("item_ids"), 256)))
    )
    hits = materialize(
        balanced_join(doc_windows, phrases.select("phrase", "digest"), "phrase").drop(
            "phrase"
        )
    )
    item_lists = lookup(
        hits.select("doc_id", "digest").distinct(),
        {"digest": phrases.drop("phrase").distinct()},
    )
    all_item_ids = array_sort(array_distinct(flatten(collect_list("item_ids")))).alias(
        "item_ids"
    )
    return _spans(hits).join(item_lists.groupBy("doc_id").agg(all_item_ids), "doc_id")


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts, document windows containing a benchmark fingerprint, and benchmark item windows."""
    items = benchmark.select(col("item_id").cast("string"), "text").dropna()
    fingerprinted_items = map_batches(
        items,
        partial(_fingerprint_items, window=window),
        f"item_id string, {_FINGERPRINTS_SCHEMA}",
    )
    item_fingerprints = materialize(
        fingerprinted_items.select("item_id", inline("prints"))
    )
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints)
    )
    fingerprint_fn = partial(
        _fingerprint_documents, windows=window_sizes, bitmap=bitmap
    )
    fingerprinted_docs = materialize(
        map_batches(
            select_id_and_text(docs),
            fingerprint_fn,
            f"doc_id long, {_FINGERPRINTS_SCHEMA}",
        )
    )
    item_hashes = item_fingerprints.select("fingerprint").distinct()
    candidates = balanced_join(
        fingerprinted_docs.select("doc_id", inline("prints")),
        item_hashes,
        "fingerprint",
        "left_semi",
    )
    return (
        fingerprinted_docs.drop("prints"),
        _extend(candidates, "doc_id"),
        _extend(item_fingerprints, "item_id"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find the words in each document that are part of a ``window``-word sequence shared with a ``benchmark`` item.

    Shorter items must match in full. The result has ``doc_id``, ``n_words``, ``n_hit``, the matched word ranges as
    ``spans`` (zero-based, end exclusive) and the sorted ``item_ids`` as strings. Null text has zero words. Items with
    no id or no words never match, and duplicate items count once. Rows with a null ``doc_id`` are dropped; rows with
    the same ``doc_id`` each report their combined hits.
    """
    word_counts, doc_windows, item_windows = _find_candidate_windows(
        docs, benchmark, window
    )
    return word_counts.join(
        _aggregate_hits_by_document(doc_windows, item_windows), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no hits, preserving all columns."""
    _, doc_windows, item_windows = _find_candidate_windows(docs, benchmark, window)
    phrases = item_windows.select("phrase").distinct()
    hits = balanced_join(
        doc_windows.select("doc_id", "phrase"), phrases, "phrase", "left_semi"
    )
    contaminated_ids = materialize(hits.select("doc_id").distinct())
    return drop_null_ids(docs).join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )

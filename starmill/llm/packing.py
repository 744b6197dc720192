"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are hash-partitioned
into groups of a few thousand, which is enough for tight packing. Spark sorts each group by descending length, and a
task streams through it, tracking only the remaining capacity of its open sequences.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmill.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    repartition_groups_evenly,
    flatten_bytes,
    select_id_and_text,
    iter_key_runs,
    map_batches,
    iter_document_slices,
)
from starmill.llm.tokens import TOKEN_ID_DTYPE, load_encoder
from starmill.operators.hot_keys import PARTITION_SHARE
from starmill.session import shuffle_partitions

SEQUENCE_LENGTH = 4096
DOCUMENTS_PER_GROUP = 4096
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class BestFitPacker:
    """A best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf ``r`` of a segment tree stores ``r`` if some sequence has exactly that capacity left, and 0 otherwise. Each
    internal node stores its subtree's maximum, so one descent finds the smallest remaining capacity that fits a chunk.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _refresh(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node >>= 1

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the fullest sequence that fits it, or a new one. Return the sequence index and offset."""
        if self._tree[1] >= length:
            remaining = self._tightest_room(length)
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining


def _chunk_documents(
    batches: Batches, tokenizer: str, end_id: int, capacity: int
) -> Iterator[Columns]:
    for doc_ids, texts in iter_document_slices(batches):
        token_ids, doc_bounds = load_encoder(tokenizer).encode(texts, end_id)
        doc_lengths = np.diff(doc_bounds)
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        starts = (
            np.arange(len(doc_indices))
            - (chunk_counts.cumsum() - chunk_counts)[doc_indices]
        ) * capacity
        chunk_bounds = np.append(doc_bounds[doc_indices] + starts, len(token_ids))
        yield {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(chunk_bounds),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(token_ids, chunk_bounds),
        }


def _pack_chunks(batches: Batches, capacity: int) -> Iterator[Columns]:
    for group, runs in groupby(iter_key_runs(batches, "group"), itemgetter(0)):
        packer = BestFitPacker(capacity)
        for _, chunks in runs:
            lengths = chunks["length"].to_numpy()
            sequence_indices, offsets = np.array(
                [packer.place(length) for length in lengths.tolist()]
            ).T
            # Token ids were shuffled in the narrowest dtype that fits the vocabulary.
            data, bounds = flatten_bytes(chunks["ids"])
            byte_width = len(data) // lengths.sum()
            yield {
                **{name: chunks[name] for name in chunks.schema.names},
                "ids": to_binary_array(
                    data.view(f"u{byte_width}").astype(TOKEN_ID_DTYPE),
                    bounds // byte_width,
                ),
                "sequence_id": (group << 32) + sequence_indices,
                "offset": offsets,
            }


def _assign_packing_group(texts: DataFrame, documents_per_group: int) -> Column:
    """Return an expression for each chunk's packing group, salting hot document ids with the Spark partition id.

    There are fewer than four hot ids per shuffle partition, so the list is small enough to collect.
    """
    total_rows = texts.count()
    skew_threshold = max(
        documents_per_group,
        PARTITION_SHARE * total_rows / shuffle_partitions(texts.sparkSession),
    )
    hot_ids = [
        row.doc_id
        for row in texts.groupBy("doc_id")
        .count()
        .filter(col("count") > skew_threshold)
        .collect()
    ]
    salt = [when(col("doc_id").isin(hot_ids), spark_partition_id())] if hot_ids else []
    num_groups = max(1, math.ceil(total_rows / documents_per_group))
    return pmod(xxhash64("doc_id", "start", "doc_tokens", *salt), lit(num_groups))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per chunk.

    Each chunk has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``ids``, and its
    ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive. They do not depend on partitioning,
    unless one ``doc_id`` has more rows than a group.
    A null or empty text is encoded as just ``end_id``. Duplicate rows are each packed; null ids are dropped.
    Chunks of equal length are placed in ``doc_id`` order.
    """
    texts = select_id_and_text(docs)
    chunks = map_batches(
        texts,
        partial(
            _chunk_documents, tokenizer=tokenizer, end_id=end_id, capacity=capacity
        ),
        _CHUNK_SCHEMA,
    )
    grouped = chunks.withColumn(
        "group", _assign_packing_group(texts, documents_per_group)
    )
    tie_breakers = ("doc_id", "start", "doc_tokens", "ids")
    ordered = repartition_groups_evenly(grouped, "group").sortWithinPartitions(
        "group", desc("length"), *tie_breakers
    )
    return map_batches(
        ordered,
        partial(_pack_chunks, capacity=capacity),
        f"{_CHUNK_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into training sequences, one row per ``sequence_id``.

    ``ids`` is padded to ``capacity``, and ``n_tokens`` counts the non-padding tokens. ``doc_ids`` and ``offsets``
    list the chunks in order, for masking attention between documents.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )

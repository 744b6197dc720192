"""Cluster 64-bit fingerprints by Hamming distance using the anchor points algorithm (Afrati et al., ICDT 2014).

Anchors are the codewords of a covering code: every fingerprint has a home anchor within the covering radius. Each
fingerprint is replicated to all anchors within that radius plus the threshold. By the triangle inequality, these
include the home anchor of every neighbour, so an anchor only needs to compare its home fingerprints with its replicas.

A single code over all 64 bits would need tens of thousands of replicas, so the bits are split into segments, each
with its own code and threshold. The sum of (threshold + 1) over all segments exceeds the maximum distance, so by the
pigeonhole principle neighbours are within the threshold in at least one segment and no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starmill.frames import from_rows
from starmill.llm.tasks import (
    Batches,
    Columns,
    bounded_slices,
    map_batches,
    find_run_starts,
)
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup
from starmill.schemas import INT, LONG, columns
from starmill.storage.scratch import materialize

MAX_DISTANCE = 7
# To limit skew, anchors with more replicas are split into buckets of this size; each bucket pair is compared separately.
BUCKET_SIZE = 8192
# Maximum number of edges a task holds in memory at a time.
LINKS_PER_TASK = 1 << 19
_COMPARISONS_PER_REPLICA = 100


@dataclass(frozen=True)
class CodeSegment:
    """A contiguous range of fingerprint bits and its covering code.

    Uses the longest Hamming code that fits and leaves any remaining bits unconstrained, giving a covering radius of 1.
    At threshold 0, every value is its own anchor.
    """

    shift: int
    width: int
    threshold: int

    @property
    def radius(self) -> int:
        """The covering radius: the maximum Hamming distance from a value to its home anchor."""
        return min(self.threshold, 1)

    @property
    def checks(self) -> int:
        """The number of parity checks that an anchor satisfies."""
        return self.radius * ((self.width + 1).bit_length() - 1)

    @property
    def copies(self) -> float:
        """The replication rate: the mean number of anchors per fingerprint."""
        return (
            sum(
                math.comb(self.width, flips)
                for flips in range(self.radius + self.threshold + 1)
            )
            / 2**self.checks
        )

    def _bit_syndrome(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.checks else 0

    def steps(self) -> Iterator[tuple[int, int, int]]:
        """Yield (syndrome, mask, 1 if home anchor else 0) for each XOR mask that maps a value to an anchor in range."""
        seen_syndromes = set()
        for flips in range(self.radius + self.threshold + 1):
            for bits in combinations(range(self.width), flips):
                syndrome = reduce(xor, map(self._bit_syndrome, bits), 0)
                yield syndrome, sum(1 << bit for bit in bits), int(
                    syndrome not in seen_syndromes
                )
                seen_syndromes.add(syndrome)

    def value(self, fingerprint: Column) -> Column:
        """Extract this segment's bits from a fingerprint."""
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )

    def syndrome(self, fingerprint: Column) -> Column:
        """Compute a fingerprint's syndrome, with one bit set per failed parity check."""
        failed_checks = lit(0)
        for check in range(self.checks):
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self._bit_syndrome(bit) >> check & 1
            )
            failed_checks += (
                bit_count(self.value(fingerprint).bitwiseAND(parity_mask))
                % 2
                * 2**check
            )
        return failed_checks


def split_code(max_distance: int, count: int) -> list[CodeSegment]:
    """Split the 64 bits evenly into ``count`` segments whose thresholds cover every pair within ``max_distance``."""
    bounds = [64 * index // count for index in range(count + 1)]
    thresholds = [max(0, (max_distance - index) // count) for index in range(count)]
    return [
        CodeSegment(bounds[index], bounds[index + 1] - bounds[index], thresholds[index])
        for index in range(count)
    ]


def choose_code(max_distance: int, num_fingerprints: int) -> list[CodeSegment]:
    """Return the code with the lowest estimated cost.

    Fewer, wider segments need more replicas but fewer comparisons. All candidate codes find the same pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")

    def estimate_cost(code: Sequence[CodeSegment]) -> float:
        return sum(
            s.copies
            * (_COMPARISONS_PER_REPLICA + num_fingerprints / 2 ** (s.width - s.checks))
            for s in code
        )

    return min(
        (
            split_code(max_distance, count)
            for count in range(2, max(2, max_distance // 2 + 1) + 1)
        ),
        key=estimate_cost,
    )


def replicate_to_anchors(
    fingerprints: DataFrame, code: Sequence[CodeSegment]
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``anchor`` in range, with ``home`` flagging its home anchors."""
    mask_rows = [
        (index, *step) for index, segment in enumerate(code) for step in segment.steps()
    ]
    masks = from_rows(
        fingerprints.sparkSession,
        mask_rows,
        columns(part=INT, syndrome=INT, flips=LONG, home=INT),
    )
    fingerprint = col("fingerprint")
    segments = [
        struct(
            lit(index).alias("part"),
            segment.value(fingerprint).alias("value"),
            segment.syndrome(fingerprint).alias("syndrome"),
        )
        for index, segment in enumerate(code)
    ]
    # The mask table is safe to broadcast: it depends only on the code and has fewer than 100,000 rows.
    replicas = fingerprints.select(fingerprint, inline(array(*segments))).join(
        broadcast(masks), ["part", "syndrome"]
    )
    return replicas.selectExpr(
        f"(value ^ flips) * {len(code)} + part AS anchor",
        "fingerprint",
        "home = 1 AS home",
    )


def _partition_by_cell(replicas: DataFrame, bucket_size: int) -> DataFrame:
    """Assign replicas a ``cell`` partition key: one per anchor, or one per bucket pair for a skewed anchor."""
    bucket_counts = replicas.groupBy("anchor").agg(
        ceil(F.count("*") / bucket_size).alias("lots")
    )
    num_buckets = coalesce("lots", lit(1))
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    salted = lookup(replicas, {"anchor": materialize(bucket_counts.filter("lots > 1"))})
    salted = salted.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
    cell = when(num_buckets == 1, col("anchor")).otherwise(
        xxhash64("anchor", least(bucket, "other"), greatest(bucket, "other"))
    )
    return salted.select(cell.alias("cell"), "fingerprint", "home")


def _iter_complete_cells(batches: Batches) -> Iterator[pa.Table]:
    remainder = []
    for batch in batches:
        rows = pa.Table.from_batches([*remainder, batch])
        last_cell_start = find_run_starts(rows["cell"].to_numpy())[-1]
        remainder = rows[last_cell_start:].to_batches()
        if last_cell_start:
            yield rows[:last_cell_start]
    if remainder:
        yield pa.Table.from_batches(remainder)


def _find_close_pairs(rows: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    """Compare each home fingerprint with its cell's replicas in bounded chunks; yield pairs within ``max_distance``."""
    cells, fingerprints, is_home = (column.to_numpy() for column in rows.columns)
    home_indices = np.flatnonzero(is_home)
    cell_starts = np.searchsorted(cells, cells[home_indices])
    cell_sizes = np.searchsorted(cells, cells[home_indices], "right") - cell_starts
    for chunk in bounded_slices(cell_sizes, LINKS_PER_TASK):
        counts = cell_sizes[chunk]
        left = np.repeat(fingerprints[home_indices[chunk]], counts)
        right = fingerprints[
            np.repeat(cell_starts[chunk] - counts.cumsum() + counts, counts)
            + np.arange(len(left))
        ]
        matches = np.flatnonzero(
            (np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance)
            & (left < right)
        )
        yield np.stack([left[matches], right[matches]])


def label_components(edges: np.ndarray) -> np.ndarray:
    """Label the connected components of a ``(2, n)`` edge array.

    Returns two rows: the distinct nodes, and the smallest node in each node's component.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])


def _build_spanning_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Reduce buffered matching pairs to one edge per fingerprint, preserving the connected components."""

    def compact_buffer() -> Columns:
        return dict(
            zip("ab", label_components(np.concatenate(buffer, axis=1)), strict=True)
        )

    buffer, num_pairs = [], 0
    for rows in _iter_complete_cells(batches):
        for pairs in _find_close_pairs(rows, max_distance):
            if pairs.size:
                buffer.append(pairs)
                num_pairs += pairs.shape[1]
            if num_pairs >= LINKS_PER_TASK:
                yield compact_buffer()
                buffer, num_pairs = [], 0
    if buffer:
        yield compact_buffer()


def _label_components_single_task(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Batches) -> Iterator[Columns]:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        yield dict(zip(("node", "component"), label_components(endpoints), strict=True))

    return map_batches(edges.coalesce(1), label_partition, "node long, component long")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    code: Sequence[CodeSegment],
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` with a neighbour within ``max_distance``."""
    cells = _partition_by_cell(
        replicate_to_anchors(fingerprints, code), bucket_size
    ).repartition("cell")
    build_edges = partial(_build_spanning_edges, max_distance=max_distance)
    edges = map_batches(
        cells.sortWithinPartitions("cell"), build_edges, "a long, b long"
    )
    return connected_components(
        edges, LINKS_PER_TASK, _label_components_single_task
    ).toDF("fingerprint", "component")

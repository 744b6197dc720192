"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. The leaves are concatenated and split
into equal-sized blocks, so a skewed leaf spans several. Each query traverses the tree in best-bin-first order and is
routed once to each block containing a leaf it visits. A task holds one block in memory and streams its queries.
Only the first few duplicates of a vector can be in the top k, so the search skips the rest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starmill.llm.kmeans_tree import KMeansTree
from starmill.llm.tasks import (
    Batches,
    Columns,
    repartition_groups_evenly,
    iter_key_runs,
    map_batches,
    find_run_starts,
)
from starmill.session import shuffle_partitions
from starmill.storage.scratch import materialize

SAMPLE_SIZE = 32_768
BLOCK_ROWS = 4096
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97
# Leaves with more than this fraction of all rows are checked for duplicates. Affects performance, never results.
SKEW_THRESHOLD = 0.01
_QUERY_BATCH_SIZE = 256
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows that have an id and a finite, non-zero vector without nulls."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(
        rows.num_rows, len(values) // max(rows.num_rows, 1)
    )


def _sample_vectors(
    vectors: DataFrame, total_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Deterministically sample up to ``sample_size`` rows. The prefilter avoids building a full top-N list per task."""
    sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(max(total_rows, 1)))
    return (
        vectors.filter(sample_key < 2 * sample_size + 16)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


class _IndexBlock:
    """An in-memory block of indexed rows, sorted by leaf."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("leaf")
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = _to_matrix(rows)
        self.norms = (self.vectors**2).sum(axis=1)

    def rough_distances(
        self, queries: np.ndarray, rows: slice = slice(None)
    ) -> np.ndarray:
        """Compute squared distances minus each query's squared norm. Fast, but subject to rounding error."""
        return self.norms[rows] - 2 * queries @ self.vectors[rows].T

    def rough_distances_in(
        self, queries: np.ndarray, visits: pa.ListArray
    ) -> np.ndarray:
        """Compute ``rough_distances`` for the leaves each query visits, leaving all other distances infinite."""
        approx_distances = np.full((len(queries), len(self.ids)), np.inf)
        leaves = visits.flatten().to_numpy()
        order = leaves.argsort(kind="stable")
        query_indices = np.repeat(
            np.arange(len(queries)), visits.value_lengths().to_numpy()
        )[order]
        starts = find_run_starts(leaves[order])
        for leaf, leaf_queries in zip(
            leaves[order][starts], np.split(query_indices, starts[1:]), strict=True
        ):
            rows = slice(*np.searchsorted(self.leaves, [leaf, leaf + 1]))
            approx_distances[leaf_queries, rows] = self.rough_distances(
                queries[leaf_queries], rows
            )
        return approx_distances

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        approx_distances: np.ndarray,
        k: int,
    ) -> Columns:
        """Return each query's ``k`` nearest rows, excluding self-matches.

        All candidates within rounding error of the top ``k`` are re-ranked by exact distance.
        """
        approx_distances[query_ids[:, None] == self.ids] = np.inf
        kth = min(k, len(self.ids)) - 1
        cutoffs = np.partition(approx_distances, kth, axis=1)[:, kth] + 1e-9 * (
            self.norms.max() + (queries**2).sum(axis=1)
        )
        neighbours, scores = [], []
        for query, distances, cutoff in zip(
            queries, approx_distances, cutoffs, strict=True
        ):
            rows = np.flatnonzero(distances < np.nextafter(cutoff, np.inf))
            exact_distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((self.ids[rows], exact_distances))[:k]
            neighbours.append(rows[top_k])
            scores.append(exact_distances[top_k])
        rows = np.concatenate(neighbours)
        repeated_ids = np.repeat(query_ids, [len(indices) for indices in neighbours])
        return {
            "query_id": repeated_ids,
            "vec_id": self.ids[rows],
            "score": np.concatenate(scores),
            "leaf": self.leaves[rows],
        }


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(col("rank") <= k)


def _route_rows(
    batches: Batches, bounds: np.ndarray, block_rows: int
) -> Iterator[Columns]:
    for batch in batches:
        leaves = batch["leaf"].to_numpy()
        positions = bounds[leaves] + batch["draw"].to_numpy() % (
            bounds[leaves + 1] - bounds[leaves]
        )
        yield {
            "block": positions // block_rows,
            **{name: batch[name] for name in ("vec_id", "embedding", "leaf")},
        }


def _route_queries(
    batches: Batches,
    tree: KMeansTree,
    bounds: list[int],
    block_rows: int,
    visits: int,
    k: int,
) -> Iterator[Columns]:
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch)):
            leaves_by_block = defaultdict(list)
            num_candidates = 0
            for num_visited, leaf in enumerate(tree.best_bins(query)):
                if num_visited >= visits and num_candidates > k:
                    break
                start, stop = bounds[leaf : leaf + 2]
                num_candidates += stop - start
                for block in range(start // block_rows, (stop - 1) // block_rows + 1):
                    leaves_by_block[block].append(leaf)
            replicated = batch.take(np.full(len(leaves_by_block), row))
            yield {
                "block": list(leaves_by_block),
                "vec_id": replicated["vec_id"],
                "embedding": replicated["embedding"],
                "visits": list(leaves_by_block.values()),
            }


def _search_blocks(batches: Batches, k: int) -> Iterator[Columns]:
    """Search each block. The input must be sorted so that a block's indexed rows precede its queries."""
    for _, runs in groupby(iter_key_runs(batches, "block"), itemgetter(0)):
        index_batches, block = [], None
        for _, run in runs:
            first_query = run["visits"].null_count
            index_batches += [run[:first_query]] if first_query else []
            for start in range(
                first_query, run.num_rows if index_batches else 0, _QUERY_BATCH_SIZE
            ):
                block = block or _IndexBlock(pa.Table.from_batches(index_batches))
                query_batch = run[start : start + _QUERY_BATCH_SIZE]
                queries = _to_matrix(query_batch)
                approx_distances = block.rough_distances_in(
                    queries, query_batch["visits"]
                )
                yield block.nearest(
                    query_batch["vec_id"].to_numpy(), queries, approx_distances, k
                )


def _count_rows_per_leaf(rows: DataFrame, num_leaves: int) -> np.ndarray:
    sizes = np.zeros(num_leaves, np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return sizes


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be in any query's top ``k``.

    Ties go to the smaller id and one id may be the query's own, so the ``k + 1`` smallest ids are kept per vector.
    """
    row_counts = rows.groupBy(rows.columns).agg(
        least(count("*"), lit(k)).alias("repeats")
    )
    rank = row_number().over(Window.partitionBy("leaf", "embedding").orderBy("vec_id"))
    top_rows = row_counts.withColumn("place", rank).filter(col("place") <= k + 1)
    return top_rows.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        rows.columns
    )


@dataclass
class VectorIndex:
    """A k-means tree, the materialized ``rows`` with their ``leaf``, and the cumulative leaf offsets in ``bounds``."""

    tree: KMeansTree
    rows: DataFrame
    bounds: np.ndarray
    dimensions: int

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours, with their ``leaf``, of a small local set of queries in one full scan."""
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = _to_matrix(queries)

        def scan(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                block = _IndexBlock(pa.Table.from_batches([batch]))
                yield block.nearest(
                    query_ids, query_matrix, block.rough_distances(query_matrix), k
                )

        return _select_top_k(
            map_batches(self.rows, scan, f"{_NEIGHBOURS_SCHEMA}, leaf int"), k
        )

    def calibrate(
        self,
        k: int,
        target_recall: float = TARGET_RECALL,
        num_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the fewest leaf visits that reach ``target_recall`` at ``k`` on ``num_queries`` sampled rows."""
        queries = _sample_vectors(self.rows, int(self.bounds[-1]), num_queries, seed=1)
        true_leaves = defaultdict(list)
        for row in self.exact_neighbours(queries, k).collect():
            true_leaves[row.query_id].append(row.leaf)
        hits_by_rank = np.zeros(self.tree.leaves, np.int64)
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), _to_matrix(queries), strict=True
        ):
            leaf_ranks = np.argsort(list(self.tree.best_bins(query)))
            np.add.at(hits_by_rank, leaf_ranks[true_leaves[query_id]], 1)
        return (
            int(np.argmax(hits_by_rank.cumsum() >= target_recall * hits_by_rank.sum()))
            + 1
        )

    def contenders(self, k: int, block_rows: int = BLOCK_ROWS) -> VectorIndex:
        """Return an index with the same top ``k`` results, but with excess duplicates pruned from skewed leaves.

        Without pruning, every query in a large group of duplicates would be compared with the whole group.
        """
        sizes = np.diff(self.bounds)
        is_skewed = sizes > max(block_rows, SKEW_THRESHOLD * sizes.sum())
        if not is_skewed.any():
            return self
        in_skewed_leaf = col("leaf").isin(np.flatnonzero(is_skewed).tolist())
        pruned = materialize(
            _limit_duplicate_vectors(self.rows.filter(in_skewed_leaf), k)
        )
        sizes = np.where(
            is_skewed, _count_rows_per_leaf(pruned, self.tree.leaves), sizes
        )
        return replace(
            self,
            rows=self.rows.filter(~in_skewed_leaf).union(pruned),
            bounds=np.append(0, sizes.cumsum()),
        )

    def search(
        self, queries: DataFrame, k: int, visits: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Find each query's ``k`` nearest rows in its first ``visits`` leaves, or more if those have too few rows."""
        vector_type = self.rows.schema["embedding"].dataType.simpleString()
        valid_queries = filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimensions
        )
        # Queries are small but expensive to route, so prevent Spark from coalescing them into a few partitions.
        valid_queries = valid_queries.repartition(
            shuffle_partitions(valid_queries.sparkSession), "vec_id"
        )
        valid_queries = valid_queries.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        index = self.contenders(k, block_rows)
        route_rows = partial(_route_rows, bounds=index.bounds, block_rows=block_rows)
        route_queries = partial(
            _route_queries,
            tree=self.tree,
            bounds=index.bounds.tolist(),
            block_rows=block_rows,
            visits=visits,
            k=k,
        )
        schema_template = "block long, vec_id long, embedding {}, {}"
        routed_rows = map_batches(
            index.rows.withColumn("draw", xxhash64("vec_id")),
            route_rows,
            schema_template.format(vector_type, "leaf int"),
        )
        query_type = valid_queries.schema["embedding"].dataType.simpleString()
        routed_queries = map_batches(
            valid_queries,
            route_queries,
            schema_template.format(query_type, "visits array<int>"),
        )
        blocks = repartition_groups_evenly(
            routed_rows.unionByName(routed_queries, allowMissingColumns=True), "block"
        )
        sorted_blocks = blocks.sortWithinPartitions("block", col("visits").isNotNull())
        return _select_top_k(
            map_batches(
                sorted_blocks, partial(_search_blocks, k=k), _NEIGHBOURS_SCHEMA
            ),
            k,
        )


def build_index(
    vectors: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    branching: int = 16,
    leaf_size: int = 64,
) -> VectorIndex:
    """Fit a tree on at most ``sample_size`` vectors, and index every valid vector of the most common length."""
    valid_vectors = filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, total_rows = length_counts.orderBy(desc("count"), "length").first() or (
        0,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)
    tree = KMeansTree(
        _to_matrix(_sample_vectors(valid_vectors, total_rows, sample_size, seed=0)),
        branching,
        leaf_size,
    )

    def assign_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "leaf": tree.leaves_of(_to_matrix(batch)),
            }

    vector_type = valid_vectors.schema["embedding"].dataType.simpleString()
    rows = materialize(
        map_batches(
            valid_vectors,
            assign_leaves,
            f"vec_id long, embedding {vector_type}, leaf int",
        )
    )
    return VectorIndex(
        tree,
        rows,
        np.append(0, _count_rows_per_leaf(rows, tree.leaves).cumsum()),
        dimensions,
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and the exact distance as ``score``. Both inputs must have
    ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties go to the
    smaller ``vec_id``. Rows with a null id are dropped, as are vectors that are null, zero, contain a null or
    non-finite component, or differ from the most common length. Queries are deduplicated by id, keeping the smallest
    vector; duplicate rows in ``vectors`` remain separate candidates. The result is empty if there are no candidates.
    """
    index = build_index(vectors)
    return index.search(queries, k, index.calibrate(k, target_recall))

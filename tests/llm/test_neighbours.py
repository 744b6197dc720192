"""Tests for k-means tree nearest-neighbour search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpus import read_stored_rows, table
from tests.support import assert_same_rows, collect_sorted_rows


def vectors(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows)


def brute_force_neighbours(rows, query_stride, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], float)
    for query_id, query in zip(
        ids[ids % query_stride == 0].tolist(),
        matrix[ids % query_stride == 0],
        strict=True,
    ):
        ranked = sorted(
            zip(
                np.sqrt(((matrix - query) ** 2).sum(axis=1)).tolist(),
                ids.tolist(),
                strict=True,
            )
        )
        neighbours = [
            (vec_id, distance) for distance, vec_id in ranked if vec_id != query_id
        ]
        yield from (
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:k], 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors clustered around 40 centroids, and their index. A third are duplicates of one vector."""
    rng = np.random.default_rng(3)
    matrix = rng.normal(0, 3, (40, 12))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 12)
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    return rows, build_index(
        vectors(spark, rows), sample_size=1000, branching=4, leaf_size=12
    )


def test_exhaustive_search_is_exact_when_leaves_span_blocks(spark, clustered):
    rows, index = clustered
    neighbours_df = index.search(
        vectors(spark, rows[::50]), 10, index.tree.leaves, block_rows=128
    )
    assert_same_rows(
        neighbours_df.collect(), list(brute_force_neighbours(rows, 50, 10))
    )


def test_large_duplicate_group_is_pruned_to_lowest_ids(spark, clustered):
    rows, index = clustered
    candidates = index.contenders(10, block_rows=128)
    ids = sorted(row.vec_id for row in candidates.rows.collect())
    assert ids == [
        vec_id for vec_id, _ in rows if vec_id % 3 or vec_id <= 30
    ] and candidates.bounds[-1] == len(ids)
    assert index.rows.count() == len(rows)


def test_ranks_duplicate_vectors_and_rows_exactly_in_multi_block_leaf(spark):
    distinct_rows = [(vec_id, [1.0, vec_id / 8]) for vec_id in range(40, 100)]
    rows = [
        *[(0, [1.0, 2.0])] * 20,
        *[(1, [1.0, 2.0])] * 2,
        *((vec_id, [1.0, 2.0]) for vec_id in range(2, 40)),
        *distinct_rows,
    ]
    neighbours_df = build_index(vectors(spark, rows)).search(
        vectors(spark, rows), 4, visits=1, block_rows=8
    )
    assert_same_rows(
        neighbours_df.collect(), sorted(set(brute_force_neighbours(rows, 1, 4)))
    )


def test_calibration_visits_only_enough_leaves_for_target_recall(spark, clustered):
    rows, index = clustered
    visits = index.calibrate(10, 0.97)
    assert index.calibrate(10, 0.5) < visits < index.tree.leaves / 4
    assert (
        recall(
            index.search(vectors(spark, rows[::10]), 10, visits).collect(),
            list(brute_force_neighbours(rows, 10, 10)),
        )
        > 0.9
    )


def test_search_expands_until_it_has_enough_candidates(spark, clustered):
    rows, index = clustered
    assert index.search(vectors(spark, rows[1:3]), 200, visits=1).count() == 400


def test_embedding_neighbours_meets_target_recall_with_exact_distances(spark, sample):
    rows = read_stored_rows(sample, "embeddings", "vec_id", "embedding")
    actual = queries.embedding_neighbours(spark, sample).collect()
    expected = list(brute_force_neighbours(rows, 100, 10))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    vectors_by_id = dict(rows)
    assert all(
        row.score
        == pytest.approx(
            math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), 1e-12
        )
        for row in actual
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = vectors(
        spark,
        [
            (1, [1.0, 0.0]),
            *[(2, [4.0, 4.0])] * 2,
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 3),
        ],
    )
    assert collect_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 5.0),
        (1, 2, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            vectors(spark, rows), vectors(spark, [(0, [1.0])])
        ).collect()
        == []
    )

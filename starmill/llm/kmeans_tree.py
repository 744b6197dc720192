"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

NUM_ITERATIONS = 10


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids and cluster assignments. Empty clusters are dropped."""
    centroids = vectors[rng.permutation(len(vectors))[:num_clusters]]
    for _ in range(NUM_ITERATIONS):
        cluster_ids, assignments = np.unique(
            _find_nearest_centroids(vectors, centroids), return_inverse=True
        )
        membership_mask = assignments == np.arange(len(cluster_ids))[:, None]
        centroids = (
            membership_mask @ vectors / membership_mask.sum(axis=1, keepdims=True)
        )
    return centroids, assignments


@dataclass
class InternalNode:
    """A non-leaf node. Each child is either another internal node or a leaf id."""

    centres: np.ndarray
    children: list[InternalNode | int]


class KMeansTree:
    """A tree that recursively splits clusters until each has at most ``leaf_size`` distinct sample vectors.

    Leaf ids are assigned depth-first, so leaves with nearby ids tend to be close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        rng = np.random.default_rng(0)
        leaf_counter = count()

        def build_subtree(vectors: np.ndarray) -> InternalNode | int:
            if len(vectors) > leaf_size:
                centroids, assignments = _fit_kmeans(vectors, branching, rng)
                if len(centroids) > 1:
                    return InternalNode(
                        centroids,
                        [
                            build_subtree(vectors[assignments == child])
                            for child in range(len(centroids))
                        ],
                    )
            return next(leaf_counter)

        self._root = build_subtree(np.unique(sample, axis=0))
        self.leaves = next(leaf_counter)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector, found by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, InternalNode):
                nearest = _find_nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (node.children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = node
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, always expanding the queued node with the nearest centroid."""
        tie_breaker = count(1)
        queue = [(0.0, 0, self._root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, InternalNode):
                distances = ((node.centres - query) ** 2).sum(axis=1).tolist()
                for entry in zip(distances, tie_breaker, node.children, strict=False):
                    heapq.heappush(queue, entry)
            else:
                yield node

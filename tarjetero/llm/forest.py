"""A forest of random-projection trees over one shard of vectors."""

from __future__ import annotations

import heapq
from math import ceil, log2

import numpy as np

from tarjetero.llm.arrays import get_parent_indices


class RandomProjectionForest:
    """Balanced trees in heap layout. Each node splits at the median of a random projection."""

    def __init__(
        self, unit_vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> None:
        num_rows = len(unit_vectors)
        rng = np.random.default_rng(seed)
        depth = max(0, ceil(log2(num_rows / max(leaf_size, 2))))
        self.leaves = trees << depth
        self._first_leaf = 1 << depth
        self._edges = (np.arange(self._first_leaf + 1) * num_rows >> depth).tolist()
        self._normals = np.empty(
            (trees, self._first_leaf, unit_vectors.shape[1]), np.float32
        )
        self._medians = np.empty((trees, self._first_leaf), np.float32)
        self._rows = np.tile(np.arange(num_rows), (trees, 1))
        for tree in range(trees):
            for level in range(depth):
                self._split_level(unit_vectors, tree, level, rng)

    def _split_level(
        self, unit_vectors: np.ndarray, tree: int, level: int, rng: np.random.Generator
    ) -> None:
        """Split each node of a level in half along the direction between two of its vectors."""
        rows = self._rows[tree]
        nodes = slice(1 << level, 2 << level)
        boundaries = np.arange((2 << level) + 1) * len(rows) >> level + 1
        low = boundaries[:-1:2]
        middle = boundaries[1::2]
        high = boundaries[2::2]
        pivot_a, pivot_b = unit_vectors[rows[rng.integers(low, high, (2, len(low)))]]
        normals = (
            pivot_a - pivot_b + rng.normal(0, 1e-6, pivot_a.shape).astype(np.float32)
        )
        normals /= np.linalg.norm(normals, axis=1, keepdims=True)
        node_idx = get_parent_indices(high - low)
        projections = np.einsum("ij,ij->i", unit_vectors[rows], normals[node_idx])
        order = np.lexsort((projections, node_idx))
        self._normals[tree, nodes] = normals
        self._medians[tree, nodes] = (
            projections[order[middle - 1]] + projections[order[middle]]
        ) / 2
        self._rows[tree] = rows[order]

    def candidates(self, query: np.ndarray, leaves: int) -> np.ndarray:
        """Return the sorted row indices from the ``leaves`` lowest-cost leaves across all trees.

        All trees share one priority queue of unexplored branches. A branch's cost is the sum of
        squared distances from the query to the hyperplanes that must be crossed to reach it.
        """
        queue = [(0.0, tree, 1) for tree in range(len(self._rows))]
        is_candidate = np.zeros(self._rows.shape[1], bool)
        for _ in range(min(leaves, self.leaves)):
            cost, tree, node = heapq.heappop(queue)
            while node < self._first_leaf:
                margin = float(
                    self._normals[tree, node].dot(query) - self._medians[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - self._first_leaf
            is_candidate[
                self._rows[tree, self._edges[leaf] : self._edges[leaf + 1]]
            ] = True
        return np.flatnonzero(is_candidate)

"""Matrix operations that tasks apply to batches of customer profiles.

This module is pickled by value and shipped to executors, so it must not import from the package.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class PurchaseCountMatrix:
    """A sparse matrix of purchase counts, with one entry per customer and purchased category.

    ``first`` holds the offset of each customer's entries, which start with their top category.
    """

    first: np.ndarray
    customer: np.ndarray
    category: np.ndarray
    count: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values, or rows of values, by customer."""
        return np.add.reduceat(values, self.first)

    @property
    def shares(self) -> np.ndarray:
        """Each entry's share of its customer's purchases."""
        return self.count / self.totals(self.count)[self.customer]


def iter_count_matrices(
    batches: Iterator[pa.RecordBatch], categories: pa.Array
) -> Iterator[tuple[pa.Array, PurchaseCountMatrix]]:
    """Yield customer ids and a sparse count matrix for each (id, names, counts) batch."""
    for ids, names, counts in (batch.columns for batch in batches):
        lengths = names.value_lengths().to_numpy()
        customer_idx = np.repeat(np.arange(len(ids)), lengths)
        category_idx = pc.index_in(names.flatten(), categories).to_numpy()
        yield ids, PurchaseCountMatrix(
            lengths.cumsum() - lengths,
            customer_idx,
            category_idx,
            counts.flatten().to_numpy(),
        )


def compute_squared_distances(
    counts: PurchaseCountMatrix, centers: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each customer's profile to each centre."""
    shares = counts.shares[:, None]
    profile_terms = counts.totals(shares * (shares - 2 * centers.T[counts.category]))
    return np.maximum((centers**2).sum(axis=1) + profile_terms, 0)


def nearest(counts: PurchaseCountMatrix, centers: np.ndarray) -> np.ndarray:
    """Return the index of the centre nearest to each customer's profile."""
    return compute_squared_distances(counts, centers).round(12).argmin(axis=1)


def taste_weights(
    counts: PurchaseCountMatrix, tastes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each customer's posterior probabilities over the mixture components in ``tastes``."""
    log_joint = counts.totals(counts.count[:, None] * np.log(tastes.T[counts.category]))
    log_joint += np.log(sizes)
    unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def top_unpurchased_categories(
    counts: PurchaseCountMatrix, weights: np.ndarray, tastes: np.ndarray, n: int
) -> np.ndarray:
    """Return each customer's ``n`` highest-scoring unpurchased categories, padded with -1."""
    chunk_size = max(1, _MATRIX_CELLS // tastes.shape[1])
    top_categories = []
    for start in range(0, len(weights), chunk_size):
        scores = (weights[start : start + chunk_size] @ tastes).round(12)
        purchased = slice(
            *np.searchsorted(counts.customer, [start, start + chunk_size])
        )
        scores[counts.customer[purchased] - start, counts.category[purchased]] = -1
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        top_categories.append(
            np.where(np.take_along_axis(scores, top_idx, axis=1) < 0, -1, top_idx)
        )
    return np.vstack(top_categories)

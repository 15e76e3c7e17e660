"""Embedding vector validation and task-local cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

# Maximum number of elements in one temporary matrix within a task.
MAX_MATRIX_CELLS = 2**21


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether a vector is non-null, nonzero and has only finite components."""
    is_finite = forall(vector, lambda value: value.isNotNull() & (F.abs(value) < inf))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def chunks(num_rows: int, width: int) -> list[slice]:
    """Split rows of ``width`` elements into slices that fit within ``MAX_MATRIX_CELLS``."""
    chunk_size = max(1, MAX_MATRIX_CELLS // max(width, 1))
    return [
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    ]


@dataclass(frozen=True)
class Vectors:
    """Finite, nonzero vectors of equal dimension, stored in double precision.

    Each is scaled by a power of two, which avoids overflow and keeps cosine similarities bit-identical.
    """

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array | pa.ChunkedArray) -> Vectors:
        """Build from an Arrow list array, which must contain at least one vector."""
        values = np.asarray(pc.list_flatten(embeddings), float).reshape(
            len(embeddings), -1
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt((values * values).sum(axis=1)))

    def __len__(self) -> int:
        return len(self.norms)

    @cached_property
    def units(self) -> np.ndarray:
        """Unit vectors in single precision, which is sufficient for candidate search."""
        return (self.values / self.norms[:, None]).astype(np.float32)

    def cosines(
        self, rows: np.ndarray, other: Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each row pair. Identical pairs give identical results."""
        dots = np.empty(len(rows))
        for chunk in chunks(len(rows), self.values.shape[1]):
            dots[chunk] = (
                self.values[rows[chunk]] * other.values[other_rows[chunk]]
            ).sum(axis=1)
        return dots / (self.norms[rows] * other.norms[other_rows])

    def all_cosines(self, rows: np.ndarray | slice, other: Vectors) -> np.ndarray:
        """Return brute-force cosine similarities between ``rows`` and all of ``other``, for audits."""
        return (
            self.values[rows] @ other.values.T / np.outer(self.norms[rows], other.norms)
        )


def fit_centers(
    unit_vectors: np.ndarray, k: int, tolerance: float = 0.02
) -> np.ndarray:
    """Run spherical k-means on pre-shuffled vectors until at most a ``tolerance`` fraction is reassigned."""
    centers = unit_vectors[:k].copy()
    labels = np.full(len(unit_vectors), -1)
    best_objective = -inf
    while True:
        label_chunks = [
            (unit_vectors[rows] @ centers.T).argmax(axis=1)
            for rows in chunks(len(unit_vectors), k)
        ]
        reassigned_fraction = np.mean(np.concatenate(label_chunks) != labels)
        labels = np.concatenate(label_chunks)
        sums = np.zeros_like(centers)
        np.add.at(sums, labels, unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        if reassigned_fraction <= tolerance or norms.sum() <= best_objective:
            return centers
        best_objective = norms.sum()
        np.divide(sums, norms, out=centers, where=norms > 0)

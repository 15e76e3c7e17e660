"""Exact top-k cosine search over sparse unit vectors with a block-max inverted index.

Examples are partitioned into blocks, and each term's posting list stores its maximum weight per
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Summed over
a query's terms, those maxima give an upper bound on a block's cosine similarity. Blocks are scored
in descending order of bound, and those that cannot reach the current k-th best score are pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tarjetero.llm.arrays import get_parent_indices, concat_ranges, runs, slice_by_cost

_MAX_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries ordered by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> SparseMatrix:
        """Select entries by index array, boolean mask or slice."""
        return SparseMatrix(
            self.row[indexer], self.column[indexer], self.value[indexer]
        )

    def best(self, k: int) -> SparseMatrix:
        """Return the top ``k`` entries per row by descending value, breaking ties by lowest column."""
        ordered = self.take(np.lexsort((self.column, -self.value, self.row)))
        return ordered.take(concat_ranges(0, runs(ordered.row)[1]) < k)

    @staticmethod
    def stack(*matrices: SparseMatrix) -> SparseMatrix:
        """Concatenate the entries of several matrices."""
        matrices = (
            SparseMatrix(np.empty(0, int), np.empty(0, int), np.empty(0)),
            *matrices,
        )
        return SparseMatrix(
            *map(np.concatenate, zip(*((m.row, m.column, m.value) for m in matrices)))
        )


class BlockMaxIndex:
    """An inverted index from terms (columns) to examples (rows)."""

    def __init__(
        self, examples: SparseMatrix, terms: int, block_size: int = 64
    ) -> None:
        # Group examples into blocks by their highest-weighted term to tighten the upper bounds.
        top_terms = examples.best(1)
        self._example_at = top_terms.row[
            np.lexsort((-top_terms.value, top_terms.column))
        ]
        positions = np.argsort(self._example_at)[
            np.searchsorted(top_terms.row, examples.row)
        ]
        order = np.lexsort((positions, examples.column))
        term_ids, (block_ids, self._slot) = examples.column[order], np.divmod(
            positions[order], block_size
        )

        self._weight = examples.value[order]
        self._starts, self._lengths = runs(term_ids, block_ids)
        self._block = block_ids[self._starts]
        self._block_max = np.maximum.reduceat(self._weight, self._starts)
        self._first_run = np.searchsorted(term_ids[self._starts], np.arange(terms + 1))
        self._postings = np.bincount(term_ids, minlength=terms)
        self._blocks = len(self._example_at) // block_size + 1
        self._block_size = block_size

    def nearest(self, queries: SparseMatrix, k: int) -> SparseMatrix:
        """Return the ``k`` nearest examples (columns) per query (row) with positive cosine similarity."""
        starts, lengths = runs(queries.row)
        query_costs = np.add.reduceat(self._postings[queries.column], starts) + len(
            self._example_at
        )
        results = []
        for batch in slice_by_cost(query_costs, _MAX_CELLS_PER_BATCH):
            entries = queries.take(concat_ranges(starts[batch], lengths[batch]))
            top_k = self._search(
                SparseMatrix(
                    get_parent_indices(lengths[batch]), entries.column, entries.value
                ),
                k,
            )
            results.append(
                SparseMatrix(
                    queries.row[starts[batch]][top_k.row], top_k.column, top_k.value
                )
            )
        return SparseMatrix.stack(*results)

    def _search(self, queries: SparseMatrix, k: int) -> SparseMatrix:
        """Find the top ``k`` for queries indexed from 0, doubling the blocks scored per iteration."""
        num_queries = queries.row[-1] + 1
        run_counts = np.diff(self._first_run)[queries.column]
        entry_idx = get_parent_indices(run_counts)
        run_idx = concat_ranges(self._first_run[queries.column], run_counts)
        query_ids = queries.row[entry_idx]
        query_weights = queries.value[entry_idx]
        cell_ids = query_ids * self._blocks + self._block[run_idx]
        upper_bounds = np.bincount(
            cell_ids,
            query_weights * self._block_max[run_idx],
            num_queries * self._blocks,
        )
        block_ranks = np.argsort(
            np.argsort(-upper_bounds.reshape(num_queries, -1))
        ).ravel()[cell_ids]

        top_k = SparseMatrix.stack()
        thresholds = np.full(num_queries, np.finfo(float).tiny)
        rank_limit = 0
        while (
            is_candidate := (block_ranks >= rank_limit)
            & (upper_bounds[cell_ids] >= thresholds[query_ids])
        ).any():
            rank_limit = 2 * rank_limit + 1
            to_score = is_candidate & (block_ranks < rank_limit)
            scored = self._score_blocks(
                cell_ids[to_score],
                run_idx[to_score],
                query_weights[to_score],
                thresholds,
            )
            top_k = SparseMatrix.stack(top_k, scored).best(k)
            starts, lengths = runs(top_k.row)
            kth_idx = starts[lengths == k] + k - 1
            thresholds[top_k.row[kth_idx]] = top_k.value[kth_idx]
        return top_k

    def _score_blocks(
        self,
        cell_ids: np.ndarray,
        run_idx: np.ndarray,
        query_weights: np.ndarray,
        thresholds: np.ndarray,
    ) -> SparseMatrix:
        """Score the given (query, block) cells and keep similarities that meet the query's threshold."""
        unique_cells, inverse = np.unique(cell_ids, return_inverse=True)
        query_ids, block_ids = np.divmod(unique_cells, self._blocks)
        parent_idx = get_parent_indices(self._lengths[run_idx])
        posting_idx = concat_ranges(self._starts[run_idx], self._lengths[run_idx])
        similarities = np.bincount(
            inverse[parent_idx] * self._block_size + self._slot[posting_idx],
            query_weights[parent_idx] * self._weight[posting_idx],
            len(unique_cells) * self._block_size,
        ).reshape(-1, self._block_size)
        match_rows, slots = np.nonzero(similarities >= thresholds[query_ids, None])
        example_ids = self._example_at[block_ids[match_rows] * self._block_size + slots]
        return SparseMatrix(
            query_ids[match_rows], example_ids, similarities[match_rows, slots]
        )

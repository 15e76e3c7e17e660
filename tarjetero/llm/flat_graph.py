"""A flat proximity graph over one shard of vectors, with robust pruning and range search.

The graph follows Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search
on a Single Node" (2019). Searches are vectorized, with one matrix row per query. Node lists are
also stored as matrix rows, padded with ``NO_NODE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tarjetero.llm.arrays import lengths_to_offsets, concat_ranges, runs, slice_by_cost
from tarjetero.llm.vectors import MAX_MATRIX_CELLS, Vectors, chunks, fit_centers

NO_NODE = -1

_NUM_MEDOIDS = 8
# An edge is pruned if a selected neighbour is closer to its target by this factor.
_ALPHA = 1.2
# Range search traverses nodes up to this many radii away to reach matches connected through them.
_DETOUR_FACTOR = 1.5


def to_padded_lists(rows: np.ndarray, nodes: np.ndarray, num_rows: int) -> np.ndarray:
    """Convert (row, node) pairs, sorted by row, into ``num_rows`` padded lists."""
    positions = concat_ranges(0, runs(rows)[1])
    node_lists = np.full((num_rows, positions.max(initial=0) + 1), NO_NODE)
    node_lists[rows, positions] = nodes
    return node_lists


def find_medoids(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the nodes nearest to a few cluster centres, for use as search entry points."""
    return np.unique(
        (
            unit_vectors @ fit_centers(unit_vectors, _NUM_MEDOIDS, tolerance=0.1).T
        ).argmax(axis=0)
    )


def find_entry_points(
    unit_vectors: np.ndarray, edges: np.ndarray, beam: int
) -> np.ndarray:
    """Return the medoids, plus nodes that a search from the medoids fails to retrieve.

    A dense cluster of near-duplicates has almost only internal edges, which makes nearby nodes hard
    to reach. The worst misses are added, up to ``beam`` times the degree, which at most doubles the
    cost of a search.
    """
    entry_points = find_medoids(unit_vectors)
    top_similarity = np.empty(len(unit_vectors))
    for batch in chunks(
        len(unit_vectors),
        max(len(unit_vectors), edges.shape[1] * unit_vectors.shape[1]),
    ):
        seeds = np.tile(entry_points, (len(unit_vectors[batch]), 1))
        top_similarity[batch] = greedy_search(
            unit_vectors, edges, unit_vectors[batch], seeds, beam
        )[1][:, 0]
    worst_nodes = np.argsort(top_similarity, kind="stable")[: beam * edges.shape[1]]
    return np.append(entry_points, worst_nodes[top_similarity[worst_nodes] < 1 - 1e-5])


def build_graph(
    unit_vectors: np.ndarray, degree: int, beam: int, seed: int
) -> np.ndarray:
    """Return up to ``degree`` neighbours for each node.

    The initial edges connect nodes that are adjacent when sorted by random-projection sign bits.
    Each node is then used as a query and its results are pruned. Finally, reverse edges are added
    as candidates for another pruning pass.
    """
    num_nodes = len(unit_vectors)
    rng = np.random.default_rng(seed)
    edges, nodes = np.full((num_nodes, degree), NO_NODE), np.arange(num_nodes)
    for slot in range(0, degree - 1, 2):
        signs = (
            unit_vectors
            @ rng.normal(size=(unit_vectors.shape[1], 24)).astype(np.float32)
            > 0
        )
        order = np.lexsort(signs.T)
        edges[order, slot], edges[order, slot + 1] = np.roll(order, 1), np.roll(
            order, -1
        )
    edges, entry_points = _mask_duplicates(edges), find_medoids(unit_vectors)

    batches = chunks(
        num_nodes, max(num_nodes, (beam + 2 * degree) * unit_vectors.shape[1])
    )
    for batch in batches:
        seeds = np.tile(entry_points, (len(nodes[batch]), 1))
        beam_nodes, _ = greedy_search(
            unit_vectors, edges, unit_vectors[batch], seeds, beam
        )
        edges[batch] = robust_prune(
            unit_vectors, nodes[batch], np.hstack([beam_nodes, edges[batch]]), degree
        )

    source = np.nonzero(edges != NO_NODE)[0]
    target = edges[edges != NO_NODE]
    similarities = np.vstack(
        [
            _compute_similarities(unit_vectors, unit_vectors[batch], edges[batch])
            for batch in batches
        ]
    )
    order = np.lexsort((-similarities[edges != NO_NODE], target))
    candidates = np.hstack(
        [edges, to_padded_lists(target[order], source[order], num_nodes)[:, :degree]]
    )
    return np.vstack(
        [
            robust_prune(unit_vectors, nodes[chunk], candidates[chunk], degree)
            for chunk in batches
        ]
    )


def robust_prune(
    unit_vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune the candidates it occludes."""
    candidates = _mask_duplicates(
        np.where(candidates == nodes[:, None], NO_NODE, candidates)
    )
    distances = 1 - _compute_similarities(unit_vectors, unit_vectors[nodes], candidates)
    pairwise_distances = 1 - unit_vectors[candidates] @ unit_vectors[
        candidates
    ].transpose(0, 2, 1)
    neighbors = np.full((len(nodes), degree), NO_NODE)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        neighbors[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        distances[_ALPHA**2 * pairwise_distances[rows, nearest] <= distances] = np.inf
        distances[rows, nearest] = np.inf
    return neighbors


def greedy_search(
    unit_vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its top ``beam`` nodes are all expanded.

    Returns those nodes and their similarities, nearest first.
    """
    visited = np.zeros((len(queries), len(unit_vectors) + 1), bool)
    beam_nodes = np.full((len(queries), beam), NO_NODE)
    similarities = np.full(beam_nodes.shape, -np.inf, np.float32)
    unexpanded = np.zeros(beam_nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = _mask_duplicates(seeds)
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], NO_NODE, candidates)
        visited[active[:, None], candidates] = True
        merged = np.hstack(
            [
                similarities[active],
                _compute_similarities(unit_vectors, queries[active], candidates),
            ]
        )
        top_idx = np.arange(len(active))[:, None], np.argsort(-merged)[:, :beam]
        similarities[active] = merged[top_idx]
        beam_nodes[active] = np.hstack([beam_nodes[active], candidates])[top_idx]
        unexpanded[active] = np.hstack([unexpanded[active], candidates != NO_NODE])[
            top_idx
        ]

        active = np.flatnonzero(unexpanded.any(axis=1))
        next_slot = unexpanded[active].argmax(axis=1)
        unexpanded[active, next_slot] = False
        candidates = edges[beam_nodes[active, next_slot]]
    return beam_nodes, similarities


def range_search(
    members: Vectors,
    edges: np.ndarray,
    queries: Vectors,
    query_seeds: np.ndarray,
    beam: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of query and member indices with cosine similarity >= ``threshold``.

    A greedy search starts from the entry points and ``query_seeds``. Its results are then expanded
    breadth-first along edges in both directions, as long as the nodes are near the search radius.
    Each candidate is verified in double precision.
    """
    num_nodes = len(members)
    detour_threshold = 1 - _DETOUR_FACTOR**2 * (1 - threshold) - 1e-5
    entry_points = find_entry_points(members.units, edges, beam)
    source = np.nonzero(edges != NO_NODE)[0]
    target = edges[edges != NO_NODE]
    undirected_edges = np.unique(
        np.concatenate([source * num_nodes + target, target * num_nodes + source])
    )
    degrees = np.bincount(undirected_edges // num_nodes, minlength=num_nodes)
    offsets = lengths_to_offsets(degrees)
    adjacency = undirected_edges % num_nodes

    num_candidates = max(edges.shape[1], len(entry_points))
    for batch in chunks(
        len(queries), max(2 * num_nodes, num_candidates * members.units.shape[1])
    ):
        seeds = np.hstack(
            [np.tile(entry_points, (len(query_seeds[batch]), 1)), query_seeds[batch]]
        )
        beam_nodes, similarities = greedy_search(
            members.units, edges, queries.units[batch], seeds, beam
        )
        reached, visited = np.zeros((2, len(beam_nodes), num_nodes), bool)
        reached[
            np.nonzero(similarities >= detour_threshold)[0],
            beam_nodes[similarities >= detour_threshold],
        ] = True
        while (frontier := reached & ~visited).any():
            visited |= frontier
            query_idx, node_idx = np.nonzero(frontier)
            cosines = members.cosines(node_idx, queries, query_idx + batch.start)
            yield query_idx[cosines >= threshold] + batch.start, node_idx[
                cosines >= threshold
            ]
            query_idx = query_idx[cosines >= detour_threshold]
            node_idx = node_idx[cosines >= detour_threshold]
            for chunk in slice_by_cost(degrees[node_idx], MAX_MATRIX_CELLS):
                neighbor_counts = degrees[node_idx[chunk]]
                neighbors = adjacency[
                    concat_ranges(offsets[node_idx[chunk]], neighbor_counts)
                ]
                reached[np.repeat(query_idx[chunk], neighbor_counts), neighbors] = True


def _compute_similarities(
    unit_vectors: np.ndarray, queries: np.ndarray, node_lists: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to the nodes in its list, with -inf for padding."""
    return np.where(
        node_lists == NO_NODE,
        -np.inf,
        (unit_vectors[node_lists] @ queries[:, :, None])[:, :, 0],
    )


def _mask_duplicates(node_lists: np.ndarray) -> np.ndarray:
    """Sort each list and replace its duplicates with padding."""
    node_lists = np.sort(node_lists, axis=1)
    node_lists[:, 1:][node_lists[:, 1:] == node_lists[:, :-1]] = NO_NODE
    return node_lists

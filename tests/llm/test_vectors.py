"""Test nearest-neighbor search and embedding deduplication against brute-force cosine similarity."""

from collections import defaultdict

import numpy as np
import pytest

from tarjetero.llm import embedding_dedup, plans
from tarjetero.llm.embedding_dedup import GraphSearchConfig, find_embedding_duplicates
from tarjetero.llm.flat_graph import NO_NODE, build_graph, range_search, robust_prune
from tarjetero.llm.forest import RandomProjectionForest
from tarjetero.llm.neighbors import ForestSearchConfig, find_nearest_neighbors
from tarjetero.llm.vectors import Vectors
from tarjetero.session import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    find_component_roots,
    with_clashing_columns,
)
from tests.support import assert_rows, data_dir, read_stored_rows

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, -np.inf]]
GROUP_RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )


def units(vectors):
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(rng, sizes, noise):
    """Generate near-duplicate clusters with within-cluster cosine similarity near ``1 - noise ** 2``."""
    centers = np.repeat(units(rng.normal(size=(len(sizes), 64))), sizes, axis=0)
    return centers + noise * units(rng.normal(size=centers.shape))


def compute_recall(neighbors_df, rows):
    ids = [row[0] for row in rows]
    matrix = units([row[1] for row in rows])
    neighbors_by_query, hits = defaultdict(list), []
    for row in neighbors_df.orderBy("rank").collect():
        neighbors_by_query[row.query_id].append(row)
    assert set(neighbors_by_query) == {vec_id for vec_id in ids if vec_id % 50 == 0}
    for query_id, neighbors in neighbors_by_query.items():
        similarities = dict(zip(ids, matrix @ matrix[ids.index(query_id)]))
        del similarities[query_id]
        assert [row.rank for row in neighbors] == [1, 2, 3, 4, 5]
        assert neighbors == sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        assert all(
            abs(row.score - similarities[row.vec_id]) < 1e-14 for row in neighbors
        )
        top_k = sorted(similarities, key=similarities.get)[-5:]
        hits += [row.vec_id in top_k for row in neighbors]
    return np.mean(hits)


def brute_force_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (units(vectors) @ units(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = find_component_roots(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    link_counts = zip(ids.tolist(), adjacency.sum(axis=1) - 1)
    return [
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in link_counts
    ]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_neighbor_job_meets_recall_target(spark, scale):
    rows = [row for row in read_stored_rows(data_dir(scale), "embeddings") if row[1]]
    assert (
        compute_recall(plans.embedding_neighbors(spark, data_dir(scale)), rows) >= 0.95
    )


def test_recall_holds_in_deep_forests_with_a_dense_cluster(spark):
    rng = np.random.default_rng(10)
    matrix = np.vstack(
        [rng.normal(size=(8000, 64)), make_clustered_vectors(rng, [4000], 0.05)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    vectors = make_embeddings_df(spark, rows)
    config = ForestSearchConfig(min_shards=2)
    neighbors_df = find_nearest_neighbors(
        vectors, vectors.filter("vec_id % 50 = 0"), search=config
    )
    assert compute_recall(neighbors_df, rows) >= 0.92


def test_recall_is_preserved_when_queries_span_multiple_blocks(spark):
    matrix = np.random.default_rng(11).normal(size=(60, 4)).tolist()
    rows = [(50 * index, vector, 0) for index, vector in enumerate(matrix)]
    vectors = make_embeddings_df(spark, rows)
    config = ForestSearchConfig(shard_values=80, min_shards=1)
    assert (
        compute_recall(find_nearest_neighbors(vectors, vectors, search=config), rows)
        == 1
    )


def test_forest_finds_near_duplicate_within_first_leaves():
    matrix = units(
        make_clustered_vectors(np.random.default_rng(12), [2] * 2000, 0.05)
    ).astype(np.float32)
    forest = RandomProjectionForest(matrix[::2], trees=8, leaf_size=16, seed=0)
    for duplicate_index, query in enumerate(matrix[1:200:2]):
        candidates = forest.candidates(query, leaves=16)
        assert duplicate_index in candidates and len(candidates) <= 256


def test_neighbor_search_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1e200, 0.0]),
        (3, [1e-200, 1e-200]),
        (2, [1e-200, 1e-200]),
        (4, [-1.0, 0.0]),
    ]
    edge_case_rows = [
        (4, [-2.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    vectors = make_embeddings_df(
        spark, [(*row, None) for row in [*valid_rows, valid_rows[1], *edge_case_rows]]
    )
    vectors = with_clashing_columns(vectors, "rank", "score", "shard", "block")
    neighbors_df = find_nearest_neighbors(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 5")
    )
    expected = [(1, 1, 2, 0.5**0.5), (1, 2, 3, 0.5**0.5), (1, 3, 4, -1.0)]
    assert_rows(neighbors_df.drop("audited_recall"), expected)
    assert (
        find_nearest_neighbors(make_embeddings_df(spark, []), vectors).collect() == []
    )
    assert (
        find_nearest_neighbors(vectors, make_embeddings_df(spark, [])).collect() == []
    )


def test_pruning_drops_candidates_occluded_by_a_closer_neighbor():
    angles = np.radians([0, 10, 12, 20, -30])
    unit_vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbors = robust_prune(
        unit_vectors, np.array([0]), np.array([[3, 2, 0, 4, 1, 1, NO_NODE]]), 3
    )
    assert neighbors.tolist() == [[1, 4, NO_NODE]]


@pytest.mark.parametrize("seed", range(5))
def test_range_search_finds_outliers_near_a_dense_cluster(seed):
    rng = np.random.default_rng(seed)
    cluster = make_clustered_vectors(rng, [600], 0.06)
    outliers = cluster[0] + 2 * units(rng.normal(size=(12, 64)))
    indexed_vectors, queries = (
        Vectors(units(matrix), np.ones(len(matrix)))
        for matrix in (
            np.vstack([cluster, outliers]),
            outliers + 0.2 * units(rng.normal(size=outliers.shape)),
        )
    )
    edges = build_graph(indexed_vectors.units, 24, 16, 0)
    no_hints = np.full((12, 1), NO_NODE)
    hits = range_search(indexed_vectors, edges, queries, no_hints, 16, 0.98)
    assert sorted(pair for hit in hits for pair in zip(*hit)) == [
        (n, 600 + n) for n in range(12)
    ]


@pytest.mark.parametrize("shard_rows", [2048, 150])
def test_duplicate_groups_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(13)
    random_walk = np.cumsum(
        0.15 * units(rng.normal(size=(40, 64))), axis=0
    ) + make_clustered_vectors(rng, [40], 0)
    cluster_specs = [
        ([900], 0.06),
        ([2, 3, 9] * 60, 0.1),
        ([60], 0.145),
        ([50], 0),
        ([1] * 1500, 0),
    ]
    matrix = np.vstack(
        [
            random_walk,
            *(
                make_clustered_vectors(rng, sizes, noise)
                for sizes, noise in cluster_specs
            ),
        ]
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int).tolist()
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist(), labels))
    result = find_embedding_duplicates(
        make_embeddings_df(spark, rows), search=GraphSearchConfig(shard_rows=shard_rows)
    )
    assert_rows(result.select(*GROUP_RESULT_COLUMNS), brute_force_groups(rows))


def test_failed_recall_audit_widens_search(spark):
    matrix = make_clustered_vectors(np.random.default_rng(14), [2] * 300, 0.14)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    low_recall_config = GraphSearchConfig(degree=4, beam=4, shard_rows=600, recall=0)
    recalls = [
        find_embedding_duplicates(make_embeddings_df(spark, rows), search=config)
        .first()
        .audited_recall
        for config in (
            low_recall_config,
            GraphSearchConfig(degree=4, beam=4, shard_rows=600, recall=0.97),
        )
    ]
    assert recalls[0] < 0.97 <= recalls[1]


def test_recall_audit_keeps_sampling_until_it_finds_rare_links(spark):
    matrix = make_clustered_vectors(
        np.random.default_rng(15), [2] * 12 + [1] * 1000, 0.13
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    low_recall_config = GraphSearchConfig(degree=4, beam=4, audit_rows=8, recall=0)
    result = find_embedding_duplicates(
        make_embeddings_df(spark, rows), search=low_recall_config
    ).collect()
    true_link_counts = {
        vec_id: n_links for vec_id, n_links, *_ in brute_force_groups(rows)
    }
    recall = np.mean(
        [
            row.n_links / true_link_counts[row.vec_id]
            for row in result
            if true_link_counts[row.vec_id]
        ]
    )
    assert recall < 1 and result[0].audited_recall == pytest.approx(recall, abs=1e-6)


def test_audit_without_links_reports_null_recall_and_uses_full_search_range(
    spark, monkeypatch
):
    original_route = embedding_dedup._route
    range_fractions = []

    def route_spy(centers, threshold, deviations, cells):
        range_fractions.append(min(1, deviations / 64**0.5))
        return original_route(centers, threshold, deviations, cells)

    monkeypatch.setattr(embedding_dedup, "_route", route_spy)
    matrix = make_clustered_vectors(np.random.default_rng(16), [1] * 100, 0)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    config = GraphSearchConfig(shard_rows=32, sample_rows=32, audit_rows=16)
    result = find_embedding_duplicates(
        make_embeddings_df(spark, rows), search=config
    ).select("audited_recall")
    assert result.dtypes == [("audited_recall", "double")]
    assert result.distinct().collect() == [(None,)] and range_fractions == [1]


def test_dedup_handles_edge_case_rows(spark):
    duplicates = [
        (1, [1e200, 0.0], 0),
        (2, [1e-200, 0.0], 0),
        (3, [1.0, 0.1], 0),
        (3, [1.0, 0.1], 0),
    ]
    singletons = [
        (4, [1.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0], 0),
    ]
    singletons += [
        (None, [1.0, 0.0], 0),
        *((n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 10)),
    ]
    vectors = with_clashing_columns(
        make_embeddings_df(spark, duplicates + singletons), "n_links", "kept"
    )
    result = find_embedding_duplicates(vectors)
    expected = [(n, 3, 1, n == 1) for n, *_ in duplicates] + [
        (n, 0, n, True) for n, *_ in singletons
    ]
    assert_rows(result.select(*GROUP_RESULT_COLUMNS), expected)
    assert_extra_columns_preserved(result)
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_dedup_job_preserves_distinct_vectors(spark, corpus):
    rows = read_stored_rows(corpus, "embeddings")
    valid_rows = [row for row in rows if row[1] and row[2] is not None]
    expected = {row[0]: (row[0], 0, row[0], True) for row in rows}
    expected |= {row[0]: row for row in brute_force_groups(valid_rows)}
    assert_rows(
        plans.embedding_dedup(spark, corpus).select(*GROUP_RESULT_COLUMNS),
        list(expected.values()),
    )

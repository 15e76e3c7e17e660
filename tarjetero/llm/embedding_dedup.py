"""Near-duplicate vector detection by range search over a robust-pruned flat graph.

1. Deduplicate identical vectors into nodes, and fit centres to a bounded sample of the nodes.
2. Assign each node to the shards of its two nearest centres. Split oversized shards by hash.
3. Build a graph for each shard, and merge each node's adjacency lists.
4. Query every shard within each node's search radius. An edge is counted only once, in the shard of
   its target's nearest centre. Tasks return counts and spanning edges, never all pairs.
5. Audit recall by brute force on a sample, and retry with a wider search if it is too low.
   The sample grows until it has enough edges. If it never does, step 4 uses the full radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column
from tarjetero.llm.arrays import (
    list_array,
    get_parent_indices,
    runs,
    compute_spanning_edges,
)
from tarjetero.llm.flat_graph import NO_NODE, build_graph, to_padded_lists, range_search
from tarjetero.llm.frames import (
    left_join_as_struct,
    bounded_sample,
    find_components,
    compute_num_partitions,
    with_output_columns,
)
from tarjetero.llm.vectors import Vectors, chunks, fit_centers, is_finite_nonzero
from tarjetero.operators.combine import lookup_join, splittable_join, union_all

_OVERLAP = 2
_ROWS_PER_CENTER = 64
# Along any axis, a neighbour in a random direction is within this many standard deviations.
_DEVIATIONS = 3
# Audit blocks double in size, up to this multiple of the first block.
_AUDIT_GROWTH = 16
_SHARD = ("family", "cell", "part")


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for graph construction, search and the recall audit.

    Shards have about ``shard_rows`` nodes, and at most twice that. Centres are fitted to at most
    ``sample_rows`` nodes, with at most one centre per four sampled nodes. The audit compares about
    ``audit_rows`` nodes against all others, adding blocks until it has ``audit_linked`` nodes with
    an edge. If about ``sample_rows`` nodes do not yield that many, the search probes every shard
    within the full radius. The ``beam`` width and any reduced probe radius double until the audited
    recall reaches ``recall``.
    """

    degree: int = 24
    beam: int = 16
    shard_rows: int = 2048
    sample_rows: int = 2**17
    audit_rows: int = 1024
    recall: float = 0.99
    seed: int = 0
    audit_linked: int = 256


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    search: GraphSearchConfig = GraphSearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links`` (number of other rows linked directly), ``component_id`` (minimum id in the
    connected component), ``kept`` (whether the row has that id) and ``audited_recall`` (mean recall
    of the audited vectors, or null if none of them links to another vector). Existing columns with
    those names are replaced. There are no false positives.

    All rows are preserved, so empty input gives empty output. A row is never linked if its id or
    label is null, or its vector is null, zero or has a null or non-finite element. Vectors of
    different dimensions are never linked. Duplicate rows are linked like any identical vectors.
    Without a ``label_column``, all vectors are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    row_id = column(id_column)
    vector = column(vector_column)
    label = column(label_column) if label_column else lit(0)
    family = concat_ws(":", F.size(vector), label.cast("string"))
    digest = struct(*(xxhash64(lit(salt), family, vector).alias(salt) for salt in "ab"))
    join_key = when(
        row_id.isNotNull() & label.isNotNull() & is_finite_nonzero(vector), digest
    )

    with scratch_folder(df.sparkSession) as scratch_dir:
        keyed_df = df.select(join_key, family, vector, row_id).toDF(
            "key", "family", "vector", "id"
        )
        nodes_df = stage(_build_nodes(keyed_df.filter("key IS NOT NULL")), scratch_dir)
        edges_df, recall = _find_similarity_edges(
            nodes_df, threshold, search, scratch_dir
        )
        components_df = stage(_assign_components(nodes_df, edges_df))

    joined_df, node_info = left_join_as_struct(df, join_key, components_df)
    component_id = coalesce(node_info["component"], row_id)
    outputs = {
        "n_links": coalesce(node_info["links"], lit(0)),
        "component_id": component_id,
        "kept": row_id.eqNullSafe(component_id),
        "audited_recall": lit(recall).cast("double"),
    }
    return with_output_columns(joined_df, df, outputs)


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by family (dimension and label) and vector, and assign unique node ids."""
    deduped_df = rows.groupBy("key", "family", "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("first")
    )
    return deduped_df.withColumns(
        {"node": monotonically_increasing_id(), "draw": col("key.a")}
    )


def _find_similarity_edges(
    nodes_df: DataFrame, threshold: float, search: GraphSearchConfig, scratch_dir: str
) -> tuple[DataFrame, float | None]:
    """Build the graph, then widen the search until it meets the recall target or the beam limit."""
    family_sizes_df = stage(
        nodes_df.groupBy("family").agg(F.count("*").alias("size")), scratch_dir
    )
    total, max_size = (
        size or 0 for size in family_sizes_df.agg(F.sum("size"), F.max("size")).first()
    )
    num_centers = ceil(_OVERLAP * max_size / search.shard_rows)
    sample_size = min(
        search.sample_rows, max(search.audit_rows, _ROWS_PER_CENTER * num_centers)
    )
    sample_df = bounded_sample(nodes_df, col("key.b"), sample_size, total)
    centers = _fit_centers(sample_df.select("vector").toArrow(), num_centers)
    exact_df, num_linked = _build_recall_ground_truth(
        nodes_df, total, threshold, search, scratch_dir
    )
    deviations = _DEVIATIONS if num_linked >= max(search.audit_linked, 1) else inf

    cells = F.ceil(_OVERLAP * col("size") / search.shard_rows)
    sized_df = lookup_join(nodes_df.drop("key", "first"), family_sizes_df, "family")
    tasks = compute_num_partitions(nodes_df, total, 8 * search.shard_rows)
    graph_df = None
    multiplier = 1
    while True:
        route = _route(centers, threshold, multiplier * deviations, cells)
        probes_df = sized_df.select("*", route.alias("turn", "cell"))
        probes_df = _split_oversized_cells(
            stage(probes_df.drop("size"), scratch_dir), search.shard_rows, scratch_dir
        )
        graph_df = graph_df or stage(
            _build_shard_graphs(probes_df, search, tasks), scratch_dir
        )
        probes_df = splittable_join(probes_df, graph_df, "node")
        edges_df = stage(
            _search(probes_df, threshold, search.beam * multiplier, tasks), scratch_dir
        )
        recall = _compute_recall(edges_df, exact_df)
        is_max_beam = search.beam * multiplier >= 4 * search.shard_rows
        if recall is None or recall >= search.recall or is_max_beam:
            return edges_df, recall
        multiplier *= 2


def _group_row_indices(
    values: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct value with its row indices."""
    order = np.argsort(values := np.asarray(values), kind="stable")
    for start, count in zip(*runs(values[order])):
        yield values[order[start]], order[start : start + count]


def _fit_centers(sample: pa.Table, num_centers: int) -> dict[int, np.ndarray]:
    """Fit centres for each vector dimension. Smaller families use only a prefix of them."""
    centers = {}
    for dimension, rows in _group_row_indices(pc.list_value_length(sample["vector"])):
        unit_vectors = Vectors.of(sample["vector"].take(rows)).units
        centers[dimension] = fit_centers(
            unit_vectors, min(num_centers, ceil(len(rows) / 4))
        )
    return centers


def _route(
    centers: dict[int, np.ndarray], threshold: float, deviations: float, cells: Column
) -> Column:
    """Rank a node's probe cells by distance: the nearest two, and any with a boundary in range."""

    def find_probe_cells(
        unit_vectors: np.ndarray, cell_centers: np.ndarray
    ) -> list[np.ndarray]:
        radius = sqrt(2 - 2 * threshold) * min(
            1, deviations / sqrt(unit_vectors.shape[1])
        )
        similarities = unit_vectors @ cell_centers.T
        order = np.argsort(-similarities, kind="stable")
        center_distances = np.sqrt(
            np.maximum(2 - 2 * cell_centers[order[:, 0]] @ cell_centers.T, 0)
        )
        mask = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= radius * center_distances + 1e-5
        )
        mask = np.take_along_axis(mask, order, axis=1) | (
            np.arange(len(cell_centers)) < _OVERLAP
        )
        return np.split(order[mask], np.cumsum(mask.sum(axis=1))[:-1])

    def route_batch(vectors: pa.Array, cell_counts: pa.Array) -> pa.Array:
        routes = [[0]] * len(vectors)
        group_keys = (
            pc.list_value_length(vectors).to_numpy().astype(np.int64) << 32
            | cell_counts.to_numpy()
        )
        for group_key, rows in _group_row_indices(group_keys):
            if group_key >> 32 in centers:
                cell_centers = centers[group_key >> 32][: group_key & 0xFFFFFFFF]
                for chunk in chunks(
                    len(rows), len(cell_centers) + cell_centers.shape[1]
                ):
                    unit_vectors = Vectors.of(vectors.take(rows[chunk])).units
                    for row, cell_ids in zip(
                        rows[chunk], find_probe_cells(unit_vectors, cell_centers)
                    ):
                        routes[row] = cell_ids.tolist()
        return pa.array(routes, pa.list_(pa.int32()))

    return posexplode(arrow_udf(route_batch, "ARRAY<INT>")("vector", cells))


def _split_oversized_cells(
    probes_df: DataFrame, shard_rows: int, scratch_dir: str
) -> DataFrame:
    """Hash each cell's members into ``parts`` and its queries into ``blocks`` of bounded size."""
    probes_df = probes_df.withColumn("place", struct("family", "cell"))
    split_counts_df = probes_df.groupBy("place").agg(
        F.ceil(count_if(col("turn") < _OVERLAP) / (2 * shard_rows)).alias("parts"),
        F.ceil(F.count("*") / (2 * shard_rows)).alias("blocks"),
    )
    joined_df = lookup_join(
        probes_df, stage(split_counts_df.filter("parts > 0"), scratch_dir), "place"
    ).drop("place")
    return joined_df.withColumns(
        {"part": pmod("draw", "parts"), "block": pmod("draw", "blocks")}
    )


def _build_shard_graphs(
    probes_df: DataFrame, search: GraphSearchConfig, tasks: int
) -> DataFrame:
    """Build each shard's graph, and merge each node's ``neighbors`` across its two shards."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("draw")
        node_ids = members["node"].to_numpy()
        unit_vectors = Vectors.of(members["vector"]).units
        edges = build_graph(unit_vectors, search.degree, search.beam, search.seed)
        neighbors = list_array(
            (edges != NO_NODE).sum(axis=1), node_ids[edges[edges != NO_NODE]]
        )
        return pa.table({"node": node_ids, "neighbors": neighbors})

    return (
        probes_df.filter(col("turn") < _OVERLAP)
        .repartition(tasks, *_SHARD)
        .groupBy(*_SHARD)
        .applyInArrow(build_shard_graph, "node BIGINT, neighbors ARRAY<BIGINT>")
        .groupBy("node")
        .agg(expr("array_distinct(flatten(collect_list(neighbors))) AS neighbors"))
    )


def _search(probes_df: DataFrame, threshold: float, beam: int, tasks: int) -> DataFrame:
    """Run a range search for every (member part, query block) tile of each cell.

    A result row is either an edge from ``a`` to ``b``, or has ``a = b`` and holds that node's
    ``links`` count.
    """

    def group_by_tile(df: DataFrame, name: str):
        df = df.withColumn(name, expr(f"explode(sequence(0L, {name}s - 1))"))
        # Both cogroup sides share a source, so re-alias the columns to avoid self-join ambiguity.
        df = df.select(*(col(col_name).alias(col_name) for col_name in df.columns))
        return df.repartition(tasks, *_SHARD, "block").groupBy(*_SHARD, "block")

    def search_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        results = np.empty((3, 0), np.int64)
        if len(members) and len(queries):
            members = members.sort_by("draw")
            queries = queries.sort_by("draw")
            results = _search_tile(members, queries, threshold, beam)
        return pa.table(list(results), ["a", "b", "links"])

    cogrouped = group_by_tile(
        probes_df.filter(col("turn") < _OVERLAP), "block"
    ).cogroup(group_by_tile(probes_df, "part"))
    return cogrouped.applyInArrow(search_tile, "a BIGINT, b BIGINT, links BIGINT")


def _search_tile(
    members: pa.Table, queries: pa.Table, threshold: float, beam: int
) -> np.ndarray:
    """Return the ``_search`` output columns for one member part and one query block."""

    def get_local_neighbors(table: pa.Table) -> np.ndarray:
        rows = get_parent_indices(np.asarray(pc.list_value_length(table["neighbors"])))
        indices = pc.index_in(
            pc.list_flatten(table["neighbors"]), members["node"]
        ).fill_null(NO_NODE)
        indices = np.asarray(indices)
        return np.sort(
            to_padded_lists(
                rows[indices != NO_NODE], indices[indices != NO_NODE], len(table)
            )
        )

    member_ids = members["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    is_primary_cell = members["turn"].to_numpy() == 0
    copies = members["copies"].to_numpy()
    member_vectors = Vectors.of(members["vector"])
    query_vectors = Vectors.of(queries["vector"])
    counts = np.zeros(len(query_ids), np.int64)
    edges = np.empty((2, 0), np.int64)
    hits = range_search(
        member_vectors,
        get_local_neighbors(members),
        query_vectors,
        get_local_neighbors(queries),
        beam,
        threshold,
    )
    for query_idx, member_idx in hits:
        should_count = is_primary_cell[member_idx] & (
            query_ids[query_idx] != member_ids[member_idx]
        )
        query_idx = query_idx[should_count]
        member_idx = member_idx[should_count]
        np.add.at(counts, query_idx, copies[member_idx])
        edges = compute_spanning_edges(
            np.hstack([edges, [query_ids[query_idx], member_ids[member_idx]]])
        )
    totals = np.stack([query_ids, query_ids, counts])[:, counts > 0]
    return np.hstack([totals, np.vstack([edges, 0 * edges[:1]])])


def _build_recall_ground_truth(
    nodes_df: DataFrame,
    total: int,
    threshold: float,
    search: GraphSearchConfig,
    scratch_dir: str,
) -> tuple[DataFrame, int]:
    """Run ``_count_exact_edges`` on as many blocks as needed. Return the union and its row count."""
    bucket = pmod("key.b", lit(max(total, 1)))
    limit = min(total, search.sample_rows)
    initial_size = max(search.audit_rows, 1)
    count_dfs = []
    num_linked = 0
    start = 0
    stop = initial_size
    while True:
        block = nodes_df.filter((bucket >= start) & (bucket < min(stop, limit)))
        block = block.select("node", "family", "vector").toArrow()
        count_dfs.append(
            stage(_count_exact_edges(nodes_df, block, threshold), scratch_dir)
        )
        num_linked += count_dfs[-1].count()
        if num_linked >= search.audit_linked or stop >= limit:
            return union_all(count_dfs), num_linked
        start = stop
        stop = stop + min(stop, _AUDIT_GROWTH * initial_size)


def _count_exact_edges(
    nodes_df: DataFrame, audit_sample: pa.Table, threshold: float
) -> DataFrame:
    """Count each audited node's edges by brute force, omitting nodes that have none."""
    queries_by_family = {
        family: (
            audit_sample["node"].to_numpy()[rows],
            Vectors.of(audit_sample["vector"].take(rows)),
        )
        for family, rows in _group_row_indices(audit_sample["family"])
    }

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for family, rows in _group_row_indices(batch["family"]):
                if family not in queries_by_family:
                    continue
                (query_ids, query_vectors), members = queries_by_family[
                    family
                ], batch.take(rows)
                member_vectors = Vectors.of(members["vector"])
                for chunk in chunks(len(query_ids), len(rows)):
                    is_match = (
                        query_vectors.all_cosines(chunk, member_vectors)
                        >= threshold + 1e-12
                    )
                    is_match &= query_ids[chunk, None] != members["node"].to_numpy()
                    counts = is_match @ members["copies"].to_numpy()
                    yield pa.record_batch(
                        {"a": query_ids[chunk], "exact": counts}
                    ).filter(counts > 0)

    partial_df = nodes_df.select("node", "family", "vector", "copies")
    partial_df = partial_df.mapInArrow(count_edges, "a BIGINT, exact BIGINT")
    return partial_df.groupBy("a").agg(F.sum("exact").alias("exact"))


def _compute_recall(edges_df: DataFrame, exact: DataFrame) -> float | None:
    """Return the mean recall of the audited nodes, or None if they have no true edges."""
    true_counts = dict(exact.collect())
    found_counts = dict(
        lookup_join(edges_df, exact, "a", "left_semi")
        .groupBy("a")
        .sum("links")
        .collect()
    )
    recalls = [
        min(1, found_counts.get(node, 0) / count) for node, count in true_counts.items()
    ]
    return round(float(np.mean(recalls)), 6) if recalls else None


def _assign_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each node's ``key``, its ``links`` count and the minimum id in its ``component``."""
    counts_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    members_df = nodes_df.select("key", "node", "copies", "first")
    members_df = lookup_join(
        members_df, find_components(edges_df.filter("a <> b")), "node", "left"
    )
    members_df = members_df.withColumn("root", coalesce("root", "node"))
    min_ids_df = members_df.groupBy("root").agg(F.min("first").alias("component"))
    joined_df = splittable_join(
        splittable_join(members_df, min_ids_df, "root"), counts_df, "node", "left"
    )
    return joined_df.selectExpr(
        "key", "coalesce(links, 0) + copies - 1 AS links", "component"
    )

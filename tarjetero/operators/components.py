"""Connected components of a graph given as an edge list.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest path length,
and the number of edges never grows. Before each iteration, every task also collapses its own
edges locally, which resolves most short paths immediately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tarjetero.folders import delete_temp_folder, create_run_folder, stage
from tarjetero.operators.combine import splittable_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has two integer or string columns. No row is returned for the roots themselves.
    """
    edges = edge_list.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    spark = edge_list.sparkSession
    staging_folder = None
    while True:
        previous_folder = staging_folder
        staging_folder = create_run_folder(spark, "links")
        edges = stage(_collapse_locally(edges.distinct()), staging_folder)
        if previous_folder:
            delete_temp_folder(spark, previous_folder)
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to the smallest root of its current root, if there is one."""
    min_roots = edges.groupBy(expr("node AS via")).agg(expr("min(root) AS higher"))
    joined = splittable_join(
        edges.withColumnRenamed("root", "via"), min_roots, "via", "left"
    )
    return joined.selectExpr("node", "coalesce(higher, via) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and connect its other roots to that root."""
    min_roots = edges.groupBy("node").agg(expr("min(root) AS least_root"))
    return splittable_join(edges, min_roots, "node").selectExpr(
        "if(root = least_root, node, root) AS node", "least_root AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root is itself a child."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (member, below)")
    node_status = endpoints.groupBy("member").agg(
        expr("bool_or(below) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _collapse_locally(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with star graphs that preserve its connectivity."""

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            _, first_indices, inverse_indices = np.unique(
                endpoints.to_numpy(zero_copy_only=False),
                return_index=True,
                return_inverse=True,
            )
            nodes = np.arange(len(first_indices))
            root = nodes.copy()
            pairs = inverse_indices.reshape(2, -1)
            while (pairs[0] != pairs[1]).any():
                np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                pairs = root[pairs]
            is_child = root != nodes
            star_edges = [
                endpoints.take(first_indices[is_child]),
                endpoints.take(first_indices[root[is_child]]),
            ]
            yield pa.RecordBatch.from_arrays(star_edges, schema=batch.schema)

    return edges.mapInArrow(collapse_batches, edges.schema)

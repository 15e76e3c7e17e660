"""Approximate nearest neighbor search by cosine similarity, using random projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so dense regions cannot cause skew.
Every query block is paired with every shard to form a tile. For each tile, a task builds a forest,
tunes the number of leaves to probe against a brute-force baseline to reach the target recall, and
reranks the vectors in those leaves by exact similarity. Spark then merges the per-shard top k.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tarjetero.functions.columns import column
from tarjetero.llm.arrays import get_parent_indices
from tarjetero.llm.forest import RandomProjectionForest
from tarjetero.llm.vectors import Vectors, is_finite_nonzero

_NEIGHBORS_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
        ("audited_recall", pa.float64()),
    ]
)
# Upper bound on the rounding error of single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ForestSearchConfig:
    """Configuration for indexing and searching shards.

    Each shard and query block holds at most roughly ``shard_values`` vector components. Each task
    measures recall on a sample of up to ``audit_queries`` queries, and probes more leaves until it
    reaches the target ``recall``.
    """

    trees: int = 16
    leaf_size: int = 64
    recall: float = 0.95
    audit_queries: int = 64
    shard_values: int = 2**22
    min_shards: int = 8
    seed: int = 0


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: ForestSearchConfig = ForestSearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's top ``k`` vectors by cosine similarity, excluding the query's own id.

    Returns ``query_id``, ``rank`` (one-based, ties broken by ascending id), ``vec_id``, ``score``
    (exact double-precision cosine similarity) and ``audited_recall`` (the recall measured in the
    vector's shard). Other input columns are ignored. Every vector is indexed.

    Rows are skipped if their integer id is null, or their vector is null, zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate ids are
    deduplicated by keeping the maximum vector. A query returns fewer than ``k`` rows only if there
    are fewer than ``k`` candidates, so an empty table produces no results.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def assign_partitions(
        df: DataFrame, partition_column: str, min_partitions: int
    ) -> tuple[DataFrame, int]:
        df = df.select(column(id_column).cast("bigint"), column(vector_column))
        df = df.toDF("id", "vector").filter(
            isnotnull("id") & is_finite_nonzero(col("vector"))
        )
        num_components = df.agg(F.sum(size("vector"))).first()[0] or 0
        num_partitions = max(min_partitions, ceil(num_components / search.shard_values))
        df = df.groupBy("id").agg(F.max("vector").alias("vector"))
        partition_id = pmod(xxhash64("id"), lit(num_partitions)).cast("int")
        return (
            df.withColumns(
                {"dimension": size("vector"), partition_column: partition_id}
            ),
            num_partitions,
        )

    index_df, num_shards = assign_partitions(vectors, "shard", search.min_shards)
    query_df, num_blocks = assign_partitions(queries, "block", 1)

    def replicate_to_tiles(df: DataFrame, replica_column: str, num_replicas: int):
        tile_keys = ("dimension", "shard", "block")
        df = df.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.repartition(2 * num_shards * num_blocks, *tile_keys).groupBy(
            *tile_keys
        )

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _NEIGHBORS_SCHEMA.empty_table()
        return _SearchTile(
            shard.sort_by("id"), query_block.sort_by("id"), k, search
        ).results()

    cogrouped = replicate_to_tiles(index_df, "block", num_blocks).cogroup(
        replicate_to_tiles(query_df, "shard", num_shards)
    )
    output_schema = (
        "query_id BIGINT, vec_id BIGINT, score DOUBLE, audited_recall DOUBLE"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_tile, output_schema)
        .select("query_id", rank.alias("rank"), "vec_id", "score", "audited_recall")
        .filter(col("rank") <= k)
    )


class _SearchTile:
    """Searches one shard's forest for one block of queries. Both inputs must be sorted by id."""

    def __init__(
        self, shard: pa.Table, query_block: pa.Table, k: int, search: ForestSearchConfig
    ) -> None:
        self._ids = shard["id"].to_numpy()
        self._query_ids = query_block["id"].to_numpy()
        self._vectors = Vectors.of(shard["vector"])
        self._queries = Vectors.of(query_block["vector"])
        self._forest = RandomProjectionForest(
            self._vectors.units, search.trees, search.leaf_size, search.seed
        )
        self._k, self._search = k, search

    def results(self) -> pa.Table:
        """Return the nearest neighbors in this shard for every query."""
        num_leaves, recall = self._tune()
        neighbor_rows, scores = zip(
            *(
                self._nearest(query_index, num_leaves)
                for query_index in range(len(self._queries))
            )
        )
        query_indices = get_parent_indices([len(rows) for rows in neighbor_rows])
        columns = (
            self._query_ids[query_indices],
            self._ids[np.concatenate(neighbor_rows)],
            np.concatenate(scores),
        )
        return pa.table(
            [*columns, np.full(len(query_indices), recall)], schema=_NEIGHBORS_SCHEMA
        )

    def _nearest(
        self, query_index: int, num_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank candidates from a query's best leaves, probing more if fewer than k are found."""
        unit_query = self._queries.units[query_index]
        candidates = self._forest.candidates(unit_query, num_leaves)
        candidates = candidates[self._ids[candidates] != self._query_ids[query_index]]
        if len(candidates) < self._k and num_leaves < self._forest.leaves:
            return self._nearest(query_index, 2 * num_leaves)
        if len(candidates) > self._k:
            approx_scores = self._vectors.units[candidates] @ unit_query
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -self._k)[-self._k] - _ROUNDING_TOLERANCE
            ]
        scores = self._vectors.cosines(
            candidates, self._queries, np.full(len(candidates), query_index)
        )
        top_k = np.argsort(-scores, kind="stable")[: self._k]
        return candidates[top_k], scores[top_k]

    def _tune(self) -> tuple[int, float]:
        """Tune the number of leaves to probe on sampled queries; return it and measured recall."""
        rng = np.random.default_rng(self._search.seed)
        ground_truth = {}
        for query_index in rng.permutation(len(self._queries))[
            : self._search.audit_queries
        ]:
            scores = self._queries.all_cosines([query_index], self._vectors)[0]
            if len(
                top_scores := np.sort(
                    scores[self._ids != self._query_ids[query_index]]
                )[-self._k :]
            ):
                ground_truth[query_index] = top_scores
        num_expected, num_leaves = (
            sum(map(len, ground_truth.values())),
            self._search.trees,
        )
        while True:
            hits = sum(
                np.count_nonzero(
                    self._nearest(query_index, num_leaves)[1] >= top_scores[0] - 1e-12
                )
                for query_index, top_scores in ground_truth.items()
            )
            if (
                hits >= self._search.recall * num_expected
                or num_leaves >= self._forest.leaves
            ):
                return num_leaves, hits / num_expected if num_expected else 1.0
            num_leaves = ceil(1.5 * num_leaves)

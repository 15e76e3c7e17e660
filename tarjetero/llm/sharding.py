"""Sharding by best-fit-decreasing bin packing of groups that must be co-located.

Spark aggregates the groups and sorts them by size. Bin packing only needs a histogram of group
sizes, and ``n`` bytes have fewer than ``sqrt(2 n) + 1`` distinct sizes. The result is a run-length
encoded assignment of the sorted groups. Each run either exhausts a size or fills more than half of
a shard's remaining capacity, so there is at most one run per size plus 64 per shard. Each task then
looks up its own groups in those runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, lit, struct

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column
from tarjetero.llm.frames import (
    left_join_as_struct,
    assign_global_row_numbers,
    with_output_columns,
)
from tarjetero.llm.packing import best_fit_decreasing, find_bin_capacity
from tarjetero.operators.combine import splittable_join


def assign_shards(
    df: DataFrame,
    size: Column | str,
    group: Column | str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign rows to shards of ``capacity`` by best-fit bin packing, never splitting a group.

    Pass ``shards`` instead to search for the smallest capacity that fits in that many shards,
    which makes their sizes nearly equal. A group that exceeds the capacity gets its own shard.

    Adds ``shard`` and ``slot``, both consecutive from 0, overwriting existing columns with those
    names. A group occupies consecutive slots ordered by id, nulls first. Duplicate rows are each
    counted and assigned a slot. Groups of equal size are packed in key order. Null keys form one
    group, null and negative sizes are treated as 0, and empty input produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    key = struct(column(group).alias("value"))
    size = greatest(column(size).cast("bigint"), lit(0))

    with scratch_folder(df.sparkSession) as scratch:
        staged = stage(df, scratch)
        groups = staged.select(key.alias("key"), size.alias("size"))
        groups = groups.groupBy("key").agg(F.sum("size").alias("size"))
        joined, assignment = left_join_as_struct(
            staged, key, _bin_pack_groups(groups, capacity, shards), splittable_join
        )
        shard = assignment["shard"]
        ordered, row_number = assign_global_row_numbers(
            joined, shard, key, column(id_column)
        )

    shard_offsets = ordered.groupBy(shard.alias("key")).agg(
        F.min(row_number).alias("first")
    )
    joined, offset = left_join_as_struct(ordered, shard, stage(shard_offsets))
    return with_output_columns(
        joined, df, {"shard": shard, "slot": row_number - offset["first"]}
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as ``shard=<n>`` Parquet partitions.

    A shard that spans multiple tasks is written as multiple files, each sorted by slot.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _bin_pack_groups(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign a ``shard`` to each group, given its ``key`` and ``size``."""
    groups, row_number = assign_global_row_numbers(groups, desc("size"), col("key"))
    histogram = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    size_counts = list(
        zip(histogram["size"].to_pylist(), histogram["count"].to_pylist())
    )
    assignments = best_fit_decreasing(
        size_counts, capacity or find_bin_capacity(size_counts, shards)
    )
    shard_ids, run_lengths = np.array(assignments, np.int64).reshape(-1, 2).T
    run_ends = np.cumsum(run_lengths)

    def lookup_shards(row_numbers: pa.Array) -> pa.Array:
        return pa.array(
            shard_ids[np.searchsorted(run_ends, row_numbers.to_numpy(), "right")],
            pa.int32(),
        )

    return groups.select(
        "key", arrow_udf(lookup_shards, "INT")(row_number).alias("shard")
    )

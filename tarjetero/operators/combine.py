"""Joins, unions and partitioning shared by the other operators."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tarjetero.functions.columns import unique_column_name

# Maximum estimated size of a DataFrame considered small enough for a single task to hold.
SMALL_FRAME_BYTES = 16 * 2**20
# Target number of rows per task for sorts and aggregations.
TASK_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, such as the categories, broadcasting it if small to avoid a shuffle.

    A lookup table larger than ``SMALL_FRAME_BYTES``, or of unknown size, falls back to a shuffle
    join via ``splittable_join``.
    """
    if estimate_size_bytes(lookup) <= SMALL_FRAME_BYTES:
        lookup = broadcast(lookup)
    return splittable_join(rows, lookup, key, how)


def splittable_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on one column so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. A preceding aggregation by the join key, or a window
    over it, silently disables the optimisation. Joining on ``greatest(key, key)``, which equals
    the key but is opaque to the optimiser, gives the join dedicated shuffles. Spark can still
    broadcast a side that is small enough.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    if how in ("inner", "left_semi"):
        rows = rows.filter(f"{key} IS NOT NULL")
    right_key = unique_column_name(rows, "_key")
    other = other.withColumnRenamed(key, right_key).filter(f"{right_key} IS NOT NULL")
    join_condition = expr(
        f"greatest({key}, {key}) = greatest({right_key}, {right_key})"
    )
    return rows.join(other, join_condition, how).drop(right_key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending each one's label as ``label_col``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def ensure_parallelism(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition a DataFrame into ``num_partitions`` partitions, by default one per core.

    Streaming DataFrames and large ones with enough partitions are returned unchanged. Small ones
    are always repartitioned, because all rows of a small file may be in a single input split.
    """
    num_partitions = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or (
        estimate_size_bytes(df) >= num_partitions * SMALL_FRAME_BYTES
        and df._jdf.queryExecution().toRdd().getNumPartitions() >= num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which is very large if the size is unknown."""
    if df.isStreaming:
        return sys.maxsize
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold

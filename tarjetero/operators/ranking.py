"""Per-group ranking and share-of-total calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    row_number,
    spark_partition_id,
    struct,
)

from tarjetero.folders import stage

COMPARISONS = ("<=", "=", ">=")


def top_n(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``ranking``, for groups of any size."""
    rank_fn = rank_rows if is_trimmed_early(frame, n) else rank_large_groups
    return filter_by_rank(rank_fn(frame, keys, order), "<=", n)


def is_trimmed_early(frame: DataFrame, n: int) -> bool:
    """Return whether Spark applies a window group limit of ``n`` rows before the shuffle."""
    return n <= int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def filter_by_rank(ranked: DataFrame, comparison: str, n: int) -> DataFrame:
    """Keep the rows whose ``ranking`` is at most, exactly or at least ``n``."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"The comparison must be one of {COMPARISONS}, not {comparison!r}"
        )
    if n < 1:
        raise ValueError("Ranks start at 1")
    filtered = ranked.filter(f"ranking {comparison} {int(n)}")
    return filtered.withColumn("ranking", expr("bigint(ranking)"))


def rank_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``ranking``, the 1-based row number per group. Each group is ranked in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumn("ranking", row_number().over(window))


def rank_large_groups(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Compute the same result as ``rank_rows`` for groups too large for a single task.

    Rows are range-partitioned by key and sort order, then ranked within each partition. Each rank
    is then offset by the group's row count in preceding partitions.
    """
    partitioned = stage(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct("_slice", *keys)
    # Safe to broadcast: only a partition's first group can start in an earlier partition, so
    # there is at most one offset row per partition.
    offsets = broadcast(
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"))
        .select(
            join_key.alias("_piece"),
            F.sum("_rows").over(offset_window).alias("_offset"),
        )
        .filter("_offset IS NOT NULL")
    )
    return (
        rank_rows(partitioned, [*keys, "_slice"], order)
        .join(offsets, join_key == col("_piece"), "left")
        .withColumn("ranking", expr("ranking + coalesce(_offset, 0)"))
        .drop("_slice", "_piece", "_offset")
    )


def share_of_group_total(amount_col: str, *keys: str) -> Column:
    """Return an aggregated amount as a fraction of the total for rows with the same keys."""
    total = F.sum(amount_col).over(Window.partitionBy(*keys))
    return (col(amount_col).cast("double") / total.cast("double")).alias("share")

"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
)

from tarjetero.functions.columns import literal, quoted
from tarjetero.operators.combine import TASK_ROWS, is_auto_broadcastable
from tarjetero.session import SHUFFLE_PARTITIONS

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.004
) -> DataFrame:
    """Find the integer column values estimated to occur in at least ``min_fraction`` of rows.

    Each task builds a frequent-items sketch in a single pass, so the full set of values is never
    shuffled. The sketch is sized to keep the count error below a tenth of the threshold.
    """
    return (
        _estimate_top_values(df, columns, min_fraction)
        .filter(_meets_frequency_threshold(min_fraction))
        .drop("total")
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    min_fraction: float = 0.001,
) -> DataFrame:
    """Perform an inner or left join, salting keys found in at least ``min_fraction`` of ``df``.

    One scan of the key column detects the hot keys, of which there are at most
    ``2 / min_fraction``. Only their rows in ``other`` are replicated for every salt value. A row's
    salt depends on its content and input partition, not on row order, so task retries are
    deterministic.

    The same scan counts the rows. The join uses one partition per ``TASK_ROWS`` rows if that
    exceeds the session's shuffle partition count.
    """
    if is_auto_broadcastable(other):
        # Without the hint, adaptive query execution may replan this as an unsalted shuffle join.
        return df.join(broadcast(other), key, how)
    if how == "inner":
        df = df.filter(f"{key} IS NOT NULL")
    key_hash, join_keys = f"xxhash64({key})", [key]
    top_values = _estimate_top_values(
        df.selectExpr(f"{key_hash} AS key"), ["key"], min_fraction
    )
    key_stats = top_values.withColumn(
        "hot", _meets_frequency_threshold(min_fraction)
    ).collect()
    min_partitions = ceil(key_stats[0].total / TASK_ROWS) if key_stats else 0
    num_partitions = max(
        min_partitions, int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )
    if hot_hashes := [str(row.key_value) for row in key_stats if row.hot]:
        is_hot = f"{key_hash} IN ({', '.join(hot_hashes)})"
        salt_sql = f"if({is_hot}, pmod(hash(*, spark_partition_id()), {num_partitions}), 0) AS _salt"
        explode_salts_sql = (
            f"explode(sequence(0, if({is_hot}, {num_partitions - 1}, 0))) AS _salt"
        )
        df = df.selectExpr("*", salt_sql)
        other = other.selectExpr("*", explode_salts_sql)
        join_keys.append("_salt")
    if min_partitions > 1:
        df = df.repartition(num_partitions, *join_keys)
        other = other.repartition(num_partitions, *join_keys)
    return df.join(other, join_keys, how).drop(*join_keys[1:])


def _estimate_top_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Estimate each column's most frequent values (null if none), with the ``total`` row count."""
    top_k = ceil(2 / min_fraction)
    max_items_tracked = ceil(40 / min_fraction)
    sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr("count(*) AS total"),
        *(
            expr(
                f"approx_top_k_accumulate(bigint({quoted(name)}), {max_items_tracked}) AS sketch_{i}"
            )
            for i, name in enumerate(columns)
        ),
    )
    map_entries_sql = ", ".join(
        f"{literal(name)}, "
        f"approx_top_k_estimate(approx_top_k_combine(sketch_{i}, {max_items_tracked}), {top_k})"
        for i, name in enumerate(columns)
    )
    # Group by a constant so that empty input, which has no sketches to combine, returns no rows.
    return (
        sketches.groupBy(lit(True))
        .agg(expr("sum(total) AS total"), expr(f"map({map_entries_sql}) AS leaders"))
        .selectExpr("total", "explode(leaders) AS (column_name, counts)")
        .selectExpr(
            "total",
            "column_name",
            "inline_outer(counts) AS (key_value, estimated_rows)",
        )
    )


def _meets_frequency_threshold(min_fraction: float) -> Column:
    return isnotnull("key_value") & (
        col("estimated_rows") >= col("total") * min_fraction
    )

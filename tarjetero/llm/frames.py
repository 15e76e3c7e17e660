"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from tarjetero.folders import stage
from tarjetero.functions.columns import column, unique_column_name
from tarjetero.llm.arrays import compute_spanning_edges, slice_text_batches
from tarjetero.operators.combine import lookup_join
from tarjetero.operators.components import connected_components
from tarjetero.session import SHUFFLE_PARTITIONS

_EDGES_PER_TASK = 2**19


def compute_num_partitions(
    df: DataFrame, total_size: float = 0, partition_size: float = 1
) -> int:
    """Return the partition count for ``partition_size``, at least the shuffle partition count."""
    return max(
        int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
        ceil(total_size / partition_size),
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash, so null and duplicate ids join correctly."""
    text_hash = xxhash64(column(text_column))
    return struct(column(id_column).alias("id"), text_hash.alias("version"))


def left_join_as_struct(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    join: Callable[..., DataFrame] = lookup_join,
) -> tuple[DataFrame, Column]:
    """Left-join ``lookup_df`` on its ``key`` column, avoiding column name collisions with ``df``.

    Returns the joined DataFrame and a struct of the lookup columns, null for unmatched rows.
    """
    key_name = unique_column_name(df, "facts_key")
    struct_name = unique_column_name(df, "facts")
    fields = [field for field in lookup_df.columns if field != "key"]
    packed_df = lookup_df.select(
        col("key").alias(key_name), struct(*fields).alias(struct_name)
    )
    return join(df.withColumn(key_name, join_key), packed_df, key_name, "left"), col(
        struct_name
    )


def with_output_columns(
    joined_df: DataFrame, input_df: DataFrame, outputs: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of ``input_df``, then ``outputs``, which replace any of the same name."""
    passthrough_columns = [
        column(name) for name in input_df.columns if name.lower() not in outputs
    ]
    return joined_df.select(
        *passthrough_columns, *(value.alias(name) for name, value in outputs.items())
    )


def with_struct_fields(
    joined_df: DataFrame, input_df: DataFrame, struct_col: Column
) -> DataFrame:
    """Evaluate a struct once, and add its fields to ``input_df`` using ``with_output_columns``."""
    struct_name = unique_column_name(joined_df, "result")
    struct_df = joined_df.withColumn(struct_name, struct_col)
    fields = struct_df.schema[struct_name].dataType.names
    return with_output_columns(
        struct_df, input_df, {field: col(struct_name)[field] for field in fields}
    )


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: DataType | str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply an Arrow kernel to a text column and any extra columns, in batches of bounded size."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield kernel(*batch.columns)

    return arrow_udf(apply_kernel, result_type)(
        struct(text.cast("string").alias("text"), *extra_columns)
    )


def bounded_sample(df: DataFrame, row_hash: Column, size: int, total: int) -> DataFrame:
    """Sample at most ``size`` of ``total`` rows by hash, independent of order and partitioning."""
    normalized_hash = pmod(row_hash, lit(2**52)) / 2**52
    return (
        df.filter(normalized_hash <= (2 * size + 64) / max(total, 1))
        .orderBy(normalized_hash)
        .limit(size)
    )


def assign_global_row_numbers(
    df: DataFrame, *sort_keys: Column
) -> tuple[DataFrame, Column]:
    """Sort a DataFrame across partitions, and return it with consecutive zero-based row numbers.

    The sorted rows are staged, so the row numbers are stable across task retries. Only one
    count per partition is collected.
    """
    id_column = unique_column_name(df, "sorted_at")
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = stage(sorted_df.withColumn(id_column, monotonically_increasing_id()))
    partition_id = shiftright(id_column, 33).cast("int")
    local_index = col(id_column) % 2**33
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum([0, *(counts.get(i, 0) for i in range(max(counts, default=0)))])
    return sorted_df, lit(offsets)[partition_id] + local_index


def find_components(edges_df: DataFrame) -> DataFrame:
    """Map each integer ``node`` of edges ``a``, ``b`` to ``root``, the minimum of its component.

    Each partition is first reduced to its spanning edges, which avoids most distributed iterations.
    """

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            yield pa.record_batch(
                list(compute_spanning_edges(np.hstack(endpoints))), ["a", "b"]
            )

    edges_df = stage(edges_df.select("a", "b"))
    repartitioned_df = edges_df.repartition(
        max(1, ceil(edges_df.count() / _EDGES_PER_TASK))
    )
    return connected_components(
        repartitioned_df.mapInArrow(reduce_edges, "a BIGINT, b BIGINT")
    )

"""A word-level suffix tree, partitioned by variable-length prefixes.

A heavy prefix, which has too many suffixes for one task, is extended word by word until they fit
(Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings", 2011). The resulting prefixes are hash-partitioned into groups that fit in memory, and
each task builds one group's subtrees. No prefix exceeds the minimum repeat length, so deep nodes
are never split across partitions.

An internal node at a depth of ``d`` words is a repeat of that length. Every leaf below it except
the earliest is a duplicate, so the deepest node at which a leaf is not the earliest gives the
longest repeat starting at that leaf's position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from tarjetero.llm.arrays import to_byte_strings
from tarjetero.llm.frames import apply_text_kernel, compute_num_partitions

_POSITION_COLUMNS = ("id", "version", "start")
# Minimum number of prefixes per group, so that hash partitioning keeps the groups balanced.
_PREFIXES_PER_GROUP = 4
# A prefix is heavy if at least this many sampled suffixes share it.
_HEAVY_PREFIX_SAMPLES = 16
# Bounds on the sample size, which also limit the number of heavy prefixes of each length.
_FEWEST_SAMPLES, _MOST_SAMPLES = 2**12, 2**22


def find_repeat_occurrences(
    suffixes: DataFrame, min_words: int, group_bytes: int
) -> DataFrame:
    """Find repeats of at least ``min_words`` words that also start at an earlier position.

    Each input row has a position (``id``, ``version`` and ``start``), a ``length`` in words, and a
    ``suffix`` string with a space after every word. Each output row has a position and ``length``.
    """
    total_bytes = suffixes.agg(F.sum(octet_length("suffix"))).first()[0] or 1
    sample_size = (
        total_bytes / group_bytes * _PREFIXES_PER_GROUP * _HEAVY_PREFIX_SAMPLES
    )
    sample_size = min(max(sample_size, _FEWEST_SAMPLES), _MOST_SAMPLES)
    heavy_prefixes = _find_heavy_prefixes(
        suffixes, min_words - 1, sample_size / total_bytes
    )

    def find_partition_prefix(suffix: bytes) -> bytes:
        end = suffix.index(b" ")
        while suffix[:end] in heavy_prefixes:
            end = suffix.index(b" ", end + 1)
        return suffix[:end]

    def compute_partition_keys(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_partition_prefix, to_byte_strings(texts)), pa.binary())

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if group := list(batches):
            yield from _find_repeats_in_subtrees(
                pa.Table.from_batches(group), min_words
            ).to_batches()

    return (
        suffixes.withColumn(
            "prefix", apply_text_kernel(compute_partition_keys, "BINARY", col("suffix"))
        )
        .repartition(
            compute_num_partitions(suffixes, total_bytes, group_bytes), "prefix"
        )
        .mapInArrow(
            find_partition_repeats, suffixes.select(*_POSITION_COLUMNS, "length").schema
        )
    )


def _find_heavy_prefixes(
    suffixes: DataFrame, max_words: int, sample_rate_per_byte: float
) -> set[bytes]:
    """Find the heavy prefixes to extend. Sampling only affects partitioning, not the results."""
    sample_value = pmod(xxhash64(*_POSITION_COLUMNS), lit(2**52)) / 2**52
    heavy_prefixes = (
        suffixes.filter(sample_value < octet_length("suffix") * sample_rate_per_byte)
        .selectExpr(
            "suffix",
            f"explode(slice(sequence(0, {max_words}), 2, {max_words})) AS words",
        )
        .groupBy(expr("binary(substring_index(suffix, ' ', words)) AS prefix"))
        .count()
        .filter(col("count") >= _HEAVY_PREFIX_SAMPLES)
    )
    return set(heavy_prefixes.toArrow()["prefix"].to_pylist())


def _find_repeats_in_subtrees(group: pa.Table, min_words: int) -> pa.Table:
    """Build one group's subtrees and return their repeats. Identical suffixes share a leaf."""
    group = group.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    encoded = group["suffix"].combine_chunks().dictionary_encode()
    leaf_order = pc.sort_indices(encoded.dictionary).to_numpy()
    first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)[1][leaf_order]
    lengths = group["length"].to_numpy().copy()
    sorted_suffixes = to_byte_strings(encoded.dictionary.take(leaf_order))
    lengths[first_rows] = compute_repeat_depths(sorted_suffixes, first_rows.tolist())
    repeats = group.select(_POSITION_COLUMNS).append_column("length", pa.array(lengths))
    return repeats.filter(lengths >= min_words)


def compute_repeat_depths(
    leaves: Sequence[bytes], positions: Sequence[int]
) -> list[int]:
    """Return the depth of each leaf's deepest ancestor that has a leaf at an earlier position.

    ``leaves`` must be sorted, as the tree is built from left to right. A stack holds the internal
    nodes on the path to the current leaf, each with its earliest leaf so far. A node is finalized
    once the next leaf branches off above it.
    """
    depths, stack = [0] * len(leaves), []
    for leaf_idx, next_leaf in enumerate([*leaves[1:], b""][: len(leaves)]):
        branch_depth = count_common_prefix_words(leaves[leaf_idx], next_leaf)
        earliest = leaf_idx
        while stack and stack[-1][0] >= branch_depth:
            depth, other = stack.pop()
            if positions[other] < positions[earliest]:
                earliest, other = other, earliest
            depths[other] = depth
        stack.append((branch_depth, earliest))
    return depths


def count_common_prefix_words(a: bytes, b: bytes) -> int:
    """Count the complete words in the longest common prefix of two suffixes."""
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return a.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)

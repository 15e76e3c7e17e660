"""Cross-document line deduplication, using two Bloom filters as a prefilter.

Both are blocked Bloom filters: a line sets one bit in each quarter of a single 64-bit block. The
first filter tracks bits set at least once, and the second (the duplicate filter) tracks bits set at
least twice. Filter pairs can be merged per block, so tasks build them independently and shuffle
only non-empty blocks. The duplicate filter has no false negatives. Only the candidate lines that
match it are shuffled for an exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column, unique_column_name
from tarjetero.llm.arrays import (
    hash_texts,
    get_parent_indices,
    concat_ranges,
    runs,
    slice_text_batches,
)
from tarjetero.llm.frames import (
    left_join_as_struct,
    document_key,
    compute_num_partitions,
    with_output_columns,
)
from tarjetero.operators.combine import splittable_join

# This load factor gives a false positive rate of about 0.1%.
_LINES_PER_BLOCK = 2
_BLOCKS_PER_TASK = 2**20
_HASH_BIT_OFFSETS = (0, 16, 32, 48)

_ProbeFn = Callable[[pa.RecordBatch], pa.RecordBatch]


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    keep: str = "first",
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_blocks: int = 2**21,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from all but one of them.

    Lines are split on ``\\n`` and normalized for comparison by trimming ASCII whitespace and
    lowercasing A-Z. Normalized lines shorter than ``min_length`` code points are never removed.
    ``keep`` selects the document that retains all its occurrences of a line: the ``first`` or
    ``last`` by id.

    Adds ``n_lines``, ``n_dropped``, ``dropped_lines`` (zero-based line numbers) and ``kept_text``,
    overwriting existing columns with those names. All rows are preserved, and empty input produces
    empty output. Null or empty text counts as one empty line and is left unchanged; long texts are
    not truncated. Rows with the same id count as one document. Rows with a null id also count as
    one document, which never retains a deduplicated line.

    The duplicate filter is broadcast if it has at most ``broadcast_blocks`` blocks (16 bytes each).
    Otherwise, the line probes are joined to the filter. Both strategies give the same result.
    """
    if keep not in ("first", "last") or min_documents < 2:
        raise ValueError("keep must be 'first' or 'last', and min_documents at least 2")
    key = document_key(id_column, text_column)
    text = column(text_column)
    texts = docs.select(key.alias("key"), text.alias("text"))
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    blocks = (
        texts.agg(F.sum(newline_count + 1)).first()[0] or 0
    ) // _LINES_PER_BLOCK + 1
    probe_fn = partial(_build_probes, min_length=min_length, blocks=blocks)

    with scratch_folder(docs.sparkSession) as scratch_dir:
        filter_df = stage(_build_duplicate_filter(texts, probe_fn, blocks), scratch_dir)
        if filter_df.count() <= broadcast_blocks:
            candidates_df = _find_candidates_by_broadcast(texts, probe_fn, filter_df)
        else:
            candidates_df = _find_candidates_by_join(texts, probe_fn, filter_df)
        duplicates_df = stage(
            _confirm_duplicate_lines(
                stage(candidates_df, scratch_dir), min_documents, keep
            )
        )

    joined_df, duplicate_info = left_join_as_struct(docs, key, duplicates_df)
    lines_column = unique_column_name(joined_df, "lines")
    joined_df = joined_df.withColumn(lines_column, split(coalesce(text, lit("")), "\n"))
    lines = col(lines_column)
    dropped_indices = coalesce(duplicate_info["numbers"], array().cast("array<int>"))
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    kept_lines = transform(kept_indices, lambda index: lines[index])
    outputs = {
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": size(dropped_indices).cast("bigint"),
        "dropped_lines": dropped_indices,
        "kept_text": when(duplicate_info.isNull(), text).otherwise(
            array_join(kept_lines, "\n")
        ),
    }
    return with_output_columns(joined_df, docs, outputs)


def _confirm_duplicate_lines(
    candidates_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Count documents per candidate line and return the line numbers to drop from each document."""
    retained_id = F.min("id") if keep == "first" else F.max("id")
    duplicates_df = (
        candidates_df.select("line", "key.id")
        .distinct()
        .groupBy("line")
        .agg(count("*").alias("documents"), retained_id.alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    return (
        splittable_join(candidates_df, duplicates_df, "line")
        .filter("NOT key.id <=> keeper")
        .groupBy("key")
        .agg(expr("sort_array(collect_set(number)) AS numbers"))
    )


def merge_bloom_filters(
    block_ids: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> pa.Table:
    """Merge filter entries by block. A bit set in two or more entries is marked as seen twice."""
    order = np.argsort(block_ids)
    block_ids = block_ids[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    prefix_or, stride = seen_once.copy(), 1
    while (same_block := block_ids[stride:] == block_ids[:-stride]).any():
        prefix_or[stride:] |= prefix_or[:-stride] * same_block
        stride *= 2
    seen_twice[1:] |= (seen_once[1:] & prefix_or[:-1]) * (
        block_ids[1:] == block_ids[:-1]
    )
    starts, lengths = runs(block_ids)
    merged = (
        block_ids[starts],
        prefix_or[starts + lengths - 1],
        np.bitwise_or.reduceat(seen_twice, starts),
    )
    return pa.table(list(merged), ["block", "once", "twice"])


def _build_probes(
    texts: pa.RecordBatch, min_length: int, blocks: int
) -> pa.RecordBatch:
    """Return normalized lines of at least ``min_length``, with their filter block and bitmask."""
    lines = pc.split_pattern(texts["text"].fill_null(""), "\n")
    line_counts = lines.value_lengths().to_numpy()
    normalized = pc.ascii_lower(pc.ascii_trim(lines.flatten(), " \t\n\v\f\r"))
    eligible_indices = np.flatnonzero(
        pc.utf8_length(normalized).to_numpy() >= min_length
    )
    normalized = normalized.take(eligible_indices)
    row_indices = get_parent_indices(line_counts)[eligible_indices]
    hashes = hash_texts(normalized).view(np.int64)
    return pa.record_batch(
        {
            "row": row_indices,
            "key": texts["key"].take(row_indices),
            "number": concat_ranges(0, line_counts)[eligible_indices].astype(np.int32),
            "line": normalized,
            "block": (hashes >> 16) % blocks,
            "bits": sum(
                1 << (offset + ((hashes >> offset // 4) & 15))
                for offset in _HASH_BIT_OFFSETS
            ),
        }
    )


def _build_duplicate_filter(
    texts: DataFrame, probe_fn: _ProbeFn, blocks: int
) -> DataFrame:
    """Build both filters and return the duplicate filter blocks with enough bits set to match."""

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for probes in map(probe_fn, slice_text_batches(batches)):
            bits = probes["bits"].to_numpy()
            yield from merge_bloom_filters(
                probes["block"].to_numpy(), bits, 0 * bits
            ).to_batches()

    def merge_partial_filters(partial_filters: pa.Table) -> pa.Table:
        return merge_bloom_filters(
            *(partial_filters[name].to_numpy() for name in ("block", "once", "twice"))
        )

    schema = "block BIGINT, once BIGINT, twice BIGINT"
    return (
        texts.mapInArrow(build_partial_filters, schema)
        .withColumn(
            "stripe",
            col("block") % compute_num_partitions(texts, blocks, _BLOCKS_PER_TASK),
        )
        .groupBy("stripe")
        .applyInArrow(merge_partial_filters, schema)
        .filter(bit_count("twice") >= len(_HASH_BIT_OFFSETS))
        .select("block", "twice")
    )


def _find_candidates_by_broadcast(
    texts: DataFrame, probe_fn: _ProbeFn, filter_df: DataFrame
) -> DataFrame:
    """Find candidate lines by broadcasting the duplicate filter and probing it in each task."""
    filter_table = filter_df.toArrow().sort_by("block")
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        (
            np.append(filter_table["block"].to_numpy(), 2**62),
            np.append(filter_table["twice"].to_numpy(), 0),
        )
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_block_ids, filter_bits = broadcast_filter.value
        for probes in map(probe_fn, slice_text_batches(batches)):
            block_ids = probes["block"].to_numpy()
            bits = probes["bits"].to_numpy()
            positions = np.searchsorted(filter_block_ids, block_ids)
            is_candidate = (filter_block_ids[positions] == block_ids) & (
                filter_bits[positions] & bits == bits
            )
            yield probes.select(["key", "number", "line"]).filter(is_candidate)

    return texts.mapInArrow(
        probe_filter, _build_keyed_schema(texts, "number INT, line STRING")
    )


def _find_candidates_by_join(
    texts: DataFrame, probe_fn: _ProbeFn, filter_df: DataFrame
) -> DataFrame:
    """Join the probes (without line text) to the duplicate filter, then fetch matching lines."""

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes in map(probe_fn, slice_text_batches(batches)):
            yield probes.select(["key", "number", "block", "bits"])

    def fetch_candidate_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            probes = probe_fn(batch)
            line_numbers = batch["numbers"]
            matched_keys = (
                get_parent_indices(line_numbers.value_lengths().to_numpy()) << 32
                | line_numbers.flatten().to_numpy()
            )
            is_candidate = np.isin(
                probes["row"].to_numpy() << 32 | probes["number"].to_numpy(),
                matched_keys,
            )
            yield probes.select(["key", "number", "line"]).filter(is_candidate)

    probes_df = texts.mapInArrow(
        emit_probes, _build_keyed_schema(texts, "number INT, block BIGINT, bits BIGINT")
    )
    matches_df = splittable_join(probes_df, filter_df, "block").filter(
        "twice & bits = bits"
    )
    matches_df = matches_df.groupBy("key").agg(collect_set("number").alias("numbers"))
    candidate_docs_df = splittable_join(texts, matches_df, "key")
    return candidate_docs_df.mapInArrow(
        fetch_candidate_lines, _build_keyed_schema(texts, "number INT, line STRING")
    )


def _build_keyed_schema(texts: DataFrame, columns_ddl: str) -> StructType:
    """Return a schema with the ``key`` field of ``texts``, then the fields in ``columns_ddl``."""
    return StructType([texts.schema["key"], *StructType.fromDDL(columns_ddl)])

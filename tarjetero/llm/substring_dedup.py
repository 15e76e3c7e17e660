"""Exact substring deduplication using prefix-partitioned suffix trees.

``repeat_screen`` finds the suffixes at which a long maximal repeat can start, ``suffix_trees``
extracts repeats from the deep nodes of their tree, and later occurrences are removed from the
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column
from tarjetero.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    to_byte_strings,
    list_array,
    lengths_to_offsets,
    get_parent_indices,
    runs,
    slice_by_cost,
    struct_array,
    slice_text_batches,
)
from tarjetero.llm.frames import (
    left_join_as_struct,
    apply_text_kernel,
    compute_num_partitions,
    with_struct_fields,
)
from tarjetero.llm.repeat_screen import find_anchored_suffixes
from tarjetero.llm.suffix_trees import find_repeat_occurrences
from tarjetero.operators.combine import splittable_join
from tarjetero.session import settings

# Bytes of text whose window hashes are compared in one task, about 1.3 million words.
_BUCKET_TEXT_BYTES = 8 * 2**20
_SUFFIX_CACHE_BYTES = 16 * 2**20
# Each step stages its output to files, so its shuffle files can be removed from the executors.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 20,
    group_bytes: int = 32 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by integer
    document id, then by offset within the document. Repeats are detected on the original input,
    not on the text left after removal. ``group_bytes`` is the amount of suffix text per
    tree-building task.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (the zero-based ``start`` and the ``length``
    of each removed passage, in words) and ``kept_text``, overwriting existing columns with those
    names. Each word is removed together with its trailing whitespace.

    All rows are preserved, so empty input produces empty output. Null and empty texts have no words
    and are unchanged; long texts are not truncated. Rows with a null id are excluded from matching.
    Identical rows count as one document, and different texts that share an id are ordered by hash.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    doc_id = column(id_column).cast("bigint")
    text = column(text_column)
    texts = docs.select(doc_id.alias("id"), text.alias("text")).dropna()
    agg_exprs = count("*") > count_distinct("id"), F.sum(octet_length("text"))
    has_duplicate_ids, total_bytes = texts.agg(*agg_exprs).first()
    # A constant version compresses away in the shuffles.
    version = (xxhash64(text) if has_duplicate_ids else lit(0).cast("bigint")).alias(
        "version"
    )
    texts = docs.select(doc_id.alias("id"), version, text.alias("text")).dropna()
    texts = texts.distinct() if has_duplicate_ids else texts

    with scratch_folder(spark) as scratch, settings(spark, _SHUFFLE_CLEANUP_CONF):
        num_buckets = compute_num_partitions(
            texts, total_bytes or 0, _BUCKET_TEXT_BYTES
        )
        anchors = stage(find_anchored_suffixes(texts, min_words, num_buckets), scratch)
        suffixes = stage(
            _extract_suffixes(texts.join(anchors, ["id", "version"]), min_words),
            scratch,
        )
        repeats = stage(
            find_repeat_occurrences(
                suffixes.filter("suffix IS NOT NULL"), min_words, group_bytes
            )
            .union(suffixes.filter("suffix IS NULL").drop("suffix"))
            .groupBy(struct("id", "version").alias("key"))
            .agg(collect_list(struct("start", "length")).alias("spans"))
        )

    joined, doc_repeats = left_join_as_struct(
        docs, struct(doc_id.alias("id"), version), repeats, splittable_join
    )
    output_schema = (
        "n_words BIGINT, n_removed BIGINT, "
        "removed_spans ARRAY<STRUCT<start BIGINT, length BIGINT>>, kept_text STRING"
    )
    return with_struct_fields(
        joined,
        docs,
        apply_text_kernel(
            _remove_repeated_spans, output_schema, text, doc_repeats["spans"]
        ),
    )


def _extract_suffixes(anchored: DataFrame, min_words: int) -> DataFrame:
    """Extract each text's suffixes from their offsets (``starts``) and window counts (``windows``).

    Identical suffixes map to the same leaf, so a task only emits the text of the first one it sees.
    The rest are known repeats and are emitted as spans with a null ``suffix``.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen, seen_bytes = set(), 0
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            starts = batch["starts"].flatten().to_numpy()
            text_idx = get_parent_indices(batch["starts"].value_lengths().to_numpy())
            window_counts = batch["windows"].flatten().to_numpy()
            data = words.data.tobytes()
            stops = starts + window_counts + (min_words - 1)
            byte_starts, byte_stops = words.edges[
                words.first[text_idx] + np.stack([starts, stops])
            ]
            for chunk in slice_by_cost(byte_stops - byte_starts, SLICE_BYTES):
                if seen_bytes > _SUFFIX_CACHE_BYTES:
                    seen, seen_bytes = set(), 0
                suffixes = []
                for start, stop in zip(
                    byte_starts[chunk].tolist(), byte_stops[chunk].tolist()
                ):
                    suffixes.append(
                        None if (suffix := data[start:stop]) in seen else suffix
                    )
                    seen.add(suffix)
                suffixes = pa.array(suffixes, pa.binary()).view(pa.string())
                seen_bytes += suffixes.nbytes

                is_new = suffixes.is_valid().to_numpy(zero_copy_only=False)
                run_key = starts[chunk] - lengths_to_offsets(window_counts[chunk])[:-1]
                run_starts, run_lengths = runs(
                    text_idx[chunk], run_key, is_new, is_new.cumsum()
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(text_idx[chunk][run_starts]),
                        "version": batch["version"].take(text_idx[chunk][run_starts]),
                        "start": starts[chunk][run_starts],
                        "length": stops[chunk][run_starts + run_lengths - 1]
                        - starts[chunk][run_starts],
                        "suffix": suffixes.take(run_starts),
                    }
                )

    output_schema = "id BIGINT, version BIGINT, start INT, length INT, suffix STRING"
    return anchored.sortWithinPartitions("id", "version").mapInArrow(
        extract_partition, output_schema
    )


def _remove_repeated_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    """Merge each text's overlapping repeat spans and remove them from the text."""
    words = TokenizedTexts.of(texts)
    spans = repeats.flatten()
    # Pad each text by one position so that spans never merge across text boundaries.
    text_offsets = words.first + np.arange(len(words.first))
    text_idx = get_parent_indices(repeats.value_lengths().fill_null(0).to_numpy())
    span_starts = text_offsets[text_idx] + spans.field("start").to_numpy()
    start_counts = np.bincount(span_starts, minlength=text_offsets[-1])
    stop_counts = np.bincount(
        span_starts + spans.field("length").to_numpy(), minlength=text_offsets[-1]
    )
    is_covered = np.cumsum(start_counts - stop_counts) > 0
    starts, stops = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    merged_spans = struct_array(
        start=starts - text_offsets[text_idx], length=stops - starts
    )
    merged_spans = list_array(np.bincount(text_idx, minlength=len(texts)), merged_spans)

    output_texts = to_byte_strings(texts)
    for row in np.unique(text_idx).tolist():
        tokens = re.findall(rb"\A\s*|\S+\s*", output_texts[row])
        for span in reversed(merged_spans[row].as_py()):
            del tokens[1 + span["start"] : 1 + span["start"] + span["length"]]
        output_texts[row] = b"".join(tokens)
    return struct_array(
        n_words=words.counts,
        n_removed=np.bincount(text_idx, stops - starts, len(texts)).astype(np.int64),
        removed_spans=merged_spans,
        kept_text=pa.array(output_texts, pa.binary()).view(pa.string()),
    )

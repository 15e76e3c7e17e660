"""SimHash near-duplicate detection using deletion variants of the fingerprints.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. That segment matches either exactly or with one position
masked as a wildcard, so an equi-join on segment variants finds every matching pair.

Variants are indexed per bucket (cell) rather than per fingerprint. A bucket holds fingerprints that
share a segment value, and skewed values are split across several buckets. A task compares two
buckets of bounded size and emits only enough edges to connect the matches it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.columns import column
from tarjetero.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_by_cost,
    compute_spanning_edges,
)
from tarjetero.llm.frames import (
    left_join_as_struct,
    find_components,
    document_key,
    apply_text_kernel,
    with_output_columns,
)
from tarjetero.operators.combine import lookup_join, splittable_join

_SEED = 42
_MAX_PAIRS_PER_BATCH = 2**19


def find_simhash_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_size: int = 512,
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance ``max_distance``.

    Adds ``fingerprint``, ``component_id`` (the minimum id in the cluster), ``kept`` (whether the
    document is the cluster's representative) and ``n_rows`` (the number of rows with this id and
    text), overwriting existing columns with those names. No matching pair is missed.

    All rows are preserved, so empty input produces empty output. Null and blank texts have
    fingerprint zero and are matched like any other; long texts are not truncated. Rows with the
    same id and text get the same results. The representative has the minimum id, nulls last, with
    ties broken by the lowest text hash.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )
    key = document_key(id_column, text_column)
    fingerprint = simhash_fingerprint(column(text_column), shingle_words)

    with scratch_folder(docs.sparkSession) as scratch:
        fingerprints = docs.select(key.alias("key"), fingerprint.alias("node"))
        fingerprints = stage(
            fingerprints.groupBy("key", "node").agg(count("*").alias("copies")), scratch
        )
        min_key = F.min(struct(isnull("key.id").alias("lacks_id"), "key")).alias(
            "first"
        )
        nodes = stage(fingerprints.groupBy("node").agg(min_key), scratch)
        buckets = stage(
            _bucket_fingerprints(nodes, max_distance, cell_size, scratch), scratch
        )
        roots = find_components(
            _verify_candidate_pairs(
                _pair_neighboring_buckets(buckets, max_distance), max_distance
            )
        )
        members = lookup_join(nodes, roots, "node", "left")
        members = members.withColumn("root", coalesce("root", "node"))
        representatives = members.groupBy("root").agg(
            F.min("first")["key"].alias("keeper")
        )
        labeled_nodes = splittable_join(members, representatives, "root").select(
            "node", "keeper"
        )
        clusters = stage(
            splittable_join(fingerprints, labeled_nodes, "node").selectExpr(
                "key",
                "node",
                "keeper.id AS component",
                "key = keeper AS kept",
                "copies",
            )
        )

    joined, cluster_info = left_join_as_struct(docs, key, clusters)
    outputs = {
        "fingerprint": cluster_info["node"],
        "component_id": cluster_info["component"],
        "kept": cluster_info["kept"],
        "n_rows": cluster_info["copies"],
    }
    return with_output_columns(joined, docs, outputs)


def keep_representatives(clustered: DataFrame) -> DataFrame:
    """Keep exactly one row per cluster found by ``find_simhash_duplicates``.

    Only representatives with multiple rows are shuffled. The row with the lowest hash is kept.
    """
    row = struct(*map(column, clustered.columns))
    duplicates = clustered.filter("kept AND n_rows > 1").groupBy("fingerprint")
    deduplicated = duplicates.agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    return clustered.filter("kept AND n_rows = 1").union(deduplicated.select("row.*"))


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash as a BIGINT.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, or the whole text if it
    is shorter, is joined with spaces and hashed with XXH64, seed 42. A bit is set if it is set in
    more than half of the hashes.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "BIGINT", text
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = get_parent_indices(shingle_counts)
    first_word = concat_ranges(words.first[:-1], shingle_counts)
    spans = zip(
        words.edges[first_word].tolist(),
        (words.edges[first_word + widths[text_idx]] - 1).tolist(),
    )
    data = words.data.tobytes()
    hashes = np.array(
        [xxh64_intdigest(data[start:stop], _SEED) for start, stop in spans], "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _bucket_fingerprints(
    nodes: DataFrame, max_distance: int, cell_size: int, scratch: str
) -> DataFrame:
    """Bucket fingerprints by segment value, limiting each bucket to roughly ``cell_size``."""
    num_segments = max_distance // 2 + 1
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high - low).alias("width"),
            shiftrightunsigned(shiftleft("node", 64 - high), 64 - high + low).alias(
                "value"
            ),
        )
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    exploded = nodes.select("node", explode(array(*segments)).alias("segment"))
    split_counts = exploded.groupBy("segment").agg(
        ceil(count("*") / cell_size).alias("parts")
    )
    return (
        lookup_join(
            exploded,
            stage(split_counts.filter("parts > 1"), scratch),
            "segment",
            "left",
        )
        .selectExpr(
            "node", "segment.*", "pmod(xxhash64(node), coalesce(parts, 1)) AS part"
        )
        .groupBy("low", "width", "value", "part")
        .agg(
            collect_list("node").alias("members"),
            bit_and("node").alias("in_all"),
            bit_or("node").alias("in_any"),
        )
    )


def _pair_neighboring_buckets(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique pairs of buckets whose segment values differ in at most one bit.

    A variant is a segment value with one wildcard position, or none (-1). Buckets with a 0 at the
    wildcard position are joined to those with a 1. A pair is pruned if the lower bound on its
    members' Hamming distance exceeds ``max_distance``.
    """

    def build_variants(bit: int, alias: str) -> DataFrame:
        return (
            buckets.selectExpr("*", "explode(sequence(-1, width - 1)) AS wildcard")
            .withColumn("hidden", expr("if(wildcard < 0, 0L, shiftleft(1L, wildcard))"))
            .filter(f"value & hidden = hidden * {bit}")
            .withColumn("variant", expr("xxhash64(low, wildcard, value & ~hidden)"))
            .alias(alias)
        )

    distance_lower_bound = "bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))"
    join_condition = expr(
        "a.variant = b.variant AND (a.wildcard >= 0 OR a.part <= b.part)"
        f" AND {distance_lower_bound} <= {max_distance}"
        " AND (a.in_any | b.in_any) <> (a.in_all & b.in_all)"
    )
    pairs = build_variants(0, "a").join(build_variants(1, "b"), join_condition)
    return pairs.selectExpr("a.members AS a", "b.members AS b")


def _verify_candidate_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Compare the fingerprints of paired buckets and return spanning edges for the matches."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes_a, sizes_b = (
                side.value_lengths().to_numpy() for side in batch.columns
            )
            for rows in slice_by_cost(
                sizes_a.astype(np.int64) * sizes_b, _MAX_PAIRS_PER_BATCH
            ):
                a, b = (side.flatten().to_numpy() for side in batch[rows].columns)
                pair_idx = get_parent_indices(sizes_a[rows])
                fanout = sizes_b[rows][pair_idx]
                a = np.repeat(a, fanout)
                b = b[
                    concat_ranges(lengths_to_offsets(sizes_b[rows])[pair_idx], fanout)
                ]
                is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                edges = compute_spanning_edges(np.stack([a[is_match], b[is_match]]))
                yield pa.record_batch(list(edges), ["a", "b"])

    return pairs.mapInArrow(verify_batches, "a BIGINT, b BIGINT")

"""Prefilter for the suffixes at which a long maximal repeat can start.

A maximal repeat is a suffix tree node whose occurrences are preceded by different words. A suffix
can therefore start one only if its first window of words also occurs after a different word. Such
a suffix is an anchor. Anchors are found by hashing all windows, which shuffles about ten bytes per
word. A hash collision only adds an extra anchor, since the suffix trees compare the actual words.

Whether a suffix is an anchor depends only on its window. All occurrences of a repeat therefore
reach their next anchor at the same word, and a suffix only needs to be read up to that point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarjetero.llm.arrays import (
    TokenizedTexts,
    hash_texts,
    list_array,
    concat_ranges,
    runs,
    slice_text_batches,
)

# A window's signature is 32 bits of its own hash followed by 32 bits of the previous window's hash.
_WINDOW_DTYPE = np.dtype(
    [("signature", "<u8"), ("id", "<i8"), ("version", "<i8"), ("start", "<i4")]
)
_PACKED_WINDOWS_SCHEMA = "bucket INT, count INT, windows BINARY"
# One in this many repeated windows is forced to be an anchor, keeping duplicates' suffixes short.
_ANCHOR_SPACING = 256
# Windows with more occurrences than this in one batch slice are salted to avoid bucket skew.
_CROWD = 4


def find_anchored_suffixes(
    texts: DataFrame, min_words: int, num_buckets: int
) -> DataFrame:
    """Find the candidate suffixes for the trees. Texts must be unique by ``id`` and ``version``.

    Returns one row per text with candidates, listing their word offsets (``starts``) and window
    counts (``windows``).
    """

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            windows, hashes = _build_windows(batch, min_words)
            yield from _pack_windows(windows, (hashes >> 32) % num_buckets).to_batches()

    def filter_and_rebucket(packed: pa.Table) -> pa.Table:
        repeated = _filter_repeated_windows(_unpack_windows(packed))
        return _pack_windows(
            repeated, (_mix64(repeated["id"].astype(np.uint64)) >> 32) % num_buckets
        )

    def build_spans(packed: pa.Table) -> pa.Table:
        return _compute_suffix_spans(_unpack_windows(packed))

    # Sort so that a retried task produces the same slices and salts the same windows.
    packed_df = texts.sortWithinPartitions("id", "version").mapInArrow(
        bucket_windows, _PACKED_WINDOWS_SCHEMA
    )
    repeated_df = packed_df.groupBy("bucket").applyInArrow(
        filter_and_rebucket, _PACKED_WINDOWS_SCHEMA
    )
    spans_schema = "id BIGINT, version BIGINT, starts ARRAY<INT>, windows ARRAY<INT>"
    return repeated_df.groupBy("bucket").applyInArrow(build_spans, spans_schema)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 32)


def _hash_positions(windows: np.ndarray) -> np.ndarray:
    """Hash each window's position, ignoring its content."""
    hashes = np.ones(len(windows), np.uint64)
    for name in ("id", "version", "start"):
        hashes = _mix64(hashes + windows[name].astype(np.uint64))
    return hashes


def _build_windows(
    texts: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a record and a hash for every sliding window in a batch of texts."""
    words = TokenizedTexts.of(texts["text"])
    vocabulary, word_ids = words.distinct()
    hashes = hash_texts(vocabulary)[word_ids]
    width = 1
    while step := min(width, min_words - width):
        hashes = _mix64(_mix64(hashes[:-step]) + hashes[step:])
        width = width + step

    window_counts = np.maximum(words.counts - min_words + 1, 0)
    windows = np.empty(window_counts.sum(), _WINDOW_DTYPE)
    windows["start"] = concat_ranges(0, window_counts)
    for name in ("id", "version"):
        windows[name] = np.repeat(texts[name].to_numpy(), window_counts)
    hashes = hashes[concat_ranges(words.first[:-1], window_counts)]
    prev_hashes = np.roll(hashes, 1)
    ignore_prev = windows["start"] == 0

    # Force each hot window and its successor to be anchors by replacing their predecessor hashes.
    # Two occurrences stay unsalted so that the original bucket still detects the anchor. The rest
    # are salted into a bucket determined by the slice.
    order = np.argsort(hashes)
    starts, counts = runs(hashes[order])
    hot_idx = np.sort(
        order[concat_ranges(starts[counts > _CROWD], counts[counts > _CROWD])]
    )
    ignore_prev[hot_idx] = ignore_prev[np.minimum(hot_idx + 1, len(hashes) - 1)] = True
    hot_idx = hot_idx[np.argsort(hashes[hot_idx], kind="stable")]
    salted_idx = hot_idx[concat_ranges(0, counts[counts > _CROWD]) >= 2]
    hashes[salted_idx] = _mix64(hashes[salted_idx] ^ _hash_positions(windows[:1]))
    prev_hashes[ignore_prev] = _hash_positions(windows[ignore_prev])

    windows["signature"] = hashes << 32 | prev_hashes & 0xFFFFFFFF
    return windows, hashes


def _filter_repeated_windows(windows: np.ndarray) -> np.ndarray:
    """Keep windows with a repeated hash, setting the signature to 1 for anchors and 0 otherwise."""
    order = np.argsort(np.ascontiguousarray(windows["signature"]))
    signatures = windows["signature"][order]
    starts, counts = runs(signatures >> 32)
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    is_anchor = signatures[starts] != signatures[starts + counts - 1]
    is_anchor |= (signatures[starts] >> 32) % _ANCHOR_SPACING == 0
    repeated = windows.take(order[concat_ranges(starts, counts)])
    repeated["signature"] = np.repeat(is_anchor, counts)
    return repeated


def _compute_suffix_spans(repeated: np.ndarray) -> pa.Table:
    """Extend each anchor over the consecutive repeated windows after it, up to the next anchor."""
    windows = repeated.take(
        np.lexsort([repeated[name] for name in ("start", "version", "id")])
    )
    run_key = windows["start"] - np.arange(len(windows))
    run_starts, run_lengths = runs(
        windows["id"], windows["version"], run_key, windows["signature"].cumsum()
    )
    anchors = windows.take(run_starts)
    text_starts, suffix_counts = runs(anchors["id"], anchors["version"])
    return pa.table(
        {
            "id": anchors["id"][text_starts],
            "version": anchors["version"][text_starts],
            "starts": list_array(suffix_counts, anchors["start"].copy()),
            "windows": list_array(suffix_counts, run_lengths.astype(np.int32)),
        }
    )


def _pack_windows(windows: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialize windows into one byte-transposed, compressed payload per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    window_bytes = (
        windows.take(order).view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    )
    starts, counts = runs(buckets[order])
    payloads = [
        pa.compress(
            window_bytes[start : start + count].T.tobytes(), "zstd", asbytes=True
        )
        for start, count in zip(starts, counts)
    ]
    metadata = buckets[order[starts]].astype(np.int32), counts.astype(np.int32)
    return pa.table(
        [*metadata, pa.array(payloads, pa.binary())], ["bucket", "count", "windows"]
    )


def _unpack_windows(packed: pa.Table) -> np.ndarray:
    """Deserialize all payloads into a single array of windows."""
    counts = packed["count"].to_pylist()
    window_bytes = np.empty((sum(counts), _WINDOW_DTYPE.itemsize), np.uint8)
    offset = 0
    for count, payload in zip(counts, packed["windows"]):
        data = pa.decompress(
            payload.as_buffer(), count * _WINDOW_DTYPE.itemsize, "zstd"
        )
        window_bytes[offset : offset + count] = (
            np.frombuffer(data, np.uint8).reshape(-1, count).T
        )
        offset += count
    return window_bytes.view(_WINDOW_DTYPE).ravel()

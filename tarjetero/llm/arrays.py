"""Vectorized helpers shared by tasks: ragged arrays, batch word tokenization and graph edges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Maximum bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 4 * 2**20

_SPACE_BYTE = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in every column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a ListArray from list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a StructArray from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield row slices with a total cost within ``budget``. A row over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches, limiting each slice's ``text`` column to ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_cost(sizes, SLICE_BYTES))


def to_byte_strings(texts: pa.Array) -> list[bytes | None]:
    """Convert a string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from data and offset buffers."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_byte_strings(texts)), np.uint64, len(texts)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace (space and ``\\x09`` to ``\\x0D``).

    ``data`` holds each word followed by one space, and word ``i`` starts at offset ``edges[i]``.
    Text ``t`` contains the words from ``first[t]`` up to, but excluding, ``first[t + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. Null texts produce no words."""
        data, offsets = texts_to_buffers(texts)
        padded = np.insert(data, offsets[1:], _SPACE_BYTE)
        is_whitespace = (padded == _SPACE_BYTE) | ((padded >= 9) & (padded <= 13))
        is_word_end = np.concatenate(([False], is_whitespace[1:] & ~is_whitespace[:-1]))
        keep_mask = ~is_whitespace | is_word_end
        data = padded[keep_mask]
        word_ends = np.flatnonzero(is_whitespace[keep_mask])
        data[word_ends] = _SPACE_BYTE
        first_word_idx = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        return cls(data, np.concatenate(([0], word_ends + 1)), first_word_idx)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the dictionary of distinct words (with trailing spaces) and each word's index in it."""
        encoded = buffers_to_texts(self.data, self.edges).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to a star forest with the same connected components.

    Each node is linked to the smallest node in its component, so there are fewer edges than nodes.
    """
    nodes, pairs = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    pairs = pairs.reshape(2, -1)
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        pairs = root[pairs]
    star_edges = np.stack([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]

"""Byte-level BPE encoding and decoding of a text column, without a shuffle.

Each task splits a batch of texts into segments before spaces, pre-tokenizes each distinct segment
into pieces and runs the transducer on each distinct piece. Arrow then restores the token order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tarjetero.functions.columns import column
from tarjetero.llm.arrays import (
    SLICE_BYTES,
    buffers_to_texts,
    list_array,
    lengths_to_offsets,
    slice_by_cost,
    struct_array,
    texts_to_buffers,
)
from tarjetero.llm.frames import (
    apply_text_kernel,
    with_struct_fields,
    with_output_columns,
)
from tarjetero.llm.transducer import BpeTransducer, Utf8StreamDecoder

# Contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken still treats as symbols.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_PINNED_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{.\}", rf"[\g<0>--{_NEWER_CHARACTERS}]", SPLIT_PATTERN
)

_DECODE_BATCH_SIZE = 4096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Tokenizer:
    """A byte-level BPE tokenizer whose token ids are also merge ranks. Has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError("The vocabulary must have a token for every single byte")
        self.ranks = dict(ranks)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        Only the driver needs the file. The ranks are serialized to the executors.
        """
        path = (
            name
            if os.path.isabs(name)
            else f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
        )
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def _transducer(self) -> BpeTransducer:
        return BpeTransducer(self.ranks)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id. Unused ids and a trailing sentinel entry are null."""
        token_bytes = [None] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            token_bytes[rank] = token
        return pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. A null text produces an empty list."""
        data, offsets = texts_to_buffers(texts)
        # A space next to a visible ASCII character always starts a match of the split pattern.
        is_visible = (data > 32) & (data < 127)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        is_start[1:-2] |= (data[1:-1] == 32) & (
            is_visible[:-2] | is_visible[2:] & ~is_start[2:-1]
        )
        boundaries = np.flatnonzero(is_start)
        segments = buffers_to_texts(data, boundaries).dictionary_encode()

        pieces = _pretokenize(segments.dictionary)
        segment_tokens = _concat_lists(
            self._encode_pieces(pieces.flatten()), pieces.offsets.to_numpy()
        )
        return _concat_lists(
            segment_tokens.take(segments.indices), np.searchsorted(boundaries, offsets)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each distinct piece once. Pieces already in the vocabulary skip BPE merging."""
        pieces = pieces.cast(pa.large_binary())
        token_ids = pc.index_in(pieces, self._spellings).fill_null(-1).to_numpy()
        oov_pieces = pieces.filter(token_ids < 0).dictionary_encode()
        num_ids = len(self._spellings)
        singletons = list_array(
            np.ones(num_ids, int), np.arange(num_ids, dtype=np.int32)
        )
        indices = token_ids.copy()
        indices[token_ids < 0] = num_ids + oov_pieces.indices.to_numpy()
        return pa.concat_arrays(
            [singletons, self._transducer.encode(oov_pieces.dictionary)]
        ).take(indices)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids with a ``Utf8StreamDecoder``. A null list is treated as empty."""
        data, offsets = self._spell(token_ids.flatten())
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        boundaries = offsets[lengths_to_offsets(counts)].tolist()
        decoder = Utf8StreamDecoder()
        texts = []
        for start, stop in zip(boundaries, boundaries[1:]):
            chunk_starts = range(start, stop, _DECODE_BATCH_SIZE)
            decoded = [
                decoder.feed(data[pos : min(pos + _DECODE_BATCH_SIZE, stop)])
                for pos in chunk_starts
            ]
            texts.append(b"".join(decoded) + decoder.finish())
        return pa.array(texts, pa.binary()).view(pa.string())

    def decode_stream(self, id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Incrementally decode each chunk of ids, then flush any buffered bytes."""
        decoder = Utf8StreamDecoder()
        for ids in id_chunks:
            yield decoder.feed(self._spell(pa.array(ids, pa.int64()))[0]).decode()
        yield decoder.finish().decode()

    def _spell(self, ids: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return the concatenated bytes of the given tokens and their offsets."""
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = texts_to_buffers(
            self._spellings.take(ids).fill_null(_REPLACEMENT_BYTES)
        )
        return data.tobytes(), offsets


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into pieces, using the faster unpinned pattern if no newer characters occur."""
    has_newer_chars = pc.any(pc.match_substring_regex(texts, _NEWER_CHARACTERS)).as_py()
    split = regex.compile(_PINNED_PATTERN if has_newer_chars else SPLIT_PATTERN).findall
    pieces = list(map(split, texts.to_numpy(zero_copy_only=False)))
    return pa.array(pieces, pa.list_(pa.large_string()))


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return list_array(np.diff(lists.offsets.to_numpy()[group_offsets]), lists.flatten())


def encode_texts(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.

    With ``round_trip``, also decode the ids into ``decoded_text`` in the same pass.

    Rows are encoded independently and without truncation, regardless of their other columns, so
    duplicates are preserved and empty input gives empty output. Null and empty texts have no
    tokens. Invalid UTF-8 is read as U+FFFD. Merges of equal rank are applied leftmost first.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        decoded = {"decoded_text": tokenizer.decode(ids)} if round_trip else {}
        return struct_array(
            token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **decoded
        )

    schema = (
        "token_ids ARRAY<INT>, n_tokens BIGINT" + ", decoded_text STRING" * round_trip
    )
    return with_struct_fields(
        df,
        df,
        apply_text_kernel(encode_batch, schema, make_valid_utf8(column(text_column))),
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, replacing any existing column with that name.

    All rows are preserved. Null and empty lists decode to an empty string. Null ids, unknown ids
    and invalid UTF-8 sequences become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            counts = ids.value_lengths().fill_null(0).to_numpy()
            yield from (
                tokenizer.decode(ids[chunk])
                for chunk in slice_by_cost(counts, SLICE_BYTES // 4)
            )

    decoded = arrow_udf(decode_batches, "STRING")(
        column(ids_column).cast("array<bigint>")
    )
    return with_output_columns(df, df, {"decoded_text": decoded})

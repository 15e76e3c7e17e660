"""State machines for byte-level BPE: a merge transducer and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA",
2024). A nondeterministic machine can therefore encode by guessing token boundaries and validating
pairs. Each state of the deterministic machine is a set of active hypotheses. It emits their common
token prefix, so it buffers only the bytes whose tokenization is still ambiguous.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Mapping
from math import inf

import numpy as np
import pyarrow as pa

from tarjetero.llm.arrays import (
    to_byte_strings,
    list_array,
    slice_by_cost,
    texts_to_buffers,
)

# Sentinel after a piece's last byte. It flushes the pending tokens and resets to state 0.
END_OF_INPUT = 256

_SHORT_PIECE = 64
_BYTES_IN_STEP = 2**18
_CACHE_SLOTS = 1_000_003

# A candidate tokenization: the completed tokens and the bytes of the current partial token.
_Hypothesis = tuple[tuple[int, ...], bytes]
# A merge within a token: its rank, and the token's first and last parts after the merge.
_Merge = tuple[float, bytes, bytes]


class BpeTransducer:
    """BPE encoder that lazily builds its states from a table of merge ranks.

    Cached states are cleared once there are more than ``max_moves`` transitions, which bounds
    memory without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 2**18) -> None:
        self._ranks, self._max_moves = ranks, max_moves
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._histories: dict[int, list[_Merge] | None] = {}
        self._forget()

    def _forget(self) -> None:
        self._states: dict[tuple[_Hypothesis, ...], int] = {(): 0}
        self._guesses: list[tuple[_Hypothesis, ...]] = [()]
        self._endings: list[tuple[int, ...]] = [()]
        # Transition t goes to state _targets[t] and emits _output[_edges[t] : _edges[t + 1]].
        self._moves: dict[int, int] = {}
        self._targets, self._output, self._edges = (
            array("i"),
            array("i"),
            array("i", [0]),
        )
        self._cache = np.full((_CACHE_SLOTS, 2), -1, np.int32)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode short pieces in vectorized batches and long pieces sequentially."""
        sizes = np.diff(texts_to_buffers(pieces)[1])
        short_idx = np.flatnonzero(sizes <= _SHORT_PIECE)
        long_idx = np.flatnonzero(sizes > _SHORT_PIECE)
        batches = slice_by_cost(sizes[short_idx], _BYTES_IN_STEP)
        short_tokens = [
            self._encode_in_step(pieces.take(short_idx[batch])) for batch in batches
        ]
        long_tokens = [
            self.feed(0, (*piece, END_OF_INPUT))[1]
            for piece in to_byte_strings(pieces.take(long_idx))
        ]
        encoded = pa.concat_arrays(
            [*short_tokens, pa.array(long_tokens, pa.list_(pa.int32()))]
        )
        return encoded.take(np.argsort(np.concatenate([short_idx, long_idx])))

    def feed(self, state: int, symbols: Iterable[int]) -> tuple[int, list[int]]:
        """Consume symbols starting at ``state`` and return the new state and emitted tokens."""
        emitted = []
        for symbol in symbols:
            if len(self._moves) > self._max_moves:
                hypotheses = self._guesses[state]
                self._forget()
                state = self._state_of(hypotheses)
            transition = self._move(state << 9 | symbol)
            state = self._targets[transition]
            emitted += self._output[
                self._edges[transition] : self._edges[transition + 1]
            ]
        return state, emitted

    def _encode_in_step(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in lockstep, advancing each by one symbol per iteration."""
        if len(self._moves) > self._max_moves:
            self._forget()
        data, offsets = texts_to_buffers(pieces)
        symbols = np.insert(data.astype(np.int32), offsets[1:], END_OF_INPUT)
        starts = offsets + np.arange(len(offsets))
        transitions = np.empty_like(symbols)
        positions = starts[:-1]
        states = np.zeros(len(pieces), np.int32)
        while len(positions):
            transitions[positions] = self._look_up(states << 9 | symbols[positions])
            positions = positions[symbols[positions] != END_OF_INPUT]
            positions, states = (
                positions + 1,
                np.frombuffer(self._targets, np.int32)[transitions[positions]],
            )
        emitted = list_array(np.diff(self._edges), np.array(self._output)).take(
            transitions
        )
        return list_array(
            np.diff(emitted.offsets.to_numpy()[starts]), emitted.flatten()
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache, calling ``_move`` on misses."""
        cached_keys, transitions = self._cache[keys % _CACHE_SLOTS].T
        missed_keys, inverse = np.unique(keys[cached_keys != keys], return_inverse=True)
        resolved = np.fromiter(
            map(self._move, missed_keys.tolist()), np.int32, len(missed_keys)
        )
        transitions[cached_keys != keys] = resolved[inverse]
        self._cache[missed_keys % _CACHE_SLOTS] = np.stack(
            [missed_keys, resolved], axis=1
        )
        return transitions

    def _move(self, key: int) -> int:
        """Return the transition id for a packed (state, symbol) key, computing it on first use."""
        if key not in self._moves:
            emitted, hypotheses = self._determinize(key >> 9, key & 511)
            self._moves[key] = len(self._targets)
            self._targets.append(self._state_of(hypotheses))
            self._output.extend(emitted)
            self._edges.append(len(self._output))
        return self._moves[key]

    def _determinize(
        self, state: int, symbol: int
    ) -> tuple[tuple[int, ...], tuple[_Hypothesis, ...]]:
        """Extend each hypothesis, add one that starts a new token, and split off the common prefix."""
        final_tokens = self._endings[state]
        if symbol == END_OF_INPUT:
            return final_tokens, ()
        byte = bytes((symbol,))
        hypotheses = self._guesses[state]
        active = [
            (tokens, partial + byte)
            for tokens, partial in hypotheses
            if partial + byte in self._prefixes
        ]
        if not active:
            return final_tokens, (((), byte),)
        active.append((final_tokens, byte))
        lowest, highest, prefix_len = min(active)[0], max(active)[0], 0
        while prefix_len < len(lowest) and lowest[prefix_len] == highest[prefix_len]:
            prefix_len += 1
        return lowest[:prefix_len], tuple(
            [(tokens[prefix_len:], partial) for tokens, partial in active]
        )

    def _state_of(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        """Return the state id for these hypotheses, registering the state if it is new."""
        state = self._states.setdefault(hypotheses, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(hypotheses)
            self._endings.append(self._close(hypotheses))
        return state

    def _close(self, hypotheses: tuple[_Hypothesis, ...]) -> tuple[int, ...]:
        """Return the tokens of the only hypothesis that is valid if the piece ends here."""
        for tokens, partial in hypotheses:
            last_token = self._ranks.get(partial)
            if last_token is not None and self._history(last_token):
                if not tokens or self._stay_apart(tokens[-1], last_token):
                    return (*tokens, last_token)
        raise ValueError("The vocabulary must have a token for every single byte")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay the merges of two adjacent tokens and return True if none crosses the boundary."""
        left_merges = self._history(left)
        right_merges = self._history(right)
        left_pos = 0
        right_pos = 0
        while True:
            boundary_rank = self._ranks.get(
                left_merges[left_pos][2] + right_merges[right_pos][1], inf
            )
            next_left = left_merges[left_pos + 1][0]
            next_right = right_merges[right_pos + 1][0]
            if boundary_rank < next_left and boundary_rank <= next_right:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                left_pos += 1
            else:
                right_pos += 1

    def _history(self, token: int) -> list[_Merge] | None:
        """Return the merges that build a token from its bytes, or None if it is unreachable."""
        if token not in self._histories:
            parts = [bytes((byte,)) for byte in self._tokens[token]]
            merges = [(0, parts[0], parts[-1])]
            while merges[-1][0] < inf:
                pair_ranks = [
                    self._ranks.get(a + b, inf) for a, b in zip(parts, parts[1:])
                ]
                if (rank := min(pair_ranks, default=inf)) < inf:
                    pos = pair_ranks.index(rank)
                    parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
                merges.append((rank, parts[0], parts[-1]))
            self._histories[token] = merges if len(parts) == 1 else None
        return self._histories[token]


# Byte ranges of the well-formed UTF-8 sequences (Unicode Standard, table 3-7).
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0x00, 0x7F),),
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: rest
    for (low, high), *rest in _UTF8_SEQUENCES
    for lead in range(low, high + 1)
}
_VALID_UTF8_PATTERN = re.compile(
    rb"(?:[\x00-\x7f]++|%s)*+"
    % b"|".join(
        b"".join(rb"[\x%02x-\x%02x]" % span for span in spans)
        for spans in _UTF8_SEQUENCES[1:]
    )
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Utf8StreamDecoder:
    """Incremental decoder that assembles complete characters from arbitrary byte chunks.

    The state is the incomplete character and the valid ranges of its remaining bytes. At a character
    boundary, a run of valid characters is consumed in one step. Each malformed sequence becomes U+FFFD.
    """

    def __init__(self) -> None:
        self._held, self._expected = b"", []

    def feed(self, data: bytes) -> bytes:
        """Consume a chunk and return the characters it completes, as UTF-8."""
        output, pos = [], 0
        while pos < len(data):
            if not self._expected:
                output.append(_VALID_UTF8_PATTERN.match(data, pos)[0])
                pos += len(output[-1])
                if pos < len(data):
                    self._held, self._expected = data[
                        pos : pos + 1
                    ], _CONTINUATIONS_BY_LEAD_BYTE.get(data[pos], [])
                    output.append(b"" if self._expected else _REPLACEMENT_BYTES)
                    pos += 1
            elif self._expected[0][0] <= data[pos] <= self._expected[0][1]:
                self._held, self._expected = (
                    self._held + data[pos : pos + 1],
                    self._expected[1:],
                )
                output.append(b"" if self._expected else self._held)
                pos += 1
            else:
                output.append(self.finish())
        return b"".join(output)

    def finish(self) -> bytes:
        """End the stream, returning U+FFFD if the last character is incomplete."""
        is_incomplete, self._expected = bool(self._expected), []
        return _REPLACEMENT_BYTES if is_incomplete else b""

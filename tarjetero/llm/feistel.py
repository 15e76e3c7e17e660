"""A keyed permutation of mixed-radix numbers, as a Spark expression.

This is an alternating Feistel network. Each round adds a pseudo-random offset to the digits at
either even or odd positions, derived with SHA-256 from the key and the remaining digits. Every
round is invertible, so the network is a bijection on the numbers with the given radices.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

ROUNDS = 10


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation, or its inverse."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Encrypt or decrypt an array of digits. Each ``tweak`` selects a different permutation."""
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_number: Column, bases: Column) -> Column:
            fixed_digits = F.filter(
                state, lambda _, index: index % 2 != round_number % 2
            )
            parts = lit(tweak), bases, round_number, fixed_digits, lit(self.key)
            round_digest = sha2(
                concat_ws("|", *(part.cast("string") for part in parts)), 256
            )

            def shift_digit(digit: Column, index: Column, digest: Column) -> Column:
                offset = pmod(xxhash64(digest, index), bases[index])
                shifted = pmod(digit + sign * offset, bases[index]).cast("int")
                return when(index % 2 == round_number % 2, shifted).otherwise(digit)

            return bind_once(
                round_digest,
                lambda digest: transform(state, lambda d, i: shift_digit(d, i, digest)),
            )

        round_numbers = lit(list(range(ROUNDS))[::sign])
        initial_state = digits.cast("array<int>")
        return bind_once(
            radices,
            lambda bases: aggregate(
                round_numbers,
                initial_state,
                lambda state, n: apply_round(state, n, bases),
            ),
        )

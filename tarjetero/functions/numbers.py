"""Numeric string parsing and the warehouse's numeric types.

Spark's casts are too lenient for ingestion (they accept ``30d``, ``NaN`` and tabs), so values are
validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnan,
    length,
    lit,
    octet_length,
    regexp_extract,
    rtrim,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(20, 5)
MONEY_TOTAL_TYPE = DecimalType(38, 5)

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
# Capture groups: integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A *+[+-]?(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))? *+\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def may_be_number(text: Column) -> Column:
    """Prefilter possible numbers without a regex: a space, sign, point or digit sorts before ``:``."""
    return text.cast("binary") < lit(b":")


def is_plain_decimal(text: Column, target: DecimalType = MONEY_TYPE) -> Column:
    """Check, without casting, for a plain decimal within the precision and scale of ``target``."""
    max_integer_digits = target.precision - target.scale
    return text.rlike(
        rf"\A-?(?=\d)\d{{0,{max_integer_digits}}}+(?:\.\d{{0,{target.scale}}}+)?\z"
    )


def to_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer; null if invalid or out of range."""
    is_roughly_in_range = (octet_length(text) < 19) | (
        _approx_magnitude(text) <= 2.0**63
    )
    return when(
        text.rlike(_INTEGER_PATTERN) & is_roughly_in_range, text.try_cast("bigint")
    )


def to_decimal(text: Column, target: DecimalType = MONEY_TYPE) -> Column:
    """Parse text as a decimal, rounding half away from zero; null if invalid or out of range."""
    type_name = target.simpleString()
    magnitude = _approx_magnitude(text)
    guarded_cast = when(magnitude < 1e-40, lit(0).cast(type_name)).when(
        magnitude <= float(10 ** (target.precision - target.scale)),
        text.try_cast(type_name),
    )
    fast_path = when(is_plain_decimal(text, target), text.try_cast(type_name))
    return fast_path.when(is_number(text), guarded_cast)


def needs_rounding(number: Column) -> Column:
    """Check whether a numeric string has a nonzero digit beyond the scale of ``MONEY_TYPE``."""
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(integer_part, fraction), lit("0")))
    shift = when(exponent == "", 0).otherwise(exponent.cast("double"))
    return (last_nonzero_pos > 0) & (
        last_nonzero_pos - length(integer_part) - shift > MONEY_TYPE.scale
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number."""
    return when(~isnan(number), number)


def _approx_magnitude(number: Column) -> Column:
    """Return the approximate absolute value, used as a range check before an exact cast.

    An overflowing cast incurs a costly exception, and ``1e-999999999`` expands to a billion digits.
    """
    return F.abs(number.try_cast("double"))

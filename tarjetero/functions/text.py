"""Text cleaning for headers, missing-value markers, known typos and spelling variants."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    translate,
    trim,
    unhex,
    when,
)

from tarjetero.functions.columns import column

# Character replacements that turn a lowercased header into a column name. The "procentaje"
# spelling matches existing tables.
HEADER_REPLACEMENTS = {
    " ": "_",
    "%": "procentaje",
    "ñ": "ni",
    "á": "a",
    "é": "e",
    "í": "i",
    "ó": "o",
    "ú": "u",
}

# Strings that represent missing values in spreadsheets and exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches what ``str.strip`` removes, so files and DataFrames get the same column names.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"


def normalize_name(header: str) -> str:
    """Normalize a DataFrame column name to the warehouse naming convention."""
    return header.strip().lower().translate(str.maketrans(HEADER_REPLACEMENTS))


def normalize_header(header: Column) -> Column:
    """Apply the ``normalize_name`` rules to a column of header strings."""
    name = lower(regexp_replace(header, _OUTER_WHITESPACE_PATTERN, ""))
    single_char_map = {
        old: new for old, new in HEADER_REPLACEMENTS.items() if len(new) == 1
    }
    for old, new in HEADER_REPLACEMENTS.items():
        if old not in single_char_map:
            name = replace(name, lit(old), lit(new))
    return translate(name, "".join(single_char_map), "".join(single_char_map.values()))


def null_if_missing(value: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~value.isin(*MISSING_MARKERS), value)


def replace_pipes(text: Column | str) -> Column:
    """Replace each ``|`` with a space, as the warehouse does for all stored text."""
    return replace(column(text), lit("|"), lit(" "))


def recode(text: Column | str, corrections: Mapping[str, str]) -> Column:
    """Apply spelling corrections, matching case-insensitively. Other values are unchanged."""
    text = column(text)
    lowercased = lower(text)
    replacements = [
        when(lowercased == old.lower(), new) for old, new in corrections.items()
    ]
    return coalesce(*replacements, text)


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    return trim(regexp_replace(column(text), " {2,}", " "))


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase alphanumeric tokens with accents removed."""
    lowercased = regexp_replace(lower(column(name)), r"\p{M}+", "")
    unaccented = translate(
        lowercased, "áàâãäéèêëíìîïóòôõöúùûüñç", "aaaaaeeeeiiiiooooouuuunc"
    )
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)


def fold_name(name: Column | str) -> Column:
    """Concatenate the tokens from ``tokenize_name``, or return null if there are none."""
    return nullif(array_join(tokenize_name(name), ""), lit(""))


def deletion_hashes(text: Column) -> Column:
    """Hash each variant of a string with one code point deleted, followed by the full string.

    Equal variants get the same 127-bit hash, regardless of which code point was deleted. A
    polynomial rolling hash keeps the total time linear in the string length.
    """
    modulus, base = 2**127 - 1, 3**79

    def compute_hashes(value: str) -> list[bytes]:
        prefix_hashes = [0]
        for character in value:
            prefix_hashes.append(
                (prefix_hashes[-1] * base + ord(character) + 1) % modulus
            )
        hashes, base_power = [prefix_hashes[-1]], 1
        for i in reversed(range(len(value))):
            hashes.append(
                (hashes[0] + (prefix_hashes[i] - prefix_hashes[i + 1]) * base_power)
                % modulus
            )
            base_power = base_power * base % modulus
        return [hash_value.to_bytes(16) for hash_value in reversed(hashes)]

    def hash_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_hashes, values.fill_null("").to_pylist()), pa.list_(pa.binary())
        )

    return arrow_udf(hash_batch, "ARRAY<BINARY>")(make_valid_utf8(text))


def digest(value: Column) -> Column:
    """Return the SHA-256 digest of a string or binary value, for use as a compact key."""
    return unhex(sha2(value, 256))

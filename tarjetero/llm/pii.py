"""Format-preserving PII pseudonymization using only built-in Spark expressions.

A single regex extracts candidates from the text. Each candidate is validated for its PII type, then
mapped by a keyed permutation to another valid value in the same format. Equal values get the same
pseudonym in every document, and distinct values never collide. Rows are transformed independently,
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    least,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tarjetero.functions.columns import column
from tarjetero.llm.feistel import FeistelCipher, bind_once
from tarjetero.llm.frames import with_struct_fields

# Dates are permuted within one 400-year Gregorian cycle, which has 189 x 773 days.
_FIRST_DAY = date(1800, 1, 1)
_LAST_DAY = date(2199, 12, 31)
_DAY_RADICES = (189, 773)
_MONTH_FIRST_MAX_ATTEMPTS = 64

_ALPHANUMERIC_PATTERN = "[0-9A-Za-z]"
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = r"(?!\w|\.\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type and its pattern. ``pseudonym`` returns null for invalid candidates."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _interleave(segments: Column, replacements: Column) -> Column:
    """Reassemble a split string, inserting the replacements between its segments."""
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit(_ALPHANUMERIC_PATTERN), 0)


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<int>")


def _rewrite_preserving_format(
    value: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite a value's letters and digits as one string, leaving its separators in place."""
    rewritten = bind_once(array_join(_extract_alphanumerics(value), ""), rewrite)
    return _interleave(
        split(value, _ALPHANUMERIC_PATTERN), _extract_alphanumerics(rewritten)
    )


def _permute_alphanumerics(
    plaintext: Column, cipher: FeistelCipher, tweak: str
) -> Column:
    """Permute a string, preserving each character's class (digit, uppercase or lowercase)."""

    def get_ascii_base(code: Column) -> Column:
        return (
            when(code < ord("A"), ord("0"))
            .when(code < ord("a"), ord("A"))
            .otherwise(ord("a"))
        )

    def permute(codes: Column) -> Column:
        digits = transform(codes, lambda code: code - get_ascii_base(code))
        radices = transform(codes, lambda code: when(code < ord("A"), 10).otherwise(26))
        permuted = cipher.permute(digits, radices, tweak)
        return array_join(
            zip_with(
                codes,
                permuted,
                lambda code, digit: F.char(get_ascii_base(code) + digit),
            ),
            "",
        )

    return bind_once(
        transform(_extract_alphanumerics(plaintext), lambda char: F.ascii(char)),
        permute,
    )


def _append_luhn_digit(payload: Column) -> Column:
    """Append the Luhn check digit to a card number payload."""
    digits = F.reverse(_extract_alphanumerics(payload)).cast("array<int>")
    terms = transform(digits, lambda digit, index: digit * (2 - index % 2))
    total = aggregate(
        terms, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keep the network digit (2 to 6), permute the account and recompute the Luhn check digit."""

    def rewrite(plaintext: Column) -> Column:
        network = left(plaintext, lit(1))
        account = substring(plaintext, 2, length(plaintext) - 2)
        pseudonym = bind_once(
            concat(network, _permute_alphanumerics(account, cipher, "card")),
            _append_luhn_digit,
        )
        has_valid_checksum = _append_luhn_digit(concat(network, account)) == plaintext
        return when(network.between("2", "6") & has_valid_checksum, pseudonym)

    return _rewrite_preserving_format(value, rewrite)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Keep the country code, permute the account and recompute the two ISO 7064 check digits."""

    def build_iban(country: Column, account: Column) -> Column:
        chars = _extract_alphanumerics(concat(account, country, lit("00")))
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    def rewrite(plaintext: Column) -> Column:
        country = left(plaintext, lit(2))
        account = substr(plaintext, lit(5))
        pseudonym = bind_once(
            _permute_alphanumerics(account, cipher, "iban"),
            lambda permuted: build_iban(country, permuted),
        )
        return when(build_iban(country, account) == plaintext, pseudonym)

    return _rewrite_preserving_format(value, rewrite)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last 10 digits of an 8-15 digit number (up to 8 for short international ones)."""

    def rewrite(plaintext: Column) -> Column:
        is_short = (
            value.startswith("+") & ~value.startswith("+1") & (length(plaintext) < 12)
        )
        suffix_length = when(is_short, least(length(plaintext) - 2, lit(8))).otherwise(
            10
        )
        permuted = _permute_alphanumerics(
            right(plaintext, suffix_length), cipher, "phone"
        )
        pseudonym = concat(left(plaintext, length(plaintext) - suffix_length), permuted)
        return when(length(plaintext).between(8, 15), pseudonym)

    return _rewrite_preserving_format(value, rewrite)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the letters and digits of the local part, and keep the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    permuted = _rewrite_preserving_format(
        local_part, lambda plaintext: _permute_alphanumerics(plaintext, cipher, "email")
    )
    return concat(permuted, lit("@"), domain)


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def get_lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def permute(octets: Column) -> Column:
        radices = transform(
            octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
        )
        permuted = cipher.permute(
            transform(octets, lambda n: n - get_lower_bound(n)), radices, "ipv4"
        )
        new_octets = zip_with(
            octets,
            permuted,
            lambda n, offset: (get_lower_bound(n) + offset).cast("string"),
        )
        is_canonical = array_join(octets.cast("array<string>"), ".") == value
        return when(
            is_canonical & (array_max(octets) <= 255), array_join(new_octets, ".")
        )

    return bind_once(_extract_numbers(value), permute)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a US SSN. All parts must be nonzero, and the area cannot be 666 or above 899."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + when(permuted[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    def permute(parts: Column) -> Column:
        area = parts[0] - when(parts[0] < 666, 1).otherwise(2)
        digits = array(area, parts[1] - 1, parts[2] - 1)
        is_valid = (array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900)
        return when(
            is_valid,
            bind_once(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn),
        )

    return bind_once(_extract_numbers(value), permute)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid year-first, day-first or month-first date to another in the same format.

    A date is parsed as month-first only if its day is greater than 12. In that case, cycle walking
    repeats the permutation until the day exceeds 12 again, so the pseudonym parses the same way.
    """
    _, low_radix = _DAY_RADICES

    def permute_date(input_date: Column) -> Column:
        day_offset = datediff(input_date, lit(_FIRST_DAY))
        digits = array(floor(day_offset / low_radix), day_offset % low_radix)
        permuted = cipher.permute(digits, lit(list(_DAY_RADICES)), "date")
        return bind_once(
            permuted,
            lambda new_digits: date_add(
                lit(_FIRST_DAY), new_digits[0] * low_radix + new_digits[1]
            ),
        )

    def cycle_walk(input_date: Column) -> Column:
        return aggregate(
            sequence(lit(0), lit(_MONTH_FIRST_MAX_ATTEMPTS)),
            input_date,
            lambda acc, attempt: when((attempt > 0) & (F.day(acc) > 12), acc).otherwise(
                permute_date(acc)
            ),
        )

    def parse_and_permute(
        parts: Column,
        ymd_indices: Sequence[int],
        date_format: str,
        permute_fn: Callable,
    ) -> Column:
        def rewrite(parsed_date: Column) -> Column:
            return when(
                parsed_date.between(_FIRST_DAY, _LAST_DAY),
                F.date_format(permute_fn(parsed_date), date_format),
            )

        year, month, day = (parts[index] for index in ymd_indices)
        return bind_once(
            try_to_date(format_string("%04d-%02d-%02d", year, month, day)), rewrite
        )

    def permute(parts: Column) -> Column:
        return (
            when(
                parts[0] > 99,
                parse_and_permute(parts, (0, 1, 2), "yyyyMMdd", permute_date),
            )
            .when(
                parts[1] <= 12,
                parse_and_permute(parts, (2, 1, 0), "ddMMyyyy", permute_date),
            )
            .otherwise(parse_and_permute(parts, (2, 0, 1), "MMddyyyy", cycle_walk))
        )

    return _rewrite_preserving_format(
        value, lambda _: bind_once(_extract_numbers(value), permute)
    )


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex that matches any of the patterns, except within a longer number."""
    return f"{_NUMBER_START}(?:{'|'.join(patterns)}){_NUMBER_END}"


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![.%+-])[\w.%+-]++@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        _build_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _pseudonymize_card,
    ),
    PiiFormat(
        "ipv4", _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat("ssn", _build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "date",
        _build_number_pattern(r"\d{4}[-/]\d\d[-/]\d\d", r"\d\d[-/.]\d\d[-/.]\d{4}")
        + r"|\d{4}-\d\d-\d\d(?=T\d)",
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        _build_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,5}",
        ),
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    reverse: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize valid card and phone numbers, IBANs, SSNs, email and IPv4 addresses, and dates.

    Adds ``masked_text`` (same length as the input text) and ``findings`` (the ``kind`` and
    ``pseudonym`` of each replacement, in order), overwriting existing columns with those names.
    Candidates that fail validation, such as a bad Luhn check digit or February 30, are left
    unchanged. Only dates from 1800 to 2199 are replaced. Set ``reverse`` with the same key to
    restore the original values.

    Each row's full text is processed independently of other rows and columns, so duplicate rows are
    preserved and empty input produces empty output. Null and empty texts are returned unchanged,
    with no findings.

    The key is embedded in the query plan, so treat query plans and event logs as secrets too.
    """
    if not key or not formats:
        raise ValueError("Give a key and at least one format")
    text = column(text_column)
    cipher = FeistelCipher(key, reverse)
    candidate_pattern = (
        rf"(?<!\w)(?:{'|'.join(pii_format.pattern for pii_format in formats)})"
    )

    def evaluate_candidate(value: Column) -> Column:
        def build_finding(pii_format: PiiFormat) -> Column:
            pseudonym = pii_format.pseudonym(value, cipher).alias("pseudonym")
            finding = struct(lit(pii_format.kind).alias("kind"), pseudonym)
            return when(value.rlike(rf"\A(?:{pii_format.pattern})\z"), finding)

        return struct(
            value.alias("value"), coalesce(*map(build_finding, formats)).alias("found")
        )

    def apply_replacements(matches: Column) -> Column:
        replacements = transform(
            matches, lambda match: coalesce(match.found.pseudonym, match.value)
        )
        masked = when(
            size(matches) > 0, _interleave(split(text, candidate_pattern), replacements)
        )
        findings = F.filter(
            matches.found, lambda finding: finding.pseudonym.isNotNull()
        )
        return struct(
            masked.otherwise(text).alias("masked_text"), findings.alias("findings")
        )

    # Every candidate contains a digit or an @, so prefilter on that; it is much cheaper to match.
    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(candidate_pattern), 0)
    )
    matches = transform(
        candidates.otherwise(array().cast("array<string>")), evaluate_candidate
    )
    return with_struct_fields(docs, docs, bind_once(matches, apply_replacements))

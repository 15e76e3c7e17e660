"""Date string parsing."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, length, regexp_replace, when

from tarjetero.functions.columns import quoted

_ISO_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DAY_FIRST_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
_TIME_PATTERN = r"(?:[ T]\d{1,2}:\d\d(?::\d\d(?:\.\d+)?)?Z?)?"
_YEAR_LAST_PATTERN = rf"\A\s*(\d{{1,2}})/(\d{{1,2}})/(\d{{4}}){_TIME_PATTERN}\s*\z"
_YEAR_FIRST_PATTERN = (
    rf"\A\s*(\d{{4}})[-/](\d{{1,2}})[-/](\d{{1,2}}){_TIME_PATTERN}\s*\z"
)


def parse_date(col_name: str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` strings as dates; other values become null.

    Parsing is independent of the time zone, and date columns pass through unchanged.
    """
    text = f"string({quoted(col_name)})"
    # Fast path that skips the regex for most rows: Spark's otherwise lenient cast is strict for this 10-byte format.
    is_plain_date = f"""octet_length({text}) = 10 AND {text} >= '0001'
        AND substr(binary({text}), 5, 1) = binary('-')
        AND substr(binary({text}), 8, 1) = binary('-')
        AND substr(binary({text}), 10, 1) BETWEEN binary('0') AND binary('9')"""
    return expr(
        f"if(({is_plain_date}) OR {text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"
    )


def classify_date_format(text: Column, day: Column) -> Column:
    """Classify a date string's format, given the raw text and its ``parse_date`` result."""
    return (
        when(day.isNotNull(), when(length(text) == 10, "date").otherwise("timestamp"))
        .when(text.isNull(), "missing")
        .when(text == "0", "zero")
        .when(text.rlike(_DAY_FIRST_PATTERN), "day_first")
        .otherwise("other")
    )


def parse_date_lenient(text: Column, *, month_first: bool = False) -> Column:
    """Parse a loosely formatted date such as ``2023/1/5`` or ``5/1/2023 9:30``, or return null."""
    year_last_replacement = "$3-$1-$2" if month_first else "$3-$2-$1"
    normalized = coalesce(
        when(
            text.rlike(_YEAR_FIRST_PATTERN),
            regexp_replace(text, _YEAR_FIRST_PATTERN, "$1-$2-$3"),
        ),
        when(
            text.rlike(_YEAR_LAST_PATTERN),
            regexp_replace(text, _YEAR_LAST_PATTERN, year_last_replacement),
        ),
    )
    return when(~normalized.startswith("0000"), normalized.try_cast("date"))


def as_date(day: date | str) -> date:
    """Convert a date, datetime or ISO string to a date. Other strings raise ``ValueError``."""
    if isinstance(day, datetime):
        return day.date()
    return day if isinstance(day, date) else date.fromisoformat(day)


def date_literal(day: date | str) -> Column:
    """Return a date literal column that is exact for any year and time zone."""
    return expr(f"DATE '{as_date(day)}'")

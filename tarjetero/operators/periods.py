"""Row filters for date columns stored as strings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType

from tarjetero.functions.dates import as_date, parse_date


def get_date_column(df: DataFrame, col_name: str) -> Column:
    """Return a column as ``DateType``, parsing it only if it has another type."""
    return (
        col(col_name)
        if df.schema[col_name].dataType == DateType()
        else parse_date(col_name)
    )


def filter_by_date_range(
    df: DataFrame,
    col_name: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Parse a date column and keep the rows from ``start`` to ``end``, inclusive.

    Parseable date strings sort chronologically, so the bounds are applied to the raw strings.
    This allows predicate pushdown to the Parquet reader.
    """
    date_str = col(col_name).cast("string")
    if start is not None:
        df = df.filter(date_str >= str(as_date(start)))
    if end is not None:
        df = df.filter(date_str <= f"{as_date(end)} 23:59:59")
    return drop_null_dates(
        df.withColumn(col_name, get_date_column(df, col_name)), col_name
    )


def drop_null_dates(df: DataFrame, col_name: str) -> DataFrame:
    """Drop the rows whose parsed date is null.

    Spark inlines a computed column's expression into each filter on it, which would reparse every
    date. Exploding a single-element array prevents this, so each date is parsed only once.
    """
    return df.withColumn(col_name, expr(f"explode(array({col_name}))")).filter(
        f"{col_name} IS NOT NULL"
    )

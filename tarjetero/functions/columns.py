"""Helpers for column references and SQL quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks.

    Spark substitutes ``${...}`` variables in SQL even inside quotes. Names from file headers must
    therefore go through ``column`` or ``sanitize_column_names`` and never be interpolated into SQL.
    """
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a literal column name to a Column. A Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_column_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with SQL-safe positional column names, and the old-to-new name mapping."""
    name_mapping = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    return df.toDF(*name_mapping.values()), name_mapping


def literal(text: str | None) -> str:
    """Format a string or null as a SQL literal, escaped to prevent variable substitution."""
    if text is None:
        return "string(NULL)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )

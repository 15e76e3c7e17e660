"""Generic data quality checks: completeness, value domains, ranges, keys and referential integrity.

All counts are exact. Distinct values are computed by grouping on the value itself with partial
aggregation, so skewed values, even one covering a third of a table, cost no more than others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lower,
    monotonically_increasing_id,
    nullif,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tarjetero.folders import stage
from tarjetero.functions.columns import column, literal, sanitize_column_names
from tarjetero.functions.dates import (
    classify_date_format,
    parse_date_lenient,
    parse_date,
)
from tarjetero.functions.text import deletion_hashes
from tarjetero.operators.combine import TASK_ROWS, splittable_join, union_all
from tarjetero.operators.task_size import override_shuffle_partitions, small_scans
from tarjetero.session import create_small_df


def audit(
    table: DataFrame,
    *,
    domains: Sequence[str] = (),
    lowered: Sequence[str] = (),
    ranges: Sequence[str] = (),
    distinct: Sequence[str] = (),
    dependencies: Sequence[tuple[Sequence[str], str]] = (),
) -> DataFrame:
    """Build an audit report with ``check_name``, ``column_name``, ``value`` and ``amount``.

    The report always includes ``rows`` (the row count) and ``filled`` (each column's non-null
    count). The arguments enable additional checks:

    - ``domains``: ``domain`` rows with the frequency of each value, including null;
    - ``lowered``: ``lowered`` rows with the same frequencies after lowercasing;
    - ``ranges``: ``min`` and ``max`` rows, computed on the unparsed values;
    - ``distinct``: a ``distinct`` count, which equals ``filled`` if the column is a unique key;
    - ``dependencies``: for each functional dependency (key columns, dependent column), a
      ``max_names`` row with the maximum number of distinct values per key.

    The checks run in parallel, and each reads only the columns it needs.
    """
    df, aliases = sanitize_column_names(table)
    checks = [("rows", None, "NULL", "count(*)")]
    checks += [
        ("filled", name, "NULL", f"count({aliases[name]})") for name in table.columns
    ]
    checks += [
        (agg, name, f"{agg}({aliases[name]})", "NULL")
        for name in ranges
        for agg in ("min", "max")
    ]
    reports = [_build_report_rows(df, checks)]

    for name in distinct:
        check = ("distinct", name, "NULL", f"count(DISTINCT {aliases[name]})")
        reports.append(_build_report_rows(df, [check]))
    for keys, dependent in dependencies:
        check = ("max_names", ",".join(keys), "NULL", "max(distinct_values)")
        reports.append(
            _build_report_rows(count_distinct_per_key(table, keys, dependent), [check])
        )

    domain_checks = [("domain", name, aliases[name], "1") for name in domains]
    domain_checks += [
        ("lowered", name, f"lower({aliases[name]})", "1") for name in lowered
    ]
    if domain_checks:
        by_value = _build_report_rows(df, domain_checks).groupBy(
            "check_name", "column_name", "value"
        )
        reports.append(by_value.agg(expr("sum(amount) AS amount")))
    return union_all(reports)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, non-null count, distinct count, min and max of every column.

    Each column is scanned by its own tasks, and all values go through a single aggregation. Values
    are stacked into one column per data type, so numbers are still compared numerically.

    Each task holds its distinct values in memory. The report is therefore computed eagerly, with
    the number of scan and shuffle partitions scaled to the number of cells.
    """
    with small_scans(*tables.values()) as (scans, row_counts):
        spark = scans[0].sparkSession
        cell_count = sum(
            num_rows * len(scan.columns) for scan, num_rows in zip(scans, row_counts)
        )
        with override_shuffle_partitions(spark, ceil(cell_count / TASK_ROWS)):
            summary = stage(_summarize_columns(scans))
    columns = [
        (name, field.name) for name, table in tables.items() for field in table.schema
    ]
    column_lookup = create_small_df(
        spark,
        [(index, *qualified_name) for index, qualified_name in enumerate(columns)],
        "number INT, table_name STRING, column_name STRING",
    )
    return column_lookup.join(summary, "number", "left").drop("number").fillna(0)


def compute_control_totals(table: DataFrame) -> DataFrame:
    """Compute per-column counts, numeric sums and total string lengths for load reconciliation."""
    (df, aliases), structs = sanitize_column_names(table), []
    for field in table.schema:
        name, dtype = aliases[field.name], field.dataType
        total = (
            f"sum(CAST({name} AS DECIMAL(28,5)))"
            if isinstance(dtype, NumericType)
            else "NULL"
        )
        length = (
            f"coalesce(sum(length({name})), 0)"
            if isinstance(dtype, StringType)
            else "NULL"
        )
        structs.append(
            f"struct({literal(field.name)} AS column_name, "
            f"{literal(dtype.simpleString().upper())} AS data_type, "
            f"count(*) AS row_count, count({name}) AS non_null, "
            f"CAST({total} AS DECIMAL(38,5)) AS total, bigint({length}) AS characters)"
        )
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def count_distinct_per_key(
    table: DataFrame, keys: Sequence[str], dependent: str
) -> DataFrame:
    """Return the distinct non-null count, min and max of the ``dependent`` column for each key."""
    pairs = table.select(
        *map(column, keys), column(dependent).alias("_value")
    ).distinct()
    return pairs.groupBy(*map(column, keys)).agg(
        expr("count(_value) AS distinct_values"),
        expr("min(_value) AS least_value"),
        expr("max(_value) AS greatest_value"),
    )


def find_dependency_violations(
    table: DataFrame, keys: Sequence[str], dependent: str
) -> DataFrame:
    """Return keys that violate a functional dependency, as strings in ``key_1``, ``key_2``, etc."""
    violations, aliases = sanitize_column_names(
        count_distinct_per_key(table, keys, dependent).filter("distinct_values > 1")
    )
    return violations.selectExpr(
        *(
            f"string({aliases[key]}) AS key_{index}"
            for index, key in enumerate(keys, 1)
        ),
        f"{aliases['distinct_values']} AS distinct_values",
        f"string({aliases['least_value']}) AS least_value",
        f"string({aliases['greatest_value']}) AS greatest_value",
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count child rows for each ``key_value`` with no match in the parent table, including null."""
    key_counts = child_df.groupBy(column(key).alias("key_value")).agg(
        expr("count(*) AS row_count")
    )
    parent_keys = parent_df.select(column(key).alias("key_value")).distinct()
    return key_counts.join(parent_keys, "key_value", "left_anti")


def unpivot_as_text(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``value`` rows, casting the values to strings."""
    df, aliases = sanitize_column_names(table)
    stack_args = ", ".join(
        f"{literal(name)}, string({aliases[name]})" for name in names
    )
    return df.selectExpr(f"stack({len(names)}, {stack_args}) AS (column_name, value)")


def profile_date_formats(unpivoted: DataFrame) -> DataFrame:
    """Return the row count and date range per column and format in ``unpivot_as_text`` output."""
    date_format = classify_date_format(col("value"), col("day"))
    return (
        unpivoted.withColumn("day", parse_date("value"))
        .groupBy("column_name", date_format.alias("form"))
        .agg(
            expr("count(*) AS row_count"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
        )
    )


def suggest_dates(unpivoted: DataFrame) -> DataFrame:
    """Suggest dates for values in ``unpivot_as_text`` output that only lenient parsing accepts.

    Surrounding whitespace and any time component are ignored. Day-first parsing takes precedence.
    ``alternative`` holds the month-first interpretation when that is a different valid date.
    """
    day_first, month_first = (
        parse_date_lenient(col("value"), month_first=flag) for flag in (False, True)
    )
    return (
        unpivoted.filter(parse_date("value").isNull())
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS row_count"))
        .withColumn("suggestion", coalesce(day_first, month_first))
        .withColumn("alternative", nullif(month_first, "suggestion"))
        .filter("suggestion IS NOT NULL")
    )


def suggest_spellings(unpivoted: DataFrame, ratio: int = 5) -> DataFrame:
    """Suggest spelling corrections for rare values in ``unpivot_as_text`` output.

    A suggestion must be at least ``ratio`` times as frequent and, after lowercasing, within edit
    distance 1 (one inserted, deleted or substituted code point).

    Values are never compared pairwise. Each value generates a pattern for every position where a
    wildcard can be substituted or inserted, and two values match if and only if they share a
    pattern. Only the most frequent value per pattern is therefore needed. Patterns are hashed and
    reference their value by a numeric ID, so the cost is linear in the length of the values.
    """
    if ratio <= 1:
        raise ValueError(
            "A suggestion must be more frequent than the value it corrects"
        )
    value_counts = stage(
        unpivoted.filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS row_count"))
        .orderBy(desc("row_count"), "value")
        .withColumn("number", monotonically_increasing_id())
        .withColumn("hashes", deletion_hashes(lower("value")))
    )
    patterns = (
        value_counts.selectExpr("*", "element_at(hashes, -1) AS whole")
        .selectExpr(
            "column_name", "number", "whole", "posexplode(hashes) AS (place, rest)"
        )
        .selectExpr("*", "explode(array(rest, whole)) AS hash")
        .selectExpr("number", "struct(column_name, place, hash) AS pattern")
    )
    most_frequent = patterns.groupBy("pattern").agg(expr("min(number) AS leader"))
    best_matches = splittable_join(patterns, most_frequent, "pattern").filter(
        "leader < number"
    )
    best_matches = best_matches.groupBy("number").agg(expr("min(leader) AS leader"))
    candidates = value_counts.selectExpr(
        "number AS leader", "value AS suggestion", "row_count AS rows"
    )
    return (
        splittable_join(value_counts.join(best_matches, "number"), candidates, "leader")
        .filter(col("rows") >= col("row_count") * ratio)
        .selectExpr(
            "column_name", "value", "row_count", "suggestion", "rows AS suggestion_rows"
        )
    )


def _summarize_columns(tables: Sequence[DataFrame]) -> DataFrame:
    """Compute ``profile_tables`` statistics by ``number``, the column index across all tables."""
    fields = [(table, field) for table in tables for field in table.schema]
    type_names = dict.fromkeys(field.dataType.simpleString() for _, field in fields)
    cols_by_type = {
        type_name: f"slot_{index}" for index, type_name in enumerate(type_names)
    }

    def project_column(index: int, table: DataFrame, field: StructField) -> DataFrame:
        (df, aliases), field_type = (
            sanitize_column_names(table),
            field.dataType.simpleString(),
        )
        value_exprs = (
            f"CAST({aliases[field.name] if type_name == field_type else 'NULL'} AS {type_name}) AS {name}"
            for type_name, name in cols_by_type.items()
        )
        return df.selectExpr(f"{index} AS number", *value_exprs)

    stacked = union_all(
        project_column(index, *pair) for index, pair in enumerate(fields)
    )
    is_not_null = " OR ".join(f"{name} IS NOT NULL" for name in cols_by_type.values())
    min_value, max_value = (
        coalesce(*(expr(f"string({agg}({name}))") for name in cols_by_type.values()))
        for agg in ("min", "max")
    )
    return (
        stacked.groupBy(*stacked.columns)
        .agg(expr("count(*) AS cells"))
        .groupBy("number")
        .agg(
            expr("sum(cells) AS row_count"),
            expr(f"sum(if({is_not_null}, cells, 0)) AS non_null"),
            expr(f"count_if({is_not_null}) AS distinct_values"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )
    )


def _build_report_rows(
    table: DataFrame, checks: Sequence[tuple[str, str | None, str, str]]
) -> DataFrame:
    """Evaluate checks given as (check name, column name, value expression, amount expression)."""
    structs = ", ".join(
        f"struct({literal(check_name)} AS check_name, {literal(col_name)} AS column_name, "
        f"string({value_expr}) AS value, bigint({amount_expr}) AS amount)"
        for check_name, col_name, value_expr, amount_expr in checks
    )
    return table.selectExpr(f"inline(array({structs}))")

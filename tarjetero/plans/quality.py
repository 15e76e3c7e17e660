"""Data quality jobs that audit and clean the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarjetero.functions.dates import parse_date
from tarjetero.operators import cleaning, profiling
from tarjetero.operators.combine import union_all, union_labelled
from tarjetero.schemas import CUSTOMER_ID, WAREHOUSE_TABLES
from tarjetero.sinks.catalog import qualify_job_table, replace_split_tables
from tarjetero.sources.tables import read_table, read_tables

DATE_COLUMNS = {
    "clientes": ["fecha_apertura_tarjeta"],
    "transacciones": ["fecha_transaccion"],
    "rachas": ["corte_mes"],
    "retiros": ["fecha_retiro"],
}
CODED_COLUMNS = {
    "clientes": ["clasificacion", "tipo_tarjeta", "estado_tarjeta"],
    "transacciones": ["estado"],
}


def audit_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the customers: completeness, value domains, opening dates and names per id.

    See ``profiling.audit`` for the report format. A ``max_names`` above 1 means that multiple
    people share the same key.
    """
    return profiling.audit(
        read_table(spark, data_dir, "clientes"),
        domains=["tipo_documento", *CODED_COLUMNS["clientes"]],
        lowered=["tipo_documento"],
        ranges=["fecha_apertura_tarjeta"],
        dependencies=[
            ([CUSTOMER_ID], "nombre"),
            ([CUSTOMER_ID, "tipo_documento"], "nombre"),
        ],
    )


def audit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the transactions: completeness, statuses, date and amount ranges, and distinct ids.

    Dates are compared as strings, so a placeholder such as ``0`` appears as the minimum. There are
    duplicate ids if their ``distinct`` count is below their ``filled`` (non-null) count.
    """
    return profiling.audit(
        read_table(spark, data_dir, "transacciones"),
        domains=["estado"],
        ranges=["fecha_transaccion", "valor_compra"],
        distinct=["id_transaccion"],
    )


def audit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the categories: completeness, names, cities, regions and names per code."""
    return profiling.audit(
        read_table(spark, data_dir, "categorias_consumo"),
        domains=["nombre_categoria", "ciudad", "departamento"],
        dependencies=[(["codigo_categoria"], "nombre_categoria")],
    )


def audit_balances_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys and dates of balances and exits, which the streak jobs assume are valid.

    Returns one row per table. ``repeated_keys`` counts duplicate keys, and ``conflicting_keys``
    counts those with more than one distinct balance or exit date.
    """
    return cleaning.audit_streak_inputs(
        *read_tables(spark, data_dir, "rachas", "retiros")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five warehouse tables: counts, cardinality, min and max."""
    return profiling.profile_tables(
        {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    )


def names_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct names and document types per id, to find ids shared by multiple people.

    ``cantidad`` is the number of distinct names, by exact match. Null ids form a single group.
    """
    return cleaning.count_names(read_table(spark, data_dir, "clientes"))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and category codes with multiple names, and cities in multiple regions.

    Each row has the violated functional dependency (``rule``), the key, and the count and range
    of its conflicting values.
    """
    customers, categories = read_tables(
        spark, data_dir, "clientes", "categorias_consumo"
    )
    rules = {
        "customer_name": (
            cleaning.correct_customers(customers),
            [CUSTOMER_ID, "tipo_documento"],
            "nombre",
        ),
        "code_name": (categories, ["codigo_categoria"], "nombre_categoria"),
        "city_region": (categories, ["ciudad"], "departamento"),
    }
    violations = {
        name: profiling.find_dependency_violations(*rule)
        for name, rule in rules.items()
    }
    return union_labelled("rule", violations)


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction ids, distinguishing exact duplicates from conflicting versions.

    ``versions`` is the number of distinct rows for the id, so 1 means all rows are identical.
    """
    return cleaning.find_duplicate_transactions(
        read_table(spark, data_dir, "transacciones")
    )


def date_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats in each date column, to show how many values fail to parse.

    Values are classified as ``date``, ``timestamp``, ``missing``, ``zero``, ``day_first`` or
    ``other``. Only the first two are parsed as dates.
    """
    return profiling.profile_date_formats(
        _read_text_cells(spark, data_dir, DATE_COLUMNS)
    )


def date_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest valid dates for non-standard date strings, so that their rows can be recovered."""
    return profiling.suggest_dates(_read_text_cells(spark, data_dir, DATE_COLUMNS))


def restated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List restated balances, to show where keeping the maximum affects a customer's band."""
    return cleaning.find_conflicting_balances(read_table(spark, data_dir, "rachas"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys, whose rows are dropped or grouped together in the reports.

    Returns one row per ``relation`` and unmatched key, with the number of rows that reference
    that key.
    """
    customers, transactions, categories, balances, exits = read_tables(
        spark, data_dir, *WAREHOUSE_TABLES
    )
    orphans_by_relation = {
        "transaction_customer": profiling.find_orphan_keys(
            transactions, customers, CUSTOMER_ID
        ),
        "transaction_category": profiling.find_orphan_keys(
            transactions, categories, "codigo_categoria"
        ),
        "balance_customer": profiling.find_orphan_keys(
            balances, customers, CUSTOMER_ID
        ),
        "exit_balance": profiling.find_orphan_keys(exits, balances, CUSTOMER_ID),
    }
    return union_labelled("relation", orphans_by_relation)


def balance_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months and off-cycle cut-offs, which silently merge or split streaks.

    Returns one row per month from the first balance to the last. A valid month has one cut-off
    and no ``off_cycle_rows`` (rows not dated at month end).
    """
    return cleaning.calendar_coverage(read_table(spark, data_dir, "rachas"))


def typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare spellings in categorical columns, to extend the typo list.

    A ``suggestion`` is within a case-insensitive edit distance of 1 and at least five times as
    frequent. No corrections are applied.
    """
    return profiling.suggest_spellings(_read_text_cells(spark, data_dir, CODED_COLUMNS))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the customers' document types and correct known card status typos."""
    return cleaning.correct_customers(read_table(spark, data_dir, "clientes"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transactions into clean and quarantine tables and return each row's outcome.

    Both tables store parsed dates and keep the raw date string in ``fecha_original``.
    """
    validated = cleaning.validate_transactions(
        read_table(spark, data_dir, "transacciones")
    )
    raw_date = col("fecha_transaccion")
    parsed_date = parse_date("fecha_transaccion")
    tables = replace_split_tables(
        validated.withColumns(
            {"fecha_transaccion": parsed_date, "fecha_original": raw_date}
        ),
        col("outcome") == "clean",
        qualify_job_table(spark, "clean_transactions"),
        qualify_job_table(spark, "quarantined_transactions"),
        compute_stats=False,
    )
    stored = union_all(tables).withColumn("fecha_transaccion", col("fecha_original"))
    return stored.select(validated.columns)


def _read_text_cells(
    spark: SparkSession, data_dir: str, columns: dict[str, list[str]]
) -> DataFrame:
    return union_all(
        profiling.unpivot_as_text(read_table(spark, data_dir, table), column_names)
        for table, column_names in columns.items()
    )

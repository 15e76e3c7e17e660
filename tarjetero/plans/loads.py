"""Jobs that load delivered files and DataFrames into tables and return the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarjetero.loading import Delivery, load_sheets, load_table
from tarjetero.operators.conversion import as_text, convert
from tarjetero.operators.profiling import compute_control_totals
from tarjetero.reports import category_report, streak_report
from tarjetero.schemas import (
    CUSTOMER_ID,
    SCHEMAS,
    SHEET_TABLES,
    STATEMENT_COLUMNS,
    get_column_names,
)
from tarjetero.sinks.catalog import qualify_job_table
from tarjetero.sinks.jdbc import Connection, read_jdbc_table, replace_jdbc_table
from tarjetero.sources.tables import (
    read_table,
    register_views,
    read_statement_files,
    read_workbook_files,
)

JDBC_URL_SETTING = "spark.tarjetero.jdbc.url"

# Spark ships with Derby. In-memory mode needs no server, but is visible to one process only.
_EMBEDDED_DATABASE = "jdbc:derby:memory:tarjetero;create=true"


def load_csv_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the delivered statement files into one typed table and return its rows as strings.

    Overwrites ``tarjetero.delivered_statements``, using the union of all valid files' columns.
    Invalid files are listed, with the reason, in ``tarjetero.delivered_statements_rejected``.
    """
    delivery = Delivery(read_statement_files(spark, data_dir), formats=["csv"])
    table_name = qualify_job_table(spark, "delivered_statements")
    result = load_table(
        spark, delivery, table_name, location=location, expected=STATEMENT_COLUMNS
    )
    return as_text(result.table, STATEMENT_COLUMNS)


def load_workbook_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load every workbook's first sheet into one typed table and return its rows as strings.

    Overwrites ``tarjetero.delivered_transactions``. Unreadable workbooks and skipped sheets are
    listed in ``tarjetero.delivered_transactions_rejected``.
    """
    delivery = Delivery(read_workbook_files(spark, data_dir), formats=["xlsx"])
    table_name = qualify_job_table(spark, "delivered_transactions")
    columns = get_column_names("transacciones")
    result = load_table(
        spark, delivery, table_name, location=location, expected=columns
    )
    return as_text(result.table, columns)


def load_text_frame(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the all-string statements into a typed table and return its rows as strings.

    Overwrites ``tarjetero.statements``. A column with any non-numeric value remains a string.
    """
    statements = read_table(spark, data_dir, "extractos")
    table = load_table(
        spark, statements, qualify_job_table(spark, "statements"), location=location
    ).table
    return as_text(table, table.columns)


def load_typed_frame(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the credit-limit reviews with storage types, quarantining rows that cannot be cast.

    Overwrites ``tarjetero.limits``. Rows with an infinite or out-of-range number are written
    unchanged to ``tarjetero.limits_set_aside``.
    """
    reviews = read_table(spark, data_dir, "cupos")
    table_name = qualify_job_table(spark, "limits")
    overrides = {
        "producto": "STRING",
        "codigo_oficina": "STRING",
        "actualizado": "DATE",
    }
    return load_table(
        spark, reviews, table_name, location=location, overrides=overrides
    ).table


def load_sharded_merge(
    spark: SparkSession, data_dir: str, shards: int = 4, location: str | None = None
) -> DataFrame:
    """Load the statements into one table in parallel shards and report its control totals.

    Overwrites ``tarjetero.sharded_statements``. Returns one row per stored column with its type,
    its counts, and either ``total`` (numeric sum) or ``characters`` (total string length).
    """
    statements = read_table(spark, data_dir, "extractos")
    table_name = qualify_job_table(spark, "sharded_statements")
    result = load_table(spark, statements, table_name, location=location, shards=shards)
    return compute_control_totals(result.table)


def load_remote_warehouse(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Overwrite the customer table of a SQL warehouse over JDBC and read it back.

    Connects using ``url`` or the ``spark.tarjetero.jdbc.url`` setting. If neither is set, falls
    back to an in-memory database, which works only when Spark runs in local mode.
    """
    url = _resolve_jdbc_url(spark, url)
    customers, _ = convert(read_table(spark, data_dir, "clientes"), {})
    replace_jdbc_table(customers, url, "clientes")
    lower_bound, upper_bound = customers.agg(
        F.min(CUSTOMER_ID), F.max(CUSTOMER_ID)
    ).first()
    partitioning = (
        None if lower_bound is None else (CUSTOMER_ID, lower_bound, upper_bound)
    )
    return read_jdbc_table(spark, url, "clientes", split=partitioning)


def files_to_remote_warehouse(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load the delivered statement files into a typed table of a SQL warehouse and read it back.

    Overwrites the remote ``statements`` table and lists rejected files in ``statements_rejected``.
    The connection is resolved as in ``load_remote_warehouse``.
    """
    delivery = Delivery(read_statement_files(spark, data_dir), formats=["csv"])
    connection = Connection(_resolve_jdbc_url(spark, url))
    columns = STATEMENT_COLUMNS
    result = load_table(
        spark, delivery, "statements", connection=connection, expected=columns
    )
    return as_text(result.table, columns)


def workbooks_to_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branches' customer and transaction sheets, then rank the top two categories.

    The sheets are loaded into the ``tarjetero.branch_sales_*`` tables, which feed the report.
    """
    tables = _load_branch_sheets(
        spark, data_dir, "branch_sales", "Clientes", "Transacciones"
    )
    return category_report(
        spark, *tables, *register_views(spark, data_dir, "categorias_consumo")
    )


def workbooks_to_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branches' balance and exit sheets, then find each customer's longest streak.

    The sheets become the tables ``tarjetero.branch_accounts_*``, from which the streaks are found.
    """
    tables = _load_branch_sheets(
        spark, data_dir, "branch_accounts", "Saldos", "Retiros"
    )
    return streak_report(spark, *tables)


def _load_branch_sheets(
    spark: SparkSession, data_dir: str, prefix: str, *sheets: str
) -> list[str]:
    schemas = {sheet: SCHEMAS[SHEET_TABLES[sheet]] for sheet in sheets}
    tables = load_sheets(
        read_workbook_files(spark, data_dir), schemas, qualify_job_table(spark, prefix)
    )
    return list(tables.values())


def _resolve_jdbc_url(spark: SparkSession, url: str | None) -> str:
    url = url or spark.conf.get(JDBC_URL_SETTING, _EMBEDDED_DATABASE)
    if (
        url == _EMBEDDED_DATABASE
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise ValueError(
            f"Executors cannot see an in-memory database; set {JDBC_URL_SETTING}"
        )
    return url

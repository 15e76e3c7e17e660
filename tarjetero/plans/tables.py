"""Jobs that register, describe, size and maintain warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarjetero.operators.combine import union_all, union_labelled
from tarjetero.schemas import WAREHOUSE_TABLES
from tarjetero.session import run_concurrently, create_small_df
from tarjetero.sinks import catalog
from tarjetero.sinks.batches import FrameSize, written_sizes
from tarjetero.sources.tables import read_table, read_tables, get_table_path


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five warehouse tables and list their columns and stored types."""
    return catalog.describe_table_schemas(
        spark, _register_tables(spark, data_dir, WAREHOUSE_TABLES)
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and return catalog statistics for transactions and balances.

    Row counts, null counts and numeric min/max are exact. ``distinct_estimate`` is approximate.
    """
    tables = _register_tables(spark, data_dir, ("transacciones", "rachas"))
    run_concurrently(
        spark,
        *(partial(catalog.analyze_table, spark, name) for name in tables.values()),
    )
    stats = {
        label: catalog.get_column_statistics(spark, name)
        for label, name in tables.items()
    }
    return union_labelled("table_name", stats)


def size_bounded_write(
    spark: SparkSession, data_dir: str, budgets_mib: Sequence[int] = (10, 1)
) -> DataFrame:
    """Write the transactions once per file size budget and report the output sizes.

    Overwrites ``tarjetero.transactions_<budget>_mib``. ``row_limit`` is the maximum number of rows
    per file; the other metrics are read back from the written files.
    """
    transactions = read_table(spark, data_dir, "transacciones")
    size = FrameSize.of(transactions)

    def write_table(budget: int) -> DataFrame:
        row_limit = size.row_limit(budget)
        table_name = catalog.qualify_job_table(spark, f"transactions_{budget}_mib")
        table = catalog.replace_table(
            transactions, table_name, rows_per_file=row_limit, compute_stats=False
        )
        return written_sizes(table).selectExpr(
            f"bigint({budget}) AS budget_mib",
            "row_count",
            "total_bytes",
            f"bigint({row_limit}) AS row_limit",
            "file_count",
            "largest_file_rows",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(write_table, budget) for budget in budgets_mib)
        )
    )


def reset_and_replace_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run every table lifecycle action on one table, to show that no stale rows remain in storage.

    Returns one row per step with the action and the resulting table state.
    """
    exits, balances = read_tables(spark, data_dir, "retiros", "rachas")
    table_name = catalog.qualify_job_table(spark, "rehearsal")
    actions = {
        "truncate": partial(catalog.truncate_table, spark, table_name),
        "create": partial(
            catalog.create_table, spark, table_name, exits.schema, location
        ),
        "append": partial(catalog.append_rows, exits, table_name),
        "replace": partial(
            catalog.replace_table, balances, table_name, location, compute_stats=False
        ),
        "drop": partial(catalog.drop_table, spark, table_name),
    }
    steps = (
        "truncate",
        "create",
        "append",
        "truncate",
        "append",
        "replace",
        "drop",
        "create",
    )

    catalog.drop_table(spark, table_name)
    table_states = []
    for step, action in enumerate(steps, 1):
        actions[action]()
        if spark.catalog.tableExists(table_name):
            table = spark.table(table_name)
            table_states.append((step, action, True, table.count(), len(table.columns)))
        else:
            table_states.append((step, action, False, None, None))
    return create_small_df(
        spark,
        table_states,
        "step BIGINT, action STRING, table_exists BOOLEAN, row_count BIGINT, column_count BIGINT",
    )


def _register_tables(
    spark: SparkSession, data_dir: str, labels: Sequence[str]
) -> dict[str, str]:
    def register_table(label: str) -> str:
        table_name = catalog.qualify_job_table(spark, label)
        catalog.register_external_table(
            spark, table_name, get_table_path(data_dir, label)
        )
        return table_name

    return dict(
        zip(
            labels,
            run_concurrently(
                spark, *(partial(register_table, label) for label in labels)
            ),
        )
    )

"""Customer-level jobs that combine data from multiple tables or rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.operators import customers, identity
from tarjetero.plans.inputs import read_history
from tarjetero.sinks.catalog import qualify_job_table, replace_table
from tarjetero.sources.tables import read_table, read_tables


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer id's purchases, favourite category and longest streak as a table.

    Replaces ``tarjetero.customer_summary``. Customers who never left have a streak here too.
    """
    tables = read_tables(
        spark, data_dir, "clientes", "transacciones", "categorias_consumo"
    )
    summary = customers.summarize_customers(*tables, read_history(spark, data_dir))
    return replace_table(summary, qualify_job_table(spark, "customer_summary"))


def activity_after_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with purchases or balances after their exit date.

    Either the exit date or the activity is incorrect. The counts and total include only activity
    after the latest exit date.
    """
    tables = read_tables(spark, data_dir, "retiros", "transacciones", "rachas")
    return customers.activity_after_exit(*tables)


def linked_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids linked by shared names into connected components, to be reviewed together.

    Links are transitive. ``group_id`` is the group's minimum id; an unlinked id is its own group.
    """
    return identity.group_linked_ids(read_table(spark, data_dir, "clientes"))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer rows that refer to the same person into a master record.

    See ``identify_people`` for matching rules and ``build_master_records`` for survivorship rules.
    ``merged_rows`` and ``spellings`` count the source rows and name variants of each record.
    """
    return identity.build_master_records(read_table(spark, data_dir, "clientes"))


def customer_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the master record key to every customer row so that merges can be traced."""
    return identity.identify_people(read_table(spark, data_dir, "clientes"))

"""Input readers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.operators.history import BalanceHistory, build_balance_history
from tarjetero.operators.spending import categorize_purchases
from tarjetero.sources.tables import read_tables


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchases that have a category."""
    tables = read_tables(spark, data_dir, "transacciones", "categorias_consumo")
    return categorize_purchases(*tables)


def read_history(
    spark: SparkSession, data_dir: str, keep_active: bool = True
) -> BalanceHistory:
    """Read the band histories of all customers, or only of those with an exit date."""
    tables = read_tables(spark, data_dir, "rachas", "retiros")
    return build_balance_history(*tables, keep_active=keep_active)

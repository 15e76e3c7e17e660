"""Readers for the issuer's tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.schemas import SCHEMAS
from tarjetero.sources.files import files_from_table


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def register_views(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Register tables as temporary views named ``tarjetero_<name>`` and return the view names."""
    views = [f"tarjetero_{name}" for name in names]
    for name, view in zip(names, views):
        read_table(spark, data_dir, name).createOrReplaceTempView(view)
    return views


def read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw card statement files."""
    return files_from_table(read_table(spark, data_dir, "archivos_csv"), "archivo_id")


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the workbooks delivered by the branch offices."""
    return files_from_table(read_table(spark, data_dir, "libros_xlsx"), "libro_id")

"""Jobs that inspect delivered files and raw DataFrames before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.folders import create_run_folder, stage
from tarjetero.loading import report_rejected
from tarjetero.operators import inference
from tarjetero.schemas import STATEMENT_COLUMNS
from tarjetero.sinks.catalog import qualify_job_table
from tarjetero.sinks.delimited import read_delimited, write_delimited
from tarjetero.sources.csv_files import csv_records, header_names, validate_csv
from tarjetero.sources.files import unpivot_records, select_record_columns
from tarjetero.sources.tables import (
    read_table,
    read_statement_files,
    read_workbook_files,
)
from tarjetero.sources.workbooks import (
    unpack_workbooks,
    validate_sheets,
    workbook_cells,
    workbook_records,
)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each statement file and report the reason if it cannot be loaded.

    ``status`` is ``ok`` or the first error that ``inspect_csv`` finds. Column and record counts
    are reported for valid files only.
    """
    report = validate_csv(read_statement_files(spark, data_dir))
    return report.withColumnRenamed("file_id", "archivo_id")


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all valid statement files as strings, with their source file id."""
    records = csv_records(read_statement_files(spark, data_dir))
    return select_record_columns(records, STATEMENT_COLUMNS, "file_id AS archivo_id")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each statement file header to its normalized column name and count collisions.

    ``files`` counts the files that contain the header, and ``collisions`` counts those in which
    another header normalizes to the same name.
    """
    return header_names(read_statement_files(spark, data_dir))


def file_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column types inferred per file with those inferred for the whole delivery.

    Returns one row per column and inferred ``file_type``, with the file count and the column's
    ``overall_type``.
    """
    records = csv_records(read_statement_files(spark, data_dir)).filter("is_data")
    return inference.type_drift(unpivot_records(records), "file_id")


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet of each workbook and report its size.

    A sheet's ``status`` is ``ok``, or ``header`` if two headers collide. A file that yields no
    sheets gets a single row with status ``extension`` or ``unreadable``.
    """
    records = workbook_records(unpack_workbooks(read_workbook_files(spark, data_dir)))
    return validate_sheets(records).withColumnRenamed("file_id", "libro_id")


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of every readable workbook as a string, with its sheet, row and column.

    Unreadable workbooks are listed in ``tarjetero.workbook_cells_rejected``.
    """
    blocks = stage(unpack_workbooks(read_workbook_files(spark, data_dir)))
    report_rejected(blocks, qualify_job_table(spark, "workbook_cells"))
    return workbook_cells(blocks).withColumnRenamed("file_id", "libro_id")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the storage type of each statement column and report the supporting counts.

    ``not_numeric`` counts non-numeric values, and ``too_wide`` counts numbers that overflow
    DECIMAL(20,5).
    """
    return inference.infer_types(
        inference.frame_cells(read_table(spark, data_dir, "extractos"))
    )


def load_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statement values that would be rounded or lose leading zeros or pipes on load."""
    return inference.value_changes(
        inference.frame_cells(read_table(spark, data_dir, "extractos"))
    )


def delimited_round_trip(
    spark: SparkSession, data_dir: str, sep: str = ";"
) -> DataFrame:
    """Export the customers as delimited files and read them back for verification.

    All values are preserved, except that empty strings become null.
    """
    customers = read_table(spark, data_dir, "clientes")
    export_dir = f"{create_run_folder(spark, 'export')}/clientes"
    write_delimited(customers, export_dir, sep)
    return read_delimited(spark, export_dir, customers.schema, sep)

"""Raw file ingestion and the record schema shared by all file formats.

A *files* DataFrame has ``file_id``, ``file_name`` and ``content``, read from a folder or a table.

Readers parse it into a *records* DataFrame: ``file_id``, ``file_name``, ``status``, the normalised
``headers``, the corresponding ``cells`` and ``is_data``. Each file has one metadata row holding its
status. Only files with status ``ok`` also have data rows, one per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    expr,
    size,
    substring_index,
)

from tarjetero.functions.columns import literal


def create_file_reader(
    spark: SparkSession,
    glob_filter: str = "*",
    options: Mapping[str, str] | None = None,
) -> DataFrameReader:
    """Create a reader that recursively finds files whose names match a glob."""
    return spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=glob_filter, **(options or {})
    )


def read_files(
    spark: SparkSession,
    path: str,
    glob_filter: str = "*",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file, folder or glob pattern into a files DataFrame, with ``length`` in bytes.

    A file's ID is its path, and ``glob_filter`` filters by file name. Content is read only when a
    query needs it. Spark's scan skips zero-byte files.
    """
    return files_from_binary_source(
        create_file_reader(spark, glob_filter, options).load(path, format="binaryFile")
    )


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the ID and name of every input file of a scan, including zero-byte files.

    The DataFrame is built from Spark's file index in the JVM, without passing through Python.
    """
    spark = scan_df.sparkSession
    urls = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan_df._jdf.inputFiles()
        ),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    files_df = DataFrame(urls.toDF(), spark).select(
        url_to_path("value").alias("file_id")
    )
    return files_df.withColumn("file_name", substring_index("file_id", "/", -1))


def url_to_path(url_col: str) -> Column:
    """Convert a column of file URLs to the paths used as file IDs."""
    return expr(f"replace(url_decode(replace({url_col}, '+', '%2B')), ':///', ':/')")


def files_from_binary_source(scan_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` source to a files DataFrame."""
    return scan_df.selectExpr(
        "path AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "content",
        "length",
    )


def files_from_table(
    df: DataFrame,
    id_col: str,
    name_col: str = "nombre_archivo",
    content_col: str = "contenido",
) -> DataFrame:
    """Convert a table or stream with one row per raw file to a files DataFrame."""
    return df.select(id_col, name_col, content_col).toDF(
        "file_id", "file_name", "content"
    )


def has_extension(extension: str) -> Column:
    """Check whether ``file_name`` has the given extension, ignoring case."""
    return col("file_name").rlike(rf"(?i)\.{extension}\z")


def has_duplicate_headers(headers: Column) -> Column:
    """Check the normalised headers for duplicates, ignoring nulls (columns without a header)."""
    non_null_headers = array_compact(headers)
    return size(array_distinct(non_null_headers)) < size(non_null_headers)


def get_rejected_files(records_df: DataFrame) -> DataFrame:
    """Return the rejected files or workbook sheets, with the rejection reason in ``status``."""
    sheet_cols = ["sheet_name"] if "sheet_name" in records_df.columns else []
    return records_df.filter("status <> 'ok'").select(
        "file_id", "file_name", *sheet_cols, "status"
    )


def select_record_columns(
    records_df: DataFrame, column_names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Extract string columns from data records by header name, with null for missing values."""

    def build_cell_expr(expected_index: int, name: str) -> str:
        # Try the expected position first, which avoids a header search for most files.
        lookup_expr = f"int(array_position(headers, {literal(name)})) - 1"
        index_expr = f"if(get(headers, {expected_index}) = {literal(name)}, {expected_index}, {lookup_expr})"
        return f"get(cells, {index_expr}) AS cell"

    cells_df = records_df.filter("is_data").selectExpr(
        *passthrough_cols, *starmap(build_cell_expr, enumerate(column_names))
    )
    return cells_df.toDF(*cells_df.columns[: len(passthrough_cols)], *column_names)


def unpivot_records(records_df: DataFrame) -> DataFrame:
    """Unpivot records into rows of ``file_id``, ``column_name`` and ``value``.

    A file's metadata row yields a null per header, so its columns appear even without data rows.
    """
    unpivot_expr = (
        "inline(arrays_zip(headers, coalesce(cells, array()))) AS (column_name, value)"
    )
    return records_df.selectExpr("file_id", unpivot_expr).filter(
        "column_name IS NOT NULL"
    )

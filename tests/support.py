"""Helpers for comparing DataFrames with SQL results and expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tarjetero import folders
from tarjetero.schemas import SCHEMAS
from tarjetero.session import create_small_df


def start_spark(base_dir: Path) -> SparkSession:
    """Start a local SparkSession that stores all its files under ``base_dir``."""
    spark = (
        SparkSession.builder.master(f"local[{os.environ.get('TEST_CORES', '*')}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if scale == "odd" and not os.path.isdir(folder):
        pytest.skip("The optional copy of the tables with odd rows is not there")
    return folder


def make_table_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named source table's schema."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def read_stored_rows(folder: str, table_name: str) -> list[tuple]:
    """Read a Parquet table in ``folder`` as tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def connect_duckdb(folder: str):
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame's columns, types and rows match the result of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        sql_schema = connection.sql(f"DESCRIBE FROM ({sql})").fetchall()
        expected = connection.sql(sql).fetchall()
    expected_dtypes = [
        (name, dtype.lower().replace("varchar", "string"))
        for name, dtype, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def stop_at_commit(committed: bool) -> Iterator[None]:
    """Inject a failure just before or after a store's next commit and expect the block to raise."""
    original_publish = folders.publish_text

    def fail_on_commit(spark: SparkSession, file: str, text: str) -> None:
        is_commit = "/_commits/" in file
        if committed or not is_commit:
            original_publish(spark, file, text)
        if is_commit:
            raise RuntimeError("made-up stop")

    with mock.patch.object(folders, "publish_text", fail_on_commit):
        with pytest.raises(Exception, match="made-up stop"):
            yield


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)

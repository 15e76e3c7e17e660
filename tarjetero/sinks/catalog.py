"""Create, append to, truncate, replace, drop and analyse Parquet tables in the Spark catalog.

External tables are never overwritten in place. New data is written to a new version folder under
the table's location, and the catalog entry is repointed only once the write completes. A failed or
interrupted write therefore leaves the old table intact, reruns are idempotent, and a table can be
replaced by a query that reads from it. Each complete version has a numbered commit marker, the
highest of which is current, so ``restore_table`` can re-register the table without a metastore.

The library deletes only what it wrote in the same run. Superseded versions from earlier runs stay
on storage, and ``list_unused_versions`` lists them so operators can apply a retention policy.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tarjetero import folders
from tarjetero.functions.columns import column, literal, quoted
from tarjetero.session import settings, create_small_df

JOB_DATABASE = "tarjetero"

_VERSION_PREFIX = "version"
_COMMIT_MARKER = "_PUBLISHED"
_SQL_SUBSTITUTION_LOCK = threading.Lock()
_TYPES_WITH_STATISTICS = (
    NumericType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def qualify_job_table(spark: SparkSession, name: str) -> str:
    """Qualify a table name with the database used by the built-in jobs.

    The database is created in the warehouse directory if it does not exist. An in-memory catalog
    does not persist its tables and cannot reuse their folders, so in that case each application
    gets its own database location.
    """
    db_location = (
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{JOB_DATABASE}.db"
    )
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        db_location += f"/{spark.sparkContext.applicationId}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {JOB_DATABASE} LOCATION {literal(db_location)}"
    )
    return f"{JOB_DATABASE}.{name}"


def replace_table(
    frame: DataFrame,
    name: str,
    location: str | None = None,
    *,
    rows_per_file: int | None = None,
    compute_stats: bool = True,
    refresh: bool = True,
) -> DataFrame:
    """Replace an external table's data and schema with a DataFrame and return the new table.

    ``location`` defaults to a folder in the database directory, alongside its managed tables.
    """
    spark = frame.sparkSession
    with _create_version(spark, name, location) as version_path:
        writer = frame.write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(version_path)
    _commit_version(spark, {name: ""}, version_path, frame.schema)
    return _publish(spark, name, compute_stats, refresh)


def replace_split_tables(
    frame: DataFrame,
    condition: Column,
    matched_table: str,
    unmatched_table: str,
    location: str | None = None,
    *,
    compute_stats: bool = True,
) -> list[DataFrame]:
    """Replace two external tables in one pass, splitting rows by whether they match a condition."""
    spark = frame.sparkSession
    with _create_version(spark, matched_table, location) as version_path:
        flagged_df = frame.withColumn("matching", condition.eqNullSafe(True))
        flagged_df.write.partitionBy("matching").parquet(version_path)
    table_subpaths = {
        matched_table: "/matching=true",
        unmatched_table: "/matching=false",
    }
    _commit_version(spark, table_subpaths, version_path, frame.schema)
    return [
        _publish(spark, name, compute_stats, refresh=True)
        for name in (matched_table, unmatched_table)
    ]


def replace_managed_table(
    frame: DataFrame, name: str, *, compute_stats: bool = True, refresh: bool = True
) -> DataFrame:
    """Replace a managed table's data and schema with a DataFrame and return the new table.

    Rows are loaded into the staging table ``<name>__incoming``, which is then renamed. The staging
    table is created before loading so the catalog tracks any files left by an interrupted run.
    """
    spark = frame.sparkSession
    staging_table = f"{name}__incoming"
    drop_table(spark, staging_table)
    spark.catalog.createTable(staging_table, source="parquet", schema=frame.schema)
    try:
        frame.write.insertInto(staging_table)
    except Exception:
        drop_table(spark, staging_table)
        raise
    drop_table(spark, name)
    _run_sql_verbatim(
        spark,
        f"ALTER TABLE {_quote_table_name(staging_table)} RENAME TO {_quote_table_name(name)}",
    )
    return _publish(spark, name, compute_stats, refresh)


def create_table(
    spark: SparkSession, name: str, schema: StructType, location: str | None = None
) -> None:
    """Create an empty external table, ignoring files left at the location by a dropped table."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"Table {name} already exists")
    _commit_empty_version(spark, name, location, schema)


def restore_table(
    spark: SparkSession, name: str, location: str | None = None
) -> DataFrame:
    """Re-register an external table's current version in the catalog.

    Use this in a new application without a metastore, or after an interrupted catalog update.
    """
    version_path, marker = _get_current_version(
        spark, location or _get_default_location(spark, name)
    )
    if name not in marker["tables"]:
        raise LookupError(f"No version of {name} is current at that location")
    schema = StructType.fromJson(marker["schema"])
    register_external_table(spark, name, version_path + marker["tables"][name], schema)
    return spark.table(name)


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> None:
    """Register existing Parquet files as an external table, replacing any table of that name."""
    qualified_path = folders.qualify_path(spark, path)
    _run_sql_verbatim(spark, f"DROP TABLE IF EXISTS {_quote_table_name(name)}")
    spark.catalog.createTable(
        name, path=qualified_path, source="parquet", schema=schema
    )


def append_rows(frame: DataFrame, name: str) -> None:
    """Append rows by column name, filling missing columns with null and rejecting unknown ones."""
    spark = frame.sparkSession
    schema = spark.table(name).schema
    unknown_columns = sorted(set(frame.columns) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"Table {name} has no columns {unknown_columns}")
    aligned_columns = (
        column(col) if col in frame.columns else lit(None) for col in schema.names
    )
    frame.select(*aligned_columns).write.insertInto(name)
    spark.catalog.refreshTable(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows from a table and keep its schema. Do nothing if it does not exist."""
    metadata = _get_table_metadata(spark, name)
    if metadata.get("Type") == "MANAGED":
        _run_sql_verbatim(spark, f"TRUNCATE TABLE {_quote_table_name(name)}")
    elif metadata:
        parent, _, folder_name = metadata["Location"].rpartition("/")
        location = parent if folder_name.startswith(f"{_VERSION_PREFIX}-") else None
        _commit_empty_version(spark, name, location, spark.table(name).schema)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. External table files are deleted only if this run wrote them."""
    table_path = get_table_location(spark, name) or ""
    location, _, folder_name = table_path.rpartition("/")
    _run_sql_verbatim(spark, f"DROP TABLE IF EXISTS {_quote_table_name(name)}")
    if (
        folder_name.startswith(f"{_VERSION_PREFIX}-")
        and name in _get_current_version(spark, location)[1]["tables"]
    ):
        folders.delete_temp_folder(spark, table_path)
        if _get_current_version(spark, location)[1]["tables"]:
            _write_commit_marker(
                spark,
                folders.allocate_temp_folder(location, _VERSION_PREFIX),
                {},
                StructType(),
            )


def analyze_table(spark: SparkSession, name: str) -> None:
    """Compute table and column statistics and store them in the catalog for the optimiser."""
    schema = spark.table(name).schema
    columns = [
        quoted(f.name) for f in schema if isinstance(f.dataType, _TYPES_WITH_STATISTICS)
    ]
    columns_clause = f" FOR COLUMNS {', '.join(columns)}" if columns else ""
    _run_sql_verbatim(
        spark,
        f"ANALYZE TABLE {_quote_table_name(name)} COMPUTE STATISTICS{columns_clause}",
    )


def get_column_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Return the column statistics stored by ``analyze_table``, without scanning any data."""
    row_count_match = re.search(
        r"(\d+) rows", _get_table_metadata(spark, name).get("Statistics", "")
    )
    if not row_count_match:
        raise ValueError(f"Table {name} has no recorded statistics")
    rows = []
    for field in spark.table(name).schema:
        describe_df = _run_sql_verbatim(
            spark, f"DESCRIBE EXTENDED {_quote_table_name(name)} {quoted(field.name)}"
        )
        stats = {key: value for key, value in describe_df.collect() if value != "NULL"}
        numeric_stats = stats if isinstance(field.dataType, NumericType) else {}
        min_max = numeric_stats.get("min"), numeric_stats.get("max")
        rows.append(
            (field.name, stats.get("num_nulls"), *min_max, stats.get("distinct_count"))
        )
    raw_schema = (
        "column_name STRING, missing STRING, low STRING, high STRING, different STRING"
    )
    return create_small_df(spark, rows, raw_schema).selectExpr(
        "column_name",
        f"bigint({row_count_match[1]}) AS row_count",
        "bigint(missing) AS null_count",
        "try_cast(low AS DECIMAL(38,5)) AS min_value",
        "try_cast(high AS DECIMAL(38,5)) AS max_value",
        "bigint(different) AS distinct_estimate",
    )


def describe_table_schemas(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """List each table's columns and data types. ``tables`` maps report labels to table names."""
    rows = [
        (label, ordinal, field.name, field.dataType.simpleString().upper())
        for label, name in tables.items()
        for ordinal, field in enumerate(spark.table(name).schema, 1)
    ]
    return create_small_df(
        spark,
        rows,
        "table_name STRING, ordinal BIGINT, column_name STRING, data_type STRING",
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a table's storage location, or None if the table does not exist."""
    return _get_table_metadata(spark, name).get("Location")


def list_unused_versions(
    spark: SparkSession, name: str, location: str | None = None
) -> list[str]:
    """List a table's version folders that are neither current nor referenced by its catalog entry.

    Returns an empty list if neither storage nor the catalog identifies the current version.
    """
    location = location or _get_default_location(spark, name)
    active_paths = _get_current_version(spark, location)[0], get_table_location(
        spark, name
    )
    active_segments = "/".join(filter(None, active_paths)).split("/")
    version_paths = _list_versions(spark, location) if any(active_paths) else []
    return [
        path for path in version_paths if folders.base_name(path) not in active_segments
    ]


@contextmanager
def _create_version(
    spark: SparkSession, name: str, location: str | None
) -> Iterator[str]:
    if (
        location
        and (metadata := _get_table_metadata(spark, name)).get("Type") == "MANAGED"
    ):
        if f"{folders.qualify_path(spark, location)}/".startswith(
            f"{metadata['Location']}/"
        ):
            raise ValueError(
                f"{location} would be deleted along with the managed table {name}"
            )
    location = folders.qualify_path(
        spark, location or _get_default_location(spark, name)
    )
    version_path = folders.allocate_temp_folder(location, _VERSION_PREFIX, reuse=True)
    try:
        yield version_path
    except Exception:
        folders.delete_temp_folder(spark, version_path)
        raise


def _list_versions(spark: SparkSession, location: str) -> list[str]:
    names = folders.list_names(spark, location)
    return [
        f"{location.rstrip('/')}/{name}"
        for name in names
        if name.startswith(f"{_VERSION_PREFIX}-")
    ]


def _get_current_version(spark: SparkSession, location: str) -> tuple[str | None, dict]:
    """Return the path of the latest committed version (or None) and its commit marker."""
    commits = [
        (
            version_path,
            json.loads(folders.read_text(spark, f"{version_path}/{_COMMIT_MARKER}")),
        )
        for version_path in _list_versions(spark, location)
        if folders.exists(spark, f"{version_path}/{_COMMIT_MARKER}")
    ]
    return max(
        [(None, {"number": 0, "tables": {}}), *commits],
        key=lambda commit: commit[1]["number"],
    )


def _write_commit_marker(
    spark: SparkSession,
    version_path: str,
    table_subpaths: Mapping[str, str],
    schema: StructType,
) -> None:
    commit_number = (
        _get_current_version(spark, version_path.rpartition("/")[0])[1]["number"] + 1
    )
    marker = {
        "number": commit_number,
        "tables": table_subpaths,
        "schema": schema.jsonValue(),
    }
    folders.publish_text(spark, f"{version_path}/{_COMMIT_MARKER}", json.dumps(marker))


def _commit_empty_version(
    spark: SparkSession, name: str, location: str | None, schema: StructType
) -> None:
    with _create_version(spark, name, location) as version_path:
        folders.make_folder(spark, version_path)
    _commit_version(spark, {name: ""}, version_path, schema)


def _commit_version(
    spark: SparkSession,
    table_subpaths: Mapping[str, str],
    version_path: str,
    schema: StructType,
) -> None:
    """Commit a version and repoint each table to its subpath within that version."""
    previous_paths = [get_table_location(spark, name) or "" for name in table_subpaths]
    _write_commit_marker(spark, version_path, table_subpaths, schema)
    for name, subpath in table_subpaths.items():
        folders.make_folder(spark, version_path + subpath)
        register_external_table(spark, name, version_path + subpath, schema)
    for previous_path, subpath in zip(previous_paths, table_subpaths.values()):
        folders.delete_temp_folder(spark, previous_path.removesuffix(subpath))


def _publish(
    spark: SparkSession, name: str, compute_stats: bool, refresh: bool
) -> DataFrame:
    if compute_stats:
        analyze_table(spark, name)
    if refresh:
        spark.catalog.refreshTable(name)
    return spark.table(name)


def _get_default_location(spark: SparkSession, name: str) -> str:
    database, _, table = name.rpartition(".")
    db_location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{db_location}/{table}.versions"


def _get_table_metadata(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    rows = _run_sql_verbatim(
        spark, f"DESCRIBE EXTENDED {_quote_table_name(name)}"
    ).collect()
    return {row.col_name: row.data_type for row in rows}


def _run_sql_verbatim(spark: SparkSession, statement: str) -> DataFrame:
    """Run SQL without variable substitution, preserving names that contain ``${variable}``."""
    if "${" not in statement:
        return spark.sql(statement)
    with _SQL_SUBSTITUTION_LOCK, settings(
        spark, {"spark.sql.variable.substitute": "false"}
    ):
        return spark.sql(statement)


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))

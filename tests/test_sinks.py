"""Tests for catalog tables, size-bounded files, delimited exports and JDBC tables."""

import itertools
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tarjetero import folders
from tarjetero.plans import deliveries, tables
from tarjetero.schemas import get_column_names
from tarjetero.session import create_small_df
from tarjetero.sinks import catalog
from tarjetero.sinks.delimited import read_delimited, write_delimited
from tests.support import assert_rows, collect_rows, read_stored_rows

WRITERS = [catalog.replace_table, catalog.replace_managed_table]


def make_failing_df(spark):
    return spark.range(4).select(expr("if(id = 3, raise_error('stopped'), id) AS n"))


@pytest.mark.parametrize("replace, kind", list(zip(WRITERS, ["EXTERNAL", "MANAGED"])))
def test_replace_supports_query_on_target_table(spark, name, replace, kind):
    replace(spark.range(3), name)
    result_df = replace(spark.table(name).selectExpr("string(id * 2) AS doubled"), name)
    assert_rows(result_df, [("0",), ("2",), ("4",)])
    assert spark.catalog.getTable(name).tableType == kind
    assert collect_rows(catalog.get_column_statistics(spark, name)) == [
        ("doubled", 3, 0, None, None, 3)
    ]


@pytest.mark.parametrize("replace", WRITERS)
def test_failed_replace_preserves_table_and_retry_leaves_no_extra_tables(
    spark, name, replace
):
    replace(spark.range(2), name)
    with pytest.raises(Exception, match="stopped"):
        replace(make_failing_df(spark), name)
    assert_rows(spark.table(name), [(0,), (1,)])
    assert_rows(replace(spark.range(5, 6), name), [(5,)])
    assert [table.name for table in spark.catalog.listTables(pattern=f"{name}*")] == [
        name
    ]


@pytest.mark.parametrize("replace", WRITERS)
def test_truncate_preserves_schema_and_statistics_are_optional(spark, name, replace):
    replace(spark.range(2), name, compute_stats=False, refresh=False)
    with pytest.raises(ValueError, match="no recorded statistics"):
        catalog.get_column_statistics(spark, name)
    catalog.truncate_table(spark, name)
    assert (
        spark.table(name).dtypes == [("id", "bigint")] and spark.table(name).isEmpty()
    )


def test_rows_are_appended_by_column_name(spark, name):
    catalog.create_table(spark, name, spark.sql("SELECT 1 AS a, 2 AS b").schema)
    catalog.append_rows(spark.sql("SELECT 2 AS b, 1 AS a"), name)
    assert_rows(spark.table(name), [(1, 2)])
    catalog.append_rows(spark.sql("SELECT 3 AS b"), name)
    with pytest.raises(ValueError, match="no columns"):
        catalog.append_rows(spark.sql("SELECT 4 AS c"), name)
    assert_rows(spark.table(name), [(1, 2), (None, 3)])


def test_split_replaces_both_tables_even_when_one_is_empty(spark, name, tmp_path):
    target_args = name, f"{name}_rest", str(tmp_path)
    df = spark.sql("VALUES (1), (2), (NULL)").toDF("n")
    matched_df, unmatched_df = catalog.replace_split_tables(
        df, expr("n < 2"), *target_args
    )
    assert_rows(matched_df, [(1,)])
    assert_rows(unmatched_df, [(2,), (None,)])
    matched_df, unmatched_df = catalog.replace_split_tables(
        df, expr("n < 0"), *target_args
    )
    assert (
        matched_df.count(),
        unmatched_df.count(),
        len(list(tmp_path.iterdir())),
    ) == (0, 3, 1)


def test_externally_written_files_are_never_deleted(spark, name, tmp_path):
    old_version = tmp_path / "version-of-an-earlier-run"
    spark.range(2).write.parquet(str(old_version))
    (tmp_path / "notes.txt").write_text("keep")
    catalog.register_external_table(spark, name, str(old_version))
    assert_rows(catalog.replace_table(spark.range(1), name, str(tmp_path)), [(0,)])
    catalog.truncate_table(spark, name)
    folders.delete_temp_folder(spark, str(tmp_path))
    assert catalog.list_unused_versions(spark, name, str(tmp_path)) == [
        str(old_version)
    ]
    assert (
        spark.read.parquet(str(old_version)).count() == 2
        and (tmp_path / "notes.txt").exists()
    )


def test_current_version_is_resolved_from_storage_alone(
    spark, name, tmp_path, monkeypatch
):
    def simulate_restart():
        """Clear the catalog entry and folder ownership, as a restart without a metastore would."""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        monkeypatch.setattr(folders, "_own_folders", {})

    location = str(tmp_path)
    catalog.replace_table(spark.range(5), name, location)
    (first_version,) = map(str, tmp_path.iterdir())
    simulate_restart()
    assert catalog.list_unused_versions(spark, name, location) == []

    catalog.replace_table(spark.range(2), name, location)
    (tmp_path / "version-of-a-stopped-run").mkdir()
    simulate_restart()
    unused_versions = {first_version, f"{location}/version-of-a-stopped-run"}
    assert set(catalog.list_unused_versions(spark, name, location)) == unused_versions
    assert_rows(catalog.restore_table(spark, name, location), spark.range(2))

    catalog.replace_table(spark.range(1), name, location)
    catalog.drop_table(spark, name)
    with pytest.raises(LookupError):
        catalog.restore_table(spark, name, location)


def test_drop_deletes_data_and_recreated_table_reuses_location(spark, name, tmp_path):
    catalog.create_table(spark, name, spark.range(1).schema, str(tmp_path))
    location = catalog.get_table_location(spark, name)
    catalog.truncate_table(spark, name)
    catalog.replace_table(spark.range(3), name, str(tmp_path))
    catalog.drop_table(spark, name)
    catalog.create_table(spark, name, spark.range(1).schema, str(tmp_path))
    assert catalog.get_table_location(spark, name) == location and not list(
        tmp_path.rglob("*.parquet")
    )


def test_replace_rejects_location_of_managed_table_being_replaced(spark, name):
    catalog.replace_managed_table(spark.range(2), name)
    with pytest.raises(ValueError, match="would be deleted"):
        catalog.replace_table(
            spark.range(1), name, catalog.get_table_location(spark, name)
        )
    assert spark.table(name).count() == 2


def test_scratch_folder_is_under_shared_folder_and_cleaned_up_on_exit(spark):
    with folders.scratch_folder(spark) as scratch_path:
        assert folders.stage(spark.range(3), scratch_path).count() == 3
        assert scratch_path.startswith(folders.get_shared_folder(spark))
        assert folders.list_names(spark, scratch_path)
    assert not folders.list_names(spark, scratch_path)


@pytest.mark.parametrize("setting", ["hdfs:///shared/", None])
def test_cluster_uses_configured_shared_folder_without_local_fallback(setting):
    # Stub a SparkSession running on a cluster.
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    if setting:
        assert folders.get_shared_folder(session) == "hdfs:///shared/tarjetero/app"
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            folders.get_shared_folder(session)


def test_recorded_statistics_match_table_data(spark, folder):
    report = {
        tuple(row[:2]): row for row in tables.table_statistics(spark, folder).collect()
    }
    assert len(report) == 9
    for table in ("transacciones", "rachas"):
        rows = read_stored_rows(folder, table)
        for index, column in enumerate(get_column_names(table)):
            values = [row[index] for row in rows if row[index] is not None]
            numbers = [value for value in values if not isinstance(value, str)]
            stats = report[table, column]
            distinct_count = len(set(values))
            assert stats[2:4] == (len(rows), len(rows) - len(values))
            assert stats[4:6] == (
                min(numbers, default=None),
                max(numbers, default=None),
            )
            assert abs(stats.distinct_estimate - distinct_count) <= max(
                2, 0.2 * distinct_count
            )


def test_size_bounded_write_preserves_rows_and_limits_rows_per_file(spark, folder):
    rows = read_stored_rows(folder, "transacciones")
    total_bytes = sum(
        32 + len(f"{row[2] or ''}{row[4] or ''}".encode()) for row in rows
    )
    report = tables.size_bounded_write(spark, folder).collect()
    assert [report_row.budget_mib for report_row in report] == [10, 1]
    for budget_mib, *metrics in report:
        df = spark.table(f"tarjetero.transactions_{budget_mib}_mib")
        row_counts = [
            pq.read_metadata(f.removeprefix("file:")).num_rows for f in df.inputFiles()
        ]
        limit = (
            min(41_666, budget_mib * 2**20 * len(rows) // total_bytes)
            if rows
            else 41_666
        )
        assert metrics == [
            len(rows),
            total_bytes,
            limit,
            sum(map(bool, row_counts)),
            max(row_counts),
        ]
        assert max(row_counts) <= limit
        assert_rows(df, rows)


def test_delimited_round_trip_preserves_customers(spark, folder):
    rows = read_stored_rows(folder, "clientes")
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_rows(deliveries.delimited_round_trip(spark, folder), expected)


@pytest.mark.parametrize("columns", [1, 2])
def test_delimited_round_trip_preserves_special_characters(spark, tmp_path, columns):
    texts = [
        "".join(characters) or None
        for length in range(4)
        for characters in itertools.product(' ;,"\\\r\n#\0\ufeff😀', repeat=length)
    ]
    schema = ", ".join(f"c{index} STRING" for index in range(columns))
    rows = [(text,) * columns for text in texts]
    write_delimited(create_small_df(spark, rows, schema), str(tmp_path / "out"), ";")
    assert_rows(read_delimited(spark, str(tmp_path / "out"), schema, ";"), rows)


def test_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 4096, 1, 1).withColumn("note", lit("a\n" * 508))
    write_delimited(df, str(tmp_path / "out"), file_mib=1)
    reloaded_df = read_delimited(spark, str(tmp_path / "out"), df.schema)
    assert_rows(
        reloaded_df.groupBy("_metadata.file_name").count().select("count"),
        [(1024,)] * 4,
    )
    assert_rows(reloaded_df, df)


@pytest.fixture
def url(name):
    """Return the JDBC URL of an embedded in-memory database, which needs no server or port."""
    return f"jdbc:derby:memory:{name};create=true"

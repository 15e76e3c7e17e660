"""Tests that rows per task stay bounded regardless of storage layout. All data is synthetic."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import spark_partition_id

from tarjetero.folders import stage
from tarjetero.operators import customers, profiling
from tarjetero.operators.combine import TASK_ROWS, union_all
from tarjetero.operators.hot_keys import salted_join
from tarjetero.operators.task_size import small_scans
from tarjetero.session import SHUFFLE_PARTITIONS, settings
from tests.support import assert_rows, make_table_df

ROW_COUNT = 2_100_000


def stage_single_row_group(spark, *columns):
    return stage(spark.range(0, ROW_COUNT, 1, 1).selectExpr(*columns))


def max_partition_rows(df):
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_small_scans_copies_only_tables_with_large_row_groups_and_cleans_up(spark):
    large_df = stage_single_row_group(spark, "id AS `a.b`")
    small_df = stage(spark.range(5))
    original_conf = spark.conf.getAll
    with small_scans(large_df, small_df.limit(0), small_df) as (scans, row_counts):
        temp_files = list_input_files(scans[0])
        assert row_counts == [ROW_COUNT, 0, 5] and scans[2] is small_df
        assert max_partition_rows(scans[0]) <= TASK_ROWS
        assert_rows(
            scans[0].selectExpr("count(*)", "sum(`a.b`)"),
            [(ROW_COUNT, sum(range(ROW_COUNT)))],
        )
    assert spark.conf.getAll == original_conf
    assert not any(map(Path.exists, temp_files)) and all(
        map(Path.exists, list_input_files(large_df))
    )


def test_activity_after_exit_splits_single_row_group_across_tasks(spark, monkeypatch):
    observed = {}

    def salted_join_spy(df, *args):
        observed.update(
            rows=max_partition_rows(df), tasks=int(spark.conf.get(SHUFFLE_PARTITIONS))
        )
        return salted_join(df, *args)

    monkeypatch.setattr(customers, "salted_join", salted_join_spy)
    transactions_df = stage_single_row_group(
        spark,
        "id % 3 AS identificacion",
        "id AS id_transaccion",
        "'2023-02-01' AS fecha_transaccion",
        "CAST(2 AS DECIMAL(20,5)) AS valor_compra",
    )
    exits_df = make_table_df(spark, "retiros", [(0, "2023-01-31"), (1, "2023-02-01")])
    balances_df = make_table_df(spark, "rachas", [(0, "2023-02-28", None)] * 2)
    with settings(spark, {SHUFFLE_PARTITIONS: "1"}):
        report_df = customers.activity_after_exit(
            exits_df, transactions_df, balances_df
        )
    assert observed["rows"] <= TASK_ROWS and observed["tasks"] >= 3
    assert_rows(
        report_df, [(0, date(2023, 1, 31), 700_000, 1_400_000, 1, date(2023, 2, 28))]
    )


def test_profiling_splits_single_row_group_across_tasks(spark, monkeypatch):
    max_partition_sizes = []

    def union_all_spy(dfs):
        cells_df = union_all(dfs)
        max_partition_sizes.append(max_partition_rows(cells_df))
        return cells_df

    monkeypatch.setattr(profiling, "union_all", union_all_spy)
    report_df = profiling.profile_tables(
        {"t": stage_single_row_group(spark, "nullif(id % 300000, 0) AS n")}
    )
    assert max(max_partition_sizes) <= TASK_ROWS
    assert_rows(
        report_df, [("t", "n", ROW_COUNT, ROW_COUNT - 7, 299_999, "1", "299999")]
    )

"""Test incremental batch merges and monthly closes, including recovery from injected failures."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tarjetero.operators import incremental
from tarjetero.operators.history import build_balance_history
from tarjetero.plans import backfills, backfills_sql
from tarjetero.sinks.store import TableStore
from tests.support import assert_matches_sql, assert_rows, stop_at_commit, make_table_df


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    partition_expr = expr("id % 3")
    with store.update("first"):
        store.merge("numbers", spark.range(6), partition_expr, lambda df: df.distinct())
    files_before = set(store.read("numbers").inputFiles())
    with store.update("second"):
        store.merge(
            "numbers", spark.range(4, 8, 3), partition_expr, lambda df: df.distinct()
        )
    assert_rows(store.read("numbers"), [(number,) for number in (0, 1, 2, 3, 4, 5, 7)])
    assert len(files_before & set(store.read("numbers").inputFiles())) == 2


def test_multi_table_update_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.update("first"):
        store.append("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.update("second"):
        store.replace("a", spark.range(5))
        store.append("b", spark.range(5))
        raise ZeroDivisionError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_rows(reader.read("a"), [(0,)])
        assert (
            "b" not in reader
            and reader.has_applied("first")
            and not reader.has_applied("second")
        )


def test_run_retains_only_last_two_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(4):
        with store.update("source", batch_id):
            store.replace("a", spark.range(batch_id))
    assert len(list((tmp_path / "a").iterdir())) == 2
    (previous_version_path,) = store.unused_folders()
    assert spark.read.parquet(previous_version_path).count() == 2


def test_small_appends_are_compacted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(18):
        with store.update("source", batch_id):
            assert_rows(
                store.append("a", spark.range(batch_id, batch_id + 1, 1, 1)),
                [(batch_id,)],
            )
    df = TableStore(spark, str(tmp_path)).read("a")
    assert_rows(df, spark.range(18))
    assert len(df.inputFiles()) == 3


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path), buckets=3)
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.update("first"):
        first_writer.append("a", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.update("second"):
        second_writer.append("a", spark.range(2))
    reopened = TableStore(spark, str(tmp_path), buckets=50)
    assert spark.range(100).select(reopened.bucket("id")).distinct().count() == 3
    assert_rows(reopened.read("a"), [(0,)])


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_merge_batch_is_idempotent_across_retries(spark, tmp_path, committed):
    first_df = make_table_df(
        spark, "transacciones", [(1, 1, "2023-03-01", 10), (2, 2, "0", None)]
    )
    late_df = make_table_df(
        spark, "transacciones", [(1, 3, "2023-01-01", 10), (3, 4, "2023-01-02", 10)]
    )
    incremental.merge_batch(TableStore(spark, str(tmp_path)), "first", first_df)
    with stop_at_commit(committed):
        incremental.merge_batch(TableStore(spark, str(tmp_path)), "late", late_df)

    store = TableStore(spark, str(tmp_path))
    assert incremental.read_code_counts(store).count() == (3 if committed else 2)
    incremental.merge_batch(store, "late", late_df)
    incremental.merge_batch(store, "first", first_df)
    expected = [
        (1, 10, 2, date(2023, 3, 1)),
        (2, None, 1, None),
        (3, 10, 1, date(2023, 1, 2)),
    ]
    assert_rows(incremental.read_code_counts(store), expected)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_close_month_upserts_streak_state_idempotently(spark, tmp_path, committed):
    january = date(2023, 1, 31)
    february = date(2023, 2, 28)
    january_df = make_table_df(
        spark, "rachas", [(key, "2023-01-31", 400_000) for key in (1, 2, 3)]
    )
    february_df = make_table_df(
        spark, "rachas", [(key, "2023-02-28", 400_000) for key in (1, 3, 4, 5)]
    )
    exits_df = make_table_df(spark, "retiros", [(3, "2023-02-27"), (5, "2023-01-01")])
    history = build_balance_history(january_df, exits_df, keep_active=True)
    incremental.initialize_streaks(TableStore(spark, str(tmp_path)), history)
    with stop_at_commit(committed):
        incremental.close_month(
            TableStore(spark, str(tmp_path)), february, february_df, exits_df
        )

    store = TableStore(spark, str(tmp_path))
    incremental.initialize_streaks(store, history)
    for cutoff in (february, february, january):
        incremental.close_month(store, cutoff, february_df, exits_df)
    assert_rows(
        store.read(incremental.STREAK_STATE),
        [
            (1, 2, january, february, "N1", "N1", 2, january),
            (2, 1, february, february, "N0", "N0", 1, february),
            (3, 1, january, january, "N1", "N1", 1, january),
            (4, 1, february, february, "N1", "N1", 1, february),
        ],
    )


def test_small_batches_write_deltas_and_are_eventually_compacted(spark, tmp_path):
    def ingest_batch(batch_id, num_customers):
        rows = [(key, 1, "2023-01-01", 10) for key in range(num_customers)]
        incremental.merge_batch(
            store, str(batch_id), make_table_df(spark, "transacciones", rows)
        )
        return set(store.read(incremental.CODE_COUNTS).inputFiles())

    store = TableStore(spark, str(tmp_path))
    base_files = ingest_batch(0, 300)
    files = ingest_batch(1, 2)
    assert base_files < files and spark.read.parquet(*files - base_files).count() == 2
    for batch_id in range(2, 6):
        files = ingest_batch(batch_id, 2)
    assert len(files) == 2 and not base_files & files
    counts_df = incremental.read_code_counts(store).groupBy("cantidad_compras").count()
    assert_rows(counts_df, [(1, 298), (6, 2)])


def test_close_month_rejects_previously_skipped_cutoff(spark, tmp_path):
    balances_df = make_table_df(
        spark, "rachas", [(1, f"2023-0{month}-28", 400_000) for month in (1, 2, 3)]
    )
    store = TableStore(spark, str(tmp_path))
    exits_df = make_table_df(spark, "retiros", [])
    january_history = build_balance_history(
        balances_df, exits_df, keep_active=True, as_of="2023-01-31"
    )
    incremental.initialize_streaks(store, january_history)
    incremental.close_month(store, "2023-03-28", balances_df, exits_df)
    with pytest.raises(ValueError, match="2023-02-28 was never closed"):
        incremental.close_month(store, "2023-02-28", balances_df, exits_df)


def test_monthly_closes_from_empty_state_match_full_recompute(spark, awkward):
    streaks_df = backfills.monthly_close_streaks(spark, awkward, closes=100)
    assert_matches_sql(streaks_df, backfills_sql.LONGEST_AND_LAST_STREAKS, awkward)

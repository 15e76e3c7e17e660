"""Backfill jobs that run the incremental and streaming pipelines over the stored tables.

Each job persists its tables in ``folder`` and resumes from there when rerun. Without ``folder``,
it starts from scratch in a shared directory that exists for the lifetime of the application.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarjetero.folders import create_run_folder
from tarjetero.functions.dates import as_date, date_literal, parse_date
from tarjetero.operators import incremental
from tarjetero.operators.calendar import Calendar
from tarjetero.operators.combine import estimate_size_bytes
from tarjetero.operators.history import build_balance_calendar, build_balance_history
from tarjetero.operators.periods import filter_by_date_range
from tarjetero.plans.categories import PERIOD_END, PERIOD_START
from tarjetero.schemas import SCHEMAS, STATEMENT_COLUMNS
from tarjetero.session import SHUFFLE_PARTITIONS, settings
from tarjetero.sinks.store import TableStore
from tarjetero.sources.files import files_from_table
from tarjetero.sources.replay import replay_table
from tarjetero.sources.tables import read_table, read_tables, get_table_path
from tarjetero.streaming import loads, reports

_BYTES_PER_BUCKET = 32 * 2**20


def merge_category_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge purchase counts in three batches: the reporting period, later rows and all others.

    Returns the purchase count and latest purchase date per customer and category code.
    """
    transactions = read_table(spark, data_dir, "transacciones")
    transaction_date = parse_date("fecha_transaccion")
    day_after_period = as_date(PERIOD_END) + timedelta(days=1)
    batches = {
        "period": filter_by_date_range(
            transactions, "fecha_transaccion", PERIOD_START, PERIOD_END
        ),
        "later": filter_by_date_range(
            transactions, "fecha_transaccion", day_after_period
        ),
        "the rest": transactions.filter(
            ~(transaction_date >= date_literal(PERIOD_START)).eqNullSafe(True)
        ),
    }
    store = _open_store(transactions, folder)
    for batch_name, batch_df in batches.items():
        incremental.merge_batch(store, batch_name, batch_df)
    return incremental.read_code_counts(store)


def monthly_close_streaks(
    spark: SparkSession, data_dir: str, folder: str | None = None, closes: int = 2
) -> DataFrame:
    """Initialize streak state without the last ``closes`` cut-offs, then apply each incrementally.

    Returns each customer's longest streak, plus ``last_band`` and ``last_length`` for their most
    recent run.
    """
    balances, exits = read_tables(spark, data_dir, "rachas", "retiros")
    cutoff_dates = build_balance_calendar(balances).dates
    initial_calendar = Calendar(
        spark, cutoff_dates[: max(len(cutoff_dates) - closes, 0)]
    )
    store = _open_store(balances, folder)
    incremental.initialize_streaks(
        store,
        build_balance_history(
            balances, exits, keep_active=True, calendar=initial_calendar
        ),
    )
    for cutoff in cutoff_dates[len(initial_calendar) :]:
        incremental.close_month(store, cutoff, balances, exits)
    return store.read(incremental.STREAK_STATE).drop("last_start")


def stream_load_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream transactions into a typed table, deduplicating redelivered rows.

    Deduplication compares all columns, so distinct rows with the same id are kept.
    """
    store = _run_backfill(
        spark, data_dir, "transacciones", folder, loads.load_transactions
    )
    return loads.read_stored_transactions(store)


def stream_csv_folder(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream statement files into a table, skipping malformed and duplicate files.

    All columns remain strings because a later file could invalidate an inferred type.
    """

    def start_query(stream: DataFrame, store: TableStore) -> StreamingQuery:
        return loads.load_csv_files(
            files_from_table(stream, "archivo_id"), store, STATEMENT_COLUMNS
        )

    return _run_backfill(spark, data_dir, "archivos_csv", folder, start_query).read(
        loads.RECORDS
    )


def stream_upsert_balances(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert streamed balances and their bands into a table keyed by customer and cut-off."""
    return _run_backfill(spark, data_dir, "rachas", folder, loads.upsert_balances).read(
        loads.BALANCES
    )


def stream_top_categories(
    spark: SparkSession, data_dir: str, folder: str | None = None, n: int = 2
) -> DataFrame:
    """Stream the transactions into a stored ranking of each customer's top categories."""
    customers, categories = read_tables(
        spark, data_dir, "clientes", "categorias_consumo"
    )
    start_query = partial(
        reports.track_top_categories, customers=customers, categories=categories, n=n
    )
    store = _run_backfill(spark, data_dir, "transacciones", folder, start_query)
    return reports.read_stored_ranking(store)


def stream_longest_streak(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the balances into stored longest streaks, which late rows may split or join."""
    start_query = partial(
        reports.track_longest_streaks, exits=read_table(spark, data_dir, "retiros")
    )
    return reports.read_stored_streaks(
        _run_backfill(spark, data_dir, "rachas", folder, start_query)
    )


def stream_transaction_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain audit metrics by month and status from streamed transactions."""
    store = _run_backfill(
        spark, data_dir, "transacciones", folder, reports.track_transaction_audit
    )
    return store.read(reports.AUDIT)


def _open_store(source: DataFrame, folder: str | None) -> TableStore:
    """Open a job's table store, deriving the bucket count from the estimated source size."""
    spark = source.sparkSession
    num_buckets = estimate_size_bytes(source) // _BYTES_PER_BUCKET + 1
    return TableStore(spark, folder or create_run_folder(spark, "store"), num_buckets)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str | None,
    start: Callable[[DataFrame, TableStore], StreamingQuery],
) -> TableStore:
    """Replay a table through a streaming query and wait for it to finish."""
    store = _open_store(read_table(spark, data_dir, table), folder)
    stream = replay_table(
        spark, get_table_path(data_dir, table), SCHEMAS[table], store.folder
    )
    # Spark never coalesces streaming state partitions, so set their count up front.
    num_partitions = max(store.buckets, spark.sparkContext.defaultParallelism)
    with settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        query = start(stream, store)
    query.awaitTermination()
    return store

"""Streaming ingestion of transactions, statement files and balances."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import parse_date
from tarjetero.functions.text import digest
from tarjetero.operators.combine import TASK_ROWS, lookup_join, splittable_join
from tarjetero.operators.conversion import convert
from tarjetero.operators.history import filter_valid_balances, deduplicate_balances
from tarjetero.operators.periods import get_date_column
from tarjetero.schemas import CUSTOMER_ID
from tarjetero.session import SHUFFLE_PARTITIONS
from tarjetero.sinks.store import TableStore, count_rows_by_partition
from tarjetero.sources.csv_files import inspect_csv, inspected_records
from tarjetero.sources.files import select_record_columns
from tarjetero.streaming.runner import start_update_query

TRANSACTIONS = "transactions"
RECORDS = "records"
FILES = "files"
BALANCES = "balances"
QUARANTINE = "quarantine"

_DIGEST_COLUMN = "row_digest"
# Each task writes one file, so months with up to this many rows are never split.
_MIN_TASK_ROWS = TASK_ROWS // 10


def load_transactions(
    stream: DataFrame, store: TableStore, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append transactions. Read the result with ``read_stored_transactions``.

    Rows are compared on their raw values, before the date is parsed and pipes are replaced with
    spaces. Duplicates can arrive at any time, so rows are partitioned by month and stored with a
    128-bit digest of their raw values. Each batch reads only the digests for the months it contains.

    Each batch is shuffled once, so that a task holds all or part of one month. The task drops
    duplicates, anti-joins against the stored digests and writes the new rows. Digests do not
    compress, so they are added after the shuffle.
    """
    hash_inputs = [
        expr for name in stream.columns for expr in (isnull(name), col(name))
    ]
    high_hash, low_hash = (
        xxhash64(lit(salt), *hash_inputs) for salt in ("high", "low")
    )
    dedup_keys = ["_high", "_low", "_task"]

    def process_batch(batch_df: DataFrame) -> None:
        month_counts, rows_per_task, is_skewed = _get_batch_stats(batch_df, high_hash)
        if is_skewed:
            batch_df = batch_df.distinct()
        if TRANSACTIONS in store:
            existing_df = store.read(TRANSACTIONS, month_counts).selectExpr(
                "fecha_transaccion",
                f"{_DIGEST_COLUMN}.high AS _high",
                f"{_DIGEST_COLUMN}.low AS _low",
            )
            month_counts.update(
                count_rows_by_partition(existing_df, _month_partition_key(existing_df))
            )
        tasks_per_month = {
            int(month): ceil(n / rows_per_task)
            for month, n in month_counts.most_common()
        } or {0: 1}

        partitioned_df = _assign_tasks_by_month(batch_df, tasks_per_month, high_hash)
        new_df = partitioned_df.withColumns(
            {"_high": high_hash, "_low": low_hash}
        ).dropDuplicates(dedup_keys)
        if TRANSACTIONS in store:
            new_df = new_df.join(
                _assign_tasks_by_month(existing_df, tasks_per_month, col("_high")),
                dedup_keys,
                "left_anti",
            )

        digest_col = F.expr(f"struct(_high AS high, _low AS low) AS {_DIGEST_COLUMN}")
        hashed_df = new_df.select(*batch_df.columns, digest_col)
        column_types = {field.name: field.dataType for field in hashed_df.schema}
        converted_df, _ = convert(
            hashed_df, {**column_types, "fecha_transaccion": DateType()}
        )
        store.append(
            TRANSACTIONS,
            converted_df,
            _month_partition_key(converted_df),
            partitioned=True,
        )

    return start_update_query(stream, store, process_batch, every)


def read_stored_transactions(store: TableStore) -> DataFrame:
    """Read the transactions written by ``load_transactions``."""
    return store.read(TRANSACTIONS).drop(_DIGEST_COLUMN)


def load_csv_files(
    file_stream: DataFrame,
    store: TableStore,
    columns: Sequence[str],
    *,
    sep: str = ",",
    every: str | None = None,
) -> StreamingQuery:
    """Append records from incoming CSV files to the ``records`` table as strings.

    The ``files`` table logs each file's status: a rejection reason, ``resent`` if identical content
    was already loaded, or ``ok``. Each file is inspected once. Files are deduplicated by content
    digest, and each batch reads only the buckets that its digests map to.
    """
    bucket = store.bucket("digest")
    report_columns = ("file_id", "file_name", "status", "digest")

    def process_batch(batch_df: DataFrame) -> None:
        inspected_df = inspect_csv(batch_df, sep).withColumn(
            "digest", digest(col("content"))
        )
        with scratch_folder(store.spark) as scratch_dir:
            staged_df = stage(
                inspected_df.select(*report_columns, "headers", "text"), scratch_dir
            )
            valid_df = staged_df.filter("status = 'ok'")
            first_ids_df = valid_df.groupBy("digest").agg(
                F.expr("min(file_id) AS first_id")
            )
            if FILES in store:
                existing_df = store.read(
                    FILES, count_rows_by_partition(valid_df, bucket)
                ).filter("status = 'ok'")
                first_ids_df = first_ids_df.join(existing_df, "digest", "left_anti")
            status = F.expr(
                "if(status = 'ok' AND NOT file_id <=> first_id, 'resent', status)"
            )
            status_df = splittable_join(
                staged_df, first_ids_df, "digest", "left"
            ).withColumn("status", status)
            report_df = store.append(FILES, status_df.select(*report_columns), bucket)
            new_files_df = lookup_join(
                valid_df, report_df.filter("status = 'ok'"), "file_id", "left_semi"
            )
            records_df, _ = convert(
                select_record_columns(inspected_records(new_files_df, sep), columns), {}
            )
            store.append(RECORDS, records_df)

    return start_update_query(file_stream, store, process_batch, every)


def upsert_balances(
    stream: DataFrame,
    store: TableStore,
    *,
    bands: Bands = BALANCE_BANDS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the highest balance and its band per customer and cut-off into ``balances``.

    The table is partitioned by month, and each batch rewrites only the affected partitions. Rows
    with a null id or no parseable date are appended to ``quarantine`` unchanged.
    """

    def deduplicate_and_assign_bands(df: DataFrame) -> DataFrame:
        return deduplicate_balances(df).withColumn(
            "nivel", bands.label(bands.level("saldo"))
        )

    def process_batch(batch_df: DataFrame) -> None:
        month_key = F.expr("year(corte_mes) * 100 + month(corte_mes)")
        store.merge(
            BALANCES,
            filter_valid_balances(batch_df),
            month_key,
            deduplicate_and_assign_bands,
        )
        is_invalid = isnull(CUSTOMER_ID) | parse_date("corte_mes").isNull()
        store.append(QUARANTINE, batch_df.filter(is_invalid))

    return start_update_query(stream, store, process_batch, every)


def _month_partition_key(transactions_df: DataFrame) -> Column:
    """Return the transaction month as a ``yyyyMM`` integer, or 0 if the date is null or invalid."""
    transaction_date = get_date_column(transactions_df, "fecha_transaccion")
    return coalesce(year(transaction_date) * 100 + F.month(transaction_date), lit(0))


def _get_batch_stats(
    batch_df: DataFrame, row_hash: Column
) -> tuple[Counter[str], int, bool]:
    """Return the row count per month, the target rows per task, and whether the batch is skewed.

    Duplicate rows share a hash, so they are shuffled to the same task. A batch is skewed if they
    would add more than a full task's worth of extra rows to that task.
    """
    num_partitions = int(batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    month_stats = (
        batch_df.groupBy(
            _month_partition_key(batch_df).alias("month"),
            pmod(row_hash, num_partitions),
        )
        .count()
        .groupBy("month")
        .agg(F.expr("sum(count) AS rows"), F.expr("max(count) AS fullest"))
        .collect()
    )
    month_counts = Counter({str(stats.month): stats.rows for stats in month_stats})
    rows_per_task = min(
        max(month_counts.total() // num_partitions, _MIN_TASK_ROWS), TASK_ROWS
    )
    is_skewed = any(
        stats.fullest - stats.rows / num_partitions > rows_per_task
        for stats in month_stats
    )
    return month_counts, rows_per_task, is_skewed


def _assign_tasks_by_month(
    df: DataFrame, tasks_per_month: Mapping[int, int], row_hash: Column
) -> DataFrame:
    """Hash-partition each month's rows across its tasks, adding the partition id as ``_task``."""

    def lookup_by_month(values: Iterable[int]) -> Column:
        return map_from_arrays(lit(list(tasks_per_month)), lit(list(values)))[
            col("_month")
        ]

    last_task_id = lookup_by_month(accumulate(tasks_per_month.values())) - 1
    task_id = last_task_id - pmod(row_hash, lookup_by_month(tasks_per_month.values()))
    return (
        df.withColumn("_month", _month_partition_key(df))
        .select(*df.columns, task_id.cast("int").alias("_task"))
        .repartitionById(sum(tasks_per_month.values()), "_task")
    )

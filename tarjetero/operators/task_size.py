"""Limit the number of rows per task, regardless of table size or storage layout.

Spark sizes scans and coalesces shuffle partitions by compressed bytes, a poor estimate of memory
use. These context managers use row counts instead. They rely on session settings, so results
must be materialized inside the ``with`` block, for example with ``stage``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tarjetero.folders import scratch_folder, stage
from tarjetero.operators.combine import TASK_ROWS, union_all
from tarjetero.session import SHUFFLE_PARTITIONS, run_concurrently, settings

# An input split of this size holds about ``TASK_ROWS`` rows of a narrow table.
_SPLIT_BYTES = 8 * 2**20
_FILES_PER_TASK = 4
_SMALL_FILE_CONF = {
    "spark.sql.files.maxRecordsPerFile": str(TASK_ROWS // _FILES_PER_TASK)
}


@contextmanager
def small_scans(*tables: DataFrame) -> Iterator[tuple[list[DataFrame], list[int]]]:
    """Yield the tables, with at most ``2 * TASK_ROWS`` rows per scan task, and their row counts.

    Reducing the split size is usually enough. Parquet row groups cannot be split, however, so a
    table that still has an oversized partition is first rewritten to small files, without a
    shuffle. These files only exist until the ``with`` block exits.
    """
    spark = tables[0].sparkSession
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _SPLIT_BYTES,
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // _FILES_PER_TASK),
    }
    with settings(spark, split_conf), scratch_folder(spark) as scratch:
        scan_counts = _get_scan_row_counts(*tables)
        split_jobs = [
            partial(_split_large_partitions, table, max_rows, scratch)
            for table, (_, max_rows) in zip(tables, scan_counts)
        ]
        with settings(spark, _SMALL_FILE_CONF):
            scans = run_concurrently(spark, *split_jobs)
        yield scans, [total_rows for total_rows, _ in scan_counts]


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count and disable adaptive partition coalescing.

    Uses the larger of ``num_partitions`` and the default parallelism.
    """
    shuffle_conf = {
        SHUFFLE_PARTITIONS: str(
            max(num_partitions, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, shuffle_conf)


def _get_scan_row_counts(*tables: DataFrame) -> list[tuple[int, int]]:
    """Return each table's total row count and the row count of its largest partition."""
    partition_counts = union_all(
        table.select(lit(index).alias("number"))
        .groupBy("number", spark_partition_id().alias("task"))
        .count()
        for index, table in enumerate(tables)
    )
    table_stats = (
        partition_counts.groupBy("number").agg(F.sum("count"), F.max("count")).collect()
    )
    counts_by_table = {
        index: (total_rows, max_rows) for index, total_rows, max_rows in table_stats
    }
    return [counts_by_table.get(index, (0, 0)) for index in range(len(tables))]


def _split_large_partitions(
    table: DataFrame, largest_task: int, scratch: str
) -> DataFrame:
    if largest_task <= 2 * TASK_ROWS:
        return table
    renamed_df = table.toDF(*(f"column_{index}" for index in range(len(table.columns))))
    return stage(renamed_df, scratch).toDF(*table.columns)

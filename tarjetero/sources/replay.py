"""Streaming file sources that read a landing folder or replay a stored table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tarjetero import folders
from tarjetero.operators.combine import estimate_size_bytes
from tarjetero.sources.files import files_from_binary_source

_SOURCE_POINTER_FILE = "_replayed_from"
_BATCH_BYTES_PER_CORE = 256 * 2**20


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a landing folder with an explicit schema."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(folder)


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream raw files from a landing folder, one row per file. Empty files are skipped."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return files_from_binary_source(
        _create_stream_reader(spark, schema, files_per_batch).load(
            folder, format="binaryFile"
        )
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    job_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise, its rows are first copied unchanged
    into smaller files under ``job_dir``, which are reused on restart. The batch count is increased
    if a batch would otherwise exceed 256 MiB per core.
    """
    df = spark.read.schema(schema).parquet(path)
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    num_batches = max(num_batches, ceil(estimate_size_bytes(df) / max_batch_bytes))
    if len(df.inputFiles()) < max(num_batches, 2):
        if _SOURCE_POINTER_FILE not in folders.list_names(spark, job_dir):
            staging_dir = folders.allocate_temp_folder(job_dir, "replay")
            df.write.option(
                "maxRecordsPerFile", ceil(df.count() / num_batches)
            ).parquet(staging_dir)
            folders.publish_text(
                spark, f"{job_dir}/{_SOURCE_POINTER_FILE}", staging_dir
            )
        path = folders.read_text(spark, f"{job_dir}/{_SOURCE_POINTER_FILE}")
        df = spark.read.schema(schema).parquet(path)
    return stream_folder(spark, path, schema, ceil(len(df.inputFiles()) / num_batches))


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    # Spark skips files a week older than the newest by default. Raise maxFileAge to include them.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )

"""Helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarjetero.folders import list_names
from tarjetero.session import settings
from tarjetero.sinks.store import TableStore

_SOURCE = "stream"
_CHECKPOINT_DIR = "_checkpoint"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in a ``with`` block, so their state can exceed the heap.

    Changelog checkpointing is enabled. Existing session settings take precedence.
    """
    conf = {
        key: spark.conf.get(key, value) for key, value in _ROCKSDB_STATE_CONF.items()
    }
    return settings(spark, conf)


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/{_CHECKPOINT_DIR}"
    )


def start_update_query(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a store exactly once.

    On restart, Spark replays the last batch if it was not committed. The store uses the batch id
    to detect batches it has already applied. Batch ids reset without a checkpoint, so this raises
    ``ValueError`` if the store holds streamed batches but the checkpoint is missing.
    """
    has_checkpoint = _CHECKPOINT_DIR in list_names(store.spark, store.folder)
    if store.has_applied(_SOURCE) and not has_checkpoint:
        raise ValueError(
            f"{store.folder} holds streamed batches, but their checkpoint is gone"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_applied(_SOURCE, batch_id):
            with store.update(_SOURCE, batch_id):
                process_batch(batch_df)
        elif output_mode != "append":
            # A stateful aggregation commits its state only when its output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch_once)
    return start(writer, store.folder, every)

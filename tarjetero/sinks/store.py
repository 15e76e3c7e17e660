"""Parquet tables with atomic, crash-safe incremental updates.

Overwriting a partition in place loses data if the job fails midway, and does not record whether a
batch was already applied. Instead, an update writes the changed partitions to new folders, then
publishes a small commit file listing the current partitions and the applied batches. Until that
file exists, readers and reruns see the previous state. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tarjetero import folders
from tarjetero.operators.combine import estimate_size_bytes
from tarjetero.session import SHUFFLE_PARTITIONS, settings, create_small_df

# To limit small files, compact this many recent appends if their total size is below this limit.
_FOLDED_PARTS, _FOLDED_BYTES = 16, 128 * 2**20
# Compact deltas into the base once there are this many and their total size reaches the base size.
_MAX_DELTAS = 4
# With this setting, a task sorts by partition only once it encounters a second partition value.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class TableStore:
    """A folder of tables whose updates are committed together.

    Tables keyed by customer are hash-partitioned into ``buckets`` partitions, which defaults to
    the session's shuffle partition count. The bucket count is fixed by the first update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        commits = [
            n
            for n in folders.list_names(spark, self._commit_file())
            if n.endswith(".json")
        ]
        if commits:
            self._state = json.loads(
                folders.read_text(spark, self._commit_file(commits[-1]))
            )
        else:
            buckets = buckets or int(spark.conf.get(SHUFFLE_PARTITIONS))
            self._state = dict(
                commit=0, buckets=buckets, applied={}, tables={}, notes={}
            )
        self.buckets: int = self._state["buckets"]
        self._written: set[str] = set()

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata values committed along with the tables."""
        return self._state["notes"]

    def bucket(self, key: str) -> Column:
        """Return the hash bucket expression for a key."""
        return expr(f"pmod(xxhash64({key}), {self.buckets})")

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return self._state["applied"].get(source, -1) >= batch_id

    @contextmanager
    def update(self, source: str, batch_id: int = 0) -> Iterator[None]:
        """Commit all writes for one batch atomically.

        Reads inside the block see the uncommitted writes. After the commit, folders written by
        this instance are deleted unless the current or previous state references them.
        """
        previous_state = deepcopy(self._state)
        try:
            yield
            self._state["commit"] += 1
            self._state["applied"][source] = batch_id
            commit_path = self._commit_file(f"{self._state['commit']:012}.json")
            folders.publish_text(self.spark, commit_path, json.dumps(self._state))
        except BaseException:
            self._state = previous_state
            raise
        for folder_name in (
            self._written
            - _get_referenced_folders(previous_state)
            - _get_referenced_folders(self._state)
        ):
            folders.delete_temp_folder(self.spark, folder_name)
            self._written.remove(folder_name)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if table not in self:
            raise LookupError(f"No table {table} has been written to {self.folder}")
        paths = self._state["tables"][table]["parts"]
        selected_keys = (
            key
            for key in paths
            if partitions is None or key.partition("/")[0] in partitions
        )
        return self._read_paths(table, [paths[key] for key in selected_keys])

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | None = None,
        *,
        partitioned: bool = False,
    ) -> DataFrame:
        """Append rows to a table and return them as read back from storage.

        An integer ``partition_col`` assigns rows to partitions that can be read independently.
        Set ``partitioned`` to skip the shuffle when each task already holds a single partition.
        """
        self._parts(table, df)
        recent_folders = self._appends(table)[-_FOLDED_PARTS:]
        if (
            len(recent_folders) == _FOLDED_PARTS
            and self._size(table, recent_folders) < _FOLDED_BYTES
        ):
            self._add(
                table,
                self._read_folders(table, recent_folders).hint("rebalance"),
                partition_col,
                recent_folders,
            )
        return self._read_folders(
            table, [self._add(table, df, partition_col, partitioned=partitioned)]
        )

    def accumulate(
        self,
        table: str,
        delta_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partition_col: Column | None = None,
    ) -> DataFrame:
        """Append a delta to a merge-on-read table and return it as read back from storage.

        Readers must apply ``combine``. The table is compacted only once it has doubled in size,
        so the amortised write cost of a delta is proportional to its size.
        """
        folder_names = self._appends(table)
        base, deltas = folder_names[:1], folder_names[1:]
        if len(deltas) >= _MAX_DELTAS and self._size(table, deltas) >= self._size(
            table, base
        ):
            self._add(table, combine(self.read(table)), partition_col, folder_names)
        return self.append(table, delta_df, partition_col)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all rows of a table."""
        self._state["tables"].pop(table, None)
        self.append(table, df)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace the given partitions (default: all), using the integer ``partition_col``."""
        _, new_paths = self._write_parts(table, df, partition_col)
        current_paths = self._parts(table, df)
        for partition in list(current_paths if partitions is None else partitions):
            current_paths.pop(partition, None)
        current_paths.update(new_paths)

    def merge(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge new rows into a table, reading and rewriting only the affected partitions."""
        affected_partitions = None
        if table in self:
            affected_partitions = count_rows_by_partition(df, partition_col)
            df = self.read(table, affected_partitions).unionByName(
                df, allowMissingColumns=True
            )
        self.replace_parts(table, combine(df), partition_col, affected_partitions)

    def unused_folders(self) -> list[str]:
        """List folders that no table references, such as those left by an interrupted run."""
        referenced_folders = _get_referenced_folders(self._state)
        return [
            f"{self.folder}/{table}/{folder_name}"
            for table in self._state["tables"]
            for folder_name in folders.list_names(self.spark, f"{self.folder}/{table}")
            if folder_name not in referenced_folders
        ]

    def _add(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | None,
        replaced_folders: Collection[str] = (),
        partitioned: bool = False,
    ) -> str:
        """Write rows to a new folder that supersedes ``replaced_folders`` and return its name."""
        if partition_col is None:
            folder_name = self._write(table, df)
            new_paths = {folder_name: folder_name}
        else:
            folder_name, paths = self._write_parts(
                table, df, partition_col, partitioned
            )
            new_paths = {
                f"{partition}/{folder_name}": path for partition, path in paths.items()
            }
        entry = self._state["tables"][table]
        paths = entry["parts"].items()
        retained_paths = {
            key: path
            for key, path in paths
            if _get_top_level_folder(path) not in replaced_folders
        }
        entry["parts"] = retained_paths | new_paths
        return folder_name

    def _appends(self, table: str) -> list[str]:
        """List a table's data folders, oldest first."""
        paths = self._state["tables"][table]["parts"].values() if table in self else ()
        return list(dict.fromkeys(map(_get_top_level_folder, paths)))

    def _size(self, table: str, folder_names: Collection[str]) -> int:
        return estimate_size_bytes(self._read_folders(table, folder_names))

    def _read_folders(self, table: str, folder_names: Collection[str]) -> DataFrame:
        paths = self._state["tables"][table]["parts"].values()
        return self._read_paths(
            table,
            [path for path in paths if _get_top_level_folder(path) in folder_names],
        )

    def _read_paths(self, table: str, paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not paths:
            return create_small_df(self.spark, [], schema)
        full_paths = [f"{self.folder}/{table}/{path}" for path in paths]
        return self.spark.read.schema(schema).parquet(*full_paths)

    def _write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitioned: bool = False,
    ) -> tuple[str, dict[str, str]]:
        """Write partitioned rows to a new folder and return its name and each partition's path."""
        df = df.withColumn("part", partition_col)
        if partitioned:
            with settings(df.sparkSession, _UNSORTED_WRITES):
                folder_name = self._write(table, df, "part")
        else:
            folder_name = self._write(table, df.hint("rebalance", "part"), "part")
        children = folders.list_names(
            self.spark, f"{self.folder}/{table}/{folder_name}"
        )
        partition_folders = (child for child in children if child.startswith("part="))
        return folder_name, {
            child.removeprefix("part="): f"{folder_name}/{child}"
            for child in partition_folders
        }

    def _write(self, table: str, df: DataFrame, *partition_by: str) -> str:
        folder = folders.allocate_temp_folder(f"{self.folder}/{table}", "rows")
        self._written.add(folders.base_name(folder))
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        return folders.base_name(folder)

    def _parts(self, table: str, df: DataFrame) -> dict[str, str]:
        entry = {"schema": df.schema.toNullable().jsonValue(), "parts": {}}
        return self._state["tables"].setdefault(table, entry)["parts"]

    def _commit_file(self, file_name: str = "") -> str:
        return f"{self.folder}/_commits/{file_name}"


def count_rows_by_partition(df: DataFrame, partition_col: Column) -> dict[str, int]:
    """Count rows per non-empty partition. Result size is bounded by the bucket or month count."""
    return {
        str(value): count
        for value, count in df.groupBy(partition_col).count().collect()
    }


def _get_top_level_folder(path: str) -> str:
    return path.partition("/")[0]


def _get_referenced_folders(state: dict) -> set[str]:
    tables = state["tables"].values()
    return {
        _get_top_level_folder(path)
        for table in tables
        for path in table["parts"].values()
    }

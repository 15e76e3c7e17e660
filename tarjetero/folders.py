"""File system helpers for folders and small files on the cluster's shared storage.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss. This
is the only module that deletes data, and only from folders this process allocated and wrote.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_own_folders: dict[str, str] = {}
# The path most recently deleted by this run, keyed by parent and stem.
_reusable_paths: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under the session's checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarjetero-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tarjetero/{sc.applicationId}"


def allocate_temp_folder(parent: str, stem: str, reuse: bool = False) -> str:
    """Allocate a unique folder path under ``parent`` and register it as owned by this run.

    With ``reuse``, prefer the path this run most recently deleted for the same parent and stem.
    """
    prefix = f"{parent.rstrip('/')}/{stem}"
    folder = (
        reuse and _reusable_paths.pop(prefix, None) or f"{prefix}-{uuid.uuid4().hex}"
    )
    _own_folders[base_name(folder)] = folder
    return folder


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by ``allocate_temp_folder`` in this run. Other paths are ignored."""
    owned_folder = _own_folders.pop(base_name(folder), None)
    if owned_folder:
        file_system, path = _resolve_hadoop_path(spark, owned_folder)
        if file_system.delete(path, True):
            _reusable_paths[owned_folder.rpartition("-")[0]] = owned_folder


def create_run_folder(spark: SparkSession, stem: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = allocate_temp_folder(get_shared_folder(spark), stem)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared folder that is deleted when the ``with`` block exits."""
    folder = allocate_temp_folder(get_shared_folder(spark), "scratch")
    try:
        yield folder
    finally:
        delete_temp_folder(spark, folder)


def stage(df: DataFrame, staging_folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics. The files are deleted
    along with ``staging_folder`` if it is given, and otherwise when the application exits.
    """
    spark = df.sparkSession
    folder = f"{staging_folder or create_run_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_hidden_files(
    spark: SparkSession, pattern: str, skip: Callable[[str], object]
) -> list[str]:
    """List files at or under a glob pattern that Spark ignores due to a leading ``.`` or ``_``.

    The file system does the matching, so paths of other files are never transferred to Python.
    Files and folders whose name matches the ``skip`` predicate are excluded.
    """
    file_system, _ = _resolve_hadoop_path(spark, pattern)
    parent, _, name = pattern.rstrip("/").rpartition("/")

    def expand_glob(glob: str):
        return file_system.globStatus(_resolve_hadoop_path(spark, glob)[1]) or []

    def walk_files(statuses) -> Iterator[str]:
        for status in (
            status for status in statuses if not skip(status.getPath().getName())
        ):
            if status.isDirectory():
                yield from walk_files(file_system.listStatus(status.getPath()))
            else:
                yield status.getPath().toString()

    # Spark does read a hidden folder if the pattern matches it directly.
    name_glob = spark._jvm.org.apache.hadoop.fs.GlobPattern(name)
    hidden_siblings = (
        expand_glob(f"{parent or '.'}/[_.]*") if name[:1] in "_.*?[{" else []
    )
    statuses = [
        s
        for s in hidden_siblings
        if s.isFile() and name_glob.matches(s.getPath().getName())
    ]
    while expand_glob(f"{pattern}/*"):
        statuses += expand_glob(f"{pattern}/[_.]*")
        pattern += "/[!_.]*"
    return sorted(walk_files(statuses))


def build_mounted_view(
    spark: SparkSession, files: Mapping[str, str]
) -> tuple[str, dict[str, str]]:
    """Return a glob pattern and reader options that expose each file under its key in ``files``.

    The options define a Hadoop ViewFs mount table, which copies no data and works on any file system.
    """
    view_name = f"view-{uuid.uuid4().hex}"
    mount_options = {
        f"fs.viewfs.mounttable.{view_name}.link./{name}": _resolve_hadoop_path(
            spark, file
        )[1]
        .toUri()
        .toString()
        for name, file in files.items()
    }
    return f"viewfs://{view_name}/*", mount_options


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, target_path = _resolve_hadoop_path(spark, file)
    _, temp_path = _resolve_hadoop_path(spark, f"{file}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(file)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

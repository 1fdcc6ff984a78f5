"""Utilities for small files and directories in shared storage.

All operations use the Hadoop FileSystem API, so a location can be any URI that Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark reports it, with a scheme and no trailing slash."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def as_uri(spark: SparkSession, location: str) -> str:
    """Like ``qualify_path``, but with spaces and other special characters percent-encoded."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Return the number of files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def set_modification_time(spark: SparkSession, location: str, mtime_ms: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.setTimes(path, mtime_ms, -1)


def format_sequence_name(prefix: str, number: int) -> str:
    """Return a directory name with a zero-padded sequence number, so names sort numerically."""
    return f"{prefix}-{number:09d}"


def get_max_sequence_number(
    spark: SparkSession, directory: str, prefix: str
) -> int | None:
    """Return the highest ``format_sequence_name`` number in a directory, or None if none exist."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{directory}/{prefix}-*")
    matches = file_system.globStatus(pattern)
    return (
        int(matches[-1].getPath().getName().removeprefix(f"{prefix}-"))
        if matches
        else None
    )


def write_bytes(spark: SparkSession, location: str, data: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the entire contents of a small file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class ManagedDirectory:
    """A randomly named directory under ``parent``, so it contains only this run's output.

    These are the only directories that are ever deleted. Spark readers ignore the directory if
    ``prefix`` starts with "_".
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "_draft"):
        self._spark = spark
        self._parent = parent.rstrip("/")
        self._name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{self._parent}/{self._name}"

    def publish(self, name: str) -> None:
        """Commit the directory by renaming it to ``name``; fail if another writer did so first."""
        final_location = f"{self._parent}/{name}"
        file_system, source = _resolve_hadoop_path(self._spark, self.location)
        _, target = _resolve_hadoop_path(self._spark, final_location)
        renamed = not file_system.exists(target) and file_system.rename(source, target)
        # If a concurrent writer just created the target, the rename nests this directory inside it.
        if not renamed or exists(self._spark, f"{final_location}/{self._name}"):
            raise FileExistsError(
                f"another writer published {final_location} first; run the job again"
            )

    def discard(self) -> None:
        """Delete the directory. Does nothing if it has been published."""
        file_system, path = _resolve_hadoop_path(self._spark, self.location)
        file_system.delete(path, True)

    def keep_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        file_system, path = _resolve_hadoop_path(self._spark, self.location)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


@contextmanager
def new_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory that is renamed to ``location`` only if the block succeeds."""
    if exists(spark, location):
        raise FileExistsError(f"{location} exists already")
    parent, _, name = qualify_path(spark, location).rpartition("/")
    staging_dir = ManagedDirectory(spark, parent)
    try:
        yield staging_dir.location
        staging_dir.publish(name)
    finally:
        staging_dir.discard()

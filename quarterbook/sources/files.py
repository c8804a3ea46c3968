"""File utilities built on the Hadoop FileSystem API, so they work on any shared storage."""

import fnmatch
import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def child(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (scheme and absolute path), as required by the catalog."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child(folder, "_SUCCESS"))


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in epoch milliseconds, or None if it is missing."""
    file_system, marker_path = _get_filesystem_and_path(
        spark, child(folder, "_SUCCESS")
    )
    return (
        file_system.getFileStatus(marker_path).getModificationTime()
        if file_system.exists(marker_path)
        else None
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the path with ``df`` as Parquet and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names that match a glob pattern, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return sorted(
        fnmatch.filter((entry.getPath().getName() for entry in entries), pattern)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising ``OSError`` if the destination exists or the rename fails."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(
            f"Could not rename {path} to {new_path}; is another process writing there?"
        )


def create_temp_path(spark: SparkSession, folder: str, purpose: str) -> str:
    """Create a uniquely named subfolder that is deleted when the application exits, and return its path."""
    path = child(folder, f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_child(spark: SparkSession, folder: str, purpose: str) -> Iterator[str]:
    """Yield a uniquely named temporary subfolder and delete it when the ``with`` block exits."""
    temp_path = create_temp_path(spark, folder, purpose)
    try:
        yield temp_path
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
        file_system.delete(hadoop_path, True)


class RecordLog:
    """An append-only log of small JSON records in a folder. Supports one writer process at a time.

    Each record is written to a hidden temporary file and then renamed, so a crash never leaves a partial record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._lock = threading.Lock()

    def append(self, record: dict[str, Any]) -> None:
        """Append a record to the log."""
        with self._lock:
            file_name = self._name(self._length())
            temp_path = child(self._folder, f"_{file_name}")
            write_bytes(self._spark, temp_path, json.dumps(record).encode())
            rename(self._spark, temp_path, child(self._folder, file_name))

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [self._read(index) for index in range(self._length())]

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the log is empty."""
        length = self._length()
        return self._read(length - 1) if length else None

    def _length(self) -> int:
        file_system, pattern = _get_filesystem_and_path(
            self._spark, child(self._folder, "[0-9]*.json")
        )
        return len(file_system.globStatus(pattern) or ())

    def _read(self, index: int) -> dict[str, Any]:
        file_system, path = _get_filesystem_and_path(
            self._spark, child(self._folder, self._name(index))
        )
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:09d}.json"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

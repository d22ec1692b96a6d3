"""Helpers for directory listings and small marker files on any Hadoop-compatible file system.

PySpark has no public API for these operations, so direct JVM access is confined to this module.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_any_child(spark: SparkSession, folder: str) -> str | None:
    """Return any child path without listing the whole directory, or None if there is none."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    children = fs.listStatusIterator(hadoop_path)
    return children.next().getPath().toString() if children.hasNext() else None


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TempDirectory:
    """A uniquely named temporary directory, the only kind of directory the library deletes.

    Created by this process and deleted on ``remove()`` or when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/flightmart-{uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

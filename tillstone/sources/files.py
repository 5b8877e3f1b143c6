"""Helpers for small files on any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PARQUET_MAGIC = b"PAR1"
# Unlike on HDFS, a local rename would overwrite a file that another thread just published.
_publish_lock = Lock()


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its path."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None."""
    fs, hadoop_path = locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the data at or under a path is Parquet, based on one file's magic bytes."""
    first_file = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .select("path")
        .first()
    )
    if first_file is None:
        raise FileNotFoundError(f"no data at {path}")
    fs, hadoop_path = locate(spark, first_file.path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(_PARQUET_MAGIC))) == _PARQUET_MAGIC
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a text file. Return False if the path already exists."""
    fs, target_file = locate(spark, path)
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_bytes(spark, temp_path, text.encode())
    _, temp_file = locate(spark, temp_path)
    with _publish_lock:
        if not fs.exists(target_file) and fs.rename(temp_file, target_file):
            return True
    fs.delete(temp_file, False)
    if not fs.exists(target_file):
        raise OSError(f"could not create {path}")
    return False

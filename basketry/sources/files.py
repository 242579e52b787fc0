"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_paths_absent(spark: SparkSession, *locations: str) -> None:
    """Fail fast if an output path already exists, before any expensive work is done."""
    for location in locations:
        if exists(spark, location):
            raise FileExistsError(f"{location} exists already")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def get_path_depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the absolute path of ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).depth()


def read_small_file(spark: SparkSession, location: str) -> str:
    """Read a marker or other small file as text."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. The target must not exist yet."""
    fs, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} exists already")


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

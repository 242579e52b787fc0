"""Helpers for streaming files to and from shared storage on executors using PyArrow."""

from __future__ import annotations

import string
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from basketry.sources import files


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified Hadoop URI, so it resolves identically on every executor."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI."""
    scheme, _, rest = quote(uri, string.punctuation).partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

"""Read and write text files as DataFrames of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

LINE_FEED = "\n"


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read text files as ``(file_path, line)`` rows. By default LF, CRLF and CR end a line."""
    paths = paths if isinstance(paths, str) else list(paths)
    lines = spark.read.schema("line string").text(
        paths, lineSep=line_end, recursiveFileLookup=True
    )
    return lines.select(col("_metadata.file_path").alias("file_path"), "line")


def write_lines(lines: DataFrame, path: str) -> str:
    """Write archived lines to text files and return ``path``. Null lines are written as empty."""
    lines.select("line").write.text(path, lineSep=LINE_FEED)
    return path


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return fingerprint_rows(listing.select("path", "length", "modificationTime"))


def fingerprint_rows(df: DataFrame) -> str:
    """Return a digest of the rows that is independent of their order and partitioning."""
    n_rows, digest = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38,0)"))
    ).first()
    return f"{n_rows}:{digest or 0}"

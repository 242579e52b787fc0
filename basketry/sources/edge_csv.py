"""User-business pairs as CSV with RFC 4180 quoting. Ids are never trimmed or converted.

There are two readers. :func:`read_edges_csv` is for external exports: it parses each line
independently, so an unclosed quote invalidates only that line. :func:`read_exported_edges` is for
the output of :func:`write_edges_csv`, in which a quoted id may contain a line break.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_csv, lit, regexp_extract, when

from basketry.functions.evaluation import evaluate_once
from basketry.sources.lines import read_lines

EDGE_SCHEMA = "user_id string, business_id string"

# The (spark, paths) signature shared by both readers, with any extra arguments already bound.
EdgeReader = Callable[[SparkSession, str | Sequence[str]], DataFrame]

_CSV_OPTIONS = {
    "escape": '"',
    # With the default value, the parser drops NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers avoid backtracking and deep recursion on very long lines.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?+)(?:,{_FIELD_PATTERN})*+\z"
)


def parse_edge_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, ``user_id`` and ``business_id``.

    The status is ``blank``, ``header`` (wherever that line occurs), ``misquoted``, ``incomplete``
    (one of the first two fields is missing or empty) or ``edge``. The ids are null unless the
    status is ``edge``. Extra fields are ignored.
    """
    # Spark's CSV parser silently repairs bad quoting, so pass it only regex-validated fields.
    leading_fields = evaluate_once(regexp_extract("line", _RECORD_PATTERN, 1))
    fields = evaluate_once(from_csv("_leading", EDGE_SCHEMA, _CSV_OPTIONS))
    parsed = lines.withColumn("_leading", leading_fields).withColumn("_fields", fields)

    user_id = col("_fields.user_id")
    business_id = col("_fields.business_id")
    status = (
        when(coalesce("line", lit("")) == "", "blank")
        .when(col("line") == lit(header), "header")
        .when(col("_leading") == "", "misquoted")
        .when((user_id != "") & (business_id != ""), "edge")
        .otherwise("incomplete")
    )
    is_edge = col("status") == "edge"
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        when(is_edge, user_id).alias("user_id"),
        when(is_edge, business_id).alias("business_id"),
    )


def select_valid_edges(parsed: DataFrame) -> DataFrame:
    """Return the valid edges, dropping header, blank and malformed lines."""
    return parsed.where(col("status") == "edge").drop("line", "status")


def read_edges_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    header: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """``(file_path, user_id, business_id)`` from untidy CSV files, by position.

    Every line equal to ``header`` is dropped; by default that is the first file's first line.
    """
    lines = read_lines(spark, paths, line_end)
    header = _get_first_line(lines, line_end) if header is None else header
    return select_valid_edges(parse_edge_lines(lines, header))


def get_archived_header(lines: DataFrame) -> str:
    """Return the header of the archived lines: the ``line`` with the lowest ``line_id``."""
    first_row = lines.orderBy("line_id").select("line").first()
    return (first_row["line"] if first_row else None) or ""


def write_edges_csv(
    edges: DataFrame, path: str, max_rows_per_file: int = 2_000_000
) -> None:
    """Write a new folder of CSV files, each with the header ``user_id,business_id``.

    A quoted id may hold a line break, so a file cannot be split and is later read by one task.
    That is why no file gets more than ``file_rows`` rows.
    """
    writer = edges.select("user_id", "business_id").write.option(
        "maxRecordsPerFile", max_rows_per_file
    )
    writer.options(**_CSV_OPTIONS).csv(path, header=True)


def read_exported_edges(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file_path, user_id, business_id)``, with the ids that :func:`write_edges_csv` was given.

    The one exception is an empty id, which CSV cannot tell from a missing one and reads as null.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    edges = spark.read.options(**_CSV_OPTIONS).csv(
        paths, EDGE_SCHEMA, header=True, multiLine=True
    )
    return edges.select(col("_metadata.file_path").alias("file_path"), *edges.columns)


def _get_first_line(lines: DataFrame, line_end: str | None) -> str | None:
    for file_uri in sorted(lines.inputFiles()):
        if first_row := read_lines(
            lines.sparkSession, unquote(file_uri), line_end
        ).first():
            return first_row["line"]
    return None

"""Ingest raw lines into typed tables and quarantine invalid records for inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from basketry.scaling.checkpoints import materialize
from basketry.scaling.concurrency import run_concurrently
from basketry.sources.edge_csv import parse_edge_lines
from basketry.sources.itemset_files import parse_itemset_lines
from basketry.sources.json_lines import parse_business_lines, parse_review_lines

_JSON_QUARANTINE_STATUSES = ("blank", "malformed", "incomplete")


def ingest_reviews(lines: DataFrame, path: str) -> DataFrame:
    """Ingest reviews into ``path/table`` and ``path/quarantine``; return all parsed rows."""
    return _write_table_and_quarantine(
        parse_review_lines(lines), "ok", _JSON_QUARANTINE_STATUSES, path
    )


def ingest_businesses(lines: DataFrame, path: str) -> DataFrame:
    """Ingest businesses into ``path/table`` and ``path/quarantine``; return all parsed rows."""
    return _write_table_and_quarantine(
        parse_business_lines(lines), "ok", _JSON_QUARANTINE_STATUSES, path
    )


def ingest_edges(lines: DataFrame, header: str, path: str) -> DataFrame:
    """Ingest CSV edges into ``path/table`` and ``path/quarantine``; return all parsed rows."""
    return _write_table_and_quarantine(
        parse_edge_lines(lines, header), "edge", ("misquoted", "incomplete"), path
    )


def ingest_itemsets(lines: DataFrame, path: str) -> DataFrame:
    """Ingest itemsets into ``path/table`` and ``path/quarantine``; return all parsed rows."""
    return _write_table_and_quarantine(
        parse_itemset_lines(lines), "ok", ("malformed",), path
    )


def _write_table_and_quarantine(
    parsed: DataFrame, valid_status: str, quarantine_statuses: Sequence[str], path: str
) -> DataFrame:
    """Write valid and quarantined rows from a single parse. Only the latter keep their raw text."""
    is_quarantined = col("status").isin(*quarantine_statuses)
    parsed = materialize(parsed.withColumn("line", when(is_quarantined, col("line"))))
    valid_rows = parsed.where(col("status") == valid_status).drop("line", "status")
    run_concurrently(
        parsed.sparkSession,
        lambda: valid_rows.write.parquet(f"{path}/table"),
        lambda: parsed.where(is_quarantined).write.parquet(f"{path}/quarantine"),
    )
    return parsed.drop("line")

"""Preparation job that reads raw JSON lines and writes one state's user-business pairs as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from basketry.operators.preparation import (
    filter_businesses,
    join_reviews,
    project_edges,
)
from basketry.scaling.checkpoints import materialize_with_metrics
from basketry.scaling.concurrency import run_concurrently
from basketry.sources import files
from basketry.sources.edge_csv import write_edges_csv
from basketry.sources.json_lines import (
    BUSINESS_SCHEMA,
    REVIEW_IDS_SCHEMA,
    read_json_lines,
)

logger = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode when the input contains lines that are not JSON objects."""


def prepare_edges(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    state: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join reviews to business listings in ``state``; write and return one pair per match.

    Malformed lines go to ``quarantine_path`` (default: ``<output_path>-quarantine``). In ``strict``
    mode they fail the job instead, before anything is written. Blank lines are skipped.
    """
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}-quarantine"
    files.require_paths_absent(spark, output_path, quarantine_path)
    businesses, reviews = run_concurrently(
        spark,
        lambda: _read_validated_json(spark, business_path, BUSINESS_SCHEMA, strict),
        lambda: _read_validated_json(spark, review_path, REVIEW_IDS_SCHEMA, strict),
    )
    if not strict:
        lines = businesses.select("file_path", "line").union(
            reviews.select("file_path", "line")
        )
        lines.where(col("line").isNotNull()).write.parquet(quarantine_path)

    business_ids = filter_businesses(businesses, state).select("business_id")
    edges = project_edges(join_reviews(business_ids, project_edges(reviews)))
    write_edges_csv(edges, output_path)
    return edges


def _read_validated_json(
    spark: SparkSession, path: str, schema: StructType, strict: bool
) -> DataFrame:
    """Read and validate JSON lines, keeping the raw ``line`` only for malformed records."""
    raw_line = when(col("status") == "malformed", col("line"))
    parsed, metrics = materialize_with_metrics(
        read_json_lines(spark, path, schema).withColumn("line", raw_line),
        n_malformed=count("line"),
    )
    if metrics["n_malformed"]:
        message = f"{metrics['n_malformed']} lines of {path} are not JSON objects"
        if strict:
            raise MalformedInputError(message)
        logger.info("%s; quarantining them", message)
    return parsed

"""Queries that ingest raw files and export files for downstream jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from basketry.functions.itemsets import format_itemset_line
from basketry.jobs import ingest
from basketry.jobs.preparation import prepare_edges
from basketry.operators.itemsets import flatten_itemsets
from basketry.operators.preparation import EDGE_COLUMNS, drop_null_or_empty_ids
from basketry.plans.inputs import STATE, restore_raw_json_files, load_watched_itemsets
from basketry.scaling.checkpoints import materialize_with_size, new_output_path
from basketry.scaling.joins import lookup_join
from basketry.sources.edge_csv import (
    get_archived_header,
    read_exported_edges,
    write_edges_csv,
)
from basketry.sources.itemset_files import (
    read_itemsets,
    round_trips_as_text,
    write_itemsets,
)
from basketry.sources.tables import read_table

logger = logging.getLogger(__name__)


def prepare_state_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build a CSV of one state's user-business pairs from the raw business and review files."""
    businesses_path, reviews_path = restore_raw_json_files(spark, folder)
    return prepare_edges(
        spark, businesses_path, reviews_path, STATE, new_output_path(spark, "pairs")
    )


def read_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw review lines into typed columns, with an error status for each invalid line."""
    lines = read_table(spark, folder, "review_lines", spread_by=["line_id"])
    return ingest.ingest_reviews(lines, new_output_path(spark, "reviews")).drop(
        "file_name"
    )


def read_business_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw business lines into typed columns, flagging invalid lines and duplicate listings."""
    lines = read_table(spark, folder, "business_lines", spread_by=["line_id"])
    parsed = ingest.ingest_businesses(lines, new_output_path(spark, "businesses")).drop(
        "file_name"
    )
    listing_counts = (
        parsed.where(col("status") == "ok")
        .groupBy("status", "business_id")
        .agg(count("*").alias("n_listings"), count_distinct("state").alias("n_states"))
    )
    with_counts = lookup_join(parsed, listing_counts, ["status", "business_id"], "left")
    return with_counts.select(*parsed.columns, "n_listings", "n_states")


def read_edge_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw edge CSV lines by column position, flagging headers and invalid lines."""
    header = get_archived_header(read_table(spark, folder, "edge_lines"))
    lines = read_table(spark, folder, "edge_lines", spread_by=["line_id"])
    return ingest.ingest_edges(lines, header, new_output_path(spark, "edges")).drop(
        "file_name"
    )


def read_saved_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize manually maintained itemset lines, flagging malformed ones."""
    lines = read_table(spark, folder, "itemset_lines", spread_by=["line_id"])
    parsed = ingest.ingest_itemsets(lines, new_output_path(spark, "itemsets"))
    return flatten_itemsets(parsed.drop("file_name"))


def edge_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reviews' user-business pairs to CSV, read them back and count the rows per pair."""
    path = new_output_path(spark, "pairs")
    write_edges_csv(drop_null_or_empty_ids(read_table(spark, folder, "reviews")), path)
    return (
        read_exported_edges(spark, path)
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )


def itemset_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the watchlist itemsets as Parquet and text, read both back and check that they match.

    Itemsets that the text format cannot represent are written to a separate table.
    """
    path = new_output_path(spark, "itemsets")
    write_itemsets(load_watched_itemsets(spark, folder), f"{path}/parquet")
    parquet_df = read_itemsets(spark, f"{path}/parquet")
    write_itemsets(parquet_df, f"{path}/text", "text")
    text_df = read_itemsets(spark, f"{path}/text", "text")
    if (
        not parquet_df.where(round_trips_as_text("itemset"))
        .join(text_df, "itemset", "left_anti")
        .isEmpty()
    ):
        raise RuntimeError(f"{path}/text does not hold the itemsets that were saved")
    unserializable = materialize_with_size(
        parquet_df.where(~round_trips_as_text("itemset"))
    )
    write_itemsets(unserializable.rows, f"{path}/not-in-text")
    if unserializable.n_rows:
        logger.warning(
            "text cannot carry the %d itemsets in %s/not-in-text",
            unserializable.n_rows,
            path,
        )
    return flatten_itemsets(
        parquet_df.withColumn("line", format_itemset_line("itemset"))
    )

"""Input loaders and thresholds shared across queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.thresholds import min_support_from_fraction
from basketry.operators.baskets import basket_members, basket_rows
from basketry.operators.itemsets import normalize_itemsets
from basketry.scaling.checkpoints import create_scratch_path
from basketry.scaling.concurrency import run_concurrently
from basketry.sources.lines import write_lines
from basketry.sources.tables import read_table

# The state to prepare edges for, and the row count a user must exceed to be considered active.
STATE = "NV"
ACTIVE_ROW_THRESHOLD = 5
# Default minimum support: an absolute count for review baskets, a fraction for prebuilt baskets.
MIN_SUPPORT = 15
MIN_SHARE = 0.01


def load_review_members(
    spark: SparkSession, folder: str, basket_by: str = "user"
) -> DataFrame:
    """Load the review archive as basket membership rows."""
    return basket_members(basket_rows(read_table(spark, folder, "reviews"), basket_by))


def load_ready_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the prebuilt baskets as ``(basket_id, made_at, members)``."""
    return read_table(spark, folder, "basket_records", spread_by=["basket_id"])


def count_ready_baskets(spark: SparkSession, folder: str) -> int:
    """Count the prebuilt baskets, including empty ones."""
    return read_table(spark, folder, "basket_records").count()


def compute_ready_min_support(spark: SparkSession, folder: str) -> int:
    """Convert ``MIN_SHARE`` to an absolute minimum support for the prebuilt baskets."""
    return min_support_from_fraction(count_ready_baskets(spark, folder), MIN_SHARE)


def load_watchlist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the non-empty watchlist entries as ``(entry_id, list_name, itemset, k)``."""
    return normalize_itemsets(read_table(spark, folder, "watch_itemsets"), "members")


def load_watched_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct ``(itemset, k)`` rows across all watchlists."""
    return load_watchlist_entries(spark, folder).select("itemset", "k").distinct()


def unpacked(spark: SparkSession, folder: str, name: str) -> str:
    """Restore a table of archived lines to text files and return their directory."""
    lines = read_table(spark, folder, name, spread_by=["line_id"])
    return write_lines(lines, create_scratch_path(spark))


def restore_raw_json_files(spark: SparkSession, folder: str) -> list[str]:
    """Restore the raw business and review files and return their directories, in that order."""
    table_names = ("business_lines", "review_lines")
    return run_concurrently(
        spark, *(partial(unpacked, spark, folder, name) for name in table_names)
    )

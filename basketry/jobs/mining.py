"""Mining jobs that read a CSV of user-business pairs and write reports and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.thresholds import validate_min_support
from basketry.operators.baskets import basket_members, basket_rows
from basketry.operators.fpgrowth import fpgrowth_itemsets
from basketry.operators.itemsets import compare_miners
from basketry.operators.son import (
    build_chunked_members,
    filter_frequent_candidates,
    son,
)
from basketry.scaling.concurrency import run_concurrently
from basketry.sources import files
from basketry.sources.edge_csv import EdgeReader, read_edges_csv
from basketry.sources.itemset_files import read_itemsets, write_itemsets
from basketry.sources.reports import write_comparison, write_itemset_report

# Basket orientation per case: 1 groups businesses by user, 2 groups users by business.
CASES = {1: "user", 2: "business"}


def get_basket_orientation(case: int) -> str:
    """Return the basket orientation (``user`` or ``business``) for a case number."""
    if case not in CASES:
        raise ValueError(
            f"case must be 1 (user baskets) or 2 (business baskets), not {case!r}"
        )
    return CASES[case]


def report_itemsets(
    spark: SparkSession,
    case: int,
    support: int,
    input_path: str,
    output_path: str,
    *,
    n_chunks: int | None = None,
    keep_candidates: bool = False,
    read: EdgeReader = read_edges_csv,
) -> DataFrame:
    """Mine all baskets with SON, write the report, and return the frequent itemsets.

    If ``keep_candidates`` is set, return all candidates with a ``frequent`` flag instead.
    """
    orientation = get_basket_orientation(case)
    validate_min_support(support)
    files.require_paths_absent(spark, output_path)
    members = build_chunked_members(
        read(spark, input_path), orientation, 0, support, n_chunks
    )
    candidates = son(members, support)
    write_itemset_report(
        candidates, filter_frequent_candidates(candidates), output_path
    )
    return candidates if keep_candidates else filter_frequent_candidates(candidates)


def report_active_itemsets(
    spark: SparkSession,
    more_than: int,
    support: int,
    input_path: str,
    output_path: str,
    *,
    saved_path: str | None = None,
    n_chunks: int | None = None,
    read: EdgeReader = read_edges_csv,
) -> DataFrame:
    """Report and return the frequent itemsets of users with over ``more_than`` rows, using SON.

    The itemsets are also saved for downstream jobs in the ``parquet`` and ``text`` subdirectories
    of ``saved_path``, which defaults to ``<output_path>-saved``.
    """
    validate_min_support(support)
    saved_path = saved_path or f"{output_path.rstrip('/')}-saved"
    files.require_paths_absent(spark, output_path, saved_path)
    members = build_chunked_members(
        read(spark, input_path), "user", more_than, support, n_chunks
    )
    candidates = son(members, support)
    frequent_itemsets = filter_frequent_candidates(candidates)
    run_concurrently(
        spark,
        lambda: write_itemset_report(candidates, frequent_itemsets, output_path),
        lambda: write_itemsets(frequent_itemsets, f"{saved_path}/parquet", "parquet"),
        lambda: write_itemsets(frequent_itemsets, f"{saved_path}/text", "text"),
    )
    return frequent_itemsets


def compare_with_saved(
    spark: SparkSession,
    more_than: int,
    support: int,
    input_path: str,
    saved_path: str,
    output_path: str,
    *,
    num_partitions: int | None = None,
    read: EdgeReader = read_edges_csv,
) -> DataFrame:
    """Mine active users' baskets with FP-Growth and compare the result with the saved itemsets.

    Write and return a summary of three ``label,count`` rows.
    """
    validate_min_support(support)
    files.require_paths_absent(spark, output_path)
    saved_itemsets = load_saved_itemsets(spark, saved_path)
    members = basket_members(basket_rows(read(spark, input_path), "user"), more_than)
    summary = compare_miners(
        saved_itemsets, fpgrowth_itemsets(members, support, num_partitions)
    )
    return write_comparison(summary, output_path)


def load_saved_itemsets(spark: SparkSession, saved_path: str) -> DataFrame:
    """Load itemsets saved by :func:`report_active_itemsets`, or any itemsets in text format."""
    if "parquet" in files.list_names(spark, saved_path):
        return read_itemsets(spark, f"{saved_path}/parquet", "parquet")
    return read_itemsets(spark, saved_path, "text")

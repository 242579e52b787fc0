"""Queries that run the file-to-file mining jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from basketry.jobs.chain import run_chain
from basketry.jobs.mining import (
    compare_with_saved,
    report_active_itemsets,
    report_itemsets,
)
from basketry.operators.baskets import basket_members, basket_rows
from basketry.operators.fpgrowth import fpgrowth_itemsets
from basketry.operators.growth import frequent_itemsets
from basketry.operators.itemsets import (
    align_itemsets,
    compare_miners,
    flatten_itemsets,
    intersect_itemsets,
    count_overlap,
)
from basketry.operators.son import build_chunked_members, son, son_active_baskets
from basketry.plans.inputs import (
    ACTIVE_ROW_THRESHOLD,
    MIN_SUPPORT,
    STATE,
    restore_raw_json_files,
    load_review_members,
    unpacked,
)
from basketry.scaling.checkpoints import materialize, new_output_path
from basketry.scaling.concurrency import run_concurrently
from basketry.sources.edge_csv import EdgeReader, get_archived_header, read_edges_csv
from basketry.sources.itemset_files import ITEMSET_SCHEMA, read_itemsets, write_itemsets
from basketry.sources.json_lines import REVIEW_IDS_SCHEMA, parse_json_lines
from basketry.sources.lines import LINE_FEED
from basketry.sources.reports import write_comparison
from basketry.sources.tables import read_table


def user_itemset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report frequent itemsets of businesses, with one basket per user."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    report_path = new_output_path(spark, "report")
    return flatten_itemsets(
        report_itemsets(spark, 1, MIN_SUPPORT, edges_path, report_path, read=read_edges)
    )


def business_itemset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the sets of users who share at least twelve businesses."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    report_path = new_output_path(spark, "report")
    return flatten_itemsets(
        report_itemsets(spark, 2, 12, edges_path, report_path, read=read_edges)
    )


def business_two_pass_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine candidate user sets from two chunks of business baskets, then verify and report them."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    report_path = new_output_path(spark, "report")
    options = {"n_chunks": 2, "keep_candidates": True}
    candidates = report_itemsets(
        spark, 2, 16, edges_path, report_path, read=read_edges, **options
    )
    return flatten_itemsets(candidates.drop("n_chunks"))


def active_user_itemset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report and save frequent itemsets of businesses from active users' baskets."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    report_path = new_output_path(spark, "report")
    frequent = report_active_itemsets(
        spark,
        ACTIVE_ROW_THRESHOLD,
        MIN_SUPPORT,
        edges_path,
        report_path,
        read=read_edges,
    )
    return flatten_itemsets(frequent)


def user_report_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the user report's candidates with their global support, to show chunking overhead."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    members = build_chunked_members(
        read_edges(spark, edges_path), "user", 0, MIN_SUPPORT
    )
    return flatten_itemsets(son(members, MIN_SUPPORT))


def second_miner_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the itemsets that the FP-Growth cross-check finds in active users' baskets."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    members = basket_members(
        basket_rows(read_edges(spark, edges_path), "user"), ACTIVE_ROW_THRESHOLD
    )
    return flatten_itemsets(fpgrowth_itemsets(members, MIN_SUPPORT))


def miner_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Save the SON itemsets for active users and cross-check them against a second miner."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    saved_path = new_output_path(spark, "saved")
    comparison_path = new_output_path(spark, "comparison")
    son_itemsets = son_active_baskets(
        read_edges(spark, edges_path), ACTIVE_ROW_THRESHOLD, MIN_SUPPORT
    )
    write_itemsets(son_itemsets, f"{saved_path}/parquet")
    return compare_with_saved(
        spark,
        ACTIVE_ROW_THRESHOLD,
        MIN_SUPPORT,
        edges_path,
        saved_path,
        comparison_path,
        read=read_edges,
    )


def confirmed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Save the archive's itemsets and return those that are also frequent in the later delivery."""
    saved_path = new_output_path(spark, "saved")
    lines = read_table(spark, folder, "review_lines", spread_by=["line_id"])
    delivery_rows = basket_rows(parse_json_lines(lines, REVIEW_IDS_SCHEMA), "user")

    def save_archive_itemsets() -> None:
        write_itemsets(
            frequent_itemsets(load_review_members(spark, folder), MIN_SUPPORT),
            saved_path,
        )

    def mine_delivery_itemsets() -> DataFrame:
        return materialize(
            frequent_itemsets(basket_members(delivery_rows), MIN_SUPPORT)
        )

    _, delivery_itemsets = run_concurrently(
        spark, save_archive_itemsets, mine_delivery_itemsets
    )
    archive_itemsets = spark.read.schema(ITEMSET_SCHEMA).parquet(saved_path)
    labels = ("Archive", "Delivery", "Intersection")
    write_comparison(
        compare_miners(archive_itemsets, delivery_itemsets),
        new_output_path(spark, "comparison"),
        labels,
    )
    common_itemsets = intersect_itemsets(
        archive_itemsets.withColumnRenamed("support", "archive_support"),
        delivery_itemsets.withColumnRenamed("support", "delivery_support"),
    )
    return flatten_itemsets(common_itemsets)


def reviews_to_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on raw JSON, for users with over two pairs and minimum support 8."""
    businesses_path, reviews_path = restore_raw_json_files(spark, folder)
    outputs = run_chain(
        spark,
        businesses_path,
        reviews_path,
        STATE,
        2,
        8,
        new_output_path(spark, "chain"),
    )
    return flatten_itemsets(spark.read.parquet(f"{outputs.saved}/parquet"))


def saved_itemsets_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Label each itemset as found in the manually maintained list, a new mining run, or both."""
    edges_path, read_edges = _restore_edge_files(spark, folder)
    members = basket_members(
        basket_rows(read_edges(spark, edges_path), "user"), ACTIVE_ROW_THRESHOLD
    )
    saved_itemsets = read_itemsets(
        spark, unpacked(spark, folder, "itemset_lines"), "text", LINE_FEED
    )
    aligned = materialize(
        align_itemsets(
            saved_itemsets.distinct(), frequent_itemsets(members, MIN_SUPPORT)
        )
    )
    labels = ("Saved", "Mined", "Intersection")
    write_comparison(
        count_overlap(aligned), new_output_path(spark, "comparison"), labels
    )
    found_in = (
        when(~col("in_right"), "saved").when(~col("in_left"), "mined").otherwise("both")
    )
    return flatten_itemsets(
        aligned.select("itemset", "k", found_in.alias("found_in"), "support")
    )


def _restore_edge_files(spark: SparkSession, folder: str) -> tuple[str, EdgeReader]:
    """Restore archived CSV lines to files; return their path and a reader bound to their header."""
    path, header = run_concurrently(
        spark,
        lambda: unpacked(spark, folder, "edge_lines"),
        lambda: get_archived_header(read_table(spark, folder, "edge_lines")),
    )
    return path, partial(read_edges_csv, header=header, line_end=LINE_FEED)

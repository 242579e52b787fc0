"""Queries that build and refresh stored tables and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, coalesce, col, explode, lit, when

from basketry.functions.times import utc_midnight
from basketry.jobs.maintenance import (
    EdgesByState,
    ItemsetTable,
    ReviewStore,
    StatePairs,
)
from basketry.operators.baskets import basket_rows
from basketry.operators.containment import candidate_support
from basketry.operators.growth import frequent_itemsets
from basketry.operators.itemsets import flatten_itemsets
from basketry.operators.preparation import audit_join, summarize_states
from basketry.plans.inputs import ACTIVE_ROW_THRESHOLD, MIN_SUPPORT, STATE
from basketry.scaling.checkpoints import materialize, new_output_path
from basketry.scaling.concurrency import run_concurrently
from basketry.sources.json_lines import parse_business_lines
from basketry.sources.tables import read_table


def review_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews that the edge preparation join retains, duplicates or drops."""
    businesses = read_table(spark, folder, "businesses")
    return audit_join(businesses, read_table(spark, folder, "reviews"), STATE)


def edges_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write user-business pairs partitioned by state and summarize each partition."""
    table = EdgesByState(spark, new_output_path(spark, "edges-by-state"))
    table.rebuild(
        read_table(spark, folder, "reviews"), read_table(spark, folder, "businesses")
    )
    return summarize_states(table.read(), ACTIVE_ROW_THRESHOLD)


def review_delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw review delivery into the stored archive and report the action for each review."""
    store = ReviewStore(spark, new_output_path(spark, "reviews"))
    store.store_archive(read_table(spark, folder, "reviews"))
    delivery = read_table(spark, folder, "review_lines", spread_by=["line_id"])
    changes = store.apply_delivery(delivery, new_output_path(spark, "quarantine"))
    with_actions = store.read().join(
        changes.select("review_id", "action"), "review_id", "left"
    )
    return with_actions.fillna("unchanged", ["action"])


def directory_edge_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh one state's stored pairs from the new business directory and return the changed pairs."""
    reviews = read_table(spark, folder, "reviews")
    old_businesses = read_table(spark, folder, "businesses")
    new_businesses = parse_business_lines(
        read_table(spark, folder, "business_lines", spread_by=["line_id"])
    )
    pairs = StatePairs(spark, new_output_path(spark, "pairs"), STATE)
    pairs.rebuild(reviews, old_businesses)
    return pairs.refresh(reviews, old_businesses, new_businesses)


def itemset_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored itemsets for a new time window and report old and new support.

    The old window covers reviews received before July 2024; the new one starts in July 2022.
    """
    received_at = col("received_at")
    window_flags = materialize(
        basket_rows(read_table(spark, folder, "reviews"), "user", keep=["received_at"])
        .groupBy("basket_id", "item")
        .agg(
            bool_or(received_at < utc_midnight("2024-07-01")).alias("old"),
            bool_or(received_at >= utc_midnight("2022-07-01")).alias("new"),
        )
    )
    table = ItemsetTable(spark, new_output_path(spark, "itemsets"))
    _, new_itemsets = run_concurrently(
        spark,
        lambda: table.replace(
            frequent_itemsets(window_flags.where("old"), MIN_SUPPORT)
        ),
        lambda: materialize(frequent_itemsets(window_flags.where("new"), MIN_SUPPORT)),
    )
    changes = table.refresh(new_itemsets)

    # Fill in the missing supports: from the old window for inserts, from the new window for deletes.
    lookup_actions = array(when(col("old"), "insert"), when(col("new"), "delete"))
    members = window_flags.select(
        explode(lookup_actions).alias("action"), "basket_id", "item"
    ).dropna()
    inserted_or_deleted = changes.where(col("action").isin("insert", "delete")).select(
        "itemset"
    )
    missing_supports = candidate_support(members, inserted_or_deleted, per=["action"])
    support_cols = (
        coalesce(c, "support", lit(0)).alias(c) for c in ("old_support", "new_support")
    )
    with_supports = changes.join(missing_supports, ["itemset", "action"], "left")
    return flatten_itemsets(
        with_supports.select("itemset", "k", *support_cols, "action")
    )

"""Queries over the itemsets of businesses on analyst watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry.functions.itemsets import flatten_itemset, format_itemset
from basketry.operators.baskets import count_items_per_basket
from basketry.operators.containment import candidate_support, containment_join
from basketry.operators.itemsets import (
    flatten_itemsets,
    compute_list_overlaps,
    union_itemsets,
)
from basketry.plans.inputs import (
    MIN_SUPPORT,
    load_review_members,
    load_watchlist_entries,
    load_watched_itemsets,
)
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import add_global_row_number


def watchlist_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each watched itemset, list the users whose basket contains it."""
    members = load_review_members(spark, folder)
    matches = containment_join(members, load_watched_itemsets(spark, folder))
    return lookup_join(
        matches, count_items_per_basket(members), "basket_id", n_facts="n_items"
    ).select(
        flatten_itemset("itemset").alias("itemset"),
        col("basket_id").alias("user_id"),
        "k",
        (col("n_items") - col("k")).alias("n_other"),
    )


def watchlist_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact support of the watched itemsets and flag the frequent ones."""
    support_counts = candidate_support(
        load_review_members(spark, folder), load_watched_itemsets(spark, folder)
    )
    return flatten_itemsets(
        support_counts.withColumn("frequent", col("support") >= MIN_SUPPORT)
    )


def sorted_itemset_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union and deduplicate all watchlists, numbering the itemsets in report order."""
    merged = add_global_row_number(
        union_itemsets(load_watchlist_entries(spark, folder)), "k", "itemset"
    )
    return merged.select(
        "position", "k", format_itemset("itemset").alias("label"), "n_entries"
    )


def itemset_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the list sizes and intersection size for each pair of named watchlists."""
    return compute_list_overlaps(
        load_watchlist_entries(spark, folder).where(col("list_name").isNotNull())
    )

"""Queries that mine frequent patterns from review baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from basketry.functions.itemsets import flatten_itemset
from basketry.functions.thresholds import min_support_from_fraction
from basketry.jobs.levels import mine_by_level
from basketry.operators import condensed, itemsets, targeted
from basketry.operators.baskets import (
    basket_members,
    basket_rows,
    build_and_count_baskets,
)
from basketry.operators.growth import frequent_itemsets
from basketry.operators.itemsets import flatten_itemsets
from basketry.operators.preparation import join_reviews, project_edges, drop_null_ids
from basketry.operators.sequences import mine_first_visit_sequences
from basketry.plans.inputs import MIN_SUPPORT, load_review_members
from basketry.scaling.checkpoints import materialize, new_output_path
from basketry.sources.tables import read_table


def resumable_level_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Mine itemsets by size with a minimum support of 10, checkpointing each completed level."""
    members = load_review_members(spark, folder)
    return flatten_itemsets(
        mine_by_level(members, 10, new_output_path(spark, "levels"))
    )


def size_capped_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine itemsets of up to three businesses with a minimum support of 5."""
    return flatten_itemsets(
        frequent_itemsets(load_review_members(spark, folder), 5, max_size=3)
    )


def surviving_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the businesses that appear in frequent itemsets of each size."""
    frequent = frequent_itemsets(load_review_members(spark, folder), MIN_SUPPORT)
    return itemsets.summarize_items_by_size(frequent).withColumnRenamed(
        "item", "business_id"
    )


def per_state_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent itemsets per state from users with more than two edges in that state."""
    edges = join_reviews(
        _load_listings(spark, folder, "state"), _load_edges(spark, folder)
    )
    members = basket_members(
        basket_rows(edges, "user", keep=["state"]), 2, per=["state"]
    )
    return flatten_itemsets(frequent_itemsets(members, MIN_SUPPORT, per=["state"]))


def category_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets of business categories reviewed by at least 3% of users."""
    categories = _load_listings(spark, folder, "category").distinct()
    rows = join_reviews(categories, _load_edges(spark, folder)).select(
        "user_id", "category"
    )
    n_categories = categories.select("category").distinct().count()
    baskets, n_baskets = build_and_count_baskets(
        rows.toDF("basket_id", "item"), n_categories
    )
    return flatten_itemsets(
        frequent_itemsets(baskets, min_support_from_fraction(n_baskets, 0.03))
    )


def liked_business_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets of businesses that at least 10 users rated 4 or 5 stars in their latest reviews."""
    order_cols = ["reviewed_at", "review_id"]
    liked_members = (
        basket_rows(
            read_table(spark, folder, "reviews"), "user", keep=[*order_cols, "stars"]
        )
        .groupBy("basket_id", "item")
        .agg(F.max(struct(*order_cols, "stars")).alias("latest"))
        .where(col("latest.stars").isin(4, 5))
    )
    return flatten_itemsets(
        frequent_itemsets(materialize(liked_members.drop("latest")), 10)
    )


def anchored_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine itemsets containing the most popular business, with a minimum support of 8."""
    members = load_review_members(spark, folder)
    anchor = targeted.find_most_popular_item(members)
    return flatten_itemsets(targeted.mine_anchored_itemsets(members, anchor, 8))


def visit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Mine business sequences, ordered by first review, that at least 10 users share."""
    rows = basket_rows(
        read_table(spark, folder, "reviews"), "user", keep=["reviewed_at"]
    )
    return flatten_itemsets(
        mine_first_visit_sequences(rows, "reviewed_at", 10), "sequence"
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frequent itemsets for each combination of basket size threshold and minimum support."""
    rows = basket_rows(read_table(spark, folder, "reviews"), "user")
    return targeted.sweep_thresholds(rows, (0, 5, 10), (10, 15, 30, 60))


def closed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent itemsets that have no proper superset with the same support."""
    return flatten_itemsets(
        condensed.closed_itemsets(load_review_members(spark, folder), MIN_SUPPORT)
    )


def maximal_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent itemsets that have no frequent proper superset."""
    return flatten_itemsets(
        condensed.maximal_itemsets(load_review_members(spark, folder), MIN_SUPPORT)
    )


def top_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 100 itemsets of two or more businesses by support."""
    return flatten_itemsets(
        targeted.mine_top_itemsets(load_review_members(spark, folder), 100)
    )


def reviewer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed itemsets of two or more users who all reviewed the same 12 or more businesses."""
    members = load_review_members(spark, folder, "business")
    return (
        condensed.find_closed_itemset_baskets(members, 12, min_size=2)
        .groupBy("itemset", "k")
        .agg(flatten_itemset(sort_array(collect_list("basket_id"))), count("*"))
        .transform(flatten_itemsets)
        .toDF("user_ids", "n_users", "business_ids", "n_businesses")
    )


def _load_edges(spark: SparkSession, folder: str) -> DataFrame:
    return drop_null_ids(project_edges(read_table(spark, folder, "reviews")))


def _load_listings(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Load ``business_id`` and ``column`` for the listings where ``column`` is non-empty."""
    businesses = read_table(spark, folder, "businesses")
    return businesses.where(col(column) != "").select("business_id", column)

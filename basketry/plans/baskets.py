"""Queries that build baskets from reviews and compute item and pair counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from basketry.functions.itemsets import flatten_itemset, itemset_size
from basketry.operators import baskets, counting
from basketry.operators.growth import frequent_pairs
from basketry.plans.inputs import ACTIVE_ROW_THRESHOLD, MIN_SUPPORT, load_review_members
from basketry.scaling.checkpoints import new_output_path
from basketry.sources.tables import read_table


def user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Write one basket per user to Parquet and flag active users in the result."""
    baskets_df = baskets.build_user_baskets(read_table(spark, folder, "reviews"))
    path = new_output_path(spark, "user-baskets")
    baskets_df.write.parquet(path)
    stored_df = spark.read.schema(baskets_df.schema).parquet(path)
    return stored_df.select(
        col("basket_id").alias("user_id"),
        "n_rows",
        itemset_size("items").alias("n_items"),
        flatten_itemset("items").alias("basket"),
        (col("n_rows") > ACTIVE_ROW_THRESHOLD).alias("active"),
    )


def business_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """List each business's users, one per row, with their position in sort order."""
    baskets_df = baskets.build_business_baskets(read_table(spark, folder, "reviews"))
    return baskets_df.withColumnsRenamed(
        {"basket_id": "business_id", "item": "user_id"}
    )


def basket_filter_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the baskets and rows retained at each basket size threshold."""
    return baskets.profile_basket_filter(
        baskets.compute_basket_sizes(read_table(spark, folder, "reviews"))
    )


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count and basket support of each business and each user."""
    return counting.count_items(read_table(spark, folder, "reviews"))


def business_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count co-occurrences of frequent businesses in user baskets, with and without repeat reviews."""
    rows = baskets.basket_rows(read_table(spark, folder, "reviews"), "user")
    return counting.count_pairs(rows, MIN_SUPPORT).select(
        col("item_b").alias("larger"),
        col("item_a").alias("smaller"),
        "n_rows",
        "support",
    )


def user_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pairs of users with at least five businesses in common."""
    pairs = frequent_pairs(load_review_members(spark, folder, "business"), 5)
    return pairs.toDF("user_a", "user_b", "support", "n_items_a", "n_items_b")


def pruned_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Prune each basket to the businesses that appear in at least one frequent pair."""
    members = load_review_members(spark, folder)
    pairs = frequent_pairs(members, MIN_SUPPORT)
    retained_items = pairs.select(explode(array("item_a", "item_b")).alias("item"))
    return baskets.summarize_pruning(members, retained_items).select(
        col("basket_id").alias("user_id"),
        flatten_itemset("items").alias("basket"),
        itemset_size("items").alias("n_kept"),
        "n_removed",
    )

"""Prepare the user-business edges used to build baskets from reviews and business listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from basketry.scaling.checkpoints import SizedTable
from basketry.scaling.joins import lookup_join

EDGE_COLUMNS = ["user_id", "business_id"]


def project_edges(
    df: DataFrame, user_column: str = "user_id", business_column: str = "business_id"
) -> DataFrame:
    """Two columns as ``(user_id, business_id)``. Ids are text, so ``100`` sorts before ``98``."""
    return df.select(
        col(user_column).cast("string").alias("user_id"),
        col(business_column).cast("string").alias("business_id"),
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows where either id is null. Empty strings are treated as valid ids."""
    return df.where(col("user_id").isNotNull() & col("business_id").isNotNull())


def drop_null_or_empty_ids(df: DataFrame) -> DataFrame:
    """Drop rows where either id is null or empty, since CSV cannot distinguish the two."""
    return df.where((col("user_id") != "") & (col("business_id") != ""))


def filter_businesses(businesses: DataFrame, state: str) -> DataFrame:
    """Filter listings by exact match on ``state``, including case and whitespace."""
    return businesses.where(col("state") == state)


def count_listings(businesses: DataFrame, state: str) -> DataFrame:
    """Return ``(business_id, n_listings)`` with every business's listing count in ``state``."""
    in_state_count = count_if(col("state") == state)
    return businesses.groupBy("business_id").agg(in_state_count.alias("n_listings"))


def join_reviews(businesses: DataFrame | SizedTable, reviews: DataFrame) -> DataFrame:
    """Join reviews to listings on ``business_id``.

    Duplicates on either side fan out intentionally: the basket filter counts rows, not distinct items.
    """
    return lookup_join(reviews, businesses, "business_id")


def audit_join(businesses: DataFrame, reviews: DataFrame, state: str) -> DataFrame:
    """Count the reviews kept, duplicated or dropped when preparing ``state``, grouped by reason."""
    edge_counts = reviews.groupBy(*EDGE_COLUMNS).agg(count("*").alias("times"))
    n_listings = col("n_listings")
    outcome = (
        when(col("user_id").isNull() | col("business_id").isNull(), "null_id")
        .when(n_listings.isNull(), "unknown_business")
        .when(n_listings == 0, "other_state")
        .when(n_listings > 1, "multiplied")
        .otherwise("kept")
    )
    return (
        lookup_join(
            edge_counts, count_listings(businesses, state), "business_id", "left"
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("times").alias("n_reviews"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("business_id").alias("n_businesses"),
            F.sum(col("times") * coalesce(n_listings, lit(0))).alias("n_pairs"),
        )
    )


def summarize_states(edges: DataFrame, activity_threshold: int) -> DataFrame:
    """Count rows, users, businesses and users with over ``activity_threshold`` rows, per ``state``."""
    user_stats = (
        edges.groupBy("state", "user_id")
        .agg(count("*").alias("times"))
        .groupBy("state")
        .agg(
            F.sum("times").alias("n_rows"),
            count("*").alias("n_users"),
            count_if(col("times") > activity_threshold).alias("n_active_users"),
        )
    )
    business_counts = edges.groupBy("state").agg(
        count_distinct("business_id").alias("n_businesses")
    )
    return user_stats.join(business_counts, "state").select(
        "state", "n_rows", "n_users", "n_businesses", "n_active_users"
    )

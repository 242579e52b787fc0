"""Queries that evaluate itemsets by revenue, re-identification risk and ratings rather than support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, count_if

from basketry.functions.times import utc_date
from basketry.operators import identifying, revenue
from basketry.operators.itemsets import flatten_itemsets
from basketry.operators.subgroups import mine_high_lift_patterns, format_attribute
from basketry.plans.inputs import load_review_members
from basketry.sources.tables import read_table

_BUSINESS_ATTRIBUTES = ("state", "city", "category")


def high_revenue_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find itemsets in five or more baskets that account for at least 0.5% of total revenue."""
    baskets = read_table(spark, folder, "priced_baskets", spread_by=["basket_id"])
    return flatten_itemsets(
        revenue.mine_high_revenue_itemsets(baskets, 1 / 200, min_support=5)
    )


def identifying_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the smallest set of reviewed businesses that uniquely identifies each user."""
    itemsets = identifying.find_identifying_itemsets(load_review_members(spark, folder))
    return flatten_itemsets(itemsets.withColumnRenamed("basket_id", "user_id"))


def low_rating_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find minimal patterns of state, city, category and year with a low-rating lift of at least 1.5."""
    year = F.year(utc_date("reviewed_at")).alias("year")
    rating_counts = (
        read_table(spark, folder, "reviews")
        .where(col("stars").between(1, 5))
        .select("review_id", "business_id", year, (col("stars") <= 2).alias("is_low"))
        .distinct()
        .groupBy(
            "business_id", array(format_attribute("year", col("year"))).alias("year")
        )
        .agg(count("*").alias("support"), count_if("is_low").alias("n_hits"))
    )
    agg_exprs = (
        collect_set(format_attribute(attr, col(attr))).alias(attr)
        for attr in _BUSINESS_ATTRIBUTES
    )
    businesses = (
        read_table(spark, folder, "businesses").groupBy("business_id").agg(*agg_exprs)
    )
    enriched_counts = rating_counts.join(businesses, "business_id", "left")
    patterns = mine_high_lift_patterns(
        enriched_counts, [*_BUSINESS_ATTRIBUTES, "year"], min_support=30, min_lift=1.5
    )
    return flatten_itemsets(patterns.withColumnRenamed("n_hits", "n_low"), "pattern")

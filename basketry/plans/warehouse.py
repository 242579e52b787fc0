"""Frequent itemset mining queries over warehouse order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry.functions.thresholds import min_support_from_fraction
from basketry.operators.baskets import basket_members, build_and_count_baskets
from basketry.operators.counting import count_itemsets
from basketry.operators.growth import frequent_itemsets
from basketry.operators.itemsets import flatten_itemsets
from basketry.plans.inputs import ACTIVE_ROW_THRESHOLD
from basketry.scaling.checkpoints import materialize_with_size
from basketry.scaling.concurrency import run_concurrently
from basketry.scaling.joins import lookup_join
from basketry.sources.tables import read_table


def region_supplier_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets of European suppliers that share at least forty active customers."""
    load_table = partial(read_table, spark, folder)
    europe = load_table("region").where(col("r_name") == "EUROPE")
    nations = load_table("nation").join(
        europe, col("n_regionkey") == col("r_regionkey")
    )
    european_suppliers = load_table("supplier").join(
        nations, col("s_nationkey") == col("n_nationkey")
    )
    supplier_keys = european_suppliers.select(col("s_suppkey").alias("l_suppkey"))
    line_items = lookup_join(
        load_table("lineitem").select("l_orderkey", "l_suppkey"),
        supplier_keys,
        "l_suppkey",
    )
    # Use a plain join for the two fact tables: Spark knows their sizes and handles skewed orders.
    orders = load_table("orders").withColumnRenamed("o_orderkey", "l_orderkey")
    basket_items = _select_basket_items(
        line_items.join(orders, "l_orderkey"), "o_custkey", "l_suppkey"
    )
    return flatten_itemsets(
        frequent_itemsets(basket_members(basket_items, ACTIVE_ROW_THRESHOLD), 40)
    )


def part_customer_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets of BUILDING segment customers who buy at least five of the same parts."""
    load_table = partial(read_table, spark, folder)
    building_customers = load_table("customer").where(col("c_mktsegment") == "BUILDING")
    orders = load_table("orders").withColumnRenamed("o_orderkey", "l_orderkey")
    orders = lookup_join(
        orders,
        building_customers.select(col("c_custkey").alias("o_custkey")),
        "o_custkey",
    )
    line_items = lookup_join(
        load_table("lineitem").select("l_orderkey", "l_partkey"), orders, "l_orderkey"
    )
    members = basket_members(_select_basket_items(line_items, "l_partkey", "o_custkey"))
    return flatten_itemsets(frequent_itemsets(members, 5))


def order_brand_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets of brands that co-occur in at least 0.5% of orders."""
    baskets, n_baskets = _build_order_brand_baskets(spark, folder)
    return flatten_itemsets(
        frequent_itemsets(baskets, min_support_from_fraction(n_baskets, 1 / 200))
    )


def brand_triple_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders containing each co-occurring brand triple."""
    baskets, _ = _build_order_brand_baskets(spark, folder)
    return flatten_itemsets(count_itemsets(baskets, 3))


def _build_order_brand_baskets(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, int]:
    parts = read_table(spark, folder, "part").withColumnRenamed(
        "p_partkey", "l_partkey"
    )
    brand_lookup, n_brands = run_concurrently(
        spark,
        lambda: materialize_with_size(parts),
        parts.select("p_brand").distinct().count,
    )
    line_items = read_table(spark, folder, "lineitem", spread_by=["l_orderkey"])
    line_items = lookup_join(
        line_items.select("l_orderkey", "l_partkey"), brand_lookup, "l_partkey"
    )
    return build_and_count_baskets(
        _select_basket_items(line_items, "l_orderkey", "p_brand"), n_brands
    )


def _select_basket_items(
    line_items: DataFrame, basket_key: str, item: str
) -> DataFrame:
    """Select non-null ``(basket_id, item)`` rows. Items are cast to strings and sort as text."""
    return (
        line_items.select(basket_key, col(item).cast("string"))
        .toDF("basket_id", "item")
        .dropna()
    )

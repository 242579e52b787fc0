"""Exact counts of items, pairs and fixed-size subsets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, count_if, posexplode, when

from basketry.functions.itemsets import items_after
from basketry.operators.baskets import ORIENTATIONS, to_long_form, prune_baskets
from basketry.operators.growth import encode_frequent, mine_encoded
from basketry.operators.preparation import EDGE_COLUMNS, drop_null_ids
from basketry.operators.wide import generate_co_occurrences
from basketry.scaling.checkpoints import materialize, materialize_with_metrics

# Up to this many possible subsets, aggregate them all map-side and shuffle only the counts.
_SUBSET_COUNT_THRESHOLD = 100_000


def filter_support(counts: DataFrame, min_support: int | Column) -> DataFrame:
    """Keep the rows whose ``support`` is at least ``min_support``."""
    return counts.where(col("support") >= min_support)


def count_item_supports(members: DataFrame) -> DataFrame:
    """Return ``(item, support)`` for each item."""
    return to_long_form(members).groupBy("item").agg(count("*").alias("support"))


def count_items(edges: DataFrame) -> DataFrame:
    """Return ``(basket_by, item, n_rows, support, share)`` for user and business baskets."""
    pairs = drop_null_ids(edges).groupBy(*EDGE_COLUMNS).agg(count("*").alias("times"))
    item_cols = [col(item_col).alias(by) for by, (_, item_col) in ORIENTATIONS.items()]
    counts = (
        pairs.select("times", *item_cols)
        .unpivot("times", list(ORIENTATIONS), "basket_by", "item")
        .groupBy("basket_by", "item")
        .agg(F.sum("times").alias("n_rows"), count("*").alias("support"))
    )
    # The items of one orientation are the baskets of the other.
    is_user_basket = col("basket_by") == "user"
    counts, metrics = materialize_with_metrics(
        counts, businesses=count_if(is_user_basket), users=count_if(~is_user_basket)
    )
    n_baskets = when(is_user_basket, metrics["users"]).otherwise(metrics["businesses"])
    return counts.withColumn("share", col("support") / n_baskets)


def count_pairs(rows: DataFrame, min_item_support: int) -> DataFrame:
    """Return ``(item_a, item_b, n_rows, support)`` for each co-occurring pair of frequent items.

    ``rows`` are ``(basket_id, item)``, including duplicates. ``support`` counts each basket once,
    whereas ``n_rows`` sums the product of the two items' row counts in each basket.
    """
    members = materialize(
        rows.groupBy("basket_id", "item").agg(count("*").alias("times"))
    )
    frequent_members = prune_baskets(
        members, filter_support(count_item_supports(members), min_item_support)
    )
    return (
        generate_co_occurrences(materialize(frequent_members), ["basket_id"], "item")
        .groupBy("item_a", "item_b")
        .agg(
            F.sum(col("times_a") * col("times_b")).alias("n_rows"),
            count("*").alias("support"),
        )
    )


def count_itemsets(members: DataFrame, k: int) -> DataFrame:
    """Return ``(itemset, support)`` for every itemset of size ``k`` that occurs in a basket."""
    baskets = encode_frequent(members, 1)
    if (
        baskets.wide is None
        and math.comb(baskets.dictionary.n_rows, k) <= _SUBSET_COUNT_THRESHOLD
    ):
        empty_array = array().cast("array<bigint>")
        subsets = baskets.packed.select(empty_array, "codes").toDF("codes", "later")
        for _ in range(k):
            subsets = subsets.select(
                "*", posexplode("later").alias("index", "code")
            ).select(
                concat("codes", array("code")).alias("codes"),
                items_after("later", col("index")).alias("later"),
            )
        itemsets = baskets.decode_itemsets(
            subsets.groupBy("codes").agg(count("*").alias("support"))
        )
    else:
        itemsets = mine_encoded(baskets, max_size=k).where(col("k") == k)
    return itemsets.select("itemset", "support")

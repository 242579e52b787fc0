"""Targeted mining: itemsets containing an anchor item, top-k itemsets and threshold sweeps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from basketry.functions.itemsets import itemset_size
from basketry.operators.baskets import prune_baskets
from basketry.operators.counting import filter_support, count_item_supports
from basketry.operators.growth import encode_frequent, frequent_itemsets, mine_encoded
from basketry.operators.wide import generate_co_occurrences
from basketry.scaling.checkpoints import materialize, materialize_with_metrics
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import top_n_per_group


def find_most_popular_item(members: DataFrame) -> str | None:
    """Return the item with the highest support (smallest id on ties), or None for empty input."""
    top_row = count_item_supports(members).orderBy(desc("support"), "item").first()
    return None if top_row is None else top_row["item"]


def mine_anchored_itemsets(
    members: DataFrame, anchor: str | None, min_support: int
) -> DataFrame:
    """Return the frequent itemsets containing ``anchor``, with their ``share`` of its baskets.

    Only baskets containing the anchor are mined, which allows a lower support than a full run.
    """
    is_anchor = col("item") == lit(anchor)
    anchor_rows = members.where(is_anchor)
    anchored_members, metrics = materialize_with_metrics(
        lookup_join(members, anchor_rows.select("basket_id"), "basket_id", "left_semi"),
        n_holders=count_if(is_anchor),
    )
    supersets = frequent_itemsets(
        anchored_members.where(~is_anchor), min_support
    ).select(
        sort_array(array_append("itemset", lit(anchor))).alias("itemset"), "support"
    )
    singleton = filter_support(
        count_item_supports(anchored_members.where(is_anchor)), min_support
    )
    return supersets.unionByName(
        singleton.select(array("item").alias("itemset"), "support")
    ).select(
        "itemset",
        itemset_size("itemset").alias("k"),
        "support",
        lit(anchor).cast("string").alias("anchor"),
        (col("support") / metrics["n_holders"]).alias("share"),
    )


def mine_top_itemsets(members: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent itemsets of two or more items, with their ``position``.

    Ties are broken by smaller size, then by item ids. Pairs of the most frequent items give a lower
    bound on the support of the top pairs. A larger itemset needs strictly higher support to displace
    the last of those pairs, which prunes most of the search for larger itemsets.
    """
    sort_order = [desc("support"), "k", "itemset"]
    top_items = (
        count_item_supports(members).orderBy(desc("support"), "item").limit(limit + 1)
    )
    seed_pairs = (
        generate_co_occurrences(
            prune_baskets(members, top_items), ["basket_id"], "item", at_most=limit + 1
        )
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("support"))
    )
    _, lower_bound = _top_k_with_cutoff(seed_pairs, [desc("support")], limit)

    baskets = encode_frequent(members, max(2, lower_bound))
    repeated_pairs = mine_encoded(baskets, max_size=2).where("k = 2").drop("codes")
    pairs, cutoff = _top_k_with_cutoff(repeated_pairs, sort_order, limit)
    if not cutoff:
        pairs, cutoff = _top_k_with_cutoff(
            _pad_with_support_one_pairs(pairs, members, limit), sort_order, limit
        )
    if not cutoff:
        baskets = encode_frequent(members, 1)

    # An itemset ranks below all its proper subsets, and a k-itemset has at least 2**(k-1) - 1 of them.
    baskets_with_cutoff = baskets.merged.with_key("min_support", lit(cutoff + 1))
    larger_itemsets = mine_encoded(
        baskets_with_cutoff, max_size=(limit + 1).bit_length()
    )
    top_itemsets = (
        pairs.unionByName(larger_itemsets.where("k > 2").drop("codes"))
        .orderBy(*sort_order)
        .limit(limit)
    )
    ranked = sort_array(
        collect_list(struct(-col("support"), "k", "itemset", "support"))
    )
    return (
        top_itemsets.agg(ranked.alias("ranked"))
        .select(posexplode("ranked").alias("index", "row"))
        .select(
            (col("index") + 1).cast("long").alias("position"),
            "row.itemset",
            "row.k",
            "row.support",
        )
    )


def _pad_with_support_one_pairs(
    repeated_pairs: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Add enough pairs with a support of one to fill a list of ``limit`` pairs.

    These pairs tie on support and are ranked by item ids, so a basket's first ``limit`` pairs use
    only its first ``limit + 1`` items.
    """
    first_items = materialize(
        top_n_per_group(members, "basket_id", ["item"], limit + 1)
    )
    support_one_pairs = (
        generate_co_occurrences(first_items, ["basket_id"], "item", at_most=limit + 1)
        .select(array("item_a", "item_b").alias("itemset"))
        .join(repeated_pairs, "itemset", "left_anti")
    )
    return repeated_pairs.unionByName(
        support_one_pairs.withColumns({"k": lit(2), "support": lit(1)})
    )


def _top_k_with_cutoff(
    df: DataFrame, sort_order: Sequence[Column | str], limit: int
) -> tuple[DataFrame, int]:
    """Return the top ``limit`` rows and their lowest support (0 if there are fewer rows)."""
    top_rows, metrics = materialize_with_metrics(
        df.orderBy(*sort_order).limit(limit), n_rows=count("*"), lowest=F.min("support")
    )
    return top_rows, metrics["lowest"] if metrics["n_rows"] == limit else 0


def sweep_thresholds(
    df: DataFrame, size_thresholds: Sequence[int], support_thresholds: Sequence[int]
) -> DataFrame:
    """Compute result sizes for every combination of basket size and support threshold in one run.

    ``df`` has ``(basket_id, item)`` rows, including duplicates. Each size threshold is mined once, at
    the lowest support. Returns ``(more_than, min_support, n_baskets, n_itemsets, n_items, max_k)``.
    """

    def explode_thresholds(values: Sequence[int], name: str) -> Column:
        return explode(lit(sorted(set(values))).cast("array<bigint>")).alias(name)

    item_counts = materialize(
        df.groupBy("basket_id", "item").agg(count("*").alias("times"))
    )
    eligible_baskets = materialize(
        item_counts.groupBy("basket_id")
        .agg(F.sum("times").alias("n_rows"))
        .select("*", explode_thresholds(size_thresholds, "more_than"))
        .where(col("n_rows") > col("more_than"))
    )
    members = materialize(
        lookup_join(
            item_counts.drop("times"), eligible_baskets.drop("n_rows"), "basket_id"
        )
    )
    results = (
        frequent_itemsets(members, min(support_thresholds), per=["more_than"])
        .select("*", explode_thresholds(support_thresholds, "min_support"))
        .where(col("support") >= col("min_support"))
        .groupBy("more_than", "min_support")
        .agg(
            count("*").alias("n_itemsets"),
            count_if(col("k") == 1).alias("n_items"),
            F.max("k").alias("max_k"),
        )
    )
    grid = df.sparkSession.range(1).select(
        explode_thresholds(size_thresholds, "more_than"),
        explode_thresholds(support_thresholds, "min_support"),
    )
    basket_counts = eligible_baskets.groupBy("more_than").agg(
        count("*").alias("n_baskets")
    )
    return (
        grid.join(basket_counts, "more_than", "left")
        .join(results, ["more_than", "min_support"], "left")
        .fillna(0)
    )

"""Condensed representations: closed itemsets, maximal itemsets and the negative border."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, size

from basketry.functions.itemsets import contains_all, itemset_size
from basketry.operators.containment import count_matches, match_itemsets
from basketry.operators.counting import count_item_supports
from basketry.operators.encoding import EncodedBaskets
from basketry.operators.growth import (
    encode_frequent,
    find_frequent_code_pairs,
    mine_encoded,
)
from basketry.operators.itemsets import generate_candidates
from basketry.scaling.checkpoints import materialize, materialize_with_size
from basketry.scaling.joins import lookup_join


def closed_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Return frequent itemsets with no superset of equal support. They determine all supports."""
    return _drop_subsumed_itemsets(
        encode_frequent(members, min_support), ["support"]
    ).drop("codes")


def maximal_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Return frequent itemsets with no frequent superset."""
    return _drop_subsumed_itemsets(encode_frequent(members, min_support), []).drop(
        "codes"
    )


def find_closed_itemset_baskets(
    members: DataFrame, min_support: int, min_size: int
) -> DataFrame:
    """Return ``(itemset, k, basket_id)`` matches for closed itemsets with ``k >= min_size``."""
    baskets = encode_frequent(members, min_support)
    closed = _drop_subsumed_itemsets(baskets, ["support"]).where(col("k") >= min_size)
    return match_itemsets(
        baskets, materialize_with_size(closed), ["itemset", "k"]
    ).select("itemset", "k", "basket_id")


def find_negative_border(members: DataFrame, min_support: int) -> DataFrame:
    """Return ``(itemset, k, support)`` for infrequent sets whose proper subsets are all frequent.

    As long as none of them becomes frequent, no other infrequent set can (Toivonen, VLDB 1996).
    """
    baskets = encode_frequent(members, min_support)
    frequent = materialize_with_size(mine_encoded(baskets).select("codes"))
    border = materialize(
        generate_candidates(frequent, "codes").join(frequent.rows, "codes", "left_anti")
    )

    # The border is mostly pairs, and counting them from the baskets is cheaper than matching each.
    pairs = find_frequent_code_pairs(baskets.merged.with_key("min_support", lit(1)))
    supports = count_matches(baskets, border.where(size("codes") > 2)).unionByName(
        pairs.select(array("head", "partner").alias("codes"), "support")
    )
    larger_itemsets = baskets.decode_itemsets(
        border.join(supports, "codes", "left").fillna(0, ["support"])
    )
    singletons = count_item_supports(members).where(col("support") < min_support)
    return (
        singletons.select(array("item").alias("itemset"), "support")
        .unionByName(larger_itemsets.drop("codes"))
        .select("itemset", itemset_size("itemset").alias("k"), "support")
    )


def _drop_subsumed_itemsets(
    baskets: EncodedBaskets, match_cols: list[str]
) -> DataFrame:
    """Mine frequent itemsets and drop those with a proper superset equal on ``match_cols``."""
    frequent = materialize_with_size(mine_encoded(baskets, merge_inseparable=True))
    supersets = frequent.rows.select(
        *match_cols, col("codes").alias("superset"), explode("codes").alias("head")
    )
    by_head = frequent.select(*match_cols, "codes", col("codes")[0].alias("head"))
    subsumed = (
        lookup_join(supersets, by_head, [*match_cols, "head"])
        .where((size("superset") > size("codes")) & contains_all("superset", "codes"))
        .select("codes")
        .distinct()
    )
    return frequent.rows.join(subsumed, "codes", "left_anti")

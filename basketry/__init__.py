"""Market-basket analytics on Spark: from raw interaction records to exact frequent itemsets."""

from basketry.operators.apriori import apriori
from basketry.operators.baskets import basket_count, basket_members, basket_rows
from basketry.operators.condensed import closed_itemsets, maximal_itemsets
from basketry.operators.containment import candidate_support, containment_join
from basketry.operators.fpgrowth import fpgrowth_itemsets
from basketry.operators.growth import frequent_itemsets, frequent_pairs
from basketry.operators.itemsets import (
    compare_miners,
    intersect_itemsets,
    sort_itemsets,
    union_itemsets,
)
from basketry.operators.rules import association_rules
from basketry.operators.son import son_active_baskets, son_frequent_itemsets
from basketry.session import build_session

__all__ = [
    "apriori",
    "association_rules",
    "basket_count",
    "basket_members",
    "basket_rows",
    "build_session",
    "candidate_support",
    "closed_itemsets",
    "compare_miners",
    "containment_join",
    "fpgrowth_itemsets",
    "frequent_itemsets",
    "frequent_pairs",
    "intersect_itemsets",
    "maximal_itemsets",
    "son_active_baskets",
    "son_frequent_itemsets",
    "sort_itemsets",
    "union_itemsets",
]

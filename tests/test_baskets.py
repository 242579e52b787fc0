from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from basketry.operators import baskets, counting, preparation
from tests.helpers import (
    SIX_USERS,
    brute_force_supports,
    make_edges_df,
    make_df,
    collect_as_dict,
    make_members_df,
    make_random_baskets,
    collect_row_counts,
)


def test_join_is_case_sensitive_and_fans_out_on_duplicate_keys(spark):
    business_rows = [
        ("b1", "NV"),
        ("b2", "NV"),
        ("b2", "NV"),
        ("b3", "AZ"),
        ("b4", "nv"),
        ("b5", None),
    ]
    businesses_df = make_df(spark, business_rows, "business_id string, state string")
    reviews_df = make_edges_df(
        spark, {"u1": ["b1", "b1"], "u2": ["b2", "b3"], "u3": ["b4", "b5", "b9"]}
    )
    joined_df = preparation.join_reviews(
        preparation.filter_businesses(businesses_df, "NV"), reviews_df
    )
    assert collect_row_counts(preparation.project_edges(joined_df)) == {
        ("u1", "b1"): 2,
        ("u2", "b2"): 2,
    }
    assert collect_row_counts(
        preparation.audit_join(businesses_df, reviews_df, "NV")
    ).keys() == {
        ("kept", 2, 1, 1, 2),
        ("multiplied", 1, 1, 1, 2),
        ("other_state", 3, 2, 3, 0),
        ("unknown_business", 1, 1, 1, 0),
    }


def test_drops_null_ids_and_keeps_empty_string_ids(spark):
    edges_df = make_edges_df(spark, {"": ["98", "", "100", "98", None], None: ["98"]})
    assert collect_row_counts(baskets.build_user_baskets(edges_df)) == {
        ("", ("", "100", "98"), 4): 1
    }


def test_rejects_unknown_orientation(spark):
    with pytest.raises(ValueError, match="'city'"):
        baskets.basket_rows(make_edges_df(spark, SIX_USERS), "city")


def test_basket_size_threshold_is_exclusive_and_counts_duplicates(spark):
    members_df = baskets.basket_members(
        baskets.basket_rows(make_edges_df(spark, SIX_USERS), "user"), 2
    )
    basket_sizes = collect_as_dict(
        baskets.count_items_per_basket(members_df), "basket_id", "n_items"
    )
    assert basket_sizes == {"1": 4, "2": 3, "3": 3, "4": 2, "5": 3}
    assert baskets.basket_count(members_df) == 5


def test_business_baskets_assign_row_numbers_to_users(spark):
    basket_df = baskets.build_business_baskets(make_edges_df(spark, SIX_USERS)).where(
        "basket_id = '98'"
    )
    assert collect_row_counts(basket_df.drop("basket_id")).keys() == {
        ("1", 1, 1, 4, 5),
        ("3", 1, 2, 4, 5),
        ("4", 2, 3, 4, 5),
        ("5", 1, 4, 4, 5),
    }


def test_pruning_keeps_only_listed_items(spark):
    members_df = make_members_df(spark, {"x": "abc", "y": "c"})
    items_df = make_df(spark, [("a",), ("a",), ("b",), ("z",)], "item string")
    assert collect_row_counts(
        baskets.prune_baskets(members_df, items_df), "basket_id"
    ) == {("x",): 2}
    assert collect_row_counts(baskets.summarize_pruning(members_df, items_df)) == {
        ("x", ("a", "b"), 1): 1
    }


def test_items_are_counted_by_rows_and_by_baskets(spark):
    counts = collect_row_counts(counting.count_items(make_edges_df(spark, SIX_USERS)))
    assert ("user", "98", 5, 4, 4 / 6) in counts
    assert ("business", "4", 3, 2, 2 / 5) in counts


def test_pair_row_counts_multiply_duplicate_occurrences(spark, any_width):
    multisets = {
        user: [*items, *sorted(items)[:2]]
        for user, items in make_random_baskets(1).items()
    }
    frequent_items = {
        itemset[0]
        for itemset in brute_force_supports(multisets, 5)
        if len(itemset) == 1
    }
    n_rows, support = Counter(), Counter()
    for multiset in multisets.values():
        for a, b in combinations(sorted(frequent_items.intersection(multiset)), 2):
            n_rows[a, b] += multiset.count(a) * multiset.count(b)
            support[a, b] += 1
    pair_counts_df = counting.count_pairs(
        baskets.basket_rows(make_edges_df(spark, multisets), "user"), 5
    )
    assert collect_row_counts(pair_counts_df) == {
        (*pair, n_rows[pair], support[pair]): 1 for pair in support
    }


def test_counts_fixed_size_itemsets_without_min_support(spark, any_width):
    sample_baskets = make_random_baskets(2)
    expected = {
        itemset: support
        for itemset, support in brute_force_supports(sample_baskets).items()
        if len(itemset) == 3
    }
    assert (
        collect_as_dict(
            counting.count_itemsets(make_members_df(spark, sample_baskets), 3)
        )
        == expected
    )

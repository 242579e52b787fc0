"""Tests for similarity, connected components and the dense core."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from basketry.operators import graphs, similarity
from basketry.plans import associations
from basketry.plans.common_sql import USER_MEMBERS
from tests.helpers import (
    make_df,
    collect_as_dict,
    make_members_df,
    flatten_baskets,
    make_random_baskets,
    collect_row_counts,
)


def reference_bipartite_core(edges, min_items, min_baskets):
    while True:
        basket_degrees, item_degrees = Counter(
            basket_id for basket_id, _ in edges
        ), Counter(item for _, item in edges)
        remaining_edges = [
            (b, i)
            for b, i in edges
            if basket_degrees[b] >= min_items and item_degrees[i] >= min_baskets
        ]
        if len(remaining_edges) == len(edges):
            return basket_degrees, item_degrees
        edges = remaining_edges


@pytest.mark.parametrize(("min_jaccard", "more_than"), [("1/2", 2), ("3/10", 0)])
def test_similar_baskets_match_brute_force(spark, any_width, min_jaccard, more_than):
    baskets = make_random_baskets(21, 60)
    eligible_baskets = sorted(
        (basket_id, items)
        for basket_id, items in baskets.items()
        if len(items) > more_than
    )
    expected = {
        (
            id_a,
            id_b,
            len(items_a & items_b),
            len(items_a & items_b) / len(items_a | items_b),
        ): 1
        for (id_a, items_a), (id_b, items_b) in combinations(eligible_baskets, 2)
        if Fraction(len(items_a & items_b), len(items_a | items_b))
        >= Fraction(min_jaccard)
    }
    members_df = make_members_df(spark, baskets)
    threshold = float(Fraction(min_jaccard))
    assert (
        collect_row_counts(
            similarity.find_similar_baskets(members_df, threshold, more_than)
        )
        == expected
    )


def test_related_items_break_ties_by_support_and_then_id(spark):
    members_df = make_members_df(spark, {"1": "abcz", "2": "az", "3": "z", "4": "z"})
    related_df = similarity.find_related_items(members_df, 1, 2).where("item = 'a'")
    assert collect_as_dict(related_df, "position", "related") == {1: "z", 2: "b"}


def test_chain_and_star_each_form_one_connected_component(spark):
    chain = [f"c{n:03d}" for n in range(200)]
    leaves = [f"s{n}" for n in range(100)]
    edges = [*pairwise(chain), *(("~hub", leaf) for leaf in leaves), ("", "𝔞")]
    result_df = graphs.find_connected_components(
        make_df(spark, edges, "item_a string, item_b string")
    )
    assert collect_row_counts(result_df, "group_id", "group_size", "n_links") == {
        ("c000", 200, 1): 2,
        ("c000", 200, 2): 198,
        ("s0", 101, 1): 100,
        ("s0", 101, 100): 1,
        ("", 2, 1): 2,
    }


@pytest.mark.parametrize("limits", [(2, 2), (4, 6), (9, 9)])
def test_dense_core_matches_iterative_pruning(spark, limits):
    chain_baskets = {f"tail{i}": {f"u{i}", f"u{i + 1}"} for i in range(6)}
    baskets = make_random_baskets(22) | chain_baskets
    users_df, items_df = graphs.find_dense_core(
        make_members_df(spark, baskets), *limits
    )
    actual = collect_as_dict(users_df, "basket_id", "degree"), collect_as_dict(
        items_df, "item", "degree"
    )
    assert actual == reference_bipartite_core(flatten_baskets(baskets), *limits)


def test_dense_core_matches_reference_on_sample_reviews(spark, tables, duck):
    user_degrees, business_degrees = reference_bipartite_core(
        duck.sql(USER_MEMBERS).fetchall(), 4, 8
    )
    expected = [("user", *row) for row in user_degrees.items()]
    expected += [("business", *row) for row in business_degrees.items()]
    assert collect_row_counts(associations.dense_core(spark, tables)) == Counter(
        expected
    )

"""Tests for containment joins and operations on itemset DataFrames."""

from __future__ import annotations

import random

import pytest

from basketry import candidate_support, containment_join, settings
from basketry.operators import itemsets
from tests.helpers import (
    ODD_IDS,
    make_df,
    collect_as_dict,
    make_members_df,
    flatten_baskets,
    make_random_baskets,
    collect_row_counts,
)


def make_itemsets_df(spark, item_lists):
    df = make_df(spark, [(items,) for items in item_lists], "members array<string>")
    return itemsets.normalize_itemsets(df, "members")


@pytest.fixture(scope="module")
def wanted():
    rng = random.Random(0)
    item_ids = [*ODD_IDS, "unknown"]
    sampled_itemsets = {
        tuple(sorted(rng.sample(item_ids, rng.randint(1, 4)))) for _ in range(60)
    }
    return sorted(sampled_itemsets | {tuple(sorted(ODD_IDS))})


def test_containment_join_returns_each_match_once(spark, any_width, wanted):
    baskets = make_random_baskets(11)
    result_df = containment_join(
        make_members_df(spark, baskets), make_itemsets_df(spark, wanted)
    )
    assert collect_row_counts(result_df, "basket_id", "itemset") == {
        (basket_id, itemset): 1
        for basket_id, items in baskets.items()
        for itemset in wanted
        if items.issuperset(itemset)
    }


def test_containment_join_includes_values_of_matched_items(spark, any_width, wanted):
    rows = [
        (basket_id, item, f"{basket_id}/{item}")
        for basket_id, item in flatten_baskets(make_random_baskets(12))
    ]
    members_df = make_df(spark, rows, "basket_id string, item string, value string")
    matches = containment_join(members_df, make_itemsets_df(spark, wanted)).collect()
    assert len(matches) > len(wanted)
    for row in matches:
        assert sorted(row["values"]) == [
            f"{row.basket_id}/{item}" for item in row.itemset
        ]


def test_candidate_support_with_broadcasts_disabled(
    spark, set_limit, no_broadcasts, wanted
):
    set_limit(settings.PACKED_ITEMS, 5)
    baskets = make_random_baskets(13)
    supports = {
        itemset: sum(items.issuperset(itemset) for items in baskets.values())
        for itemset in wanted
    }
    result_df = candidate_support(
        make_members_df(spark, baskets), make_itemsets_df(spark, wanted)
    )
    assert collect_as_dict(result_df) == {
        itemset: support for itemset, support in supports.items() if support
    }


def test_containment_join_uses_equi_join_without_python_udfs(spark, wanted, capsys):
    containment_join(
        make_members_df(spark, make_random_baskets(13)), make_itemsets_df(spark, wanted)
    ).explain()
    plan = capsys.readouterr().out
    assert "HashJoin" in plan
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_report_sorts_by_item_ids_not_formatted_text(spark):
    expected_order = [["98"], ["100", "98"], ["a", "z"], ["a b", "c"]]
    itemsets_df = make_itemsets_df(spark, expected_order[::-1])
    assert [
        row.itemset for row in itemsets.sort_itemsets(itemsets_df).collect()
    ] == expected_order
    assert collect_as_dict(
        itemsets.format_itemsets_by_size(itemsets_df), "k", "line"
    ) == {
        1: "('98')",
        2: "('100', '98'),('a', 'z'),('a b', 'c')",
    }


def test_union_and_intersection_ignore_order_duplicates_and_empty_lists(spark):
    left_df = make_itemsets_df(
        spark, [["b", "a"], ["a", "b", "a", None], ["c"], [], [None], None]
    )
    right_df = make_itemsets_df(spark, [["a", "b"], ["a|b"]])
    union_counts = collect_as_dict(
        itemsets.union_itemsets(left_df, right_df), value="n_entries"
    )
    assert union_counts == {("a", "b"): 3, ("c",): 1, ("a|b",): 1}
    assert collect_as_dict(
        itemsets.intersect_itemsets(left_df, right_df), value="k"
    ) == {("a", "b"): 2}


def test_list_overlaps_include_disjoint_pairs(spark):
    entries = [("A", ["x"]), ("A", ["x"]), ("a", ["x"]), ("a", ["y"]), ("b", ["z"])]
    result_df = itemsets.compute_list_overlaps(
        make_df(spark, entries, "list_name string, itemset array<string>")
    )
    assert collect_row_counts(result_df).keys() == {
        ("A", "a", 1, 2, 1),
        ("A", "b", 1, 1, 0),
        ("a", "b", 2, 1, 0),
    }

"""Tests for closed and maximal itemsets, the negative border, greedy cover and pattern scores."""

from __future__ import annotations

from itertools import combinations

import pytest

from basketry import settings
from basketry.operators import condensed, summaries
from tests.helpers import (
    brute_force_supports,
    collect_as_dict,
    make_members_df,
    make_random_baskets,
    make_records_df,
    collect_row_counts,
)


def reference_closed_itemsets(baskets, min_support):
    frequent = brute_force_supports(baskets, min_support)
    subsumed = {
        (subset, support)
        for itemset, support in frequent.items()
        for subset in combinations(itemset, len(itemset) - 1)
    }
    return dict(frequent.items() - subsumed)


@pytest.mark.parametrize("task_cells", [1000, 15])
def test_closed_itemsets(spark, set_limit, task_cells):
    set_limit(settings.TASK_CELLS, task_cells)
    baskets = make_random_baskets(14)
    result_df = condensed.closed_itemsets(make_members_df(spark, baskets), 3)
    assert collect_as_dict(result_df) == reference_closed_itemsets(baskets, 3)


def test_maximal_itemsets(spark, any_width):
    baskets = make_random_baskets(15)
    frequent = brute_force_supports(baskets, 3)
    non_maximal = {
        subset
        for itemset in frequent
        for subset in combinations(itemset, len(itemset) - 1)
    }
    result_df = condensed.maximal_itemsets(make_members_df(spark, baskets), 3)
    assert collect_as_dict(result_df) == {
        itemset: support
        for itemset, support in frequent.items()
        if itemset not in non_maximal
    }


def test_large_closed_itemset_is_found_without_enumerating_subsets(spark):
    shared_items = tuple(f"user{i:02d}" for i in range(60))
    baskets = {f"shop{i}": shared_items for i in range(12)} | {
        "other": shared_items[:3]
    }
    result_df = condensed.find_closed_itemset_baskets(
        make_members_df(spark, baskets), 12, min_size=2
    )
    assert collect_row_counts(result_df, "itemset") == {
        (shared_items,): 12,
        (shared_items[:3],): 13,
    }


def test_negative_border_includes_zero_support_itemsets(spark, any_width):
    baskets = make_random_baskets(16) | {f"loner{i}": {"apart"} for i in range(6)}
    supports = brute_force_supports(baskets)
    frequent = brute_force_supports(baskets, 6) | {(): 0}
    items = set().union(*baskets.values())
    candidates = {
        tuple(sorted({*itemset, item})) for itemset in frequent for item in items
    } - frequent.keys()
    expected = {
        itemset: supports.get(itemset, 0)
        for itemset in candidates
        if all(subset in frequent for subset in combinations(itemset, len(itemset) - 1))
    }
    assert 0 in expected.values()
    assert (
        collect_as_dict(
            condensed.find_negative_border(make_members_df(spark, baskets), 6)
        )
        == expected
    )


@pytest.mark.parametrize(("seed", "min_support"), [(17, 3), (18, 12)])
def test_greedy_cover_matches_reference(spark, seed, min_support):
    baskets = make_random_baskets(seed) | {f"twin{i}": {"x", "y"} for i in range(12)}
    cells = {
        itemset: {
            (basket_id, item)
            for basket_id, items in baskets.items()
            if items >= set(itemset)
            for item in itemset
        }
        for itemset in brute_force_supports(baskets, min_support)
        if len(itemset) > 1
    }
    expected, covered = {}, set()
    for position in range(1, 11):
        best = min(
            cells,
            key=lambda itemset: (-len(cells[itemset] - covered), len(itemset), itemset),
        )
        if gain := len(cells[best] - covered):
            expected[position, best, len(best), gain] = 1
        covered |= cells[best]
    assert (
        collect_row_counts(
            summaries.greedy_cover(make_members_df(spark, baskets), min_support, 10)
        )
        == expected
    )


def test_pattern_scores_include_duplicate_baskets(spark, any_width):
    baskets = [sorted(items) for items in make_random_baskets(25, 20).values()] * 3
    frequent = brute_force_supports(dict(enumerate(baskets)), 12)
    supports_per_basket = [
        [support for itemset, support in frequent.items() if set(itemset) <= set(items)]
        for items in baskets
    ]
    scores = sorted(
        summaries.compute_pattern_scores(make_records_df(spark, baskets), 0.2).collect()
    )
    assert [row.n_itemsets for row in scores] == list(map(len, supports_per_basket))
    expected = [sum(supports) / 60 / len(frequent) for supports in supports_per_basket]
    assert [row.score for row in scores] == pytest.approx(expected)


def test_empty_baskets_count_toward_total_and_score_zero(spark):
    records_df = make_records_df(
        spark, [["a", "b", "a"], ["b", None, "a"], ["a"], ["c"], [], None]
    )
    scores = sorted(summaries.compute_pattern_scores(records_df, 1 / 3).collect())
    assert [row[1:3] for row in scores] == [
        (3, 2),
        (3, 2),
        (1, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    assert [row.score for row in scores] == pytest.approx(
        [7 / 18, 7 / 18, 3 / 18, 0, 0, 0]
    )

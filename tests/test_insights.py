"""Tests of high-revenue itemsets, identifying itemsets and high-lift patterns against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketry import settings
from basketry.operators.identifying import find_identifying_itemsets
from basketry.operators.revenue import mine_high_revenue_itemsets
from basketry.operators.subgroups import mine_high_lift_patterns
from basketry.plans import insights
from basketry.plans.common_sql import USER_MEMBERS
from basketry.sources.tables import SCHEMAS
from tests.helpers import (
    ODD_IDS,
    brute_force_supports,
    make_df,
    make_members_df,
    make_random_baskets,
    collect_row_counts,
)


@pytest.mark.parametrize("task_cells", [4_000_000, 25])
def test_high_revenue_itemsets_match_brute_force(spark, set_limit, task_cells):
    set_limit(settings.TASK_CELLS, task_cells)
    rng = random.Random(0)
    priced_baskets = [
        [
            (item, rng.randint(-9, 9 + ODD_IDS.index(item) ** 2))
            for item in sorted(items) * 2
        ]
        for items in make_random_baskets(31).values()
    ]
    supports, revenues = Counter(), Counter()
    for members in priced_baskets:
        paid_items = [(item, amount) for item, amount in members if amount > 0]
        for itemset in brute_force_supports({0: dict(paid_items)}):
            supports[itemset] += 1
            revenues[itemset] += sum(
                amount for item, amount in paid_items if item in itemset
            )
    total_revenue = sum(
        revenue for itemset, revenue in revenues.items() if len(itemset) == 1
    )
    expected = {
        (itemset, len(itemset), supports[itemset], revenue, revenue / total_revenue): 1
        for itemset, revenue in revenues.items()
        if supports[itemset] >= 3 and 10 * revenue >= total_revenue
    }
    edge_cases = [None, [], [None, (None, 999), ("7", None)]]
    baskets_df = make_df(
        spark, enumerate(priced_baskets + edge_cases), SCHEMAS["priced_baskets"]
    )
    assert (
        collect_row_counts(mine_high_revenue_itemsets(baskets_df, 0.1, 3)) == expected
    )
    assert max(k for _, k, *_ in expected) > 3
    assert mine_high_revenue_itemsets(baskets_df.limit(0), 0.1, 3).isEmpty()


def assert_smallest_identifying(rows, baskets):
    baskets_by_item = defaultdict(set)
    for basket_id, items in baskets.items():
        for item in items:
            baskets_by_item[item].add(basket_id)

    def find_containing_baskets(itemset):
        return set.intersection(*(baskets_by_item[item] for item in itemset))

    assert sorted(row[0] for row in rows) == sorted(baskets)
    for basket_id, n_items, min_k, itemset in rows:
        assert n_items == len(baskets[basket_id])
        if find_containing_baskets(baskets[basket_id]) != {basket_id}:
            assert min_k is itemset is None
        else:
            assert (find_containing_baskets(itemset), len(itemset)) == (
                {basket_id},
                min_k,
            )
            assert all(
                find_containing_baskets(subset) != {basket_id}
                for subset in combinations(baskets[basket_id], min_k - 1)
                if subset
            )


def test_identifying_itemsets_have_minimum_size(spark, any_width):
    baskets = dict(list(make_random_baskets(32, 30).items())[1:])
    baskets |= {
        "all": set("pqrsuvw"),
        "twin": {"x", "y"},
        "other twin": {"x", "y"},
        "z": {"z"},
    }
    baskets |= {f"without {item}": set("pqrsuvw") - {item} for item in "pqrs"}
    actual = find_identifying_itemsets(make_members_df(spark, baskets)).collect()
    assert_smallest_identifying(actual, baskets)
    assert ("all", 7, 4, list("pqrs")) in actual


def test_identifying_itemsets_on_sample_reviews(spark, tables, duck):
    baskets = dict(duck.sql(USER_MEMBERS).aggregate("basket_id, list(item)").fetchall())
    rows = insights.identifying_itemsets(spark, tables).collect()
    actual = [(*row[:3], row.itemset.split("|") if row.min_k else None) for row in rows]
    assert_smallest_identifying(actual, baskets)


def test_pattern_exactly_at_thresholds_prunes_supersets(spark):
    rows = [(["a", "b"], ["x"], 20, 12), (["b"], ["y"], 20, 12), (["c"], ["y"], 20, 13)]
    rows += [(["c"], [None], 20, 0), (None, ["y"], 20, 3)]
    cases_df = make_df(
        spark, rows, "p array<string>, q array<string>, support bigint, n_hits bigint"
    )
    actual = collect_row_counts(
        mine_high_lift_patterns(cases_df, ["p", "q"], 20, 1.5), "pattern", "lift"
    )
    assert actual.keys() == {
        (("a",), 1.5),
        (("b",), 1.5),
        (("x",), 1.5),
        (("c", "y"), 1.625),
    }
    assert mine_high_lift_patterns(
        cases_df.where("n_hits = 0"), ["p", "q"], 1, 1.5
    ).isEmpty()

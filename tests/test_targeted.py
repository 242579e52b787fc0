"""Tests for anchored, emerging and top itemsets, threshold sweeps, sequences and rules."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, nullif

from basketry import frequent_itemsets
from basketry.operators import periods, rules, targeted
from basketry.operators.baskets import basket_rows
from basketry.operators.sequences import mine_first_visit_sequences
from tests.helpers import (
    SIX_USERS,
    brute_force_supports,
    make_edges_df,
    make_df,
    collect_as_dict,
    make_members_df,
    flatten_baskets,
    make_random_baskets,
    make_records_df,
    collect_row_counts,
)

# The most frequent items never co-occur, so item support does not predict the top pairs.
FREQUENT_SINGLE_ITEM_BASKETS = {
    f"{item}{i}": item for item in "pqrstu" for i in range(5)
}


def test_anchor_is_most_frequent_item_with_ties_broken_by_smallest_id(spark):
    members_df = make_members_df(spark, SIX_USERS)
    anchor = targeted.find_most_popular_item(members_df)
    assert collect_as_dict(
        targeted.mine_anchored_itemsets(members_df, anchor, 3), value="share"
    ) == {
        ids: n / 4
        for ids, n in brute_force_supports(SIX_USERS, 3).items()
        if "100" in ids
    }


def test_emerging_itemsets_meet_inclusive_growth_threshold_or_are_new(spark):
    before_df = make_records_df(spark, [["a"], ["c"], ["c"], [], None, ["d"]])
    after_df = make_records_df(spark, [["a", "b"], ["c"], None])
    result_df = periods.mine_emerging_itemsets(before_df, after_df, 0.01, 2)
    assert collect_as_dict(result_df, value="growth") == {
        ("a",): 2.0,
        ("b",): None,
        ("a", "b"): None,
    }


def test_incremental_update_adds_and_removes_frequent_itemsets(spark):
    existing_df = make_records_df(spark, [["a", "b"], ["a", "b"], ["c"], None])
    appended_df = make_records_df(
        spark, [["a", "c"], ["c", "a", None], ["c", "d"], ["d"]]
    )
    result_df = periods.update_itemsets_incrementally(
        frequent_itemsets(existing_df, 2), existing_df, appended_df, 0.5
    )
    assert collect_row_counts(result_df) == {
        (("a",), 1, 2, 2, 4): 1,
        (("c",), 1, 1, 3, 4): 1,
    }


def test_no_stable_itemsets_when_any_period_has_no_frequent_itemsets(spark):
    records_df = make_records_df(spark, [["a", "b"], ["a"], []])
    period = col("basket_id")
    assert collect_as_dict(
        periods.mine_stable_itemsets(records_df, nullif(period, lit(2)), 1)
    ) == {("a",): 2}
    assert periods.mine_stable_itemsets(records_df, period, 1).isEmpty()


def test_productive_rules_require_confidence_improvement(spark):
    members_df = make_members_df(spark, {"1": "abz", "2": "abz", "3": "z", "4": "z"})
    result_df = rules.find_productive_rules(frequent_itemsets(members_df, 2), 4, 0.5)
    assert collect_as_dict(result_df, "antecedent", "improvement") == {
        ("a",): 0.5,
        ("b",): 0.5,
    }


@pytest.mark.parametrize(
    ("baskets", "limit"),
    [
        (make_random_baskets(19), 25),
        (SIX_USERS, 100),
        (FREQUENT_SINGLE_ITEM_BASKETS | {"x": "abc", "y": "abc", "z": "def"}, 5),
    ],
)
def test_top_itemsets(spark, baskets, limit):
    ranked = sorted(
        (-n, len(ids), ids)
        for ids, n in brute_force_supports(baskets).items()
        if len(ids) > 1
    )
    assert collect_row_counts(
        targeted.mine_top_itemsets(make_members_df(spark, baskets), limit)
    ) == {
        (position, ids, k, -n): 1
        for position, (n, k, ids) in enumerate(ranked[:limit], 1)
    }


def test_top_itemsets_of_large_identical_baskets_are_pairs(spark):
    items = [f"{i:02d}" for i in range(60)]
    result_df = targeted.mine_top_itemsets(
        make_members_df(spark, dict.fromkeys("xyz", items)), 100
    )
    assert collect_as_dict(result_df) == dict.fromkeys(
        list(combinations(items, 2))[:100], 3
    )


def test_sweep_includes_thresholds_with_no_results(spark):
    basket_rows_df = basket_rows(make_edges_df(spark, SIX_USERS), "user")
    result_df = targeted.sweep_thresholds(basket_rows_df, [0, 2, 9], [3, 5])
    assert sorted(collect_row_counts(result_df).elements()) == [
        (0, 3, 6, 8, 4, 3),
        (0, 5, 6, 0, 0, 0),
        (2, 3, 5, 7, 3, 3),
        (2, 5, 5, 0, 0, 0),
        (9, 3, 0, 0, 0, 0),
        (9, 5, 0, 0, 0, 0),
    ]


def test_sequences_require_strictly_increasing_first_visit_times(spark, any_width):
    rng = random.Random(0)
    pairs = sorted(flatten_baskets(make_random_baskets(20)))
    visits = [
        (*pair, rng.choice([None, *range(6)])) for pair in pairs for _ in range(2)
    ]
    first_visits = {}
    for user, item, time in sorted(
        (v for v in visits if v[2] is not None), key=lambda v: v[2]
    ):
        first_visits.setdefault(user, {}).setdefault(item, time)
    supports = Counter(
        sequence
        for times in first_visits.values()
        for length in range(2, 7)
        for sequence in combinations(times, length)
        if all(times[a] < times[b] for a, b in pairwise(sequence))
    )
    visits_df = make_df(spark, visits, "basket_id string, item string, time int")
    result_df = mine_first_visit_sequences(visits_df, "time", 3)
    assert collect_as_dict(result_df, "sequence") == {
        sequence: n for sequence, n in supports.items() if n >= 3
    }


def test_generates_applies_and_evaluates_association_rules(spark):
    members_df = make_members_df(
        spark, {"1": "ab", "2": "ab", "3": "a", "4": "ac", "5": "c"}
    )
    rules_df = rules.association_rules(frequent_itemsets(members_df, 2), 5, 0.5)
    assert collect_row_counts(rules_df).keys() == {
        (("a",), "b", 2, 0.5, 0.4, 1.25),
        (("b",), "a", 2, 1.0, 0.8, 1.25),
    }
    recommendations_df = rules.apply_rules(members_df, rules_df, 3)
    assert collect_row_counts(recommendations_df).keys() == {
        ("3", 1, "b", 0.5),
        ("4", 1, "b", 0.5),
    }
    evaluation_df = rules.evaluate_rules(
        make_members_df(spark, {"6": "a", "7": "ac"}), rules_df
    )
    assert collect_row_counts(
        evaluation_df, "consequent", "test_matches", "test_hits", "test_confidence"
    ).keys() == {
        ("b", 2, 0, 0.0),
        ("a", 0, 0, None),
    }


def test_correlations_handle_zero_cooccurrence_and_items_in_every_basket(spark):
    members_df = make_members_df(spark, {"1": "az", "2": "az", "3": "bz", "4": "bz"})
    assert collect_row_counts(
        rules.compute_pair_correlations(members_df, 4, 2)
    ).keys() == {
        ("a", "b", 0, 0.0, -1.0),
        ("a", "z", 2, 1.0, None),
        ("b", "z", 2, 1.0, None),
    }

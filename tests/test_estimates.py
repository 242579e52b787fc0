"""Tests of estimates against error bounds, and of models against held-out or synthetic ground truth."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when
from basketry.models import segments
from basketry.models.recommender import (
    Recommender,
    compute_hit_rates,
    split_leave_last_out,
)
from basketry.operators import approximate
from basketry.operators.itemsets import normalize_itemsets
from basketry.operators.tolerant import mine_tolerant_itemsets
from basketry.plans import common_sql
from basketry.plans.ready_baskets_sql import SETS_WITH_SHARE
from tests.helpers import (
    make_df,
    collect_as_dict,
    make_members_df,
    make_records_df,
    collect_row_counts,
)


def make_divisor_baskets(spark, n_baskets):
    """Build baskets where basket n contains the divisors of n among 2, 3, 5 and 97."""
    divisors = array(*(when(col("id") % d == 0, str(d)) for d in (2, 3, 5, 97)))
    return spark.range(n_baskets).select(
        col("id").alias("basket_id"), divisors.alias("members")
    )


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@pytest.fixture(scope="module")
def user_baskets(duck):
    return group_by_key(duck.sql(common_sql.USER_MEMBERS).fetchall())


def test_large_table_is_mined_from_deterministic_sample(spark):
    records_df = make_divisor_baskets(spark, 300_000)
    estimates = collect_as_dict(
        approximate.mine_sampled_itemsets(records_df, 0.05), value="est_support"
    )
    assert estimates.keys() == set(map(tuple, ["2", "3", "5", "23", "25", "35"]))
    exact_supports = {
        itemset: 300_000 // math.prod(map(int, itemset)) for itemset in estimates
    }
    assert estimates != exact_supports
    assert estimates == pytest.approx(exact_supports, rel=0.2)
    rerun_df = approximate.mine_sampled_itemsets(records_df.repartition(3), 0.05)
    assert collect_as_dict(rerun_df, value="est_support") == estimates


def test_sampling_classifies_itemsets_just_outside_error_bounds(spark):
    def make_item_columns(prefix, per_10_000):
        conditions = ((col("id") + 131 * n) % 10_000 < per_10_000 for n in range(30))
        return [
            when(condition, f"{prefix}{n}") for n, condition in enumerate(conditions)
        ]

    members = array(*make_item_columns("rare", 79), *make_item_columns("common", 120))
    records_df = (
        spark.range(1_000_000).select("id", members).toDF("basket_id", "members")
    )
    estimates = collect_as_dict(
        approximate.mine_sampled_itemsets(records_df, 0.01), value="est_support"
    )
    assert estimates == pytest.approx(
        {(f"common{n}",): 12_000 for n in range(30)}, rel=0.2
    )
    assert len(set(estimates.values())) > 1


def test_sketches_handle_skewed_item_and_empty_ids(spark):
    hot_item_df = spark.range(200_000).select(
        (col("id") % 100_000).cast("string"), lit("hot")
    )
    members_df = make_members_df(spark, {"": ["rare"]}).union(hot_item_df)
    period = when(col("basket_id").endswith("0"), "tenth")
    result_df = approximate.estimate_item_supports(members_df, period, "all")
    estimates = collect_as_dict(
        result_df, concat_ws(" ", "item", "period"), "est_support"
    )
    exact_supports = {"hot all": 100_000, "hot tenth": 10_000, "rare all": 1}
    assert estimates == pytest.approx(exact_supports, rel=0.05)


def test_popular_itemset_supports_are_estimated_from_sampled_baskets(spark):
    members_df = make_divisor_baskets(spark, 150_000).select(
        "basket_id", explode("members").alias("item")
    )
    candidates_df = normalize_itemsets(
        make_records_df(spark, [["2"], ["2", "3"], ["5", "97"], ["2", "?"]]), "members"
    )
    result_df = approximate.estimate_itemset_supports(
        members_df.dropna(), candidates_df
    )
    upper_bounds = {
        ("2",): 75_000,
        ("2", "3"): 50_000,
        ("5", "97"): 1547,
        ("2", "?"): 0,
    }
    assert collect_as_dict(result_df, value="upper_bound") == upper_bounds
    estimates = collect_as_dict(result_df, value="est_support")
    assert 0 < abs(estimates.pop(("2", "3")) - 25_000) <= 0.05 * 50_000
    assert estimates == {("2",): 75_000, ("5", "97"): 310, ("2", "?"): 0}


def test_leave_last_out_holds_out_latest_new_item(spark):
    rows = [("u", "a", 1), ("u", "b", 2), ("u", "c", 3), ("u", "a", 4), ("v", "a", 5)]
    schema = "basket_id string, item string, n int"
    train_df, holdout_df = split_leave_last_out(
        make_df(spark, rows, schema), "n", more_than=2
    )
    assert collect_row_counts(holdout_df) == {("u", "c"): 1}
    assert collect_row_counts(train_df) == {("u", "a"): 1, ("u", "b"): 1, ("v", "a"): 1}
    hit_rates_df = compute_hit_rates(holdout_df, right=holdout_df, wrong=train_df)
    assert collect_as_dict(hit_rates_df, "method", "hit_rate") == {
        "right": 1.0,
        "wrong": 0.0,
    }


def test_reloaded_recommender_falls_back_to_popular_unseen_items(spark, tmp_path):
    items = [f"{i:02d}" for i in range(30)]
    baskets = {"nearly all": items[:28], "all": items, "one": items[1:2]}
    members_df = make_members_df(spark, baskets)
    Recommender.train(members_df).save(str(tmp_path))
    recommendations_df = Recommender.load(spark, str(tmp_path)).recommend(members_df, 3)
    assert sorted(
        collect_row_counts(
            recommendations_df, "basket_id", "position", "item"
        ).elements()
    ) == [
        ("nearly all", 1, "28"),
        ("nearly all", 2, "29"),
        ("one", 1, "00"),
        ("one", 2, "02"),
        ("one", 3, "03"),
    ]


def test_segments_separate_dissimilar_baskets_regardless_of_partitioning(spark):
    lists = [
        ["a", "b", "c"],
        ["c", "b", "a", "a"],
        ["a", "b"],
        ["x", "y", "z"],
        ["y", "z"],
    ]
    baskets_df = normalize_itemsets(make_records_df(spark, lists), "members")
    single_partition_df, multi_partition_df = (
        segments.assign_segments(
            segments.train_segments(baskets_df.repartition(n), 2), baskets_df
        )
        for n in (1, 5)
    )
    assert collect_row_counts(single_partition_df) == collect_row_counts(
        multi_partition_df
    )
    summary_df = segments.describe_segments(single_partition_df, 2)
    assert collect_as_dict(summary_df, "common_items", "n_baskets") == {
        ("a", "b"): 3,
        ("y", "z"): 2,
    }


@pytest.mark.parametrize(
    "lists", [[["a"], ["a"]], [["a", "b"], ["a", "b", "c"], ["a", "c"]]]
)
def test_segmentation_handles_fewer_distinct_baskets_than_segments(spark, lists):
    baskets_df = normalize_itemsets(make_records_df(spark, lists), "members")
    assignments_df = segments.assign_segments(
        segments.train_segments(baskets_df, 20), baskets_df
    )
    assert len(collect_row_counts(assignments_df, "segment")) == len(
        set(map(tuple, lists))
    )


@pytest.mark.parametrize("n_unrelated", [12, 100])
def test_tolerant_mining_recovers_planted_itemsets_despite_noise(spark, n_unrelated):
    rng = random.Random(0)
    noise_items = [f"o{n}" for n in range(3000)]
    baskets = {f"u{n}": rng.sample(noise_items, 12) for n in range(60)}
    expected = {}
    for prefix in "pq":
        planted_items = [f"{prefix}{n:02d}" for n in range(20)]
        for n, basket_id in enumerate(
            ["in both", *(f"{prefix} friend{n}" for n in range(5))]
        ):
            baskets.setdefault(basket_id, rng.sample(noise_items, n_unrelated))
            baskets[basket_id] += planted_items[: 2 * n] + planted_items[2 * n + 2 :]
        baskets[f"{prefix} hanger-on"] = planted_items[8:]
        expected["in both", tuple(planted_items), 20, 6, 0, 12, 0.9] = 1
    result_df = mine_tolerant_itemsets(
        make_members_df(spark, baskets), min_size=10, min_baskets=3
    )
    assert collect_row_counts(result_df) == expected


def test_tolerant_mining_groups_duplicate_baskets_without_pairwise_comparison(spark):
    planted_items = [f"p{n:02d}" for n in range(12)]
    baskets = {f"copy{n:04d}": planted_items for n in range(9000)} | {
        "nearly": planted_items[2:]
    }
    [row] = mine_tolerant_itemsets(
        make_members_df(spark, baskets), min_size=10, min_baskets=3
    ).collect()
    assert row[:6] == ("copy0000", planted_items, 12, 9001, 9000, 2)

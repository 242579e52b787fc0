from __future__ import annotations

import hashlib
from functools import partial

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit, when

from basketry import (
    apriori,
    compare_miners,
    fpgrowth_itemsets,
    frequent_itemsets,
    settings,
)
from basketry.operators import son
from basketry.operators.growth import (
    build_all_tails,
    encode_frequent,
    frequent_pairs,
    mine_encoded,
)
from basketry.operators.wide import generate_candidate_pairs
from tests.helpers import (
    SIX_USERS,
    brute_force_supports,
    make_edges_df,
    make_df,
    collect_as_dict,
    make_members_df,
    make_random_baskets,
    make_records_df,
    collect_row_counts,
)


def two_pass(members, min_support, n_chunks=3):
    return son.filter_frequent_candidates(
        son.son(son.with_chunk(members, n_chunks), min_support)
    )


parametrize_miners = pytest.mark.parametrize(
    "mine", [frequent_itemsets, apriori, two_pass, fpgrowth_itemsets]
)


@parametrize_miners
def test_miners_match_brute_force(spark, any_width, mine):
    baskets = make_random_baskets(3)
    assert collect_as_dict(
        mine(make_members_df(spark, baskets), 6)
    ) == brute_force_supports(baskets, 6)


@parametrize_miners
def test_multi_character_ids_are_not_split_and_min_support_is_inclusive(spark, mine):
    baskets = {str(n): ["1", "2"] if n < 7 else ["2"] for n in range(100)} | {
        "x": ["12", "12"]
    }
    expected = {("1",): 7, ("2",): 100, ("1", "2"): 7}
    assert collect_as_dict(mine(make_members_df(spark, baskets), 7)) == expected


@parametrize_miners
@pytest.mark.parametrize("baskets", [{}, SIX_USERS])
def test_no_frequent_itemsets_returns_empty_df_with_schema(spark, mine, baskets):
    result_df = mine(make_members_df(spark, baskets), 7)
    assert result_df.dtypes == [
        ("itemset", "array<string>"),
        ("k", "bigint"),
        ("support", "bigint"),
    ]
    assert result_df.isEmpty()


@parametrize_miners
def test_rejects_min_support_below_one(spark, mine):
    with pytest.raises(ValueError, match="at least 1"):
        mine(make_members_df(spark, SIX_USERS), 0)


@pytest.mark.parametrize("mine", [frequent_itemsets, apriori])
@pytest.mark.parametrize("max_size", [1, 2, 3])
def test_max_size_limits_itemsets_not_baskets(spark, mine, max_size):
    baskets = make_random_baskets(4)
    expected = {
        ids: n
        for ids, n in brute_force_supports(baskets, 2).items()
        if len(ids) <= max_size
    }
    assert (
        collect_as_dict(mine(make_members_df(spark, baskets), 2, max_size=max_size))
        == expected
    )


@pytest.mark.parametrize("max_size", [None, 3])
def test_splits_prefix_groups_exceeding_task_limit(spark, set_limit, max_size):
    set_limit(settings.TASK_CELLS, 12)
    baskets = make_random_baskets(5)
    supports = brute_force_supports(baskets, 4)
    expected = {
        ids: n for ids, n in supports.items() if not max_size or len(ids) <= max_size
    }
    assert (
        collect_as_dict(
            frequent_itemsets(make_members_df(spark, baskets), 4, max_size=max_size)
        )
        == expected
    )


def test_combined_large_data_strategies_match_brute_force(
    spark, set_limit, no_broadcasts
):
    set_limit(settings.TASK_CELLS, 25)
    set_limit(settings.PACKED_ITEMS, 4)
    baskets = make_random_baskets(6)
    assert collect_as_dict(
        frequent_itemsets(make_members_df(spark, baskets), 4)
    ) == brute_force_supports(baskets, 4)


def test_finds_itemsets_occurring_only_in_wide_baskets(spark, set_limit):
    set_limit(settings.PACKED_ITEMS, 3)
    baskets = {
        "1": "abcd",
        "2": "abcdef",
        "3": "abcdefghi",
        "4": "efghi",
        "5": "ghi",
        "6": "ae",
    }
    assert collect_as_dict(
        frequent_itemsets(make_members_df(spark, baskets), 3)
    ) == brute_force_supports(baskets, 3)


def test_skewed_basket_is_not_exploded_into_pairs(spark):
    n_items = 30_000
    items_df = spark.range(n_items).select(col("id").alias("item"))
    pair_id = floor(col("item") / 2)
    members_df = items_df.select(
        explode(array(lit(-1), pair_id, pair_id + n_items)), "item"
    )
    baskets = encode_frequent(members_df.toDF("basket_id", "item"), 3)
    assert build_all_tails(baskets)[1] == n_items // 2
    assert collect_row_counts(mine_encoded(baskets), "k", "support") == {
        (1, 3): n_items,
        (2, 3): n_items // 2,
    }


def test_duplicate_baskets_are_merged_before_pair_generation(spark):
    duplicate_basket = lit([f"c{i:02d}" for i in range(12)])
    unique_basket = array(col("id") % 300, 1000 + floor(col("id") / 300)).cast(
        "array<string>"
    )
    members_col = when(col("id") < 30_000, duplicate_basket).otherwise(unique_basket)
    records_df = (
        spark.range(90_000).select("id", members_col).toDF("basket_id", "members")
    )
    baskets = encode_frequent(records_df, 2)
    assert baskets.merged.n_pairs == 60_000 + 66
    counts_by_support = collect_row_counts(mine_encoded(baskets), "support")
    assert counts_by_support == {(30_000,): 2**12 - 1, (200,): 300, (300,): 200}


@pytest.mark.parametrize("mine", [frequent_itemsets, apriori])
def test_mines_groups_independently_with_per_group_support(spark, any_width, mine):
    groups = {3: make_random_baskets(7, 15), 5: make_random_baskets(8)}
    first_df, second_df = (
        make_members_df(spark, b).withColumn("group", lit(s)) for s, b in groups.items()
    )
    result_df = mine(first_df.union(second_df), col("group"), per=["group"])
    assert collect_row_counts(result_df, "group", "itemset", "support") == {
        (group, ids, n): 1
        for group, baskets in groups.items()
        for ids, n in brute_force_supports(baskets, group).items()
    }


@pytest.mark.parametrize("mine", [frequent_itemsets, two_pass, fpgrowth_itemsets])
def test_accepts_basket_arrays_with_nulls_and_duplicates(spark, any_width, mine):
    baskets = make_random_baskets(24)
    item_lists = [[*items, None, *items] for items in baskets.values()] + [
        [],
        None,
        [None],
    ]
    assert collect_as_dict(
        mine(make_records_df(spark, item_lists), 6)
    ) == brute_force_supports(baskets, 6)


def test_frequent_pairs_include_item_supports(spark, no_broadcasts):
    baskets = make_random_baskets(9)
    supports = brute_force_supports(baskets, 4)
    assert collect_row_counts(frequent_pairs(make_members_df(spark, baskets), 4)) == {
        (*ids, n, supports[ids[:1]], supports[ids[1:]]): 1
        for ids, n in supports.items()
        if len(ids) == 2
    }


def test_chunk_thresholds_are_not_inflated_by_rounding_error():
    assert son.Chunking({0: 11, 1: 22, 2: 52}, 85).thresholds == {0: 11, 1: 22, 2: 52}


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_son_candidates_depend_on_chunks_not_partitions(spark, n_partitions):
    baskets = make_random_baskets(10)
    chunks = [{}, {}]
    for key, items in baskets.items():
        chunks[int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 2][key] = items
    local_supports = [
        brute_force_supports(chunk, -(-len(chunk) * 8 // len(baskets)))
        for chunk in chunks
    ]
    global_supports = brute_force_supports(baskets)

    members_df = son.with_chunk(
        make_members_df(spark, baskets).repartition(n_partitions), 2
    )
    assert collect_row_counts(
        son.son(members_df, 8), "itemset", "n_chunks", "support", "frequent"
    ) == {
        (
            ids,
            sum(ids in supports for supports in local_supports),
            global_supports[ids],
            global_supports[ids] >= 8,
        ): 1
        for ids in local_supports[0] | local_supports[1]
    }
    chunking = son.compute_chunk_thresholds(members_df, 8)
    candidates_df = son.generate_son_candidates(members_df, chunking)
    assert collect_as_dict(candidates_df, value="k").keys() == {
        *local_supports[0],
        *local_supports[1],
    }


def test_son_on_business_baskets_and_active_users(spark):
    edges_df = make_edges_df(spark, SIX_USERS)
    expected = {("1",): 4, ("2",): 3} | dict.fromkeys(
        map(tuple, "3 5 13 15 35 135".split()), 3
    )
    assert (
        collect_as_dict(son.son_frequent_itemsets(edges_df, "business", 3, n_chunks=2))
        == expected
    )
    active_baskets = {user: items for user, items in SIX_USERS.items() if user != "6"}
    assert collect_as_dict(
        son.son_active_baskets(edges_df, 2, 3, n_chunks=2)
    ) == brute_force_supports(active_baskets, 3)


def test_son_second_pass_removes_false_positives_for_business_baskets(spark):
    business_baskets = make_random_baskets(10)
    edges_df = make_members_df(spark, business_baskets).toDF("business_id", "user_id")
    candidates_df = son.son(
        son.build_chunked_members(edges_df, "business", 0, 8, n_chunks=2), 8
    )
    assert not candidates_df.where("NOT frequent").isEmpty()
    assert collect_as_dict(
        son.filter_frequent_candidates(candidates_df)
    ) == brute_force_supports(business_baskets, 8)


def test_fpgrowth_handles_basket_with_thousands_of_frequent_items(spark):
    items = [f"{i:04d}" for i in range(4000)]
    pairs = [tuple(items[i : i + 2]) for i in range(0, len(items), 2)]
    members_df = make_members_df(
        spark, {"long": items} | {pair[0]: pair for pair in pairs}
    )
    assert collect_as_dict(fpgrowth_itemsets(members_df, 2)) == dict.fromkeys(
        [*zip(items), *pairs], 2
    )


def test_fpgrowth_splits_tree_exceeding_task_limit(spark, set_limit, no_broadcasts):
    set_limit(settings.TASK_CELLS, 200)
    set_limit(settings.PACKED_ITEMS, 4)
    baskets = make_random_baskets(6)
    result_df = fpgrowth_itemsets(make_members_df(spark, baskets), 4, num_partitions=3)
    assert collect_as_dict(result_df) == brute_force_supports(baskets, 4)


def test_fpgrowth_counts_null_ids_in_singletons_but_not_pairs(spark):
    rows = [(key, item) for key in (None, "", "u") for item in (None, "", "a")]
    result_df = fpgrowth_itemsets(
        make_df(spark, rows, "basket_id string, item string"), 2
    )
    assert collect_as_dict(result_df) == {(None,): 3, ("",): 3, ("a",): 3, ("", "a"): 2}


def test_pairs_are_aggregated_before_wide_basket_join(spark, set_limit, capsys):
    set_limit(settings.PACKED_ITEMS, 5)
    members_df = make_members_df(spark, {"wide": "abcdef", "1": "abc", "2": "def"})
    generate_candidate_pairs(encode_frequent(members_df, 2)).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Join") < plan.index("HashAggregate") < plan.index("Generate")


def test_compare_miners_matches_itemsets_regardless_of_order(spark):
    mine = partial(frequent_itemsets, min_support=1)
    left_df = mine(make_members_df(spark, {"x": ["1", "2"], "y": ["12"]}))
    right_df = mine(make_members_df(spark, {"x": ["1", "2"]}))
    assert collect_row_counts(compare_miners(left_df, right_df)) == {(4, 3, 3): 1}

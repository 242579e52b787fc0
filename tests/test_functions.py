from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from basketry.functions import itemsets, thresholds, times
from tests.helpers import ODD_IDS, make_df


def evaluate(spark, expression, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow()[0].to_pylist()


def test_canonical_itemset_sorts_by_code_point_and_drops_nulls_and_duplicates(spark):
    item_lists = [[*ODD_IDS, None, *ODD_IDS], [None], [], None]
    actual = evaluate(
        spark, itemsets.canonical_itemset("x"), item_lists, "array<string>"
    )
    assert actual == [sorted(ODD_IDS), [], [], None]


def test_format_itemset_omits_escapes_and_trailing_comma(spark):
    item_lists = [["a,b"], ["100", "it's"]]
    actual = evaluate(spark, itemsets.format_itemset("x"), item_lists, "array<string>")
    assert actual == ["('a,b')", "('100', 'it's')"]


@pytest.mark.parametrize("k", [1, 2, 3, 4])
def test_item_combinations(spark, k):
    item_lists = [list("abcde"), list("ab"), []]
    actual = evaluate(
        spark, itemsets.item_combinations("x", k), item_lists, "array<string>"
    )
    assert actual == [
        [list(subset) for subset in combinations(items, k)] for items in item_lists
    ]


def test_contains_all_matches_whole_ids(spark):
    is_subset = itemsets.contains_all(lit(["1", "2"]), "x")
    candidates = [[], ["1"], ["12"], ["1", "2"], ["1", "3"], ["0", "1"]]
    assert evaluate(spark, is_subset, candidates, "array<string>") == [
        True,
        True,
        False,
        True,
        False,
        False,
    ]


def test_fraction_thresholds_avoid_floating_point_error(spark):
    assert 0.07 * 100 > 7
    assert thresholds.min_support_from_fraction(100, 0.07) == 7
    assert thresholds.min_support_from_fraction(0, 0.07) == 1
    min_count = thresholds.min_count_for_fraction(col("x"), 0.07)
    assert evaluate(spark, min_count, [0, 100, 101], "bigint") == [0, 7, 8]
    meets_threshold = thresholds.meets_min_fraction(col("x"), lit(100), 0.07)
    assert evaluate(spark, meets_threshold, [6, 7], "bigint") == [False, True]


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        datetime(2023, 6, 30, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    actual = evaluate(spark, times.utc_date("x"), timestamps, "timestamp")
    assert actual == [date(2023, 6, 30), date(1969, 12, 31)]


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-1-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
    ]
    invalid += [
        "2025-01-01 00:00:60",
        "2025-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
        None,
    ]
    actual = evaluate(
        spark, times.parse_utc(col("x")), ["2024-02-29 18:05:00", *invalid], "string"
    )
    assert actual == [datetime(2024, 2, 29, 18, 5, tzinfo=UTC)] + [None] * len(invalid)

"""Tests for operator data volume. Long synthetic IDs make every extra copy measurable."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit, unix_seconds

from basketry import settings
from basketry.models.recommender import Recommender, split_leave_last_out
from basketry.operators.fpgrowth import fpgrowth_itemsets
from basketry.operators.identifying import find_identifying_itemsets
from basketry.operators.similarity import find_similar_baskets
from basketry.operators.tolerant import mine_tolerant_itemsets
from basketry.scaling import joins
from basketry.sources.tables import SCHEMAS
from basketry.streaming.supports import WatchlistAlerts
from tests.helpers import make_df, collect_as_dict, make_members_df, collect_row_counts

ID_BYTES = 2000


def make_long_id(seed):
    return random.Random(seed).randbytes(ID_BYTES // 2).hex()


@pytest.fixture
def shuffled_ids(spark, no_broadcasts, set_limit):
    """Provide a function that runs an action and returns ``(result, shuffle bytes / ID_BYTES)``."""
    set_limit(settings.ROWS_PER_KEY, settings.ROWS_PER_KEY.default)
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def record_shuffle_sizes(sizes):
        for local_dir in disk_manager.localDirsString():
            for file in Path(local_dir).rglob("shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    def measure_shuffle(action):
        initial_sizes = record_shuffle_sizes({})
        sizes = {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            # Poll during the action, since Spark deletes shuffle files it no longer needs.
            while wait([future], timeout=0.1).not_done:
                record_shuffle_sizes(sizes)
        n_bytes = sum(
            size
            for file, size in record_shuffle_sizes(sizes).items()
            if file not in initial_sizes
        )
        return future.result(), n_bytes / ID_BYTES

    return measure_shuffle


def test_tolerant_itemset_refinement_limits_id_shuffling(
    spark, shuffled_ids, set_limit
):
    set_limit(settings.PACKED_ITEMS, 8)
    set_limit(settings.ROWS_PER_KEY, 60)
    planted_items = [make_long_id(n) for n in range(20)]
    baskets = {
        make_long_id(f"u{n}"): planted_items[: 2 * n] + planted_items[2 * n + 2 :]
        for n in range(10)
    }
    members_df = make_members_df(spark, baskets)
    [row], n_ids = shuffled_ids(
        lambda: mine_tolerant_itemsets(members_df, 10, 3, n_refinements=1).collect()
    )
    assert row[:6] == (min(baskets), sorted(planted_items), 20, 10, 0, 20)
    assert n_ids < 1000


def test_similarity_join_limits_id_shuffling(spark, shuffled_ids):
    items = [make_long_id(n) for n in range(30)]
    members_df = make_members_df(
        spark, {make_long_id(f"u{n}"): items for n in range(40)}
    )
    actual, n_ids = shuffled_ids(
        lambda: collect_row_counts(find_similar_baskets(members_df, 0.5), "n_common")
    )
    assert actual == {(30,): 780}
    assert n_ids < 3000


def test_fpgrowth_does_not_shuffle_all_item_pairs(spark, shuffled_ids, set_limit):
    set_limit(settings.PACKED_ITEMS, 40)
    row_baskets = {f"r{r}": [f"{r}-{c}" for c in range(40)] for r in range(40)}
    column_baskets = {f"c{c}": [f"{r}-{c}" for r in range(40)] for c in range(40)}
    wide_basket = ["0-1", *(f"{n}-{n}" for n in range(40))]
    members_df = make_members_df(
        spark, row_baskets | column_baskets | {"long": wide_basket}
    )
    actual, n_ids = shuffled_ids(
        lambda: collect_row_counts(fpgrowth_itemsets(members_df, 2), "k")
    )
    assert actual == {(1,): 1600, (2,): 2}
    assert n_ids < 500


def make_review_stream(spark, base_dir, baskets):
    rows = [
        (0, basket_id, item, 5, 0, None)
        for basket_id, items in baskets.items()
        for item in items
    ]
    make_df(spark, rows, SCHEMAS["reviews"]).coalesce(1).write.parquet(
        f"{base_dir}/inbox"
    )
    return spark.readStream.schema(SCHEMAS["reviews"]).parquet(f"{base_dir}/inbox")


def test_large_alert_batch_does_not_broadcast_user_ids(
    spark, tmp_path, set_limit, monkeypatch
):
    set_limit(settings.BROADCAST_BYTES, 1 << 20)
    broadcast_columns = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.extend(df.columns) or original_broadcast(df),
    )
    watchlist_df = make_df(spark, [(["a", "b"],)], "itemset array<string>")
    stream_df = make_review_stream(
        spark, tmp_path, {make_long_id(n): "ab" for n in range(100)}
    )
    alerts_df = WatchlistAlerts(spark, f"{tmp_path}/job", watchlist_df, 15).catch_up(
        stream_df, 1
    )
    assert collect_as_dict(alerts_df) == {("a", "b"): 100}
    assert broadcast_columns and "basket_id" not in broadcast_columns


@pytest.fixture
def searched_keys(monkeypatch):
    """Record the join keys for which skew detection scans a file-backed DataFrame."""
    scanned_keys = []
    original_estimate = joins._estimated_loads

    def spy_on_estimate(facts, keys):
        if facts.inputFiles():
            scanned_keys.extend(keys)
        return original_estimate(facts, keys)

    monkeypatch.setattr(joins, "_estimated_loads", spy_on_estimate)
    return scanned_keys


def resume_watchlist_job(spark, base_dir, reviews):
    """Resume a job with ``(user, business, epoch_seconds)`` rows; return it and its alerts by itemset."""
    rows = [
        (0, *ids, 5, epoch_seconds and datetime.fromtimestamp(epoch_seconds, UTC), None)
        for *ids, epoch_seconds in reviews
    ]
    make_df(spark, rows, SCHEMAS["reviews"]).coalesce(1).write.parquet(
        f"{base_dir}/inbox", "append"
    )
    watchlist_df = make_df(
        spark, [(["a", "b"],), ([""],), (["c"],)], "itemset array<string>"
    )
    job = WatchlistAlerts(spark, f"{base_dir}/job", watchlist_df, 2)
    alerts_df = job.catch_up(
        spark.readStream.schema(SCHEMAS["reviews"]).parquet(f"{base_dir}/inbox"), 1
    )
    return job, collect_as_dict(
        alerts_df, value=array("support", unix_seconds("frequent_since"))
    )


def test_alerts_skip_skew_detection_until_user_can_be_hot_key(
    spark, tmp_path, no_broadcasts, set_limit, searched_keys
):
    set_limit(settings.ROWS_PER_KEY, 3)
    edge_cases = [
        (None, "a", 1),
        ("u", None, 1),
        ("v", "b", None),
        ("", "", 3),
        ("", "", 3),
        ("w", "", 4),
    ]
    _, alerts = resume_watchlist_job(
        spark, tmp_path, [("u", "a", 5), ("u", "b", 9), ("v", "a", 6), *edge_cases]
    )
    assert alerts == {("",): (2, 4)}
    _, alerts = resume_watchlist_job(spark, tmp_path, [("u", "b", 2), ("v", "b", 7)])
    assert alerts == {("",): (2, 4), ("a", "b"): (2, 7)}
    assert searched_keys == []
    _, alerts = resume_watchlist_job(spark, tmp_path, [("u", "", 1), ("u", "c", 1)])
    assert alerts == {("",): (3, 3), ("a", "b"): (2, 7)}
    assert searched_keys == ["basket_id"]


def test_small_batch_upserts_only_affected_alerts(spark, tmp_path):
    assert resume_watchlist_job(spark, tmp_path, [(None, "c", 1)])[1] == {}
    resume_watchlist_job(
        spark,
        tmp_path,
        [(make_long_id(n), item, 5) for n in range(50) for item in ("", "c")],
    )
    job, alerts = resume_watchlist_job(spark, tmp_path, [("u", "c", 1), ("v", "c", 2)])
    assert alerts == {("",): (50, 5), ("c",): (52, 2)}
    assert collect_as_dict(job.alerts.upserted(job.alerts.log.latest("batch_id"))) == {
        ("c",): 52
    }


def test_identifying_itemset_search_limits_id_shuffling(spark, shuffled_ids):
    baskets = {}
    for n in range(30):
        for missing_item in ("", "p", "q", "r"):
            baskets[make_long_id(f"{n}{missing_item}")] = [
                f"{item}{n}" for item in "pqrs" if item != missing_item
            ]
    members_df = make_members_df(spark, baskets)
    actual, n_ids = shuffled_ids(
        lambda: collect_row_counts(find_identifying_itemsets(members_df), "min_k")
    )
    assert actual == {(3,): 30, (None,): 90}
    assert n_ids < 1500


def test_leave_last_out_split_shuffles_rows_once(spark, shuffled_ids):
    members_df = make_members_df(
        spark,
        {str(n): [make_long_id(f"{n}{item}") for item in "abc"] for n in range(100)},
    )
    splits, n_ids = shuffled_ids(
        lambda: split_leave_last_out(members_df.withColumn("n", lit(0)), "n", 2)
    )
    assert [df.count() for df in splits] == [200, 100]
    assert n_ids < 350


@pytest.mark.parametrize("rows_per_key", [8, 1000])
def test_recommendations_are_unaffected_by_skew_and_list_truncation(
    spark, set_limit, rows_per_key
):
    set_limit(settings.ROWS_PER_KEY, rows_per_key)
    set_limit(settings.PACKED_ITEMS, 1)
    affinities = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 0.5), ("b", "a", 0.5)]
    model = Recommender(
        make_df(spark, affinities, "item string, suggestion string, affinity double"),
        make_df(spark, zip("abcdef", range(1, 7)), "item string, rank bigint"),
    )
    result_df = model.recommend(make_members_df(spark, {"u": "abd", "v": "f"}), 2)
    expected = [
        ("u", 1, "c", 0.5),
        ("u", 2, "e", -5),
        ("v", 1, "a", -1),
        ("v", 2, "b", -2),
    ]
    assert sorted(collect_row_counts(result_df).elements()) == expected

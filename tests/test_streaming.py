"""Tests for streaming jobs with out-of-order input, restarts and micro-batch replay."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import combinations

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from basketry import settings
from basketry.functions.itemsets import itemset_size
from basketry.operators.itemsets import normalize_itemsets, flatten_itemsets
from basketry.plans import streams_sql
from basketry.sources import files
from basketry.sources.stored import InputChangedError
from basketry.sources.tables import SCHEMAS
from basketry.streaming.baskets import ActiveBaskets, TripBaskets
from basketry.streaming.edges import StateEdges
from basketry.streaming.itemsets import HeavyPairs, QuarterlyItemsets
from basketry.streaming.supports import MonthlySupport, WatchlistAlerts
from tests.helpers import (
    brute_force_supports,
    assert_same_rows,
    make_df,
    collect_as_dict,
    only_readable,
    flatten_baskets,
    make_random_baskets,
    collect_row_counts,
)

START = datetime(2023, 3, 28, tzinfo=UTC)


class FileStreamSource:
    """A streaming source backed by a directory that receives one Parquet file per batch."""

    def __init__(self, spark, folder, table_name):
        self.spark = spark
        self.folder = str(folder / "inbox")
        self.ddl = SCHEMAS[table_name]

    def deliver(self, rows):
        make_df(self.spark, rows, self.ddl).coalesce(1).write.mode("append").parquet(
            self.folder
        )
        reader = self.spark.readStream.schema(self.ddl).option("maxFilesPerTrigger", 1)
        return reader.parquet(self.folder)


@pytest.fixture(scope="module")
def reviews():
    """Return out-of-order reviews with repeat visits, duplicates, nulls and exact one-day gaps."""
    rng = random.Random(0)
    pairs = sorted(flatten_baskets(make_random_baskets(23, 120)))
    pairs += [*rng.sample(pairs, 100), (None, "7"), ("u1", None)]
    timestamps = [None, *(START + timedelta(hours=12 * step) for step in range(16))]
    timestamps.append(START + timedelta(days=1, microseconds=1))
    rows = [
        (review_id, *pair, 5, rng.choice(timestamps), None)
        for review_id, pair in enumerate(pairs)
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


@pytest.fixture
def expected(spark, reviews):
    """Return a function that runs reference SQL in DuckDB over all reviews and any extra tables."""

    def run_reference_query(sql, **tables):
        connection = duckdb.connect()
        for name, df in {
            "reviews": make_df(spark, reviews, SCHEMAS["reviews"]),
            **tables,
        }.items():
            connection.register(name, df.toArrow())
        result = connection.sql(sql).to_arrow_table()
        assert result.num_rows
        return result

    return run_reference_query


@pytest.fixture
def run_with_failure(spark, tmp_path, monkeypatch):
    """Return a three-batch job runner that fails the second batch right after ``table`` commits."""

    def run(job, table, source_name, batches):
        original_publish = files.publish_small_file

        def publish_and_fail(session, location, text):
            original_publish(session, location, text)
            if location.startswith(table.log.path):
                raise InterruptedError

        source = FileStreamSource(spark, tmp_path, source_name)
        job.catch_up(source.deliver(batches[0]))
        with monkeypatch.context() as patch:
            patch.setattr(files, "publish_small_file", publish_and_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up(source.deliver(batches[1]))
        return job.catch_up(source.deliver(batches[2]))

    return run


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_state_edges(spark, tmp_path, reviews, expected, set_limit, broadcast_bytes):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)
    listings = [("7", "NV"), ("7", "NV"), ("", "NV"), ("007", "nv")]
    businesses_df = make_df(spark, listings, "business_id string, state string")
    source = FileStreamSource(spark, tmp_path, "reviews")
    for batch in split_into_thirds(reviews):
        job = StateEdges(spark, f"{tmp_path}/job", businesses_df, "NV")
        result_df = job.catch_up(source.deliver(batch))
    assert_same_rows(
        result_df,
        expected(streams_sql.DEDUPLICATED_STATE_EDGES, businesses=businesses_df),
    )


def test_active_baskets(spark, tmp_path, reviews, expected, run_with_failure):
    job = ActiveBaskets(spark, f"{tmp_path}/job", 5)
    result_df = run_with_failure(job, job.table, "reviews", split_into_thirds(reviews))
    result_df = flatten_itemsets(
        result_df.withColumn("n_items", itemset_size("basket")), "basket"
    )
    assert_same_rows(result_df, expected(streams_sql.ACTIVE_BASKETS))


def test_restart_with_changed_parameters_raises(spark, tmp_path, reviews):
    stream_df = FileStreamSource(spark, tmp_path, "reviews").deliver(reviews)
    ActiveBaskets(spark, f"{tmp_path}/job", 5).catch_up(stream_df)
    with pytest.raises(InputChangedError):
        ActiveBaskets(spark, f"{tmp_path}/job", 2).catch_up(stream_df)


def test_monthly_support(spark, tmp_path, reviews, expected, run_with_failure):
    job = MonthlySupport(spark, f"{tmp_path}/job")
    result_df = run_with_failure(job, job.table, "reviews", split_into_thirds(reviews))
    assert_same_rows(result_df, expected(streams_sql.MONTHLY_SUPPORTS))


def test_trip_sessions_extend_and_merge_across_batches(
    spark, tmp_path, reviews, expected, run_with_failure
):
    job = TripBaskets(spark, f"{tmp_path}/job", 24)
    result_df = run_with_failure(job, job.table, "reviews", split_into_thirds(reviews))
    assert_same_rows(flatten_itemsets(result_df, "basket"), expected(streams_sql.TRIPS))


def test_watchlist_alerts(spark, tmp_path, reviews, expected, run_with_failure):
    itemsets = [
        [""],
        ["7", "", None],
        ["", "7"],
        ["7", "007", ""],
        ["𝔞"],
        ["7", "unknown"],
        [],
        None,
    ]
    watchlist_df = make_df(
        spark, [(0, None, ids) for ids in itemsets], SCHEMAS["watch_itemsets"]
    )
    job = WatchlistAlerts(
        spark, f"{tmp_path}/job", normalize_itemsets(watchlist_df, "members"), 15
    )
    result_df = flatten_itemsets(
        run_with_failure(job, job.completions, "reviews", split_into_thirds(reviews))
    )
    assert_same_rows(
        result_df, expected(streams_sql.WATCHLIST_ALERTS, watch_itemsets=watchlist_df)
    )


def test_quarterly_itemset_is_removed_when_no_longer_frequent(
    spark, tmp_path, run_with_failure
):
    q2_start = datetime(2023, 4, 1, tzinfo=UTC)
    q1_end = q2_start - timedelta(microseconds=1)
    baskets = (
        [(q1_end, ["a", "b"])] * 2
        + [(q2_start, ["c", None, "c"])] * 2
        + [(None, ["a"])]
    )
    baskets += [(q1_end, ["a"]), (q1_end, None), (q1_end, [])]
    rows = [(basket_id, *basket) for basket_id, basket in enumerate(baskets)]
    job = QuarterlyItemsets(spark, f"{tmp_path}/job", min_support=2, min_share=0.5)
    result_df = run_with_failure(
        job, job.baskets, "basket_records", [rows[:5], rows[5:7], rows[7:]]
    )
    assert collect_row_counts(result_df) == {
        (date(2023, 1, 1), ("a",), 1, 3, 5): 1,
        (date(2023, 4, 1), ("c",), 1, 2, 2): 1,
    }


def test_quarter_is_recomputed_only_when_new_itemset_may_be_frequent(spark, tmp_path):
    def process_and_verify_batch(new_baskets):
        rows = [
            (len(all_baskets) + n, START, list(items))
            for n, items in enumerate(new_baskets)
        ]
        all_baskets.extend(new_baskets)
        result_df = job.catch_up(source.deliver(rows))
        assert collect_as_dict(result_df) == brute_force_supports(
            dict(enumerate(all_baskets)), len(all_baskets) / 5
        )
        assert collect_row_counts(result_df, "n_baskets").keys() == {
            (len(all_baskets),)
        }

    job = QuarterlyItemsets(spark, f"{tmp_path}/job", min_support=3, min_share=0.2)
    source = FileStreamSource(spark, tmp_path, "basket_records")
    all_baskets = []
    process_and_verify_batch(["ab"] * 20 + ["cd"] * 19 + ["xy"] * 14 + ["e"] * 47)
    with only_readable(job.baskets.log.path, "basket_id", None):
        process_and_verify_batch(["cd", "cd"])
    process_and_verify_batch(["xy"] * 9)


def assert_heavy_pairs(result_df, exact_supports, min_support, slack):
    estimates = {
        (row.item_a, row.item_b): row.est_support for row in result_df.collect()
    }
    assert estimates.keys() >= {
        pair for pair, support in exact_supports.items() if support >= min_support
    }
    for pair, estimate in estimates.items():
        assert (
            max(min_support, exact_supports[pair]) - slack
            <= estimate
            <= exact_supports[pair]
        )


def test_heavy_pairs_detects_initially_infrequent_pair(
    spark, tmp_path, run_with_failure
):
    batches = []
    for batch_id, (n_late, n_early) in enumerate([(9, 150), (10, 0), (281, 0)]):
        baskets = (
            [["x", "y"]] * n_late + [["a", "b"]] * n_early + [["c", "d", "e"]] * 100
        )
        baskets += [
            [f"rare{batch_id}", f"rare{batch_id}-{n}"]
            for n in range(1000 - len(baskets))
        ]
        batches.append(
            [(1000 * batch_id + n, None, items) for n, items in enumerate(baskets)]
        )
    job = HeavyPairs(spark, f"{tmp_path}/job", min_share=0.1, error=0.02)
    result_df = run_with_failure(job, job.summary, "basket_records", batches)
    exact_supports = Counter(
        pair for rows in batches for row in rows for pair in combinations(row[2], 2)
    )
    assert_heavy_pairs(result_df, exact_supports, min_support=300, slack=60)
    assert job.summary.read().count() == 5

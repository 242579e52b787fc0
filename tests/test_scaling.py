from __future__ import annotations

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, desc, sha2, spark_partition_id, when

from basketry import settings
from basketry.scaling import checkpoints
from basketry.scaling.checkpoints import (
    materialize_with_size,
    materialize_with_subset_size,
    new_output_path,
    get_checkpoint_dir,
)
from basketry.scaling.concurrency import run_concurrently
from basketry.scaling.joins import lookup_join
from basketry.scaling.ranking import top_n_per_group, add_global_row_number
from tests.helpers import make_df, collect_as_dict, collect_row_counts


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def make_fake_cluster_session(checkpoint_dir):
    """Return a SparkSession stub with a YARN master and the given checkpoint directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    conf = SimpleNamespace(get=lambda key, default: checkpoint_dir)
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 40)
    return spark.range(3000).select("id", key.alias("key"))


def test_uses_configured_cluster_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_fake_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session(None))


def test_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_output_path(spark, "x")
    second_path = new_output_path(spark, "x")
    assert first_path != second_path
    assert second_path.startswith(get_checkpoint_dir(spark))


def test_single_oversized_value_prevents_broadcast(spark, set_limit):
    set_limit(settings.BROADCAST_BYTES, 10_000)
    assert materialize_with_size(
        make_df(spark, [(["x"],), (None,)], "ids array<string>")
    ).fits_broadcast
    assert not materialize_with_size(
        make_df(spark, [(["x" * 20_000],)], "ids array<string>")
    ).fits_broadcast


def test_materialize_measures_subset_and_retains_all_rows(spark):
    full_df, subset, _ = materialize_with_subset_size(spark.range(10), col("id") < 3)
    assert (full_df.count(), subset.n_rows, subset.rows.count()) == (10, 3, 3)


def test_recomputes_metrics_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "_REPORT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    assert materialize_with_size(spark.range(7)).n_rows == 7


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcasts, skewed, how):
    rows = [(0, "a"), (0, "b"), (7, "c"), (99, "d"), (None, "e")]
    lookup_df = make_df(spark, rows, "key long, value string")
    assert collect_row_counts(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_row_counts(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("n_facts", [None, "count"])
def test_lookup_join_salts_hot_key(spark, set_limit, skewed, capsys, n_facts):
    set_limit(settings.BROADCAST_BYTES, 0)
    set_limit(settings.ROWS_PER_KEY, 100)
    joined_df = lookup_join(
        skewed, skewed.groupBy("key").count(), "key", n_facts=n_facts
    )
    assert "_salt" in get_query_plan(joined_df, capsys)
    assert joined_df.count() == skewed.dropna().count()


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    text_df = spark.range(60_000).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    numbered_df = add_global_row_number(text_df, "text")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    by_position = collect_as_dict(numbered_df, "position", "text")
    assert [by_position[i + 1] for i in range(60_000)] == sorted(by_position.values())


def test_group_limit_is_applied_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, "key", [desc("id")], 2)
    assert "Partial" in get_query_plan(top_df, capsys)
    assert collect_as_dict(top_df.where("key = 0"), "position", "id") == {
        1: 2997,
        2: 2994,
    }


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

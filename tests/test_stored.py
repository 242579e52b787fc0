from __future__ import annotations

from pathlib import Path

import pytest

from basketry import settings
from basketry.sources import stored
from tests.helpers import make_df, collect_as_dict, only_readable, collect_row_counts

SCHEMA = "key string, value int"


@pytest.fixture
def keyed(spark, tmp_path):
    return stored.KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def collect_key_values(df):
    return collect_as_dict(df, "key", "value")


def test_upserts_and_deletes_apply_in_order(spark, keyed):
    assert collect_key_values(keyed.read()) == {}
    keyed.replace(make_df(spark, [("a", 1), ("b", 1), ("c", 1)], SCHEMA))
    snapshot_df = keyed.read()
    delete_keys_df = make_df(spark, [("b",), ("c",)], "key string")
    commit = keyed.upsert(
        make_df(spark, [("a", None), ("d", 2)], SCHEMA), delete=delete_keys_df
    )
    keyed.upsert(make_df(spark, [("b", 3), ("d", 3)], SCHEMA))
    assert collect_key_values(keyed.read()) == {"a": None, "b": 3, "d": 3}
    assert collect_key_values(keyed.upserted(commit)) == {"a": None, "d": 2}
    assert collect_key_values(keyed.read(matching=delete_keys_df)) == {"b": 3}
    assert collect_key_values(snapshot_df) == {"a": 1, "b": 1, "c": 1}


def test_uncommitted_write_is_not_visible(spark, keyed):
    def write_then_fail(path):
        make_df(spark, [("a", 9)], SCHEMA).write.parquet(path)
        raise InterruptedError

    keyed.replace(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(InterruptedError):
        keyed.log.commit(write_then_fail, full=True)
    assert collect_key_values(keyed.read()) == {"a": 1}
    assert len(keyed.unused_folders()) == 1


def test_compaction_merges_commits_without_deleting_files(spark, keyed, set_limit):
    set_limit(settings.TABLE_BUCKETS, 1)
    keyed.max_partial_commits = 2
    for step in range(5):
        keyed.upsert(
            make_df(spark, [("last", step), (str(step), 0)], SCHEMA), step=step
        )
    assert collect_key_values(keyed.read()) == {"last": 4} | dict.fromkeys("01234", 0)
    assert keyed.log.latest("step")["step"] == 4
    assert [Path(folder).is_dir() for folder in keyed.unused_folders()] == [True] * 3


def test_lookups_and_compaction_prune_unaffected_buckets(
    spark, keyed, set_limit, tmp_path
):
    set_limit(settings.TABLE_BUCKETS, 6)
    initial_values = {str(i): 0 for i in range(60)}
    keyed.replace(make_df(spark, initial_values.items(), SCHEMA))
    set_limit(settings.TABLE_BUCKETS, 2)
    keyed.max_partial_commits = 1
    with only_readable(tmp_path, "key", "7"):
        for _ in range(3):
            keyed.increment(make_df(spark, [("7", 1)], SCHEMA))
    assert len(keyed.log.latest("replaces")["replaces"]) == 1
    reopened = stored.KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_key_values(reopened.read()) == initial_values | {"7": 3}


def test_overwrites_and_reads_only_selected_partitions(spark, tmp_path):
    schema = "state string, value int"
    table = stored.PartitionedTable(spark, str(tmp_path), schema, "state")
    other_rows = [
        (state, 1) for state in ("nv", "NV ", "007", "a/b=%", "é", "", "long" * 99)
    ]
    table.replace(make_df(spark, [("NV", 1), ("AZ", 1), *other_rows], schema))
    table.replace_partitions(make_df(spark, [("NV", 2)], schema), ["NV", "AZ"])
    table.append(make_df(spark, [("NV", 3)], schema))
    assert collect_row_counts(table.read()) == dict.fromkeys(
        [("NV", 2), ("NV", 3), *other_rows], 1
    )
    assert collect_row_counts(table.read(["nv", "é"])) == {("nv", 1): 1, ("é", 1): 1}

    for part_file in tmp_path.glob("*/state_key=*/*.parquet"):
        if part_file.parent.name != "state_key=NV":
            part_file.write_text("made unreadable for the test")
    assert collect_row_counts(table.read(["NV"])) == {("NV", 2): 1, ("NV", 3): 1}


def test_stage_output_is_reused_only_for_same_inputs(spark, tmp_path):
    log = stored.CommitLog(spark, str(tmp_path))
    written_paths = []
    output_paths = [
        log.once("stage", {"support": support}, written_paths.append)
        for support in (1, 2, 1)
    ]
    assert output_paths == [written_paths[0], written_paths[1], written_paths[0]]

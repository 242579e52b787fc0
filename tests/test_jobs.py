"""Tests for the batch jobs and the CLI. All records and malformed lines are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketry import cli, frequent_itemsets
from basketry.jobs import chain, maintenance
from basketry.jobs.levels import mine_by_level
from basketry.jobs.mining import report_itemsets
from basketry.operators import encoding
from basketry.plans import reports
from basketry.plans.catalog import write_query
from basketry.sources import files
from basketry.sources.edge_csv import read_exported_edges
from basketry.sources.stored import InputChangedError
from tests.helpers import (
    SIX_USERS,
    brute_force_supports,
    make_edges_df,
    read_part_files,
    make_df,
    make_lines_df,
    collect_as_dict,
    make_members_df,
    flatten_baskets,
    collect_row_counts,
    write_file,
)

DIRECTORY_SCHEMA = "business_id string, state string"

EXPECTED_REPORT = """\
Candidates:
('100'),('101'),('102'),('98'),('99')

('100', '101'),('100', '98'),('101', '98')

('100', '101', '98')

Frequent Itemsets:
('100'),('101'),('98'),('99')

('100', '101'),('100', '98'),('101', '98')

('100', '101', '98')"""


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def edge_file(tmp_path):
    lines = map(",".join, flatten_baskets(SIX_USERS))
    return write_file(tmp_path / "edges.csv", "user_id,business_id", *lines)


@pytest.fixture
def raw_files(tmp_path):
    """Write business and review JSON files for SIX_USERS, with newline-terminated user IDs."""
    listings = [(item, "NV") for item in ("98", "99", "100", "101", "102")] + [
        ("7", "AZ")
    ]
    businesses = (
        json.dumps({"business_id": item, "state": state}) for item, state in listings
    )
    edges = [*flatten_baskets(SIX_USERS), ("6", "7")]
    reviews = (
        json.dumps({"user_id": f"{user}\n", "business_id": item})
        for user, item in edges
    )
    return (
        write_file(tmp_path / "business.json", *businesses),
        write_file(tmp_path / "reviews" / "0.json", *reviews, "", '{"user_id": "cut'),
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes a given version's commit fail once, after the data write."""
    original_publish = files.publish_small_file

    def inject_failure(version):
        def failing_publish(spark, location, text):
            if location.endswith(f"{version:010d}.json"):
                monkeypatch.setattr(files, "publish_small_file", original_publish)
                raise InterruptedError
            original_publish(spark, location, text)

        monkeypatch.setattr(files, "publish_small_file", failing_publish)

    return inject_failure


def list_folders(path, prefix):
    return sorted(folder.name for folder in path.glob(f"{prefix}*"))


def test_prepare_writes_pairs_and_quarantines_malformed_lines(
    spark, run, raw_files, tmp_path
):
    run("prepare", *raw_files, "AZ", tmp_path / "pairs")
    pairs_df = read_exported_edges(spark, f"{tmp_path}/pairs")
    assert collect_row_counts(pairs_df, "user_id", "business_id") == {("6\n", "7"): 1}
    [rejected] = spark.read.parquet(f"{tmp_path}/pairs-quarantine").collect()
    assert (Path(rejected.file_path).name, rejected.line) == (
        "0.json",
        '{"user_id": "cut',
    )


def test_prepare_strict_mode_fails_before_writing(run, raw_files, tmp_path):
    with pytest.raises(SystemExit, match="1 lines .* are not JSON objects"):
        run("prepare", *raw_files, "NV", tmp_path / "pairs", "--strict")
    assert list_folders(tmp_path, "pairs") == []


def test_mine_writes_report_and_does_not_overwrite(run, edge_file, tmp_path):
    run("mine", 1, 3, edge_file, tmp_path / "report", "--chunks", 2)
    with pytest.raises(SystemExit, match="exists already"):
        run("mine", 2, 3, edge_file, tmp_path / "report")
    assert read_part_files(tmp_path / "report") == EXPECTED_REPORT


@pytest.mark.parametrize(("case", "support"), [(3, 1), (1, 0)])
def test_rejects_invalid_case_or_support(spark, run, case, support):
    with pytest.raises(SystemExit):
        run("mine", case, support, "in", "out")
    with pytest.raises(ValueError, match="must be"):
        report_itemsets(spark, case, support, "in", "out")


def test_mine_active_saves_itemsets_for_comparison(run, edge_file, tmp_path):
    run("mine-active", 2, 4, edge_file, tmp_path / "report")
    saved_path = tmp_path / "report-saved"
    assert read_part_files(saved_path / "text") == "'100'\n'101'\n'98'\n'100', '101'\n"
    run("compare", 2, 4, edge_file, saved_path, tmp_path / "same")
    assert read_part_files(tmp_path / "same") == "Task2,4\nTask3,4\nIntersection,4\n"

    manual_export = write_file(tmp_path / "by-hand.txt", "'1'", "'101', '100'")
    run("compare", 2, 4, edge_file, manual_export, tmp_path / "other", "--exported")
    assert read_part_files(tmp_path / "other") == "Task2,2\nTask3,4\nIntersection,1\n"


def test_cli_runs_mine_levels_load_and_query(spark, run, edge_file, tmp_path):
    run("mine-levels", 1, 4, edge_file, tmp_path / "levels")
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/levels/size*")
    ) == brute_force_supports(SIX_USERS, 4)
    with pytest.raises(SystemExit, match="was made from"):
        run("mine-levels", 2, 4, edge_file, tmp_path / "levels")

    write_file(tmp_path / "inbox" / "a.csv", "user_id,business_id", '"1', '",x')
    run("load", tmp_path / "inbox", tmp_path / "counts", "--exported")
    counts = maintenance.EdgeCounts(spark, f"{tmp_path}/counts")
    assert collect_row_counts(counts.read()) == {("1\n", "x", 1, 1): 1}

    make_edges_df(spark, {"u": "bab"}).write.parquet(f"{tmp_path}/reviews.parquet")
    run("query", "user_baskets", tmp_path, tmp_path / "result")
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/result")) == {
        ("u", 3, 2, "a|b", False): 1
    }


def test_chain_resumes_only_with_unchanged_inputs(
    spark, raw_files, tmp_path, stop_at_commit
):
    def count_stage_outputs():
        return [
            len(list_folders(tmp_path / "out", stage))
            for stage in ("preparation", "mining", "comparison")
        ]

    def run_with_support(support):
        return chain.run_chain(spark, *raw_files, "NV", 2, support, f"{tmp_path}/out")

    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        run_with_support(3)
    outputs = run_with_support(3)
    active_baskets = {user: items for user, items in SIX_USERS.items() if user != "6"}
    assert collect_as_dict(
        spark.read.parquet(f"{outputs.saved}/parquet")
    ) == brute_force_supports(active_baskets, 3)
    assert read_part_files(outputs.comparison) == "Task2,7\nTask3,7\nIntersection,7\n"
    assert run_with_support(3) == outputs
    assert count_stage_outputs() == [1, 2, 1]

    assert run_with_support(9).pairs == outputs.pairs
    assert count_stage_outputs() == [1, 3, 2]
    write_file(tmp_path / "reviews" / "0.json", "{}")
    assert run_with_support(9).pairs != outputs.pairs
    assert count_stage_outputs() == [2, 4, 3]


def test_level_mining_resumes_after_interruption(spark, tmp_path, stop_at_commit):
    members_df = make_members_df(spark, SIX_USERS)
    assert mine_by_level(members_df, 3, str(tmp_path), stop_after=1).count() == 4
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        mine_by_level(members_df, 3, str(tmp_path))
    for equivalent_df in (members_df, members_df.repartition(3)):
        assert collect_as_dict(
            mine_by_level(equivalent_df, 3, str(tmp_path))
        ) == brute_force_supports(SIX_USERS, 3)
    assert [name[4] for name in list_folders(tmp_path, "size")] == [
        "1",
        "2",
        "3",
        "3",
        "4",
    ]

    for input_df, support in ((members_df, 4), (members_df.where("item <> '99'"), 3)):
        with pytest.raises(InputChangedError):
            mine_by_level(input_df, support, str(tmp_path))


def test_each_file_is_loaded_exactly_once(spark, tmp_path, stop_at_commit):
    input_dir = tmp_path / "in box"
    table = maintenance.EdgeCounts(spark, f"{tmp_path}/counts")
    write_file(input_dir / "a.csv", "u,b", "1,x", "1,x", "2,x")
    assert table.load(str(input_dir)) == ["a.csv"]

    write_file(input_dir / "b.csv", "u,b", "1,x", "3,y")
    for part in ("0", "1"):
        write_file(input_dir / "c" / part, "u,b", "1,x")
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        table.load(str(input_dir))
    assert table.load(str(input_dir)) == ["b.csv", "c"]
    assert table.load(str(input_dir), ["a.csv"]) == []
    assert collect_row_counts(table.read()) == {
        ("1", "x", 5, 3): 1,
        ("2", "x", 1, 1): 1,
        ("3", "y", 1, 1): 1,
    }


def test_review_upsert_keeps_latest_change_and_is_idempotent(spark, tmp_path):
    store = maintenance.ReviewStore(spark, f"{tmp_path}/reviews")
    archive_rows = [(1, "u", "b", 5), (1, "u", "b", 5), (2, "u", None, None)]
    schema = "review_id long, user_id string, business_id string, stars int"
    store.store_archive(make_df(spark, archive_rows, schema))
    changes = [
        '{"review_id": 1, "stars": 1}',
        '{"review_id": 1, "user_id": 7, "stars": "five"}',
    ]
    changes += [
        '{"review_id": 2, "user_id": "u"}',
        '{"review_id": 3}',
        '{"review_id": "4"}',
        "?",
    ]
    changes_df = make_lines_df(spark, changes)

    applied_df = store.apply_delivery(changes_df, f"{tmp_path}/rejected")
    assert collect_as_dict(applied_df, "review_id", "action") == {
        1: "updated",
        3: "inserted",
    }
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/rejected"), "line_id"
    ) == {(4,): 1, (5,): 1}
    assert store.apply_delivery(changes_df, f"{tmp_path}/rejected-again").isEmpty()
    expected = [(1, "7", None, None), (2, "u", None, None), (3, None, None, None)]
    assert collect_row_counts(store.read()) == dict.fromkeys(expected, 1)


def test_incremental_refresh_matches_rebuild_after_business_changes(spark, tmp_path):
    reviews_df = make_edges_df(
        spark, {"u": ["gone", "new", "new", "twice", "same"], None: ["new"]}
    )
    old_df = make_df(
        spark,
        [("gone", "NV"), ("new", "nv"), ("twice", "NV"), ("same", "NV")],
        DIRECTORY_SCHEMA,
    )
    new_df = make_df(
        spark,
        [("new", "NV"), ("twice", "NV"), ("twice", "NV"), ("same", "NV")],
        DIRECTORY_SCHEMA,
    )
    refreshed, rebuilt = (
        maintenance.StatePairs(spark, f"{tmp_path}/{n}", "NV") for n in "ab"
    )
    refreshed.rebuild(reviews_df, old_df)
    rebuilt.rebuild(reviews_df, new_df)
    for _ in range(2):
        actions = collect_as_dict(
            refreshed.refresh(reviews_df, old_df, new_df), "business_id", "action"
        )
        assert actions == {"gone": "delete", "new": "insert", "twice": "update"}
        assert collect_row_counts(refreshed.read()) == collect_row_counts(
            rebuilt.read()
        )


def test_rebuild_overwrites_only_selected_state_partition(spark, tmp_path):
    table = maintenance.EdgesByState(spark, str(tmp_path))
    businesses_df = make_df(
        spark, [("a", "NV"), ("b", "AZ"), ("c", ""), ("d", None)], DIRECTORY_SCHEMA
    )
    table.rebuild(make_edges_df(spark, {"old": "abcd"}), businesses_df)
    table.rebuild(make_edges_df(spark, {"new": "aabcd"}), businesses_df, ["NV"])
    assert collect_row_counts(table.read()) == {
        ("new", "a", "NV"): 2,
        ("old", "b", "AZ"): 1,
    }


def test_itemset_table_refresh_applies_inserts_updates_and_deletes(spark, tmp_path):
    table = maintenance.ItemsetTable(spark, str(tmp_path))
    table.replace(frequent_itemsets(make_members_df(spark, {"1": "ab", "2": "ab"}), 2))
    new_baskets = {"1": "ac", "2": "ac", "3": "ab", "4": "b"}
    itemsets_df = frequent_itemsets(make_members_df(spark, new_baskets), 2)
    assert collect_as_dict(table.refresh(itemsets_df), value="action") == {
        ("a",): "update",
        ("b",): "keep",
        ("c",): "insert",
        ("a", "b"): "delete",
        ("a", "c"): "insert",
    }
    assert collect_row_counts(table.refresh(itemsets_df), "action") == {("keep",): 4}
    assert collect_as_dict(table.read()) == brute_force_supports(new_baskets, 2)


def test_miner_comparison_detects_encoding_bug(spark, tables, monkeypatch):
    original_pack = encoding._pack

    def pack_without_first_item(encoded_df, keys):
        return original_pack(encoded_df, keys).withColumn(
            "codes", F.slice("codes", 2, 1000)
        )

    monkeypatch.setattr(encoding, "_pack", pack_without_first_item)
    counts = collect_as_dict(reports.miner_comparison(spark, tables), "label", "count")
    assert counts["Intersection"] <= counts["Task2"] < counts["Task3"]


def test_confirmed_itemsets_are_frequent_in_both_sources(spark, tmp_path):
    archive_df = make_edges_df(spark, {str(user): "ab" for user in range(15)})
    lines = [
        f'{{"user_id": {n}, "business_id": "{b}"}}' for n in range(16) for b in "bcd"
    ]
    archive_df.write.parquet(f"{tmp_path}/reviews.parquet")
    make_lines_df(spark, lines).write.parquet(f"{tmp_path}/review_lines.parquet")
    write_query(spark, "confirmed_itemsets", str(tmp_path), f"{tmp_path}/result")
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/result")) == {
        ("b", 1, 15, 16): 1
    }
    [comparison_path] = (tmp_path / "result-files").glob("comparison-*")
    assert read_part_files(comparison_path) == "Archive,3\nDelivery,7\nIntersection,1\n"

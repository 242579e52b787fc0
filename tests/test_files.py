"""Tests for file readers and writers. All malformed input lines are synthetic."""

from __future__ import annotations

import csv
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, col, lit, sha2

from basketry.jobs import ingest
from basketry.operators.itemsets import normalize_itemsets
from basketry.sources import edge_csv, files, itemset_files, json_lines, reports
from basketry.sources.tables import read_table
from tests.helpers import (
    ODD_IDS,
    make_edges_df,
    read_part_files,
    make_df,
    make_lines_df,
    collect_as_dict,
    make_records_df,
    collect_row_counts,
    write_file,
)


def collect_parsed_rows(parsed_df):
    table = parsed_df.orderBy("line_id").drop("line_id", "line").toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def make_itemsets_df(spark, item_lists):
    return normalize_itemsets(make_records_df(spark, item_lists), "members").drop(
        "basket_id"
    )


def test_json_parser_requires_exactly_one_valid_object_per_line(spark):
    valid = '{"business_id": "b", "state": "NV"}'
    malformed = [
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid},{{}}]",
        valid[:-1],
    ]
    malformed += [
        "null",
        "5",
        '""',
        "text",
        "\t",
        "{'state': 'NV'}",
        '{"state": NaN}',
        '{"a": 1,}',
    ]
    lines = [valid, f"  {valid} ", None, "", "  ", "{}", *malformed]
    assert collect_parsed_rows(
        json_lines.parse_business_lines(make_lines_df(spark, lines))
    ) == [
        *[("ok", "b", "NV")] * 2,
        *[("blank", None, None)] * 3,
        ("incomplete", None, None),
        *[("malformed", None, None)] * len(malformed),
    ]


def test_json_parser_reads_only_top_level_keys_and_serializes_non_strings(spark):
    lines = [
        '{"owner": {"state": "NV", "state": 1}, "business_id": "\\u00e9\\n", "hours": "by call"}',
        '{"state": {"a": [1, true]}, "business_id": 7, "STATE": "AZ"}',
        '{"business_id": "", "state": " nv"}',
    ]
    assert collect_parsed_rows(
        json_lines.parse_business_lines(make_lines_df(spark, lines))
    ) == [
        ("incomplete", "é\n", None),
        ("ok", "7", '{"a":[1,true]}'),
        ("ok", "", " nv"),
    ]


def test_invalid_json_field_does_not_affect_other_fields(spark):
    fields = [
        '"review_id": 9223372036854775807, "stars": -5, "date": "2025-01-31 18:05:00"',
        '"review_id": 9223372036854775808, "stars": 2147483648, "date": "2025-02-30 00:00:00"',
        '"review_id": "1", "stars": 5.0, "date": 20250131',
        '"review_id": [1], "stars": "five", "date": null',
        '"review_id": 1e2, "stars": true',
    ]
    lines = [f'{{{text}, "user_id": "u", "business_id": "b"}}' for text in fields]
    assert collect_parsed_rows(
        json_lines.parse_review_lines(make_lines_df(spark, lines))
    ) == [
        ("ok", 2**63 - 1, "u", "b", -5, datetime(2025, 1, 31, 18, 5, tzinfo=UTC)),
        *[("ok", None, "u", "b", None, None)] * 4,
    ]


def test_csv_parser_matches_strict_reference(spark):
    def reference_parse(line):
        if not line:
            return "blank", None, None
        if '"' in re.sub(r'(?<![^,])"(?:[^"]|"")*"(?![^,])', "", line):
            return "misquoted", None, None
        fields = next(csv.reader([line.replace("\r", "R")]))
        ids = [field.replace("R", "\r") for field in [*fields, ""][:2]]
        return ("edge", *ids) if all(ids) else ("incomplete", None, None)

    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        '","',
        "a",
        "07",
        " ",
        "\\",
        "#",
        "𝔞",
        "\t",
        "\r",
        "\0",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(20_000)]
    lines += [
        None,
        'a,"' + 'x""' * 20_000 + '"' + ",y" * 20_000,
        "\ufeffa,b",
        "null,NaN",
    ]
    actual = collect_parsed_rows(
        edge_csv.parse_edge_lines(make_lines_df(spark, lines), header=None)
    )
    assert [
        line
        for line, row in zip(lines, actual, strict=True)
        if row != reference_parse(line)
    ] == []


def test_csv_reader_drops_repeated_headers(spark, tmp_path):
    input_dir = tmp_path / "an export"
    write_file(input_dir / "0.csv")
    write_file(
        input_dir / "1.csv",
        "u,b",
        "1,007",
        "u,b",
        "2,b,extra",
        "3",
        "4,",
        "",
        '9,"open',
    )
    write_file(input_dir / "2.csv", '5,"x,y"\r', "u,b\r", "6, z\r")
    actual = collect_row_counts(
        edge_csv.read_edges_csv(spark, str(input_dir)), "user_id", "business_id"
    )
    assert actual == Counter([("1", "007"), ("2", "b"), ("5", "x,y"), ("6", " z")])


def test_csv_export_round_trips_arbitrary_ids(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "a",
        " ",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\t",
        "𝔞",
        "\ufeff",
        "\0",
    ]
    ids = [
        "".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)
    ] + ODD_IDS[1:]
    edges_df = make_edges_df(
        spark, {key: [key, key] for key in ids} | {"user_id": ["business_id"]}
    )
    edge_csv.write_edges_csv(edges_df.repartition(3), str(tmp_path / "out"))
    reloaded_df = edge_csv.read_exported_edges(spark, str(tmp_path / "out"))
    assert collect_row_counts(reloaded_df, *edges_df.columns) == collect_row_counts(
        edges_df
    )
    part_files = list((tmp_path / "out").glob("part-*"))
    assert [path.read_bytes().split(b"\n")[0] for path in part_files] == [
        b"user_id,business_id"
    ] * 3


def test_itemset_lines_are_parsed_to_canonical_form(spark):
    lines = [
        "'100', '98'",
        "'98', '100', '98'",
        "''",
        "'it's','x'",
        "'",
        "'a' ",
        "('a')",
        "",
        None,
    ]
    assert collect_parsed_rows(
        itemset_files.parse_itemset_lines(make_lines_df(spark, lines))
    ) == [
        ("ok", ["100", "98"], 2, True),
        ("ok", ["100", "98"], 2, False),
        ("ok", [""], 1, True),
        ("ok", ["it's','x"], 1, True),
        *[("malformed", None, None, None)] * 3,
        *[("blank", None, None, None)] * 2,
    ]


@pytest.mark.parametrize("fmt", itemset_files.FORMATS)
def test_itemsets_round_trip(spark, tmp_path, fmt):
    itemsets_df = make_itemsets_df(spark, [ODD_IDS, *([item] for item in ODD_IDS)])
    itemset_files.write_itemsets(itemsets_df, str(tmp_path / "out"), fmt)
    assert collect_row_counts(
        itemset_files.read_itemsets(spark, str(tmp_path / "out"), fmt)
    ) == collect_row_counts(itemsets_df)


def test_detects_itemsets_that_cannot_round_trip_as_text(spark):
    itemsets_df = make_itemsets_df(spark, [["it's", "x"], ["a', 'b"], ["a\n"]])
    text_safe_df = itemsets_df.where(itemset_files.round_trips_as_text("itemset"))
    assert collect_as_dict(text_safe_df, value="k") == {("it's", "x"): 2}


@pytest.mark.parametrize(
    ("candidates", "frequent", "text"),
    [
        ([], [], "Candidates:\n\n\nFrequent Itemsets:\n"),
        ([["b"], ["a"]], [], "Candidates:\n('a'),('b')\n\nFrequent Itemsets:\n"),
        ([["a"]], [["a"]], "Candidates:\n('a')\n\nFrequent Itemsets:\n('a')"),
    ],
)
def test_report_always_includes_both_headings(
    spark, tmp_path, candidates, frequent, text
):
    sections = make_itemsets_df(spark, candidates), make_itemsets_df(spark, frequent)
    reports.write_itemset_report(*sections, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == text


def test_long_report_line_is_split_across_part_files(spark, tmp_path):
    item = sha2(col("id").cast("string"), 256)
    singletons_df = spark.range(40_000).select(
        array(item).alias("itemset"), lit(1).alias("k")
    )
    reports.write_sections({"Heading:": singletons_df}, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    expected_line = ",".join(
        f"('{row.itemset[0]}')" for row in sorted(singletons_df.collect())
    )
    assert read_part_files(tmp_path / "out") == f"Heading:\n{expected_line}"


def test_comparison_report_has_three_ordered_lines(spark, tmp_path):
    summary_df = make_df(spark, [(4, 3, 2)], "n_left long, n_right long, n_common long")
    reports.write_comparison(summary_df, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == "Task2,4\nTask3,3\nIntersection,2\n"


def test_ingest_writes_valid_rows_and_quarantines_invalid_lines(spark, tmp_path):
    ingest.ingest_edges(
        make_lines_df(spark, ["h,h", "1,2", "", '3,"x', "4,"]), "h,h", str(tmp_path)
    )
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/table")) == {
        (1, "1", "2"): 1
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_as_dict(quarantine_df, "line", "status") == {
        '3,"x': "misquoted",
        "4,": "incomplete",
    }


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_small_file(spark, f"{tmp_path}/marker", "é")
    with pytest.raises(FileExistsError):
        files.publish_small_file(spark, f"{tmp_path}/marker", "other")
    assert files.list_names(spark, str(tmp_path)) == ["marker"]
    assert files.read_small_file(spark, f"{tmp_path}/marker") == "é"


def test_read_table_supports_predicate_pushdown_and_column_pruning(
    spark, tables, capsys
):
    businesses_df = read_table(spark, tables, "businesses")
    businesses_df.where(col("state") == "NV").select("business_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(state,NV)" in plan
    assert "ReadSchema: struct<business_id:string,state:string>" in plan

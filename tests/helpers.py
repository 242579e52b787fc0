"""Test data builders, brute-force reference implementations and assertion helpers."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType
from pytest import approx

# Edge-case IDs that catch trimming, casting, normalisation, or sorting other than by code point.
ODD_IDS = ["", "7", "007", " 7", "100", "98", "a,b", "it's", 'q"q', "b\\"]
ODD_IDS += ["é", "e\u0301", "ｚ", "𝔞"]

# Business IDs by user ID. User 4 has a duplicate.
SIX_USERS = {
    "1": ["100", "98", "101", "102"],
    "2": ["100", "101", "99"],
    "3": ["100", "101", "98"],
    "4": ["98", "99", "98"],
    "5": ["100", "101", "98"],
    "6": ["102", "99"],
}


def make_df(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def flatten_baskets(baskets):
    return [(basket_id, item) for basket_id, items in baskets.items() for item in items]


def make_edges_df(spark, baskets):
    return make_df(
        spark, flatten_baskets(baskets), "user_id string, business_id string"
    )


def make_members_df(spark, baskets):
    return make_df(
        spark, sorted(set(flatten_baskets(baskets))), "basket_id string, item string"
    )


def make_records_df(spark, item_lists):
    return make_df(
        spark, enumerate(item_lists), "basket_id bigint, members array<string>"
    )


def make_lines_df(spark, lines):
    return make_df(spark, enumerate(lines), "line_id bigint, line string")


def make_random_baskets(seed, n_baskets=40, items=ODD_IDS):
    """Generate skewed baskets of widely varying sizes. The first contains every item."""
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(items))]
    sizes = rng.choices([1, 2, 3, 4, 6, 9, 14], k=n_baskets - 1)
    sampled_baskets = [set(rng.choices(items, weights, k=size)) for size in sizes]
    return {f"u{i}": basket for i, basket in enumerate([set(items), *sampled_baskets])}


def brute_force_supports(baskets, min_support=1):
    """Return frequent itemset supports by counting every non-empty subset of every basket."""
    counts = Counter(
        subset
        for basket in baskets.values()
        for size in range(1, len(set(basket)) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_support}


def collect_row_counts(df, *columns):
    """Collect rows into a Counter of tuples, converting array values to tuples as well."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def collect_as_dict(df, key="itemset", value="support"):
    """Collect the ``key`` and ``value`` columns into a dict, asserting that keys are unique."""
    row_counts = collect_row_counts(df, key, value)
    values_by_key = dict(row_counts.keys())
    assert len(values_by_key) == row_counts.total()
    return values_by_key


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_part_files(folder):
    """Read and concatenate a directory's part files in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))
    )


@contextmanager
def only_readable(folder, column, value):
    """Temporarily corrupt the Parquet files under ``folder`` whose ``column`` lacks ``value``."""
    backups = {
        path: path.read_bytes()
        for path in Path(folder).rglob("*.parquet")
        if value not in pq.ParquetFile(path).read()[column].to_pylist()
    }
    assert backups
    for path in backups:
        path.write_text("made unreadable for the test")
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def assert_same_types(actual, expected):
    """Assert that a DataFrame's column types match an Arrow table's. Counts must be bigint."""

    def to_spark_type_name(arrow_type):
        # DuckDB returns integer sums as decimals.
        if pa.types.is_integer(arrow_type) or pa.types.is_decimal(arrow_type):
            return "bigint"
        return from_arrow_type(arrow_type).simpleString()

    types = {field.name: to_spark_type_name(field.type) for field in expected.schema}
    assert dict(actual.dtypes) == types | ({"stars": "int"} if "stars" in types else {})


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches an Arrow table, ignoring row and column order.

    Floats are compared with a relative tolerance of 1e-9.
    """

    def to_sorted_rows(table):
        fields = sorted(
            table.schema, key=lambda f: (pa.types.is_floating(f.type), f.name)
        )
        columns = (table[field.name].to_pylist() for field in fields)
        return sorted(
            zip(*columns, strict=True), key=lambda row: [(v is None, v) for v in row]
        )

    actual = actual.toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            approx(v, rel=1e-9) if isinstance(v, float) else v for v in expected_row
        )

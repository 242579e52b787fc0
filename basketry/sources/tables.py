"""The Parquet input tables, each ``<folder>/<name>.parquet``, with the columns that jobs use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import files

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "reviews": (
        "review_id bigint, user_id string, business_id string, stars int, "
        "reviewed_at timestamp, received_at timestamp"
    ),
    "businesses": "business_id string, city string, state string, category string",
    "basket_records": "basket_id bigint, made_at timestamp, members array<string>",
    "priced_baskets": "basket_id bigint, members array<struct<code: string, amount: bigint>>",
    "watch_itemsets": "entry_id bigint, list_name string, members array<string>",
    "review_lines": _LINES_SCHEMA,
    "business_lines": _LINES_SCHEMA,
    "edge_lines": _LINES_SCHEMA,
    "itemset_lines": _LINES_SCHEMA,
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_mktsegment string",
    "part": "p_partkey bigint, p_brand string",
    "supplier": "s_suppkey bigint, s_nationkey bigint",
    "nation": "n_nationkey bigint, n_regionkey bigint",
    "region": "r_regionkey bigint, r_name string",
}

# A table in this size range is likely a single row group, but large enough to parallelize.
_REPARTITION_BYTES_RANGE = range(256 << 10, 128 << 20)


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Pass ``spread_by`` columns when per-row processing is expensive. A table too small for Spark to
    split is then repartitioned on them across all cores; a large table keeps its partitioning.
    """
    path = table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread_by:
        n_cores = spark.sparkContext.defaultParallelism
        if (
            len(df.inputFiles()) < n_cores
            and files.get_total_bytes(spark, path) in _REPARTITION_BYTES_RANGE
        ):
            return df.repartition(n_cores, *spread_by)
    return df

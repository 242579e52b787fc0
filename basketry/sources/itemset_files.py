"""Itemsets saved for downstream jobs, as Parquet or as text with one ``'a', 'b'`` per line.

The text format has no escaping. It is easy to read and edit by hand, but an id that contains a
line break or the separator only round-trips through Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, split, substring, when

from basketry.functions.itemsets import (
    QUOTE,
    QUOTED_SEPARATOR,
    canonical_itemset,
    itemset_size,
    format_itemset_line,
)
from basketry.operators.itemsets import sort_itemsets
from basketry.sources.lines import read_lines

ITEMSET_SCHEMA = "itemset array<string>, k bigint, support bigint"
FORMATS = ("parquet", "text")


def write_itemsets(itemsets: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write itemsets to a new directory. Text files, read in name order, are in report order."""
    if _validate_format(fmt) == "parquet":
        itemsets.write.parquet(path)
    else:
        sort_itemsets(itemsets).select(format_itemset_line("itemset")).write.text(path)


def read_itemsets(
    spark: SparkSession, path: str, fmt: str = "parquet", line_end: str | None = None
) -> DataFrame:
    """Read saved itemsets as ``(itemset, k)``, skipping blank and malformed text lines."""
    if _validate_format(fmt) == "parquet":
        itemsets = spark.read.schema("itemset array<string>").parquet(path)
    else:
        lines = parse_itemset_lines(read_lines(spark, path, line_end))
        itemsets = lines.where(col("status") == "ok")
    return itemsets.select("itemset", itemset_size("itemset").alias("k"))


def parse_itemset_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, ``itemset``, ``k`` and ``was_canonical``.

    The status is ``blank``, ``ok`` (enclosed in single quotes) or ``malformed``.
    """
    item_ids = _parse_item_ids(col("line"))
    status = (
        when(coalesce("line", lit("")) == "", "blank")
        .when(item_ids.isNotNull(), "ok")
        .otherwise("malformed")
    )
    return lines.withColumns(
        {"status": status, "itemset": canonical_itemset(item_ids)}
    ).withColumns(
        {"k": itemset_size("itemset"), "was_canonical": col("itemset") == item_ids}
    )


def round_trips_as_text(itemset_col: str) -> Column:
    """Return whether the itemset round-trips unchanged through the text format."""
    line = format_itemset_line(itemset_col)
    return ~line.rlike("[\r\n]") & (_parse_item_ids(line) == col(itemset_col))


def _parse_item_ids(line: Column) -> Column:
    """Return the item ids in their original order, or null if the line is malformed."""
    is_quoted = (length(line) >= 2) & line.startswith(QUOTE) & line.endswith(QUOTE)
    return when(
        is_quoted, split(substring(line, 2, length(line) - 2), QUOTED_SEPARATOR)
    )


def _validate_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {fmt!r}")
    return fmt

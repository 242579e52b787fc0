"""Normalize, sort, union and compare itemset DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    sort_array,
    transform,
)

from basketry.functions.itemsets import (
    canonical_itemset,
    flatten_itemset,
    format_itemset,
    items_after,
    itemset_size,
)
from basketry.operators.wide import generate_co_occurrences
from basketry.scaling.checkpoints import SizedTable, materialize
from basketry.scaling.joins import lookup_join


def normalize_itemsets(rows: DataFrame, items_column: str) -> DataFrame:
    """Replace an array column with a canonical ``itemset`` and its size ``k``, dropping empty sets."""
    normalized = rows.withColumn(
        items_column, canonical_itemset(items_column)
    ).withColumnRenamed(items_column, "itemset")
    return normalized.withColumn("k", itemset_size("itemset")).where(col("k") > 0)


def flatten_itemsets(rows: DataFrame, *columns: str) -> DataFrame:
    """Convert array columns (``itemset`` by default) to delimited strings such as ``a|b``."""
    return rows.withColumns(
        {name: flatten_itemset(name) for name in columns or ["itemset"]}
    )


def sort_itemsets(itemsets: DataFrame) -> DataFrame:
    """Sort for reports by size, then item ids. Sorting the formatted strings gives a different order."""
    return itemsets.orderBy(F.size("itemset"), "itemset")


def union_itemsets(*dfs: DataFrame) -> DataFrame:
    """Return ``(itemset, k, n_entries)`` with each distinct itemset and its input row count."""
    entries = reduce(DataFrame.unionByName, (df.select("itemset", "k") for df in dfs))
    return entries.groupBy("itemset", "k").agg(count("*").alias("n_entries"))


def intersect_itemsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the itemsets present in both inputs, dropping any shared non-key columns.

    Itemsets are matched by their items. Each input is deduplicated before the join.
    """
    shared_columns = set(left.columns) & set(right.columns) - {"itemset", "k"}
    return (
        left.drop(*shared_columns)
        .distinct()
        .join(right.drop(*shared_columns).distinct(), ["itemset", "k"])
    )


def align_itemsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two tables of distinct itemsets, adding ``in_left`` and ``in_right`` flags."""
    return (
        left.withColumn("in_left", lit(True))
        .join(right.withColumn("in_right", lit(True)), ["itemset", "k"], "full")
        .fillna(False, ["in_left", "in_right"])
    )


def count_overlap(aligned: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`align_itemsets` to one ``(n_left, n_right, n_common)`` row."""
    return aligned.agg(
        count_if("in_left").alias("n_left"),
        count_if("in_right").alias("n_right"),
        count_if(col("in_left") & col("in_right")).alias("n_common"),
    )


def compare_miners(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one ``(n_left, n_right, n_common)`` row, comparing itemsets as sets, not by position."""
    return count_overlap(
        align_itemsets(*(df.select("itemset", "k").distinct() for df in (left, right)))
    )


def compute_list_overlaps(entries: DataFrame) -> DataFrame:
    """Compute sizes and overlap for all list pairs in ``(list_name, itemset)``, even disjoint ones."""
    distinct_entries = materialize(
        entries.select("itemset", col("list_name").alias("item")).distinct()
    )
    overlap_counts = (
        generate_co_occurrences(distinct_entries, ["itemset"], "item")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("n_common"))
    )
    sizes = distinct_entries.groupBy("item").agg(count("*").alias("size"))
    return (
        generate_all_pairs(sizes)
        .join(overlap_counts, ["item_a", "item_b"], "left")
        .select(
            col("item_a").alias("left_list"),
            col("item_b").alias("right_list"),
            col("size_a").alias("n_left"),
            col("size_b").alias("n_right"),
            coalesce("n_common", lit(0)).alias("n_common"),
        )
    )


def generate_all_pairs(items: DataFrame) -> DataFrame:
    """Generate one row for every pair of ``item`` values, working in blocks."""
    single_group = materialize(items.withColumn("_group", lit(0)))
    return generate_co_occurrences(single_group, ["_group"], "item").drop("_group")


def generate_candidates(itemsets: SizedTable, column: str) -> DataFrame:
    """Generate the (k+1)-itemsets whose k-subsets all appear among the sorted arrays in ``column``.

    This is A-Priori candidate generation: join itemsets that differ only in their last item, then
    prune candidates by checking the remaining subsets.
    """
    size = F.size(column)
    split = itemsets.rows.select(
        F.slice(column, 1, size - 1).alias("stem"), element_at(column, -1).alias("last")
    )
    candidates = generate_co_occurrences(
        split, ["stem"], "last", at_most=itemsets.n_rows
    ).select(
        concat("stem", array("last_a", "last_b")).alias(column),
        explode(sequence(lit(0), F.size("stem"))).alias("left_out"),
    )
    omitted_index = col("left_out")
    subset = concat(
        F.slice(column, 1, omitted_index), items_after(column, omitted_index)
    )
    known_subsets = itemsets.select(col(column).alias("subset"))
    return (
        lookup_join(
            candidates.withColumn("subset", subset),
            known_subsets,
            "subset",
            "left_semi",
        )
        .groupBy(column)
        .agg(count("*").alias("n_known"))
        .where(col("n_known") == size - 1)
        .select(column)
    )


def summarize_items_by_size(itemsets: DataFrame) -> DataFrame:
    """Return ``(k, item, n_itemsets, best_support)`` for the items present at each itemset size."""
    return (
        itemsets.select("k", explode("itemset").alias("item"), "support")
        .groupBy("k", "item")
        .agg(count("*").alias("n_itemsets"), F.max("support").alias("best_support"))
    )


def format_itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """Return ``(k, n_itemsets, line)`` with all itemsets of each size formatted as one report line.

    Intended for small, human-readable results, since each line is collected into a single value.
    The report writer streams the same lines, at any length, without holding one in memory.
    """
    formatted = transform(sort_array(collect_list("itemset")), format_itemset)
    return itemsets.groupBy("k").agg(
        count("*").alias("n_itemsets"), array_join(formatted, ",").alias("line")
    )

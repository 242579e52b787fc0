"""Column expressions over itemsets. An itemset is a sorted array of distinct, non-null ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    transform,
)

# Text formats: 'a', 'b' in an itemset file, ('a', 'b') in a report and a|b in a flat table.
QUOTE = "'"
QUOTED_SEPARATOR = "', '"
FLAT_SEPARATOR = "|"


def distinct_items(items: Column | str) -> Column:
    """Remove nulls and duplicates from an array, preserving order."""
    return array_except(items, array(lit(None)))


def canonical_itemset(items: Column | str) -> Column:
    """Remove nulls and duplicates from an array and sort it by code point."""
    return sort_array(distinct_items(items))


def itemset_size(itemset: Column | str) -> Column:
    """Return the number of items as a long, consistent with all other counts."""
    return array_size(itemset).cast("long")


def flatten_itemset(itemset: Column | str) -> Column:
    """Format an itemset as ``a|b`` for consumers that do not support arrays."""
    return array_join(itemset, FLAT_SEPARATOR)


def format_itemset_line(itemset: Column | str) -> Column:
    """Format an itemset as ``'a'`` or ``'a', 'b'`` for a line in an itemset file."""
    return concat(lit(QUOTE), array_join(itemset, QUOTED_SEPARATOR), lit(QUOTE))


def format_itemset(itemset: Column | str) -> Column:
    """Format an itemset as ``('a')`` or ``('a', 'b')`` for a report."""
    return concat(lit("("), format_itemset_line(itemset), lit(")"))


def items_after(items: Column | str, index: Column | int) -> Column:
    """Return the array slice after the zero-based ``index``."""
    return F.slice(items, index + 2, size(items))


def contains_all(items: Column | str, required_items: Column | str) -> Column:
    """Check whether ``items`` contains every id in ``required_items``.

    Most checks fail on the first id, so test it first to short-circuit the set difference.
    """
    n_required = size(required_items)
    is_subset = size(array_except(required_items, items)) == 0
    return (n_required == 0) | (
        array_contains(items, get(required_items, 0)) & ((n_required == 1) | is_subset)
    )


def item_combinations(items: Column | str, k: int) -> Column:
    """Return all size-``k`` subsets of a sorted array, each as a sorted array."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k == 1:
        return transform(items, lambda item: array(item))

    def build_combinations_from(item: Column, index: Column) -> Column:
        suffixes = item_combinations(items_after(items, index), k - 1)
        return transform(suffixes, lambda suffix: concat(array(item), suffix))

    return flatten(transform(items, build_combinations_from))

"""In-memory high-revenue mining for a prefix whose projected baskets fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 10_000


def grow_prefix(
    suffixes: pa.Table, min_support: int, min_revenue: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(itemset, support, revenue)`` for the qualifying itemsets that extend the prefix.

    ``suffixes`` has one row per basket: the ``prefix``, its revenue (``paid``), the remaining
    ``items`` and their ``amounts``. Items must follow the same order in every row.
    """
    prefix = suffixes["prefix"][0].as_py()
    item_lists = suffixes["items"].combine_chunks()
    encoded_items = item_lists.flatten().dictionary_encode()
    item_names = encoded_items.dictionary.to_pylist()
    amounts = suffixes["amounts"].combine_chunks().flatten()
    basket_items = np.array(
        [item_lists.value_parent_indices(), encoded_items.indices, amounts], np.int64
    )
    results = (
        {
            "itemset": prefix + [item_names[item] for item in extension],
            "support": support,
            "revenue": revenue,
        }
        for extension, support, revenue in _grow(
            suffixes["paid"].to_numpy(), basket_items, min_support, min_revenue
        )
    )
    for rows in batched(results, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows)


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, index, values)
    return totals


def _grow(
    prefix_revenue: np.ndarray,
    basket_items: np.ndarray,
    min_support: int,
    min_revenue: int,
) -> Iterator[tuple[list[int], int, int]]:
    """Mine prefix extensions recursively. ``basket_items`` has three rows: basket, item and amount."""
    n_items = int(basket_items[1].max(initial=0)) + 1
    while True:
        basket, item, amount = basket_items
        remaining_revenue = _sums(basket, amount, len(prefix_revenue))
        support = np.bincount(item, minlength=n_items)
        upper_bound = _sums(item, (prefix_revenue + remaining_revenue)[basket], n_items)
        is_candidate = ((support >= min_support) & (upper_bound >= min_revenue))[item]
        if is_candidate.all():
            break
        basket_items = basket_items[:, is_candidate]

    revenue = _sums(item, prefix_revenue[basket] + amount, n_items)
    suffix_revenue = np.cumsum(remaining_revenue)[basket] - np.cumsum(amount)
    end_offsets = np.cumsum(np.bincount(basket))
    for next_item in np.flatnonzero(
        revenue + _sums(item, suffix_revenue, n_items) >= min_revenue
    ).tolist():
        if revenue[next_item] >= min_revenue:
            yield [next_item], int(support[next_item]), int(revenue[next_item])
        positions = np.flatnonzero(item == next_item)
        lengths = end_offsets[basket[positions]] - positions - 1
        parent_idx = np.repeat(np.arange(len(positions)), lengths)
        suffix_idx = (
            np.arange(len(parent_idx))
            + (end_offsets[basket[positions]] - np.cumsum(lengths))[parent_idx]
        )
        suffixes = np.array([parent_idx, item[suffix_idx], amount[suffix_idx]])
        for extension, ext_support, ext_revenue in _grow(
            prefix_revenue[basket[positions]] + amount[positions],
            suffixes,
            min_support,
            min_revenue,
        ):
            yield [next_item, *extension], ext_support, ext_revenue

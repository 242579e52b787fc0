"""In-memory pattern growth for a shard of tails that fits in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def grow_shard(
    shard: pa.Table, max_size: int | None, merge_inseparable: bool, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(codes, support)`` batches for the frequent itemsets that extend the shard's heads.

    ``shard`` has the columns ``head``, ``tail``, ``weight`` and ``min_support``. All patterns are
    extended together, one item at a time. Each *row* is a basket containing the pattern at
    ``pattern_idx``; its candidate extensions are the ``length`` items beginning at ``start``.

    With ``merge_inseparable``, items that occur in every row of a pattern (perfect extensions) are
    added in a single step. This skips only itemsets that have a superset with equal support.
    """
    tails = shard["tail"].combine_chunks()
    codes, items = np.unique(tails.flatten().to_numpy(), return_inverse=True)
    heads, first_idx, pattern_idx = np.unique(shard["head"].to_numpy(), True, True)
    patterns = pa.ListArray.from_arrays(np.arange(len(heads) + 1), heads)
    min_supports = shard["min_support"].to_numpy()[first_idx]
    length = tails.value_lengths().to_numpy()
    rows = np.stack(
        [pattern_idx, shard["weight"].to_numpy(), np.cumsum(length) - length, length]
    )

    pending = [(2, patterns, min_supports, items, rows)]
    while pending:
        size, patterns, min_supports, items, (pattern_idx, weight, start, length) = (
            pending.pop()
        )
        row_idx = np.repeat(np.arange(len(pattern_idx)), length)
        items = items[
            np.arange(len(row_idx)) + (start + length - np.cumsum(length))[row_idx]
        ]
        extensions, child_idx = np.unique(
            pattern_idx[row_idx] * len(codes) + items, return_inverse=True
        )
        parent_idx = extensions // len(codes)
        added_codes = codes[extensions % len(codes)]
        support = np.bincount(child_idx, weight[row_idx]).astype(np.int64)
        is_frequent = support >= min_supports[parent_idx]

        if merge_inseparable:
            should_merge = is_frequent & (
                support == np.bincount(pattern_idx, weight)[parent_idx]
            )
            patterns = _append(
                patterns, parent_idx[should_merge], added_codes[should_merge]
            )
            extended_idx, first_extension_idx = np.unique(
                parent_idx[should_merge], return_index=True
            )
            yield _to_record_batch(
                patterns.take(extended_idx), support[should_merge][first_extension_idx]
            )
            is_frequent &= ~should_merge

        parent_idx = parent_idx[is_frequent]
        patterns = _append(
            patterns.take(parent_idx),
            np.arange(len(parent_idx)),
            added_codes[is_frequent],
        )
        yield _to_record_batch(patterns, support[is_frequent])
        if size == max_size:
            continue

        keep_mask = is_frequent[child_idx]
        row_idx = row_idx[keep_mask]
        items = items[keep_mask]
        pattern_idx = (np.cumsum(is_frequent) - 1)[child_idx[keep_mask]]
        start = np.arange(1, len(row_idx) + 1)
        length = np.cumsum(np.bincount(row_idx))[row_idx] - start
        rows = np.stack([pattern_idx, weight[row_idx], start, length])[:, length > 0]
        min_supports = min_supports[parent_idx]
        for chunk in _split_by_pattern(rows, max_cells):
            pending.append((size + 1, patterns, min_supports, items, chunk))


def _append(
    patterns: pa.ListArray, pattern_idx: np.ndarray, codes: np.ndarray
) -> pa.ListArray:
    """Append each code to the pattern at the corresponding index in ``pattern_idx``."""
    pattern_idx = np.concatenate(
        [patterns.value_parent_indices().to_numpy(), pattern_idx]
    )
    codes = np.concatenate([patterns.flatten().to_numpy(), codes])
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(pattern_idx, minlength=len(patterns)))]
    )
    return pa.ListArray.from_arrays(
        offsets, codes[np.argsort(pattern_idx, kind="stable")]
    )


def _split_by_pattern(rows: np.ndarray, max_cells: int) -> Iterator[np.ndarray]:
    """Split rows into chunks of about ``max_cells`` items, keeping each pattern's rows together."""
    pattern_idx, _, _, length = rows
    chunk_ids = (np.cumsum(np.bincount(pattern_idx, length)) // max_cells)[pattern_idx]
    for chunk_id in np.unique(chunk_ids):
        yield rows[:, chunk_ids == chunk_id]


def _to_record_batch(patterns: pa.ListArray, support: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"codes": patterns, "support": support})

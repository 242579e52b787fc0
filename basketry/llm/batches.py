"""Small helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``, and at least one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for first, end in split_ranges_by_size(lengths, size):
            yield batch.slice(first, end - first)
    # The worker process lives on, and Arrow would keep what it freed from the next task's NumPy.
    pa.default_memory_pool().release_unused()


def split_ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose ``lengths``, without the last one, sum to under ``size``."""
    group = lengths_to_offsets(lengths)[:-1] // size
    return pairwise(
        [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(lengths)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths begin when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space in all texts, and the index of each word's text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(real), lists.value_parent_indices().filter(real).to_numpy()

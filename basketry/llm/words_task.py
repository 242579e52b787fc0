"""Vectorized word counting and vocabulary lookup for a batch of texts within a single task.

A word of up to 16 bytes is packed into a *code* of two 64-bit integers, so NumPy can look up words
in bulk. Longer words fall back to Arrow, whose hash table processes one word at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.batches import lengths_to_offsets

_CODE_BYTES = 16
_CODE_MASKS = (255 * np.tri(_CODE_BYTES + 1, _CODE_BYTES, -1, np.uint8)).view(np.uint64)
_SPACES = np.frombuffer(b" " * 8, np.uint64)[0]
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class Words:
    """A batch of texts tokenized on ASCII whitespace. ``n_words`` holds each text's word count."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self._data = np.zeros(offsets[-1] + _CODE_BYTES, np.uint8)
        self._data[: offsets[-1]] = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        ends = ((self._data == ord(" ")) | (self._data - ord("\t") < 5)).nonzero()[0]
        lengths = np.diff(ends, prepend=-1) - 1
        self._lengths = lengths[is_word := lengths > 0]
        self._starts = ends[is_word] - self._lengths
        self.n_words = np.diff(self._starts.searchsorted(offsets))
        self.long = (self._lengths > _CODE_BYTES).nonzero()[0]

    def __len__(self) -> int:
        return len(self._starts)

    def codes(self) -> np.ndarray:
        """Return each word's code, padded with spaces (encoded as 0). Long words are all zeros."""
        windows = np.ndarray(
            len(self._data) - _CODE_BYTES, np.complex128, self._data, strides=1
        )
        codes = windows[self._starts].view(np.uint64).reshape(-1, 2)
        codes ^= _SPACES
        codes &= _CODE_MASKS.take(self._lengths, axis=0, mode="clip")
        codes[self.long] = 0
        return codes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices``, which must be in ascending order."""
        offsets = np.zeros(2 * len(indices) + 1, np.int32)
        offsets[1::2] = self._starts[indices]
        offsets[2::2] = offsets[1::2] + self._lengths[indices]
        buffers = map(pa.py_buffer, (offsets, self._data))
        with_gaps = pa.StringArray.from_buffers(2 * len(indices), *buffers)
        return with_gaps.take(np.arange(1, len(with_gaps), 2))


class _CodeHashTable:
    """Maps up to ``max_words`` distinct codes to ids starting at 1. The all-zero code has id 0."""

    def __init__(self, max_words: int) -> None:
        self._slot_bits = max_words.bit_length() + 1
        self._slots = np.full(1 << self._slot_bits, -1, np.int32)
        self._codes = np.zeros((max_words + 1, 2), np.uint64)
        self._slots[0], self.size = 0, 1

    def numbers(
        self, codes: np.ndarray, inserted: list[np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the id of each code, or -1 if it is not in the table.

        If ``inserted`` is given, missing codes are inserted instead. Ascending arrays of indices
        into ``codes`` are appended to the list, with one index per new id, in id order.
        """
        hashes = codes[:, 0] * _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 32
        hashes += codes[:, 1]
        slots = (hashes * _HASH_MULTIPLIERS[1] >> 64 - self._slot_bits).view(np.int64)
        ids = np.empty(len(codes), np.intp)
        pending = np.arange(len(codes))
        while len(pending):
            probed_ids = self._slots.take(slots)
            if inserted is not None:
                missing = (probed_ids < 0).nonzero()[0]
                inserted.append(pending[self._claim(codes, missing, slots[missing])])
                probed_ids[missing] = self._slots[slots[missing]]
            ids[pending] = probed_ids
            diffs = self._codes.take(probed_ids, axis=0) ^ codes
            collisions = (
                ((diffs[:, 0] | diffs[:, 1]) != 0) & (probed_ids >= 0)
            ).nonzero()[0]
            codes = codes.take(collisions, axis=0)
            pending = pending[collisions]
            slots = slots[collisions] + 1 & len(self._slots) - 1
        return ids

    def _claim(
        self, codes: np.ndarray, indices: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Insert one contending code per empty slot and return the inserted codes' indices."""
        self._slots[slots] = indices
        winners = (self._slots[slots] == indices).nonzero()[0]
        first_id, self.size = self.size, self.size + len(winners)
        self._slots[slots[winners]] = np.arange(first_id, self.size)
        self._codes[first_id : self.size] = codes.take(indices[winners], axis=0)
        return indices[winners]


class WordCounter:
    """Counts words across slices, with capacity for ``max_words`` distinct short words."""

    def __init__(self, max_words: int) -> None:
        self._table = _CodeHashTable(max_words)
        self._counts = np.zeros(max_words + 1, np.int64)
        self._short = []
        self._long = []
        self._long_bytes = 0

    def has_room_for(self, words: Words) -> bool:
        """Return whether ``words`` fit even if all are new. Long words count by their byte size."""
        return self._table.size + self._long_bytes // _CODE_BYTES + len(words) <= len(
            self._counts
        )

    def add(self, words: Words) -> None:
        """Add ``words`` to the running counts."""
        inserted = []
        np.add.at(self._counts, self._table.numbers(words.codes(), inserted), 1)
        self._short += [words.strings(indices) for indices in inserted if len(indices)]
        self._long.append(words.strings(words.long))
        self._long_bytes += self._long[-1].nbytes

    def counts(self) -> pa.RecordBatch:
        """Return ``(word, n)`` for each distinct word."""
        long_words, long_counts = pc.value_counts(
            pa.chunked_array(self._long, pa.string())
        ).flatten()
        n = np.concatenate([self._counts[1 : self._table.size], long_counts])
        return pa.record_batch(
            {"word": pa.concat_arrays([*self._short, long_words]), "n": n}
        )


class WordIndex:
    """Looks up words in a vocabulary of distinct words."""

    def __init__(self, vocabulary: pa.Array) -> None:
        words = Words(vocabulary)
        self._table = _CodeHashTable(len(words))
        # Both index arrays end with a sentinel for out-of-vocabulary words.
        self._short_places = np.full(len(words) + 2, -1, np.int32)
        self._short_places[self._table.numbers(words.codes(), [])] = np.arange(
            len(words)
        )
        self._long = words.strings(words.long)
        self._long_places = np.append(words.long, -1)

    def places(self, words: Words) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is not found."""
        indices = self._short_places.take(self._table.numbers(words.codes()))
        long_indices = (
            pc.index_in(words.strings(words.long), self._long).fill_null(-1).to_numpy()
        )
        indices[words.long] = self._long_places[long_indices]
        return indices

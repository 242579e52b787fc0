"""Task-local approximate string matching of a block of passages against texts.

Candidates are filtered with the q-gram lemma (Jokinen and Ukkonen, 1991): if a window of ``m``
characters matches with at most ``k`` edits, at least ``m - q + 1 - k * q`` of its q-grams are
preserved, all on ``k + 1`` adjacent diagonals of the alignment matrix. The window slides along each
diagonal band one character at a time, and is aligned only where its hit count meets that threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from basketry.llm.batches import split_ranges_by_size, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
# Sentinel that normalisation never produces. Pads the texts and marks unfilled lookup table entries.
_NULL_CODE_POINT = 0
_HASH_MULTIPLIER = 0x9E3779B1
_DIAGONAL_BITS = 32
_HITS_AT_ONCE = 1 << 19
_GRAMS_AT_ONCE = 1 << 18
_WINDOWS_AT_ONCE = 1 << 11


class TextNormalizer:
    """Lowercases text and collapses each run of non-alphanumeric characters into one space."""

    def __init__(self) -> None:
        self._folded = np.full(0x110000, _NULL_CODE_POINT, np.uint32)

    def codes(self, text: str) -> np.ndarray:
        """Return the code points of the normalised text."""
        code_points = to_code_points(text)
        codes = self._folded.take(code_points)
        if not codes.all():
            for code_point in np.unique(
                code_points[codes == _NULL_CODE_POINT]
            ).tolist():
                character = chr(code_point)
                self._folded[code_point] = (
                    ord(character.lower()[0]) if character.isalnum() else _SPACE
                )
            codes = self._folded.take(code_points)
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        return codes[keep_mask]

    def text(self, text: str) -> str:
        """Return the normalised text without leading or trailing spaces."""
        return self.codes(text).astype("<u4").tobytes().decode("utf-32-le").strip()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PassageIndex:
    """An inverted q-gram index over normalised passages, each at least ``q`` characters long.

    A passage matches if any ``window`` consecutive characters of it match. If ``window`` is ``None``
    or longer than the passage, the whole passage must match. The edit budget is ``edit_rate`` times
    that length, rounded down and capped so that at least one q-gram is always preserved.
    """

    def __init__(
        self,
        passages: Sequence[str],
        q: int,
        edit_rate: float,
        window: int | None = None,
    ) -> None:
        self._q = q
        passage_lengths = np.array([len(passage) for passage in passages])
        self._lengths = (
            passage_lengths if window is None else np.minimum(passage_lengths, window)
        )
        allowed_edits = np.floor(self._lengths * edit_rate + 1e-9).astype(np.int64)
        self._budgets = np.minimum(allowed_edits, self._lengths // q - 1)
        self._needed = self._lengths - q + 1 - self._budgets * q
        self._width, self._slack = int(self._lengths.max()), int(self._budgets.max())
        self._codes = to_code_points(
            "".join(passages) + chr(_NULL_CODE_POINT) * self._width
        )
        self._starts = lengths_to_offsets(passage_lengths)[:-1]
        self._n_grams = passage_lengths - q + 1

        positions = concat_ranges(self._starts, self._n_grams)
        self._bits = min(22, len(positions).bit_length() + 4)
        self._grams = self._buckets(self._codes)
        buckets = self._grams[positions]
        positions = positions[np.argsort(buckets)]
        passage = self._starts.searchsorted(positions, "right") - 1
        offsets = positions - self._starts[passage]
        # Adding a hit's position to its entry packs (passage, diagonal) into a single sort key.
        # The diagonal is offset by the passage's q-gram count to keep it positive.
        self._entries = (passage << _DIAGONAL_BITS) + self._n_grams[passage] - offsets
        # Reserve an extra, empty bucket for the padding between texts.
        bucket_sizes = np.bincount(buckets, minlength=(1 << self._bits) + 1)
        self._firsts = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._occupied = self._firsts[1:] > self._firsts[:-1]

    def search(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, passage index, edit distance)`` for matches in normalised texts.

        A pair may appear more than once. Its minimum distance is always included if within budget.
        """
        padding = np.full(
            self._width + 3 * self._slack + 1, _NULL_CODE_POINT, np.uint32
        )
        stream = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        text_ends = lengths_to_offsets([len(padding) + len(text) for text in texts])[1:]
        buckets = self._buckets(stream)
        buckets[stream[: len(buckets)] == _NULL_CODE_POINT] = 1 << self._bits
        for band_keys in self._promising_bands(buckets):
            passage_ids, diagonals = np.divmod(band_keys, 1 << _DIAGONAL_BITS)
            diagonals -= self._n_grams[passage_ids]
            for start, end in split_ranges_by_size(
                self._n_grams[passage_ids], _GRAMS_AT_ONCE
            ):
                windows = self._windows(
                    buckets, passage_ids[start:end], diagonals[start:end]
                )
                yield from self._verified(stream, text_ends, *windows)

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add hits, so no match is missed."""
        hashes, hashed_length = codes, 1
        while hashed_length < self._q:
            step = min(hashed_length, self._q - hashed_length)
            factor = np.uint32(pow(_HASH_MULTIPLIER, hashed_length, 1 << 32))
            hashes = hashes[:-step] * factor + hashes[step:]
            hashed_length = hashed_length + step
        return hashes * np.uint32(_HASH_MULTIPLIER) >> 32 - self._bits

    def _promising_bands(self, buckets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys of bands that meet the q-gram threshold, with diagonals rounded down.

        A band starts at every hit, so bands overlap and no match is lost at a band boundary.
        """
        positions = np.flatnonzero(self._occupied.take(buckets))
        bucket_starts = self._firsts[buckets[positions]]
        n_hits = self._firsts[buckets[positions] + 1] - bucket_starts
        for start, end in split_ranges_by_size(n_hits, _HITS_AT_ONCE):
            batch = slice(start, end + self._width + self._slack)
            keys = self._entries[concat_ranges(bucket_starts[batch], n_hits[batch])]
            keys += np.repeat(positions[batch], n_hits[batch])
            keys.sort()
            passage_ids = keys >> _DIAGONAL_BITS
            last_hit = np.arange(len(keys)) + self._needed[passage_ids] - 1
            diagonal_range = keys.take(last_hit, mode="clip") - keys
            band_keys = keys[
                (last_hit < len(keys)) & (diagonal_range <= self._budgets[passage_ids])
            ]
            yield np.unique(
                band_keys - band_keys % (1 << _DIAGONAL_BITS) % (self._slack + 1)
            )

    def _windows(
        self, buckets: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(passage, offset, position, edit lower bound)`` for windows with enough hits."""
        n_grams = self._n_grams[passage_ids]
        grams_per_window = self._lengths[passage_ids] - self._q + 1
        gram_hashes = self._grams[concat_ranges(self._starts[passage_ids], n_grams)]
        positions = concat_ranges(diagonals, n_grams)
        is_hit = np.zeros(len(gram_hashes), bool)
        for band_offset in range(2 * self._slack + 1):
            is_hit |= buckets.take(positions + band_offset, mode="clip") == gram_hashes
        cumulative_hits = lengths_to_offsets(is_hit)
        n_windows = n_grams - grams_per_window + 1
        band_ids = np.repeat(np.arange(len(passage_ids)), n_windows)
        offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
        starts = lengths_to_offsets(n_grams)[band_ids] + offsets
        sizes = grams_per_window[band_ids]
        n_misses = sizes - (cumulative_hits[starts + sizes] - cumulative_hits[starts])
        lower_bounds = -(-n_misses // self._q)
        in_budget = lower_bounds <= self._budgets[passage_ids[band_ids]]
        return (
            passage_ids[band_ids[in_budget]],
            offsets[in_budget],
            positions[starts[in_budget]],
            lower_bounds[in_budget],
        )

    def _verified(
        self, stream: np.ndarray, text_ends: np.ndarray, *windows: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Align the best candidate window per (text, passage), then any that could improve on it."""
        passage_ids, offsets, positions, lower_bounds = windows
        pair_keys = text_ends.searchsorted(positions) * len(self._lengths) + passage_ids
        order = np.argsort(lower_bounds, kind="stable")
        unique_keys, best_candidates = np.unique(pair_keys[order], return_index=True)
        pair_ids = unique_keys.searchsorted(pair_keys)
        pair_text_ids, pair_passage_ids = np.divmod(unique_keys, len(self._lengths))
        min_distances = self._budgets[pair_passage_ids] + 1
        for pending in order[best_candidates], np.delete(order, best_candidates):
            while len(
                pending := pending[
                    lower_bounds[pending] < min_distances[pair_ids[pending]]
                ]
            ):
                batch, pending = np.split(pending, [_WINDOWS_AT_ONCE])
                distances = self._align(
                    stream, passage_ids[batch], offsets[batch], positions[batch]
                )
                np.minimum.at(min_distances, pair_ids[batch], distances)
        results = np.column_stack([pair_text_ids, pair_passage_ids, min_distances])
        return map(
            tuple, results[min_distances <= self._budgets[pair_passage_ids]].tolist()
        )

    def _align(
        self,
        stream: np.ndarray,
        passage_ids: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's banded edit distance to the best substring near its position."""
        band_offsets = np.arange(3 * self._slack + 1, dtype=np.int32)[:, None]
        text_indices = (
            positions
            - self._slack
            + np.arange(self._width + len(band_offsets) - 1)[:, None]
        )
        text = stream.take(text_indices, mode="clip")
        windows = self._codes[
            self._starts[passage_ids] + offsets + np.arange(self._width)[:, None]
        ]
        lengths = self._lengths[passage_ids]
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int32)
        for row, expected_codes in enumerate(windows):
            next_costs = costs + (text[row : row + len(band_offsets)] != expected_codes)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            np.copyto(costs, next_costs, where=row < lengths)
        return costs.min(axis=0)

"""Bit prediction by logistic context mixing (Mahoney, 2005), for a batch of texts in one task.

Each predictor counts the bytes that follow each of its contexts, which gives odds for every bit of
the next byte. These are stored as log odds, signed in favor of the observed bit. All later steps
are symmetric in the sign, so the result is still a valid probability.

Counts are indexed by a 64-bit *key* that encodes the context, the predictor and the byte. Byte
contexts are encoded losslessly and word contexts as a 54-bit hash, so unrelated contexts keep
separate counts. An *event* is a byte with all its contexts, and maps to one key per predictor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np

from basketry.llm.batches import split_ranges_by_size, lengths_to_offsets

# The contexts are the last 2, 4 and 6 bytes, and the current word prefix.
N_PREDICTORS = 4
# An n-gram is a byte context plus the byte that follows it.
_ORDERS = (2, 4, 6)
_LONGEST_PREDICTOR = len(_ORDERS) - 1

_END_OF_TEXT = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_HISTORY_BYTES = 8
# The weights are updated after every block of a text.
_BLOCK_BYTES = 128
# Longer texts are split into independent parts of this size to bound memory.
_PART_BYTES = 1 << 19
_STREAM_BYTES = 1 << 18
# A new event uses as much memory as this many repeats of an existing event.
_REPEATS_PER_EVENT = 8
_BLOCKS_PER_BATCH = 32
_PARTS_PER_BATCH = 64
_ROWS_PER_BATCH = 1 << 15
# Keys are sorted in runs of this length so that reordering them stays within the CPU cache.
_KEYS_PER_RUN = 1 << 17
_DIRECTORY_BITS = 10
_CACHE_LINE_BYTES = 64
_N_GATES = 16
_GATES = np.arange(_N_GATES, dtype=np.uint8)[:, None]
_GATE_ONE_HOT = np.eye(_N_GATES, dtype=np.float32)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIERS[0]), -1, 1 << 64))
# Log-odds signs by the XOR of two keys: 1 before the first differing bit, -1 at it and 0 after it.
_BIT_SIGNS_BY_XOR = np.array([1, -1, 0], np.int8)[
    (np.arange(257)[:, None] >> np.arange(8)[::-1]).clip(0, 2)
]

_PRIOR_COUNT = 0.2
# Log odds are quantized to int8 in steps of 1/12. Mixed log odds are rounded to the same steps.
_STEPS_PER_UNIT = 12
_MAX_LEVEL = 144
_LEVELS = np.arange(-_MAX_LEVEL, _MAX_LEVEL + 1) / _STEPS_PER_UNIT
_MISS_PROBABILITIES = np.tile(1 / (1 + np.exp(_LEVELS)), 8).astype(np.float32)
# Adding this to a small float rounds it, and leaves the integer in the low bits of the sum.
_ROUNDING_BIAS = np.float32(3 << 22)
_ZERO_LEVEL_OFFSETS = np.tile(
    np.arange(8, dtype=np.int32) * len(_LEVELS) + _MAX_LEVEL, _BLOCK_BYTES
)
_ZERO_LEVEL_OFFSETS -= _ROUNDING_BIAS.view(np.int32)
_LEVEL_RANGE = np.float32(-_MAX_LEVEL), np.float32(_MAX_LEVEL)
_ONES = np.ones(8 * _BLOCK_BYTES)
_LEARNING_RATE = 0.06
_TEXT_LEARNING_RATE = 2e-4 / _STEPS_PER_UNIT
_TEXT_STEP_RANGE = np.float32(-0.05), np.float32(0.05)
_REFINER_PRIOR = 30.0


class OddsTables(Protocol):
    """Source of the predictors' log odds."""

    def hold(self, streams: Sequence[Stream]) -> InMemoryOddsTables:
        """Load the log odds needed by these streams into memory."""


def _word_hash_terms(positioned_bytes: np.ndarray) -> np.ndarray:
    """Return the word hash term for each byte, given as ``position in word << 8 | byte``."""
    terms = positioned_bytes.astype(np.uint64) + (1 << 8)
    for multiplier in _HASH_MULTIPLIERS:
        terms *= multiplier
        terms ^= terms >> 31
    return np.where(positioned_bytes >> 8, terms << 10, 0)


_WORD_HASH_TERMS = _word_hash_terms(np.arange(_N_GATES << 8))


class Stream:
    """Concatenated text parts, each padded to whole blocks so that contexts never cross parts."""

    def __init__(self, parts: Sequence[bytes]) -> None:
        self.lengths = np.array([len(part) for part in parts])
        self.n_blocks = -(-(self.lengths + _HISTORY_BYTES) // _BLOCK_BYTES)
        sizes = (self.n_blocks * _BLOCK_BYTES).tolist()
        padded = (part.ljust(size, _END_OF_TEXT) for part, size in zip(parts, sizes))
        self._buffer = b"".join([_END_OF_TEXT * _HISTORY_BYTES, *padded])
        self.size = sum(sizes)

        self._previous = np.frombuffer(
            self._buffer, np.uint8, self.size, _HISTORY_BYTES - 1
        )
        # A gate is the capped offset within the word, computed by a scan with doubling strides.
        self.gates = (
            (self._previous != ord(" ")) & (self._previous != _END_OF_TEXT[0])
        ).view(np.uint8)
        self.gates *= _N_GATES - 1
        for stride in (1, 2, 4, 8):
            np.minimum(
                self.gates[stride:],
                self.gates[:-stride] + stride,
                out=self.gates[stride:],
            )

    @property
    def is_text(self) -> np.ndarray:
        """Boolean mask that is true for text bytes and false for padding."""
        run_lengths = np.column_stack(
            [self.lengths, self.n_blocks * _BLOCK_BYTES - self.lengths]
        ).ravel()
        return np.repeat(np.tile([True, False], len(self.lengths)), run_lengths)

    def passages(self) -> Iterator[tuple[slice, _PassageContexts]]:
        """Yield ``(span, contexts)`` for word-aligned chunks that fit in the CPU cache."""
        start, gates = 0, self.gates.tobytes() + bytes(1)
        while start < self.size:
            span = slice(start, gates.find(0, min(start + _ROWS_PER_BATCH, self.size)))
            yield span, _PassageContexts(
                self._buffer[start : span.stop + _HISTORY_BYTES], self.gates[span]
            )
            start = span.stop


class _PassageContexts:
    """Per-byte contexts of a word-aligned chunk. ``text`` starts with the preceding history."""

    def __init__(self, text: bytes, gates: np.ndarray) -> None:
        # Pack each byte and the six before it into one little-endian integer.
        self.grams = np.ndarray(
            len(gates), "<u8", text, _HISTORY_BYTES - 7, strides=1
        ).astype(np.uint64)
        self.grams >>= 8
        previous = np.frombuffer(text, np.uint8, len(gates), _HISTORY_BYTES - 1)
        terms = _take_rows(_WORD_HASH_TERMS, gates * np.uint16(256) + previous)
        self._gates = gates
        self._starts = np.arange(len(gates))
        self._starts -= gates
        if len(capped := (gates == _N_GATES - 1).nonzero()[0]):
            first_capped = np.maximum.accumulate(
                capped * (gates[capped - 1] < _N_GATES - 1)
            )
            self._starts[capped] = starts = first_capped - (_N_GATES - 1)
            terms[capped] = _word_hash_terms(capped - starts << 8 | previous[capped])
        self._sums = terms.cumsum()

    def word_keys(self, indices: np.ndarray | None = None) -> np.ndarray:
        """Return the word-context keys of the bytes at ``indices``, or of all bytes by default."""
        columns = self._sums, self._starts, self.grams
        sums, starts, ngrams = (
            columns
            if indices is None
            else (_take_rows(col, indices) for col in columns)
        )
        keys = sums - _take_rows(self._sums, starts)
        keys |= ngrams >> 8 * _ORDERS[_LONGEST_PREDICTOR]
        keys |= N_PREDICTORS - 1 << 8
        return keys

    def events(self) -> np.ndarray:
        """Encode each byte and its longest context, which determines the others, as one integer."""
        events = self.grams.copy()
        long_word_idx = (self._gates > _ORDERS[_LONGEST_PREDICTOR]).nonzero()[0]
        keys = self.word_keys(long_word_idx)
        # Rotate the predictor index into the leading byte, which is always zero in an n-gram.
        events[long_word_idx] = keys << 48 | keys >> 16
        return events


def _take_rows(
    table: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return ``table[indices]`` for in-range indices. Wrap mode only skips a slow bounds check."""
    return table.take(indices, 0, out, "wrap")


def _empty_aligned(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an uninitialized, cache-aligned array so rows span as few cache lines as possible."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


class _IdAssigner:
    """Assigns sequential IDs, starting at 1, to 64-bit values.

    A hash table stores the latest value in each slot, and a lookup miss assigns a new ID. Equal
    values may get several IDs, which costs a little memory, but distinct values never share one.

    The hash is bijective. Its leading bits select the slot, which stores the remaining bits next
    to the ID, so a single memory read both finds and verifies a value.
    """

    def __init__(self, max_values: int) -> None:
        self._slot_bits = max_values.bit_length()
        self._slots = np.zeros(1 << self._slot_bits, np.uint64)
        self._latest = np.empty(2 * _ROWS_PER_BATCH, np.int32)
        self.size = 1

    def add(self, values: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Write each value's ID to ``out`` and return one input index per new ID, in ID order."""
        hashes = values * _HASH_MULTIPLIERS[1]
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        hashes <<= self._slot_bits
        ids = _take_rows(self._slots, slots)
        ids ^= hashes
        # A mismatch leaves high bits set. An empty slot may leave 0, which underflows below.
        miss_idx = (ids - 1 >= len(self._slots) - 1).nonzero()[0]
        ids[miss_idx], inserted = self._append(
            _take_rows(hashes, miss_idx), _take_rows(slots, miss_idx)
        )
        out[:] = ids
        return _take_rows(miss_idx, inserted)

    def _append(
        self, hashes: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign IDs to new values, using a small scratch table to deduplicate most of them."""
        indices = np.arange(len(slots), dtype=np.int32)
        buckets = slots & len(self._latest) - 1
        self._latest[buckets] = indices
        canonical = _take_rows(self._latest, buckets).astype(np.intp)
        is_collision = (_take_rows(hashes, canonical) != hashes) | (
            _take_rows(slots, canonical) != slots
        )
        collisions = is_collision.nonzero()[0]
        canonical[collisions] = collisions
        inserted = (canonical == indices).nonzero()[0]
        ids = np.empty_like(hashes)
        ids[inserted] = new_ids = np.arange(
            self.size, self.size + len(inserted), dtype=np.uint64
        )
        self._slots[_take_rows(slots, inserted)] = (
            _take_rows(hashes, inserted) | new_ids
        )
        self.size += len(inserted)
        return _take_rows(ids, canonical), inserted


def _approx_factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values with most duplicates removed, and each input's index into that array."""
    id_assigner = _IdAssigner(len(values))
    codes = np.empty(len(values), np.int32)
    deduplicated = [np.zeros(1, np.uint64)]
    for start in range(0, len(values), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        deduplicated.append(
            _take_rows(values[batch], id_assigner.add(values[batch], codes[batch]))
        )
    return np.concatenate(deduplicated), codes


class StreamGroup:
    """Streams whose bytes are mapped to event IDs, so repeated events share all downstream work.

    The capacity is ``size`` bytes if every event is unique, and grows as more events repeat.
    """

    def __init__(self, size: int) -> None:
        self.streams: list[Stream] = []
        self.owners: list[Any] = []
        self._events = _IdAssigner(size)
        self._grams = np.zeros(size + 1, np.uint64)
        self._words = np.zeros(size + 1, np.uint64)
        self._room = np.empty(_REPEATS_PER_EVENT * size, np.int32)
        self._numbers = self._room[:0]

    def __iter__(self) -> Iterator[Stream]:
        return iter(self.streams)

    def has_room_for(self, stream: Stream) -> bool:
        """Return whether the stream fits even if all its events are new."""
        used = len(self._numbers) + (_REPEATS_PER_EVENT - 1) * self._events.size
        return used + _REPEATS_PER_EVENT * stream.size <= len(self._room)

    def add(self, stream: Stream, owners: Any = None) -> None:
        """Add a stream and assign event IDs to its bytes. Padding gets ID 0."""
        self.streams.append(stream)
        self.owners.append(owners)
        self._numbers = self._room[: len(self._numbers) + stream.size]
        event_ids = self._numbers[-stream.size :]
        for span, passage in stream.passages():
            new_idx = self._events.add(passage.events(), event_ids[span])
            new_ids = slice(self._events.size - len(new_idx), self._events.size)
            self._grams[new_ids] = _take_rows(passage.grams, new_idx)
            self._words[new_ids] = passage.word_keys(new_idx)
        event_ids *= stream.is_text

    def close(self) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Release the event buffers and return the events' keys, concatenated by predictor.

        Also returns the boundaries between predictors and four index arrays: middle to short
        n-grams, events to middle n-grams, events to word keys, and bytes to events.
        """
        n_events = self._events.size
        event_ids = self._numbers
        long = self._grams[:n_events]
        words = self._words[:n_events]
        del self._events, self._grams, self._words, self._numbers, self._room
        words, word_idx = _approx_factorize(words)
        middle, middle_idx = _approx_factorize(_truncate_ngrams(long, 1))
        short, short_idx = _approx_factorize(_truncate_ngrams(middle, 0))
        keys = np.concatenate([short, middle, long, words])
        bounds = np.cumsum([len(short), len(middle), len(long)])
        for predictor, ngrams in enumerate(np.split(keys, bounds)[:-1]):
            for batch in np.split(
                ngrams, range(_ROWS_PER_BATCH, len(ngrams), _ROWS_PER_BATCH)
            ):
                batch[:] = _ngrams_to_keys(batch, predictor)
        return keys, bounds, (short_idx, middle_idx, word_idx, event_ids)


class InMemoryOddsTables:
    """Log odds for a stream group, from one ``lookup_fn`` call that overwrites keys with odds.

    Blocks are indexed consecutively across all streams.
    """

    def __init__(
        self, group: StreamGroup, lookup_fn: Callable[[np.ndarray], None]
    ) -> None:
        keys, bounds, (short_idx, middle_idx, word_idx, event_ids) = group.close()
        runs = np.split(keys, range(_KEYS_PER_RUN, len(keys), _KEYS_PER_RUN))
        sort_orders = []
        for run in runs:
            order = _argsort_by_leading_bits(run)
            run[:] = _take_rows(run, order)
            sort_orders.append(order.astype(np.int32))
        lookup_fn(keys)
        for run in reversed(runs):
            run[sort_orders.pop().astype(np.intp)] = run.copy()
        short, middle, long, words = np.split(keys, bounds)
        lower_order_odds = _empty_aligned((len(middle), N_PREDICTORS), np.uint64)
        lower_order_odds[:, 0], lower_order_odds[:, 1] = short.take(short_idx), middle
        self._odds = _empty_aligned((len(long), N_PREDICTORS), np.uint64)
        self._odds[0] = 0
        for start in range(1, len(long), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            odds = _take_rows(lower_order_odds, middle_idx[batch], self._odds[batch])
            odds[:, 2], odds[:, 3] = long[batch], _take_rows(words, word_idx[batch])
        self.streams = group.streams
        self._numbers = event_ids.reshape(-1, _BLOCK_BYTES)
        self.nbytes = self._odds.nbytes + self._numbers.nbytes

    def odds(
        self, blocks: np.ndarray | slice, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the blocks' log odds by byte and predictor, packed eight to a uint64."""
        return _take_rows(self._odds, self._numbers[blocks].ravel(), out)

    def predictions(self, blocks: np.ndarray | slice) -> np.ndarray:
        """Return log odds indexed by predictor, block and bit, with 0 for padding."""
        return (
            self.odds(blocks)
            .T.copy()
            .view(np.int8)
            .reshape(N_PREDICTORS, -1, 8 * _BLOCK_BYTES)
        )


def _argsort_by_leading_bits(keys: np.ndarray) -> np.ndarray:
    """Approximate ``argsort`` much faster by replacing each key's low bits with its index."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def _ngrams_to_keys(ngrams: np.ndarray, predictor: int) -> np.ndarray:
    """Encode n-grams as keys. An odd multiplier distributes contexts evenly without collisions."""
    context_bits = 8 * _ORDERS[predictor]
    keys = ngrams & (1 << context_bits) - 1
    keys *= _HASH_MULTIPLIERS[0] << 16
    keys |= ngrams >> context_bits
    keys |= predictor << 8
    return keys


def _keys_to_long_ngrams(keys: np.ndarray) -> np.ndarray:
    """Decode keys of the highest-order predictor back into n-grams."""
    ngrams = keys >> 16
    ngrams *= _HASH_MULTIPLIER_INVERSE << 16
    ngrams >>= 16
    ngrams |= keys << 56 >> 8
    return ngrams


def _truncate_ngrams(ngrams: np.ndarray, predictor: int) -> np.ndarray:
    """Truncate n-grams of the next higher order to the order of ``predictor``."""
    return ngrams >> 8 * (_ORDERS[predictor + 1] - _ORDERS[predictor])


def modelled_bytes(text: bytes) -> bytes:
    """Normalize model input: lowercase A-Z, collapse and trim whitespace, and add an end marker."""
    text = text.translate(_NORMALIZATION_TABLE)
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text.strip() + _END_OF_TEXT


def streams(texts: Sequence[bytes]) -> Iterator[tuple[list[int], Stream]]:
    """Batch ``modelled_bytes`` output into streams of bounded size, with each part's text index."""
    splits = [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(0, len(text), _PART_BYTES)
    ]
    # Group parts of similar length so they can be processed in lockstep for most of their blocks.
    splits.sort(key=lambda split: len(texts[split[0]]) - split[1])
    parts = [texts[i][offset : offset + _PART_BYTES] for i, offset in splits]
    for start, end in split_ranges_by_size(
        [len(part) + _BLOCK_BYTES for part in parts], _STREAM_BYTES
    ):
        yield [i for i, _ in splits[start:end]], Stream(parts[start:end])


def count_keys(
    all_streams: Iterable[Stream], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted highest-order n-gram and word keys with counts, per ``size`` bytes of text."""
    buffer, n_keys = np.empty(2 * size, np.uint64), 0
    for keys in (keys for stream in all_streams for keys in _iter_longest_keys(stream)):
        while len(keys):
            chunk, keys = keys[: len(buffer) - n_keys], keys[len(buffer) - n_keys :]
            buffer[n_keys : n_keys + len(chunk)] = chunk
            n_keys = (n_keys + len(chunk)) % len(buffer)
            if not n_keys:
                yield _count_unique(buffer)
    if n_keys:
        yield _count_unique(buffer[:n_keys])


def _iter_longest_keys(stream: Stream) -> Iterator[np.ndarray]:
    is_text = stream.is_text
    for span, passage in stream.passages():
        yield _ngrams_to_keys(passage.grams, _LONGEST_PREDICTOR)[is_text[span]]
        yield passage.word_keys()[is_text[span]]


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    starts = _run_starts(keys)
    return _take_rows(keys, starts), np.diff(starts, append=len(keys))


def derive_lower_order_counts(
    keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the counts that ``count_keys`` omits, as nearly sorted runs for ``merge_counts``.

    A lower-order n-gram's count is the sum over the highest-order n-grams with that suffix.
    """
    long_idx = (keys.astype(np.uint16) >> 8 == _LONGEST_PREDICTOR).nonzero()[0]
    ngrams = _keys_to_long_ngrams(_take_rows(keys, long_idx))
    counts = _take_rows(counts, long_idx)
    for predictor in reversed(range(_LONGEST_PREDICTOR)):
        ngrams, codes = _approx_factorize(_truncate_ngrams(ngrams, predictor))
        higher_order_counts = counts
        counts = np.zeros(len(ngrams), np.int64)
        np.add.at(counts, codes, higher_order_counts)
        keys = _ngrams_to_keys(ngrams, predictor)
        order = _argsort_by_leading_bits(keys)
        order = order[(counts > 0).take(order)]
        yield keys.take(order), counts.take(order)


def merge_counts(
    runs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``(keys, counts)`` runs by key into one sorted run. Fast if each is nearly sorted."""
    keys, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    counts = counts.take(order)
    del order
    last_idx = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    sums = np.cumsum(counts, out=counts).take(last_idx)
    sums[1:] -= sums[:-1]
    return keys.take(last_idx), sums


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def compute_log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute packed per-bit log odds for sorted keys that cover complete contexts.

    The second row holds leave-one-out log odds. Use these when training the mixer on text that
    was included in the counts, so that it generalizes to unseen text.
    """
    prefix_sums = lengths_to_offsets(counts)
    key_xors = np.pad(
        np.minimum(keys[1:] ^ keys[:-1], 256).astype(np.int16), 1, constant_values=256
    )

    def count_by_prefix(n_bits: int) -> np.ndarray:
        bounds = np.flatnonzero(key_xors >= 256 >> n_bits)
        return np.repeat(
            np.diff(prefix_sums.take(bounds)).astype(float), np.diff(bounds)
        )

    odds = np.empty((2, len(keys), 8), np.int8)
    parent_counts = count_by_prefix(0)
    for bit in range(8):
        bit_counts = count_by_prefix(bit + 1)
        opposite_counts = parent_counts - bit_counts + _PRIOR_COUNT
        parent_counts = bit_counts
        for leave_out, odds_row in enumerate(odds):
            ratio = (bit_counts - leave_out + _PRIOR_COUNT) / opposite_counts
            odds_row[:, bit] = np.rint(_STEPS_PER_UNIT * np.log(ratio)).clip(-127, 127)
    return odds.view(np.uint64)[..., 0]


def look_up_odds(
    query_keys: np.ndarray, keys: np.ndarray, odds: np.ndarray
) -> np.ndarray:
    """Look up the log odds of ``query_keys`` in the sorted table of counted ``keys``.

    For a byte not seen in its context, the odds are derived from the counted byte with the longest
    common bit prefix. An unseen context has even odds.
    """
    indices = _search_sorted_keys(query_keys, keys)
    result = _take_rows(odds, indices)
    distances = _take_rows(keys, indices) ^ query_keys
    miss_idx = (distances != 0).nonzero()[0]
    next_idx = _take_rows(indices, miss_idx)
    next_dist = _take_rows(distances, miss_idx)
    prev_dist = keys.take(next_idx - 1, mode="clip") ^ _take_rows(query_keys, miss_idx)
    nearest_idx = next_idx - (prev_dist < next_dist)
    signs = _take_rows(
        _BIT_SIGNS_BY_XOR,
        np.minimum(np.minimum(prev_dist, next_dist), 256).view(np.int64),
    )
    result[miss_idx] = (
        _take_rows(odds, nearest_idx).view(np.int8) * signs.ravel()
    ).view(np.uint64)
    return result


def _search_sorted_keys(query_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute ``keys[:-1].searchsorted(query_keys)``, faster for evenly distributed keys.

    An index on the leading bits narrows each range, then a vectorized binary search finishes.
    """
    key_range = int(keys[-1] - keys[0])
    shift = max(key_range.bit_length() - _DIRECTORY_BITS, 0)
    bounds = np.arange((key_range >> shift) + 1, dtype=np.uint64) << shift
    directory = keys.searchsorted(bounds + keys[0])
    indices = _take_rows(
        directory,
        (query_keys.clip(keys[0], keys[-1]) - keys[0] >> shift).view(np.int64),
    )
    for bit in reversed(
        range(int(np.diff(directory, append=len(keys)).max()).bit_length())
    ):
        step = (keys[(1 << bit) - 1 :].take(indices, mode="clip") < query_keys).astype(
            np.intp
        )
        step <<= bit
        indices += step
    return np.minimum(indices, len(keys) - 1, out=indices)


class Mixer:
    """Combines the predictors with weights gated by byte offset in the word and bit position.

    The mixed probability is then calibrated against the bit frequency observed at that probability.
    """

    def __init__(self) -> None:
        self._weights = np.full(
            (N_PREDICTORS, _N_GATES, 8), 1 / N_PREDICTORS, np.float32
        )
        self._squares = np.ones_like(self._weights)
        self._seen = np.zeros((8, len(_LEVELS)))

    @classmethod
    def restore(cls, weights: list[float], seen: list[float]) -> Mixer:
        """Rebuild a mixer from the output of ``state``."""
        mixer = cls()
        mixer._weights.flat, mixer._seen.flat = weights, seen
        return mixer

    def state(self) -> dict[str, list[float]]:
        """Return the weights and calibration counts as keyword arguments for ``restore``."""
        return {
            "weights": self._weights.ravel().tolist(),
            "seen": self._seen.ravel().tolist(),
        }

    def learn(self, tables: InMemoryOddsTables) -> None:
        """Train online, updating weights per mini-batch and calibration counts per stream."""
        batches = _allocate_batches(_BLOCKS_PER_BATCH)
        offset = 0
        gradient = np.empty_like(self._weights)
        for stream in tables.streams:
            order = np.random.default_rng(0).permutation(stream.size // _BLOCK_BYTES)
            gates = stream.gates.reshape(-1, _BLOCK_BYTES)[order]
            blocks = offset + order
            level_counts = np.zeros(self._seen.size, np.int64)
            for start in range(0, len(order), _BLOCKS_PER_BATCH):
                batch_blocks = blocks[start : start + _BLOCKS_PER_BATCH]
                batch_gates = gates[start : start + _BLOCKS_PER_BATCH].ravel()
                batch = batches[len(batch_blocks)]
                tables.odds(batch_blocks, batch.odds)
                batch.mix(self._weights, batch_gates.astype(np.intp))
                level_counts += np.bincount(batch.levels, minlength=len(level_counts))
                batch.joint_gradient(batch_gates, gradient)
                self._squares += gradient**2
                self._weights += _LEARNING_RATE * gradient / np.sqrt(self._squares)
            self._seen += level_counts.reshape(8, -1)
            offset += len(order)

    def bits(self, stream: Stream, tables: OddsTables) -> np.ndarray:
        """Return the code length in bits of each part of a stream."""
        return self.held_bits(tables.hold([stream]))

    def held_bits(self, tables: InMemoryOddsTables) -> np.ndarray:
        """Return the code length in bits of each part of the streams in ``tables``.

        Each part starts from the trained weights and adapts its own copy block by block. Parts
        of similar length are processed in lockstep, but are scored independently.
        """
        lengths = np.concatenate([stream.lengths for stream in tables.streams])
        n_blocks = np.concatenate([stream.n_blocks for stream in tables.streams])
        gates = np.concatenate([stream.gates for stream in tables.streams]).reshape(
            -1, _BLOCK_BYTES
        )
        starts = lengths_to_offsets(n_blocks)
        longest_first = np.argsort(-n_blocks)
        batches = _allocate_batches(_PARTS_PER_BATCH)
        costs = self._refined_costs()
        gate_offsets = np.arange(_PARTS_PER_BATCH)[:, None] * _N_GATES
        totals = np.zeros(len(lengths))
        for start in range(0, len(lengths), _PARTS_PER_BATCH):
            parts = longest_first[start : start + _PARTS_PER_BATCH]
            weights, updates = _empty_aligned(
                (2, N_PREDICTORS, len(parts), _N_GATES, 8), np.float32
            )
            weights[:] = self._weights[:, None]
            weights_by_gate = weights.reshape(N_PREDICTORS, -1, 8)
            steps = np.arange(n_blocks[parts[0]])[:, None]
            n_active = (steps < n_blocks[parts]).sum(axis=1).tolist()
            # Padding bits have even odds and cost exactly one bit each, so subtract them up front.
            block_costs = -8.0 * ((steps + 1) * _BLOCK_BYTES - lengths[parts]).clip(
                0, _BLOCK_BYTES
            )
            for n, blocks, bits in zip(n_active, steps + starts[parts], block_costs):
                batch, update = batches[n], updates[:, :n]
                batch_gates = _take_rows(gates, blocks[:n]).astype(np.intp)
                tables.odds(blocks[:n], batch.odds)
                batch.mix(weights_by_gate, (gate_offsets[:n] + batch_gates).ravel())
                bits[:n] += batch.block_sums(costs)
                batch.block_gradients(batch_gates, update)
                update *= _TEXT_LEARNING_RATE
                # A block has little data per gate, so each predictor also gets a shared update.
                update += update.sum(axis=(2, 3), keepdims=True)
                weights[:, :n] += update.clip(*_TEXT_STEP_RANGE, out=update)
            totals[parts] = block_costs.cumsum(axis=0)[
                n_blocks[parts] - 1, np.arange(len(parts))
            ]
        return totals

    def _refined_costs(self) -> np.ndarray:
        prior_counts = _REFINER_PRIOR / (1 + np.exp(-_LEVELS))
        probability = (self._seen + prior_counts) / (
            self._seen + self._seen[:, ::-1] + _REFINER_PRIOR
        )
        return -np.log2(probability).ravel()


def _allocate_batches(max_blocks: int) -> dict[int, _Batch]:
    """Create a batch for each block count, all sharing one buffer that stays in the CPU cache."""
    buffer = _empty_aligned(
        (2 * N_PREDICTORS * _BLOCK_BYTES * max_blocks, 8), np.float32
    )
    return {n: _Batch(n, buffer) for n in range(1, max_blocks + 1)}


class _Batch:
    """Workspace for a mini-batch of blocks. Fill ``odds``, call ``mix``, compute a gradient last."""

    def __init__(self, n_blocks: int, buffer: np.ndarray) -> None:
        planes = buffer[: 2 * N_PREDICTORS * _BLOCK_BYTES * n_blocks].reshape(
            -1, _BLOCK_BYTES * n_blocks, 8
        )
        self._inputs = list(planes[:N_PREDICTORS])
        scratch = planes[N_PREDICTORS:]
        # These views overlap: successive steps reuse the same scratch memory.
        self.odds = scratch[0].view(np.uint64)
        self._by_predictor = scratch[1].view(np.uint64).reshape(N_PREDICTORS, -1)
        self._term, self._mixed = scratch[0], scratch[2]
        self._rounded = scratch[2].view(np.int32).reshape(n_blocks, -1)
        self.levels = scratch[:2].view(np.int64).ravel()
        self._values = scratch[2:].view(float).reshape(n_blocks, -1)
        self._is_gate = scratch[:2].reshape(_N_GATES, -1)

    def mix(self, weights: np.ndarray, gates: np.ndarray) -> None:
        """Store each bit's mixed log odds in ``levels``, as a flat (bit position, level) index."""
        mixed, term = self._mixed, self._term
        self._by_predictor[:] = self.odds.T
        odds = self._by_predictor.view(np.int8).reshape(N_PREDICTORS, -1, 8)
        for predictor, inputs in enumerate(self._inputs):
            inputs[:] = odds[predictor]
            product = _take_rows(
                weights[predictor], gates, term if predictor else mixed
            )
            product *= inputs
            if predictor:
                mixed += term
        mixed.clip(*_LEVEL_RANGE, out=mixed)
        mixed += _ROUNDING_BIAS
        self._rounded += _ZERO_LEVEL_OFFSETS
        self.levels[:] = self._rounded.ravel()

    def block_sums(self, level_values: np.ndarray) -> np.ndarray:
        """Look up each bit's level in ``level_values`` and sum the results per block."""
        _take_rows(level_values, self.levels, self._values.ravel())
        return np.vecdot(self._values, _ONES)

    def joint_gradient(self, gates: np.ndarray, out: np.ndarray) -> None:
        """Write the whole batch's gradient to ``out``, by predictor, gate and bit position."""
        errors = self._misses()
        self._is_gate[:] = (_GATES == gates).view(np.uint8)
        for bit_grads, predictor_grad in zip(self._inputs, out):
            bit_grads *= errors
            bit_grads /= _STEPS_PER_UNIT
            np.matmul(self._is_gate, bit_grads, out=predictor_grad)

    def block_gradients(self, gates: np.ndarray, out: np.ndarray) -> None:
        """Write gradients to ``out`` in quantization steps, by predictor, block, gate and bit."""
        errors = self._misses()
        block_shape = (len(gates), _BLOCK_BYTES, -1)
        gate_one_hot = _take_rows(
            _GATE_ONE_HOT, gates, self._is_gate.reshape(block_shape)
        ).mT
        for bit_grads, predictor_grad in zip(self._inputs, out):
            bit_grads *= errors
            np.matmul(gate_one_hot, bit_grads.reshape(block_shape), out=predictor_grad)

    def _misses(self) -> np.ndarray:
        return _take_rows(_MISS_PROBABILITIES, self.levels.reshape(-1, 8), self._mixed)

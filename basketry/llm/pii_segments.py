"""Task-local generation of candidate PII segments and their span-level features.

An entity has at most ``MAX_TOKENS`` tokens on one line and contains an *anchor*: a digit, an at
sign or an honorific. It extends at most ``_ANCHOR_RADIUS`` characters from an anchor. Text outside
that radius cannot be part of an entity, so it is not scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np

from basketry.llm.batches import lengths_to_offsets
from basketry.llm.pii_rules import LUHN_DOUBLED

MAX_TOKENS = 16
FEATURE_BITS = 17

_ANCHOR_RADIUS = 64
_ANCHOR = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]|(?:Mrs?|Ms|Dr|Prof)\b")
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_REST_OF_WORD = re.compile(r"[^\W_]*")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_POWERS = _HASH_MULTIPLIER ** np.arange(MAX_TOKENS, dtype=np.uint64)

# Token classes. Each symbol has its own class: its code point plus ``_SYMBOL``.
_EDGE, _NUMBER, _LOWER, _CAPITALISED, _LETTERS, _MIXED, _SYMBOL = range(7)
_START_SYMBOL_CLASSES = (_SYMBOL + ord("+"), _SYMBOL + ord("("))
_LINE_BREAK_CLASS = _SYMBOL + ord("\n")


def find_anchor_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ``(start, end)`` windows around anchors, extended to token boundaries."""
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - _ANCHOR_RADIUS > end:
            if end:
                yield start, end
            start = anchor.start() - _ANCHOR_RADIUS
            while start > end and text[start - 1].isalnum():
                start -= 1
        if anchor.end() + _ANCHOR_RADIUS > end:
            end = _REST_OF_WORD.match(
                text, min(len(text), anchor.end() + _ANCHOR_RADIUS)
            ).end()
    if end:
        yield start, end


def _token_class(token: str) -> int:
    if token.isalpha():
        return (
            _LOWER if token.islower() else _CAPITALISED if token.istitle() else _LETTERS
        )
    if token.isalnum():
        return _NUMBER if token.isdigit() else _MIXED
    return _SYMBOL + ord(token)


class Segments:
    """The tokens of one anchor window, padded with an empty sentinel token at each end."""

    def __init__(self, text: str, start: int, end: int) -> None:
        token_rows = [
            (
                *match.span(),
                _token_class(token := match[0]),
                zlib.crc32(token.lower().encode()),
                token.isdigit() and (len(token), token) > (3, "255"),
            )
            for match in _TOKEN.finditer(text, start, end)
        ]
        token_columns = np.array(
            [(start, start, _EDGE, 0, 0), *token_rows, (end, end, _EDGE, 0, 0)]
        ).T
        self.starts, self.ends, self._classes, self._words, exceeds_octet = (
            token_columns
        )
        classes = self._classes
        lengths = self.ends - self.starts
        self._spaced = np.append(False, self.starts[1:] > self.ends[:-1])
        self._is_word = (classes > _EDGE) & (classes < _SYMBOL)
        self._may_begin = (
            self._is_word
            | (classes == _START_SYMBOL_CLASSES[0])
            | (classes == _START_SYMBOL_CLASSES[1])
        )
        self._last_word = np.maximum.accumulate(np.arange(len(classes)) * self._is_word)
        length_bins = (classes == _NUMBER) * lengths.clip(0, 20) + (
            classes == _MIXED
        ) * (lengths // 8)
        self._shapes = classes * 32 + length_bins.clip(0, 31)

        codes = np.frombuffer(
            text[start:end].encode("ascii", "replace"), np.uint8
        ) - ord("0")
        digit_positions = np.flatnonzero(codes < 10)
        digits = codes[digit_positions]
        doubled = np.take(LUHN_DOUBLED, digits)
        parity = np.arange(len(digits)) % 2
        self._luhn = np.array(
            [lengths_to_offsets(np.where(parity == p, doubled, digits)) for p in (0, 1)]
        )
        bounds = np.append(self.starts, end)
        anchor_positions = [
            anchor.start() for anchor in _ANCHOR.finditer(text, start, end)
        ]
        self._anchors_before = np.searchsorted(anchor_positions, bounds)
        self._digits_before = np.searchsorted(digit_positions + start, bounds)
        self._breaks_before = lengths_to_offsets(classes == _LINE_BREAK_CLASS)
        token_masks = [
            (classes >= _LOWER) & (classes <= _LETTERS),
            classes == _MIXED,
            exceeds_octet,
            classes == _SYMBOL + ord("@"),
            self._spaced,
        ]
        self._counts_before = np.array(
            [lengths_to_offsets(mask) for mask in token_masks]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(
        self, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Enumerate the segments starting in the token range ``[low, high)``, ordered by start.

        Returns start token indices, exclusive end indices, and a row of hashed features per segment.
        """
        first_tokens = low + np.flatnonzero(self._may_begin[low:high])[:, None]
        last_tokens = np.minimum(first_tokens + np.arange(MAX_TOKENS), len(self) - 1)
        is_valid = (
            self._is_word[last_tokens]
            & (
                self._anchors_before[last_tokens + 1]
                > self._anchors_before[first_tokens]
            )
            & (
                self._breaks_before[last_tokens + 1]
                == self._breaks_before[first_tokens]
            )
        )
        has_inner_space = self._spaced[last_tokens] & (last_tokens > first_tokens)
        sequence_hashes = [
            np.cumsum(
                (2 * codes[last_tokens] + has_inner_space).astype(np.uint64)
                * _HASH_POWERS,
                axis=1,
            )[is_valid]
            for codes in (self._shapes, self._classes)
        ]
        first = np.broadcast_to(first_tokens, last_tokens.shape)[is_valid]
        last = last_tokens[is_valid]
        return (
            first,
            last + 1,
            self._features(first, last, *(h.view(np.int64) for h in sequence_hashes)),
        )

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        shape_hash: np.ndarray,
        class_hash: np.ndarray,
    ) -> np.ndarray:
        end = last + 1
        classes = self._classes
        space_before = self._spaced
        counts = self._counts_before[:, end] - self._counts_before[:, first]
        n_words, n_mixed, n_over_255, n_at_signs, n_spaces = counts
        n_spaces = n_spaces - space_before[first]
        digit_start = self._digits_before[first]
        digit_end = self._digits_before[end]
        n_digits = np.minimum(digit_end - digit_start, 21)
        passes_luhn = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        length_bin = np.minimum((self.ends[last] - self.starts[first]) // 4, 12)
        content_flags = (n_digits > 0) + 2 * (n_words > 0) + 4 * (n_mixed > 0)
        prev_word = self._last_word[first - 1]
        second_prev_word = self._last_word[np.maximum(prev_word - 1, 0)]
        attached_left = (
            ~space_before[first]
            & ~space_before[first - 1]
            & self._is_word[np.maximum(first - 2, 0)]
        )
        lookahead = np.minimum(end + 1, len(self) - 1)
        attached_right = (
            ~space_before[end] & ~space_before[lookahead] & self._is_word[lookahead]
        )
        feature_templates = (
            (content_flags,),
            (shape_hash,),
            (class_hash,),
            (class_hash, n_over_255 > 0),
            (shape_hash, passes_luhn & (n_digits > 12)),
            (content_flags, n_digits, passes_luhn & (n_digits > 12)),
            (content_flags, length_bin, n_spaces),
            (n_words, n_spaces, n_at_signs),
            (self._shapes[first], self._shapes[last]),
            (self._words[first] * (classes[first] == _CAPITALISED), content_flags),
            (classes[first - 1], space_before[first]),
            (classes[end], space_before[end], classes[last]),
            (attached_left, attached_right),
            (self._words[prev_word], content_flags, n_spaces > 0),
            (self._words[second_prev_word], content_flags, n_spaces > 0),
        )
        hashes = np.empty((len(feature_templates), len(first)), np.int64)
        for template_idx, parts in enumerate(feature_templates):
            feature_hash = template_idx + 1
            for part in parts:
                feature_hash = feature_hash * 0x100000001B3 + part
            hashes[template_idx] = feature_hash
        return (
            hashes.T.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
        ).astype(np.intp)

"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketry.llm.batches import concat_ranges, slice_batches
from basketry.llm.rows import cast_text_to_binary, select_deduplicated_texts

ID_BYTES = 4

_DEFAULT_TOKENIZER = "word_bpe_49k.json"
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 1 << 20
# The word cache is cleared when it exceeds this size, including Python's per-entry overhead.
_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130
# Most words contain only these letters, optionally followed by this punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = b'.,;:!?")#$%&*'
_PROBE_TEXT = (
    " One two  3\tfour's\n\nfive, (six)\r\n- -\x0b7 8\x0cé \u0301a \u00c9t\u00e9?! "
)


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return _pack_ids(encoding.ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIdCache(dict):
    """Lazy cache of token ids by word. Plain words bypass the normalizer and pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._n_bytes = 0

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        stem_text = stem.decode(errors="replace")
        if not stem_text or stem_text.strip(_LETTERS):
            ids = _encode(self._tokenizer, word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._tokenize(stem_text.translate(self._spelling))
                ]
            )
        self._n_bytes += len(word) + len(ids) + _ENTRY_BYTES
        if self._n_bytes > _CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without special tokens.

    Caching token ids per word is several times faster. The cache is used only if it matches the
    tokenizer's output on a probe text covering whitespace, letters, punctuation and the tokenizer's
    added tokens. Otherwise, encoding falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordIdCache(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated_words = [
            f"word{suffix}"
            for suffix in (*_PUNCTUATION.decode(), _PUNCTUATION.decode())
        ]
        probe = " ".join(
            [_PROBE_TEXT, _LETTERS, *punctuated_words, *added_tokens]
        ).encode()
        self.works_by_words = self._by_words(probe) == _encode(self._tokenizer, probe)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if self.works_by_words:
            return [self._by_words(text) for text in texts]
        return [_encode(self._tokenizer, text) for text in texts]

    def _by_words(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` rows of ``capacity`` tokens.

    Each document ends with ``eos_token_id``, so a null or empty text yields one single-token piece.
    Only the last piece of a document may be shorter than ``capacity``. ``start`` is the piece's
    token offset within the document, and ``ids`` holds little-endian 32-bit integers. Input rows
    are deduplicated by id. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer_file or default_tokenizer_file())
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            encoded = [
                ids + eos_bytes for ids in encoder.encode(batch["text"].to_pylist())
            ]
            piece_bytes = capacity * ID_BYTES
            pieces = [
                ids[i : i + piece_bytes]
                for ids in encoded
                for i in range(0, len(ids), piece_bytes)
            ]
            n_pieces = np.array([-(-len(ids) // piece_bytes) for ids in encoded])
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": [len(ids) // ID_BYTES for ids in pieces],
                    "ids": pieces,
                }
            )

    return cast_text_to_binary(select_deduplicated_texts(documents)).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )

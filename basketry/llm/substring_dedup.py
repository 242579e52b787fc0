"""Cross-document substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at every word with the minimum
hash in a ten-word sliding window. Boundaries depend only on local content, so an insertion does
not affect the remaining chunks.

Chunks must be short to locate passage boundaries, but short word sequences repeat by chance in a
large corpus. Each chunk is therefore identified by the digest of its *run*: the chunk plus enough
following chunks to reach a minimum length. A run is removed if its digest also occurs in a
document with a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from basketry.llm.batches import slice_batches
from basketry.llm.rows import cast_text_to_binary, select_deduplicated_texts, join_by_id

_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")
# Bits shifted per byte. The 32-bit hash therefore covers eight bytes, or up to four words.
_GEAR_SHIFT = 4
_HASHED_WORDS = 4
_MAX_CHUNK_WORDS = 10
# After this many bytes without whitespace (e.g. in Chinese), the hash picks pseudo-word boundaries.
_MAX_WORD_BYTES = 64
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_SLICE_BYTES = 16 << 20


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << shift) + gear[byte]`` at every byte using recursive doubling."""
    hashes = _GEAR_TABLE.take(data)
    for span in (1, 2, 4):
        hashes[span:] += hashes[:-span] << _GEAR_SHIFT * span
    return hashes


def find_chunk_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk boundaries, including both ends of the text, as byte offsets and word indices."""
    data = np.frombuffer(text, np.uint8)
    hashes = compute_gear_hashes(data)
    starts = _find_word_starts(data, hashes)
    is_boundary = np.zeros(len(starts), bool)
    is_boundary[[0, -1]] = True
    if len(starts) - 2 >= _MAX_CHUNK_WORDS:
        windows = sliding_window_view(hashes[starts[1:-1] - 1], _MAX_CHUNK_WORDS)
        is_boundary[windows.argmin(axis=1) + np.arange(1, len(windows) + 1)] = True
    word_indices = np.flatnonzero(is_boundary)
    return starts[word_indices], word_indices


def _find_word_starts(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the byte offsets of candidate chunk boundaries, including both ends of the text."""
    is_space = _IS_SPACE.take(data)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_space[:-1] > is_space[1:]
    starts = np.flatnonzero(is_start)
    lengths = starts[1:] - starts[:-1]
    if lengths.max(initial=0) <= _MAX_WORD_BYTES:
        return starts
    exceeds_limit = (
        np.arange(len(data)) - np.repeat(starts[:-1], lengths) > _MAX_WORD_BYTES
    )
    is_char_start = ((data & 0xC0) != 0x80) & ~is_space
    is_start[1:-1] |= (exceeds_limit & is_char_start)[1:] & (hashes[:-1] < 1 << 30)
    return np.flatnonzero(is_start)


def _hash_runs(
    text: bytes, run_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and 128-bit digest (two int64s) of every run."""
    offsets, word_indices = find_chunk_boundaries(text)
    end_indices = word_indices.searchsorted(word_indices + run_words)
    ends = offsets[end_indices[end_indices < len(word_indices)]]
    starts = offsets[: len(ends)]
    if len(ends) and ends[-1] < len(text):
        starts = np.append(starts, starts[-1])
        ends = np.append(ends, len(text))
    runs = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, runs)), "<i8")
    return starts, ends, digests.reshape(-1, 2)


def _emit_run_digests(
    batches: Iterable[pa.RecordBatch], run_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per digest and document.

    ``beaten`` is true if a document with a smaller id in the same batch has the same digest.
    """
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        digests = [_hash_runs(text.as_py(), run_words)[2] for text in batch["text"]]
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(doc_digests) for doc_digests in digests]
        )
        high, low = np.concatenate(digests).T
        order = np.lexsort((doc_ids, high))
        doc_ids = doc_ids[order]
        high = high[order]
        low = low[order]
        seen_in_batch, seen_in_doc = np.zeros((2, len(doc_ids)), bool)
        seen_in_batch[1:] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
        seen_in_doc[1:] = seen_in_batch[1:] & (doc_ids[1:] == doc_ids[:-1])
        runs = pa.record_batch(
            {"doc_id": doc_ids, "high": high, "low": low, "beaten": seen_in_batch}
        )
        yield runs.filter(~seen_in_doc)


def _remove_repeated_runs(
    text: bytes, duplicate_digests: list[int] | None, run_words: int
) -> tuple[bytes, list[dict]]:
    """Remove runs matching ``duplicate_digests`` and return the new text and the removed spans."""
    if not duplicate_digests:
        return text, []
    starts, ends, digests = _hash_runs(text, run_words)
    is_duplicate = np.isin(digests[:, 1], duplicate_digests)
    starts = starts[is_duplicate]
    ends = ends[is_duplicate]
    has_gap = starts[1:] > ends[:-1]
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(
        starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    ):
        kept_parts.append(text[byte_offset:start])
        char_start = char_offset + len(kept_parts[-1].decode(errors="replace"))
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        spans.append({"start": char_start, "end": char_offset})
    return b"".join([*kept_parts, text[byte_offset:]]), spans


def _rewrite_batches(
    batches: Iterable[pa.RecordBatch], run_words: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in slice_batches(batches, "text", _SLICE_BYTES // 4):
        rows = zip(batch["text"].to_pylist(), batch["repeated"].to_pylist())
        texts, spans = zip(
            *(_remove_repeated_runs(text, digests, run_words) for text, digests in rows)
        )
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()),
            pa.array(spans, spans_type),
        ]
        yield pa.record_batch(columns, names=["doc_id", "text", "removed"])


def remove_repeated_passages(
    documents: DataFrame, passage_words: int = 50
) -> DataFrame:
    """Deduplicate passages across documents and return ``(doc_id, text, removed)``.

    A passage of over ``passage_words`` words that occurs verbatim in several documents is always
    detected. It is kept in the document with the smallest id and removed from the others, except
    for a chunk or two at its ends. Nothing is removed unless ``passage_words - 22`` consecutive
    words repeat, and repeats within a single document are kept. ``removed`` lists the removed spans
    as ``(start, end)`` code point offsets into the original text.

    Null and fully duplicated texts become empty strings. Rows are deduplicated by id, and empty
    input returns no rows.
    """
    run_words = passage_words + 2 - _HASHED_WORDS - 2 * _MAX_CHUNK_WORDS
    if run_words < 1:
        raise ValueError(f"passage_words must be over {passage_words - run_words}")
    texts = cast_text_to_binary(select_deduplicated_texts(documents))
    runs = texts.mapInArrow(
        partial(_emit_run_digests, run_words=run_words),
        "doc_id long, high long, low long, beaten boolean",
    )
    # Rows flagged ``beaten`` are known duplicates, so salt their key with doc_id to avoid skew.
    # However common a passage is, only one row per batch is shuffled to its digest's partition.
    salted = runs.withColumn(
        "high", when(col("beaten"), col("doc_id")).otherwise(runs.high)
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    duplicate_digests = (
        salted.withColumn("lost", col("beaten") | (col("doc_id") > min_doc_id))
        .where("lost")
        .groupBy("doc_id")
        .agg(collect_list("low").alias("repeated"))
    )
    rewritten = join_by_id(texts, duplicate_digests, "doc_id", "left").mapInArrow(
        partial(_rewrite_batches, run_words=run_words),
        "doc_id long, text binary, removed array<struct<start: long, end: long>>",
    )
    return rewritten.withColumn("text", col("text").cast("string"))

"""Score texts in bits per byte with a context-mixing language model.

Predictor counts are additive, so they are aggregated over the full training corpus in parallel.
Every context has its own counts, with no limit on the number of contexts. The counts are sharded by
context hash in a shared directory, and each task scans the shards for the entries its texts need.
The mixer is trained online: first on the full training corpus, then on each text as it is scored.
A score therefore never depends on the other texts processed by the same task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from basketry.llm.batches import concat_ranges, slice_batches
from basketry.llm.mixing_task import (
    InMemoryOddsTables,
    Mixer,
    Stream,
    StreamGroup,
    count_keys,
    compute_log_odds,
    merge_counts,
    modelled_bytes,
    look_up_odds,
    derive_lower_order_counts,
    streams,
)
from basketry.llm.rows import cast_text_to_binary, select_texts
from basketry.llm.stores import resolve_uri, resolve_filesystem
from basketry.scaling.checkpoints import create_scratch_path

# Counts are shuffled as rows that each contain a subset of one shard's keys.
_COUNTS_SCHEMA = "shard long, n_keys long, keys binary, counts binary"
_ODDS_SCHEMA = "shard long, keys binary, odds binary, unseen_odds binary"
# Pre-aggregate counts in groups of this many map tasks, so no reducer reads from all of them.
_FAN_IN = 1024
_SLICE_BYTES = 2 << 20
_COUNT_BYTES = 4 << 20
# Bytes of text whose keys are counted in a single sort.
_SORT_BYTES = 8 << 20
# A task flushes its buffered counts once they exceed this many keys.
_FLUSH_KEYS = 3 << 20
# Approximate bytes of training text per mixer, before the mixers are merged.
_TEXT_BYTES_PER_MIXER = 16 << 20
_CODEC = "zstd"
# A task buffers one row group at a time while scanning the stored tables.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Bytes of training text per shard, which bounds a shard's key count regardless of the content.
_TEXT_BYTES_PER_SHARD = 4 << 20
_MIN_SHARD_BITS = 6
# Worst-case memory for the keys, odds and indices of one byte of text (no repeated contexts).
_MEMORY_PER_TEXT_BYTE = 64
# Maximum padding that a stream adds to a text.
_PADDING_BYTES = 136


@dataclass(frozen=True)
class ShardedOddsTables:
    """Predictor log odds stored in a shared directory, sharded by the leading bits of the key."""

    uri: str
    shard_bits: int
    column: str = "odds"

    def hold(self, streams: Sequence[Stream]) -> InMemoryOddsTables:
        """Load the odds for the given streams into memory in a single pass over the shards."""
        group = StreamGroup(sum(stream.size for stream in streams))
        for stream in streams:
            group.add(stream)
        return self.hold_group(group)

    def hold_group(self, group: StreamGroup) -> InMemoryOddsTables:
        """Load the odds for already indexed streams, like ``hold``, and close the group."""
        loaded_tables = InMemoryOddsTables(group, self._look_up)
        pa.default_memory_pool().release_unused()
        return loaded_tables

    def predictions(self, stream: Stream) -> np.ndarray:
        """Return log odds by predictor, block and bit. ``hold`` is cheaper for multiple streams."""
        return self.hold([stream]).predictions(slice(None))

    def _look_up(self, lookup_keys: np.ndarray) -> None:
        """Replace keys with their odds in place. The keys must arrive in sorted runs."""
        shards, bounds = _find_shard_runs(lookup_keys, self.shard_bits)
        order = shards.argsort(kind="stable")
        shards = shards[order].astype(int)
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        for shard, keys, odds in _read_shards(self.uri, self.column):
            runs = slice(*shards.searchsorted([shard, shard + 1]))
            if len(indices := concat_ranges(starts[runs], lengths[runs])):
                lookup_keys[indices], lengths[runs] = (
                    look_up_odds(lookup_keys[indices], keys, odds),
                    0,
                )
        # The remaining keys belong to shards with no counts, so they default to even odds.
        lookup_keys[concat_ranges(starts, lengths)] = 0


@dataclass(frozen=True)
class MixingModel:
    """Predictor log odds, their mixer, and a text chunk size guaranteed to fit in task memory."""

    tables: ShardedOddsTables
    mixer: Mixer
    chunk_bytes: int


def compute_shard_bits(text_bytes: int) -> int:
    """Return log2 of the shard count for a training corpus of ``text_bytes`` bytes."""
    return max(_MIN_SHARD_BITS, (text_bytes // _TEXT_BYTES_PER_SHARD).bit_length())


def train_mixing_model(
    documents: DataFrame, max_model_bytes: int = 256 << 20
) -> MixingModel:
    """Count contexts over the full corpus and train a mixer to weight the predictors.

    The tables grow without bound with the number of contexts. Each task loads roughly
    ``max_model_bytes`` of them at a time; this limit does not affect the scores. Both counting and
    mixer training use every text in full. With an empty corpus, every byte costs eight bits. The
    model is valid for the lifetime of the Spark application.
    """
    if max_model_bytes < _MEMORY_PER_TEXT_BYTE * _PADDING_BYTES:
        raise ValueError("max_model_bytes is too small for any text")
    chunk_bytes = max_model_bytes // _MEMORY_PER_TEXT_BYTE
    spark = documents.sparkSession
    texts = select_texts(documents)
    text_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    shard_bits = compute_shard_bits(text_bytes)
    counts = cast_text_to_binary(texts).mapInArrow(
        partial(_count, shard_bits=shard_bits), _COUNTS_SCHEMA
    )
    subtotals = (
        counts.withColumn("wave", floor(spark_partition_id() / _FAN_IN))
        .repartition("shard", "wave")
        .sortWithinPartitions("shard")
        .mapInArrow(_combine_count_rows, _COUNTS_SCHEMA)
    )
    shards = (
        subtotals.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_odds, _ODDS_SCHEMA)
    )
    scratch_path = create_scratch_path(spark)
    shards.write.options(**_PARQUET_OPTIONS).parquet(scratch_path)
    uri = resolve_uri(spark, scratch_path)
    unseen_odds_tables = ShardedOddsTables(uri, shard_bits, "unseen_odds")
    mixer = _train_mixer(
        texts, text_bytes // _TEXT_BYTES_PER_MIXER + 1, unseen_odds_tables, chunk_bytes
    )
    return MixingModel(ShardedOddsTables(uri, shard_bits), mixer, chunk_bytes)


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield ids and modelled bytes in chunks of up to ``size`` padded bytes (at least one text)."""
    doc_ids, texts, n_bytes = [], [], 0
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        normalized_texts = map(modelled_bytes, batch["text"].to_pylist())
        for doc_id, text in zip(batch["doc_id"].to_pylist(), normalized_texts):
            if texts and n_bytes + len(text) + _PADDING_BYTES > size:
                yield doc_ids, texts
                doc_ids, texts, n_bytes = [], [], 0
            doc_ids.append(doc_id)
            texts.append(text)
            n_bytes += len(text) + _PADDING_BYTES
    if texts:
        yield doc_ids, texts


def _iter_training_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], Stream]]:
    for _, texts in _iter_text_chunks(batches, _COUNT_BYTES):
        yield from streams(texts)


def _group_streams(
    streams_with_owners: Iterable[tuple[Any, Stream]], size: int
) -> Iterator[StreamGroup]:
    """Group streams and their owners to fit the worst-case memory of ``size`` bytes of text."""
    group = None
    for owners, stream in streams_with_owners:
        if group and not group.has_room_for(stream):
            yield group
            group = None
        group = group or StreamGroup(max(size, stream.size))
        group.add(stream, owners)
    if group:
        yield group


def _count(
    batches: Iterable[pa.RecordBatch], shard_bits: int
) -> Iterator[pa.RecordBatch]:
    def flush_counts(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        runs_by_shard = defaultdict(list)
        for run in [(keys, counts), *derive_lower_order_counts(keys, counts)]:
            shards, bounds = _find_shard_runs(run[0], shard_bits)
            for shard, (start, end) in zip(shards.tolist(), pairwise(bounds)):
                runs_by_shard[shard].append([values[start:end] for values in run])
        for shard, runs in runs_by_shard.items():
            yield _build_count_row(shard, *map(np.concatenate, zip(*runs)))

    buffered_runs = []
    for run in count_keys(
        map(itemgetter(1), _iter_training_streams(batches)), _SORT_BYTES
    ):
        buffered_runs.append(run)
        del run
        # Popping the runs lets the merge free them as soon as it has copied them.
        if len(buffered_runs) > 1:
            buffered_runs.append(
                merge_counts(buffered_runs.pop() for _ in range(len(buffered_runs)))
            )
        if len(buffered_runs[0][0]) > _FLUSH_KEYS:
            yield from flush_counts(*buffered_runs.pop())
    if buffered_runs:
        yield from flush_counts(*buffered_runs.pop())


def _find_shard_runs(
    keys: np.ndarray, shard_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and boundaries of the runs of consecutive keys in the same shard."""
    shards = np.right_shift(keys, 64 - shard_bits, out=np.empty(len(keys), np.uint32))
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(shards[1:], shards[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return shards[bounds[:-1]], bounds


def _build_count_row(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    key_deltas = _pack_byte_planes(np.diff(keys, prepend=np.uint64(0)))
    counts = _pack_byte_planes(counts)
    row = {"shard": shard, "n_keys": len(keys), "keys": key_deltas, "counts": counts}
    return pa.RecordBatch.from_pylist([row])


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Pack 64-bit integers by byte plane for better compression, prefixed with the plane count."""
    n_planes = (int(values.max()) | 1).bit_length() + 7 >> 3
    planes = values.view(np.uint8).reshape(-1, 8).T[:n_planes].ravel()
    return bytes([n_planes]) + pa.compress(planes, _CODEC, asbytes=True)


def _unpack_byte_planes(packed: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed[1:], packed[0] * length, _CODEC), np.uint8
    )
    values = np.zeros(length, np.uint64)
    for column, plane in zip(
        values.view(np.uint8).reshape(-1, 8).T, planes.reshape(-1, length)
    ):
        column[:] = plane
    return values


def _sum_counts_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sum the counts per key within each shard. Input rows must be sorted by shard."""
    rows = (
        row
        for batch in slice_batches(batches, "keys", _SLICE_BYTES)
        for row in batch.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        runs, n_pending_keys = [], 0
        for row in shard_rows:
            key_deltas, counts = (
                _unpack_byte_planes(row[name], row["n_keys"])
                for name in ("keys", "counts")
            )
            runs.append((np.cumsum(key_deltas), counts.view(np.int64)))
            n_pending_keys += row["n_keys"]
            if n_pending_keys > _FLUSH_KEYS:
                runs, n_pending_keys = [merge_counts(runs)], 0
        yield shard, *merge_counts(runs)


def _combine_count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _build_count_row(*shard_totals)
        for shard_totals in _sum_counts_by_shard(batches)
    )


def _odds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, keys, counts in _sum_counts_by_shard(batches):
        odds, unseen_odds = (
            values.tobytes() for values in compute_log_odds(keys, counts)
        )
        row = {
            "shard": shard,
            "keys": keys.tobytes(),
            "odds": odds,
            "unseen_odds": unseen_odds,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_shards(uri: str, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    filesystem, directory = resolve_filesystem(uri)
    columns = ["shard", "keys", column]
    for file_info in filesystem.get_file_info(FileSelector(directory)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                for row in parquet_file.iter_batches(
                    1, columns=columns, use_threads=False
                ):
                    yield row["shard"][0].as_py(), _numbers(row["keys"]), _numbers(
                        row[column]
                    )


def _numbers(binary: pa.BinaryArray) -> np.ndarray:
    """Return a uint64 view of the first value, avoiding the copy made by creating a scalar."""
    _, offsets, data = binary.buffers()
    start, end = np.frombuffer(offsets, np.int32, 2, 4 * binary.offset).tolist()
    return np.frombuffer(data[start:end], np.uint64)


def _train_mixer(
    texts: DataFrame, n_mixers: int, tables: ShardedOddsTables, chunk_bytes: int
) -> Mixer:
    """Train one mixer per partition, then average their weights and sum their refiner counts.

    Online learning is order-dependent, so the texts are partitioned and sorted by hash. This makes
    the result independent of the input's partitioning and row order.
    """

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n_bytes = Mixer(), 0
        for group in _group_streams(_iter_training_streams(batches), chunk_bytes):
            mixer.learn(tables.hold_group(group))
            n_bytes += sum(int(stream.lengths.sum()) for stream in group)
        if n_bytes:
            yield pa.RecordBatch.from_pylist([{"n_bytes": n_bytes, **mixer.state()}])

    row_hash = xxhash64("doc_id", "text")
    states = (
        cast_text_to_binary(texts)
        .repartitionById(n_mixers, pmod(row_hash, lit(n_mixers)).cast("int"))
        .sortWithinPartitions(row_hash)
        .mapInArrow(
            train_partition, "n_bytes long, weights array<double>, seen array<double>"
        )
    )
    exploded_states = states.select(
        "n_bytes", posexplode(arrays_zip("weights", "seen"))
    )
    avg_weight = F.sum(col("col.weights") * col("n_bytes")) / F.sum("n_bytes")
    merged_rows = sorted(
        exploded_states.groupBy("pos").agg(avg_weight, F.sum("col.seen")).collect()
    )
    if not merged_rows:
        return Mixer()
    _, *state = zip(*merged_rows)
    return Mixer.restore(
        *([value for value in values if value is not None] for values in state)
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: MixingModel
) -> Iterator[pa.RecordBatch]:
    """Score texts in chunks. A group may contain multiple chunks, and a chunk may span groups."""

    def iter_chunk_streams() -> Iterator[tuple[tuple, Stream]]:
        for chunk_index, (doc_ids, texts) in enumerate(
            _iter_text_chunks(batches, model.chunk_bytes)
        ):
            chunk = chunk_index, doc_ids, [len(text) for text in texts]
            yield from (
                ((chunk, text_indices), stream)
                for text_indices, stream in streams(texts)
            )

    def score_streams() -> Iterator[tuple[tuple, list[int], np.ndarray]]:
        for group in _group_streams(iter_chunk_streams(), model.chunk_bytes):
            part_bits = model.mixer.held_bits(model.tables.hold_group(group))
            for chunk, text_indices in group.owners:
                stream_bits, part_bits = np.split(part_bits, [len(text_indices)])
                yield chunk, text_indices, stream_bits

    for (_, doc_ids, n_bytes), stream_scores in groupby(score_streams(), itemgetter(0)):
        bits = np.zeros(len(doc_ids))
        for _, text_indices, part_bits in stream_scores:
            np.add.at(bits, text_indices, part_bits)
        yield pa.record_batch({"doc_id": doc_ids, "n_bytes": n_bytes, "bits": bits})


def score_with_mixing_model(documents: DataFrame, model: MixingModel) -> DataFrame:
    """Return ``(doc_id, n_bytes, bits, bits_per_byte, log10_probability)`` for each input row.

    Each text is normalized to its words, with A-Z lowercased, single spaces as separators and an
    end-of-text marker. ``n_bytes`` is the normalized length, so a null or empty text is one byte.
    Duplicate rows are preserved, and empty input returns no rows. No shuffle is required.
    """
    schema = "doc_id long, n_bytes long, bits double"
    scores = cast_text_to_binary(select_texts(documents)).mapInArrow(
        partial(_score_batches, model=model), schema
    )
    bits = col("bits")
    return scores.withColumns(
        {
            "bits_per_byte": bits / col("n_bytes"),
            "log10_probability": -bits * math.log10(2),
        }
    )

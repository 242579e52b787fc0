"""A smoothed unigram language model, used as the baseline for stronger language models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    octet_length,
    zeroifnull,
)

from basketry.llm.batches import lengths_to_offsets, slice_batches
from basketry.llm.rows import select_deduplicated_texts
from basketry.llm.words_task import WordCounter, WordIndex, Words
from basketry.scaling.checkpoints import stage

_SMOOTHING = 0.5
_SLICE_BYTES = 1 << 20
_MAX_COMMON_WORD_BYTES = 32
# A task flushes its partial counts and resets its counter at about this many words.
_FLUSH_WORDS = 1_000_000
# Overhead per vocabulary row (excluding the word), and the hash join build size limit per task.
_ROW_BYTES = 96
_MAX_HASH_JOIN_BYTES = 32 << 20


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``(word, n)`` counts of ASCII-lowercased words, pre-aggregated before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words = Words(pc.ascii_lower(batch["text"]))
            if counter and not counter.has_room_for(words):
                yield counter.counts()
                counter = None
            counter = counter or WordCounter(max(_FLUSH_WORDS, len(words)))
            counter.add(words)
        if counter:
            yield counter.counts()
        pa.default_memory_pool().release_unused()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, n long"
    )
    # Each task's words are already nearly distinct, so further map-side aggregation gains little.
    return partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))


def compute_unigram_scores(
    documents: DataFrame, train_documents: DataFrame, max_common_words: int = 400_000
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, log10_probability)`` for every document.

    A text's tokens are its words plus an EOS token, so a null or empty text has one token. Given
    ``N`` training tokens and vocabulary size ``V``, a token seen ``c`` times has probability
    ``(c + 0.5) / (N + 0.5 * (V + 1))``, and is known if ``c > 0``. Rows are deduplicated by id, and
    empty input returns no rows.

    Up to ``max_common_words`` of the most frequent words are broadcast and looked up map-side,
    which removes hot keys from the join on the remaining words. This does not affect the result.
    """
    train_documents = select_deduplicated_texts(train_documents)
    vocabulary = stage(count_words(train_documents))
    n_eos_tokens = train_documents.count()
    sum_exprs = (
        zeroifnull(F.sum(column)) for column in ("n", octet_length("word") + _ROW_BYTES)
    )
    n_distinct_words, n_occurrences, n_bytes = vocabulary.agg(
        count("*"), *sum_exprs
    ).first()
    n_train_tokens = n_occurrences + n_eos_tokens
    vocab_size = n_distinct_words + (n_eos_tokens > 0)

    # ``gain`` is log10((c + 0.5) / 0.5), the log probability ratio to an out-of-vocabulary (OOV)
    # token, so OOV words need no row.
    oov_log_prob = math.log10(
        _SMOOTHING / (n_train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    gains = vocabulary.select("word", log10(col("n") / _SMOOTHING + 1).alias("gain"))
    partial_scores = stage(
        _score_common_words(
            select_deduplicated_texts(documents), gains, max_common_words
        )
    )
    rare_words = partial_scores.select("doc_id", explode("rare").alias("word"))
    # Only very long or OOV words can be hot keys here; AQE splits the skewed partitions.
    rare_scores = rare_words.join(
        _hint_hash_join_if_small(gains, n_bytes), "word"
    ).select("doc_id", lit(0).alias("n_words"), lit(1).alias("n_known"), "gain")
    n_tokens = F.sum("n_words") + 1
    total_gain = F.sum("gain") + math.log10(n_eos_tokens / _SMOOTHING + 1)
    return (
        partial_scores.drop("rare")
        .unionByName(rare_scores)
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(n_eos_tokens > 0)).alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (total_gain + n_tokens * oov_log_prob).alias("log10_probability"),
        )
    )


def _hint_hash_join_if_small(gains: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if partitions are small. It avoids a sort but cannot spill."""
    n_partitions = int(gains.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        gains.hint("shuffle_hash")
        if n_bytes <= n_partitions * _MAX_HASH_JOIN_BYTES
        else gains
    )


def _look_up_words(
    batches: Iterable[pa.RecordBatch], common_words: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, Words, np.ndarray, np.ndarray]]:
    """Yield ``(doc_ids, words, row_indices, vocab_indices)`` for each batch slice.

    For each word, ``row_indices`` gives its source row and ``vocab_indices`` its index in
    ``common_words``, or -1 if absent.
    """
    index = WordIndex(common_words.combine_chunks())
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        row_indices = np.repeat(np.arange(len(batch)), words.n_words)
        yield np.array(batch["doc_id"]), words, row_indices, index.places(words)


def _score_common_words(
    texts: DataFrame, gains: DataFrame, max_common_words: int
) -> DataFrame:
    """Return each text's word count, common-word count and gain, and remaining ``rare`` words."""
    short_words = gains.where(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    # Safe to collect: one row per distinct frequency, so fewer than sqrt(2 * training tokens).
    histogram = (
        short_words.groupBy("gain").count().toArrow().sort_by([("gain", "descending")])
    )
    top_gains = histogram["gain"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_common_words
    ]
    common_vocab = short_words.where(
        col("gain") >= float(top_gains.min(initial=np.inf))
    ).toArrow()
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(
        common_vocab.combine_chunks()
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_gains = np.append(vocab_broadcast.value["gain"].to_numpy(), 0.0)
        for doc_ids, words, row_indices, vocab_indices in _look_up_words(
            batches, vocab_broadcast.value["word"]
        ):
            rare_indices = np.flatnonzero(vocab_indices < 0)
            word_gains = common_gains.take(vocab_indices)
            n_words = words.n_words
            n_rare = np.bincount(row_indices[rare_indices], minlength=len(doc_ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_words": n_words,
                    "n_known": n_words - n_rare,
                    "gain": np.bincount(row_indices, word_gains, len(doc_ids)).astype(
                        float
                    ),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), words.strings(rare_indices)
                    ),
                }
            )

    schema = "doc_id long, n_words long, n_known long, gain double, rare array<string>"
    return texts.mapInArrow(score_partition, schema)

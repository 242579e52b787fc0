from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import packing, queries
from basketry.llm.tokenizing import Encoder, default_tokenizer_file, token_pieces
from tests.helpers import make_df, collect_row_counts
from tests.llm.corpora import (
    ODD_TEXTS,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)


def encode_token_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def reference_chunks(texts, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in texts.items():
        token_bytes = encode_token_ids(tokenizer, text) + bytes(4)
        for chunk_index, start in enumerate(range(0, len(token_bytes) // 4, capacity)):
            chunk = token_bytes[4 * start : 4 * (start + capacity)]
            yield doc_id, chunk_index, start, len(chunk) // 4, zlib.crc32(chunk)


def count_best_fit_bins(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(idx) if idx < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    symbols = [*"aSé1'.<| \n\t́  \x1cΣİ", "'s", "<|endoftext|>"]
    texts = [*ODD_TEXTS[1:], *("".join(rng.choices(symbols, k=40)) for _ in range(300))]
    actual = Encoder(tokenizer.to_str()).encode([text.encode() for text in texts])
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


LENGTH_DISTRIBUTIONS = {
    "skewed": lambda rng: min(200, 1 + int(rng.lognormvariate(3.7, 0.9))),
    "tiny": lambda rng: 1,
    "just over a third": lambda rng: 67,
    "few sizes": lambda rng: rng.choice([200, 101, 99, 30]),
}


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, kind):
    rng = random.Random(0)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(2000)]
    chunks_df = make_df(spark, enumerate(lengths), "size long, length int").repartition(
        3
    )
    rows = packing.pack_best_fit(chunks_df, 200).collect()
    assert sorted((row.size, row.length) for row in rows) == list(enumerate(lengths))
    assert count_valid_sequences(rows, 200) <= 1.005 * count_best_fit_bins(lengths, 200)


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = make_df(
        spark, [(n, 1 + n % 7) for n in range(60)], "id long, length int"
    )
    expected = collect_row_counts(packing.pack_best_fit(chunks_df, 10))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            collect_row_counts(packing.pack_best_fit(chunks_df.repartition(5), 10))
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_best_fit(make_df(spark, [(length,)], "length int"), 10)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = [*ODD_TEXTS, "a " * 63, "a " * 64, make_random_text(0, 300)]
    documents_df = add_dirty_data(make_documents_df(spark, texts))
    plan_df = packing.pack_documents(documents_df, capacity=64)
    rows = plan_df.collect()
    assert sorted(row[:5] for row in rows) == list(
        reference_chunks(dict(enumerate(texts)), 64)
    )
    sequences = packing.build_packed_sequences(
        token_pieces(documents_df, capacity=64), plan_df
    ).collect()
    assert len(sequences) == count_valid_sequences(rows, 64)
    tokens_by_sequence = {row.sequence_id: row.ids for row in sequences}
    for row in rows:
        assert (
            zlib.crc32(
                tokens_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length]
            )
            == row.ids_crc32
        )
    assert packing.pack_documents(documents_df.limit(0)).collect() == []


def test_sample_documents_are_packed_efficiently(spark, tables):
    expected = sorted(
        reference_chunks(
            collect_sample_column(tables, "documents", "doc_id", "text"), 2048
        )
    )
    rows = queries.packing_plan(spark, tables).collect()
    assert sorted(row[:5] for row in rows) == expected
    best_fit_bins = count_best_fit_bins([row.length for row in rows], 2048)
    assert count_valid_sequences(rows, 2048) <= 1.005 * best_fit_bins + 1

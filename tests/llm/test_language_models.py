from __future__ import annotations

import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import context_mixing, mixing_task, queries, unigram
from basketry.llm.context_mixing import score_with_mixing_model, train_mixing_model
from basketry.llm.mixing_task import Mixer, Stream, modelled_bytes, streams
from basketry.llm.unigram import compute_unigram_scores
from basketry.llm.words_task import WordCounter, WordIndex, Words
from tests.helpers import collect_as_dict
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)

PHRASE = "the quick brown fox jumps over the lazy dog "


def reference_scores(texts, training):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), pytest.approx(score)


@pytest.fixture(scope="module")
def training(spark):
    return make_documents_df(
        spark, [PHRASE + make_random_text(n, 300) for n in range(200)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_mixing_model(training, max_model_bytes=16 << 20)


@pytest.mark.parametrize(
    ("n_training", "common_words"), [(10, 0), (10, 30), (10, 9999), (0, 30)]
)
def test_unigram_scores_match_brute_force(
    spark, no_broadcasts, n_training, common_words
):
    texts = [
        *ODD_TEXTS,
        *(make_random_text(n, 200) for n in range(4)),
        "ONE École école",
    ]
    documents_df = add_dirty_data(make_documents_df(spark, texts))
    scores_df = compute_unigram_scores(
        documents_df, documents_df.where(f"doc_id < {n_training}"), common_words
    )
    assert sorted(scores_df.collect()) == list(
        reference_scores(dict(enumerate(texts)), texts[:n_training])
    )


@pytest.mark.parametrize("length", [0, 3, 128, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = make_random_text(999, 200).encode()[:length]
    stream = Stream([prefix, *(prefix + bytes([byte]) for byte in range(256))])
    bits = model.mixer.bits(stream, model.tables)
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-6)


def test_more_likely_texts_have_fewer_bits_per_byte(spark, model):
    unseen = make_random_text(999, 400)
    scrambled = "".join(random.Random(0).sample(unseen, len(unseen)))
    texts = [PHRASE, " ".join(sorted(PHRASE.split())), unseen, scrambled]
    bits_per_byte = collect_as_dict(
        score_with_mixing_model(make_documents_df(spark, texts), model),
        "doc_id",
        "bits_per_byte",
    )
    assert (
        bits_per_byte[0] < bits_per_byte[1]
        and bits_per_byte[2] < 2.2
        and bits_per_byte[3] > 4
    )


def test_mixer_learns_from_corpus_and_adapts_online(model):
    unseen = Stream([modelled_bytes(make_random_text(999, 40).encode())])
    assert model.mixer.bits(unseen, model.tables) < Mixer().bits(unseen, model.tables)
    noise = bytes(random.Random(0).choices(b"abcdefghij ", k=128))
    single_bits, repeated_bits = model.mixer.bits(
        Stream([noise, noise * 50]), model.tables
    )
    assert repeated_bits / 50 < 0.9 * single_bits


def test_mixer_training_covers_all_bytes_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_TEXT_BYTES_PER_MIXER", 100_000, raising=False)
    texts = [make_random_text(n, 20) for n in range(1100)] + [
        make_random_text(0, 30_000)
    ]
    documents_df = make_documents_df(spark, texts)
    state = train_mixing_model(documents_df).mixer.state()
    stream = Stream([modelled_bytes(text.encode()) for text in texts])
    assert sum(state["seen"]) == 8 * len(stream.is_text)
    repartitioned_state = train_mixing_model(documents_df.repartition(3)).mixer.state()
    assert repartitioned_state["seen"] == state["seen"] and repartitioned_state[
        "weights"
    ] == pytest.approx(state["weights"])


def test_scores_are_independent_of_partitioning_and_other_documents(
    spark, training, model
):
    texts = [*ODD_TEXTS, make_random_text(7, 120_000), "ONE \n two"]
    rows = score_with_mixing_model(
        add_dirty_data(make_documents_df(spark, texts)), model
    ).collect()
    bits = {row.doc_id: row.bits for row in rows}
    assert len(rows) == len(texts) + 1 and all(
        0 < doc_bits < math.inf for doc_bits in bits.values()
    )
    assert bits[0] == bits[1] == bits[2] and bits[4] == bits[9]
    retrained_model = train_mixing_model(
        training.repartition(5), max_model_bytes=16 << 20
    )
    rescored_df = score_with_mixing_model(
        make_documents_df(spark, texts).repartition(10), retrained_model
    )
    assert collect_as_dict(rescored_df, "doc_id", "bits") == pytest.approx(bits)


def reference_bit_contexts(text):
    """Yield the full context and the observed bit for each byte, predictor and bit position."""
    padded = b"\n" * 6 + text
    for pos, byte in enumerate(text, 6):
        word = padded[:pos].replace(b"\n", b" ").rpartition(b" ")[2]
        for context in enumerate([*(padded[pos - n : pos] for n in (2, 4, 6)), word]):
            for bit in range(8):
                yield (context, bit, byte >> 8 - bit), byte >> 7 - bit & 1


def test_contexts_keep_separate_counts_under_low_memory_limit(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefghé ", k=500)) for _ in range(30)] + ["ab" * 40]
    model = train_mixing_model(
        make_documents_df(spark, texts[1:]), max_model_bytes=2 << 20
    )
    normalized_texts = [modelled_bytes(text.encode()) for text in texts]
    counts = Counter(
        event for text in normalized_texts[1:] for event in reference_bit_contexts(text)
    )
    for text in [*normalized_texts[:2], b"ab" * 20 + b"ba" * 20, b"never seen\n"]:
        expected = [
            round(
                12
                * math.log(
                    (counts[context, bit] + 0.2) / (counts[context, 1 - bit] + 0.2)
                )
            )
            for context, bit in reference_bit_contexts(text)
        ]
        actual = model.tables.predictions(Stream([text])).reshape(4, -1, 8)[
            :, : len(text)
        ]
        assert actual.transpose(1, 0, 2).ravel().tolist() == expected


def test_scores_are_independent_of_task_memory_limit(spark, training, model):
    documents_df = make_documents_df(
        spark, [make_random_text(n, 3000) for n in range(900, 905)]
    )
    low_memory_model = train_mixing_model(training, max_model_bytes=2 << 20)
    expected = collect_as_dict(
        score_with_mixing_model(documents_df, model), "doc_id", "bits"
    )
    assert collect_as_dict(
        score_with_mixing_model(documents_df, low_memory_model), "doc_id", "bits"
    ) == pytest.approx(expected)
    with pytest.raises(ValueError, match="max_model_bytes"):
        train_mixing_model(training, max_model_bytes=1000)


def test_shard_count_scales_with_corpus_size():
    sizes = [0, 10**8, 10**9, 10**10, 10**12, 10**14]
    assert [context_mixing.compute_shard_bits(size) for size in sizes] == [
        6,
        6,
        8,
        12,
        18,
        25,
    ]


def test_model_respects_memory_limit_and_serializes_without_tables(model):
    texts = [random.Random(n).randbytes(1000) for n in range(1000)]
    groups = context_mixing._group_streams(streams(texts), model.chunk_bytes)
    peak_bytes = max(model.tables.hold(list(group)).nbytes for group in groups)
    assert 8 << 20 < peak_bytes <= 16 << 20 and len(pickle.dumps(model)) < 50_000


def test_repeated_contexts_require_fewer_table_scans(model):
    texts = [
        modelled_bytes(make_random_text(n % 200, 300).encode()) for n in range(4000)
    ]
    chunk_bytes = 1 << 20
    groups = context_mixing._group_streams(streams(texts), chunk_bytes)
    bytes_per_group = [model.tables.hold(list(group)).nbytes for group in groups]
    assert (
        2 * len(bytes_per_group) < sum(map(len, texts)) / chunk_bytes
        and max(bytes_per_group) <= 64 * chunk_bytes
    )


def test_grouped_scoring_matches_per_document_scoring(spark, model):
    # Synthetic noise has few repeated contexts, so it spans several groups.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=600_000))
    texts = [
        PHRASE,
        noise,
        *(make_random_text(n, 10 * n) for n in range(100)),
        "x" * 300,
    ]
    scores_df = score_with_mixing_model(
        make_documents_df(spark, texts).coalesce(1), model
    )
    streams_per_doc = (streams([modelled_bytes(text.encode())]) for text in texts)
    bits = [
        sum(model.mixer.bits(stream, model.tables).sum() for _, stream in doc_streams)
        for doc_streams in streams_per_doc
    ]
    assert collect_as_dict(scores_df, "doc_id", "bits") == pytest.approx(
        dict(enumerate(bits)), rel=1e-12
    )


def test_modelled_bytes_normalizes_only_ascii_case_and_whitespace():
    for text in [
        b"",
        b" \t ",
        bytes(range(256)),
        b"\n A" + b" \r\v\f" * 9 + b"b  c   ",
    ]:
        assert modelled_bytes(text) == b" ".join(text.lower().split()) + b"\n"


def test_shared_word_lookup_returns_indices_per_slice():
    texts = ["b A", "", "c b b", "a", "d", "a c"]
    batches = [
        pa.record_batch({"doc_id": [n], "text": [text]}) for n, text in enumerate(texts)
    ]
    lookups = unigram._look_up_words(batches, pa.chunked_array([["a", "b"]]))
    actual = {ids.item(): indices.tolist() for ids, _, _, indices in lookups}
    assert actual == {0: [1, 0], 1: [], 2: [-1, 1, 1], 3: [0], 4: [-1], 5: [0, -1]}


def make_synthetic_texts():
    """Generate texts with repeated words of varying length, unusual bytes and mixed whitespace."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ab\0é\x1c", k=rng.randint(1, 24))) for _ in range(3000)
    ]
    delimited_words = [
        word + rng.choice([*" \t\n\v\f\r", "  "])
        for word in rng.choices(words, k=12_000)
    ]
    texts = [
        "".join(delimited_words[start : start + 300]).strip(" ")
        for start in range(0, 12_000, 300)
    ]
    return ["", " ", "x" * 16, "x" * 17, *texts, "\0" * 9, "y" * 40_000]


@pytest.mark.parametrize("size", [5000, 1 << 20])
def test_sort_based_counts_match_scoring_lookup_keys(size):
    stream = Stream([modelled_bytes(text.encode()) for text in make_synthetic_texts()])
    runs = list(mixing_task.count_keys([stream], size))
    runs += [
        lower_order
        for run in runs
        for lower_order in mixing_task.derive_lower_order_counts(*run)
    ]
    group = mixing_task.StreamGroup(stream.size)
    group.add(stream)
    lookup_keys = mixing_task.InMemoryOddsTables(group, lambda keys: None).odds(
        slice(None)
    )[stream.is_text]
    np.testing.assert_equal(
        mixing_task.merge_counts(runs), np.unique(lookup_keys, return_counts=True)
    )


def test_keys_map_one_to_one_to_context_byte_pairs():
    texts = [modelled_bytes(text.encode()) for text in make_synthetic_texts()[:-1]]
    stream = Stream(texts)
    group = mixing_task.StreamGroup(stream.size)
    group.add(stream)
    keys = mixing_task.InMemoryOddsTables(group, lambda keys: None).odds(slice(None))[
        stream.is_text
    ]
    reference_keys = []
    for text in texts:
        padded = b"\n" * 6 + text
        for pos in range(len(text)):
            word = text[text.rfind(b" ", 0, pos) + 1 : pos + 1]
            reference_keys += enumerate(
                [*(padded[pos + 6 - n : pos + 7] for n in (2, 4, 6)), word]
            )
    actual_keys = keys.ravel().tolist()
    assert (
        len(set(zip(actual_keys, reference_keys, strict=True)))
        == len(set(actual_keys))
        == len(set(reference_keys))
    )


@pytest.mark.parametrize("n_keys", [1, 2, 64, 5000])
def test_sorted_key_search_handles_skewed_distributions(n_keys):
    rng = np.random.default_rng(0)
    uniform_keys = rng.integers(1 << 64, size=n_keys, dtype=np.uint64)
    for keys in map(
        np.unique, [uniform_keys, uniform_keys >> 50, uniform_keys >> uniform_keys % 64]
    ):
        lookup_keys = np.concatenate([keys, keys - 1, keys + 1, uniform_keys, ~keys])
        expected = keys[:-1].searchsorted(lookup_keys)
        assert (
            mixing_task._search_sorted_keys(lookup_keys, keys).tolist()
            == expected.tolist()
        )


def test_word_counter_and_index_work_across_slices():
    texts = make_synthetic_texts()
    tokens = [word.decode() for text in texts for word in text.encode().split()]
    vocabulary = {word: idx for idx, word in enumerate(sorted(set(tokens))[::2])}
    counter = WordCounter(len(tokens))
    word_index = WordIndex(pa.array(list(vocabulary)))
    indices = []
    for start in range(0, len(texts), 2):
        words = Words(pa.array(texts).slice(start, 2))
        counter.add(words)
        indices += word_index.places(words).tolist()
    assert sorted(zip(*counter.counts().to_pydict().values())) == sorted(
        Counter(tokens).items()
    )
    assert indices == [vocabulary.get(word, -1) for word in tokens]


def test_word_counts_are_exact_when_task_exceeds_flush_threshold(spark, monkeypatch):
    monkeypatch.setattr(unigram, "_SLICE_BYTES", 1000)
    monkeypatch.setattr(unigram, "_FLUSH_WORDS", 100)
    texts = make_synthetic_texts()
    actual = collect_as_dict(
        unigram.count_words(make_documents_df(spark, texts).coalesce(1)), "word", "n"
    )
    assert actual == Counter(
        word.decode() for text in texts for word in text.encode().split()
    )


def test_handles_empty_input(spark, model):
    untrained_model = train_mixing_model(
        make_documents_df(spark, []), max_model_bytes=2 << 20
    )
    assert (
        score_with_mixing_model(make_documents_df(spark, ["any text"]), untrained_model)
        .first()
        .bits_per_byte
        == 8
    )
    assert score_with_mixing_model(make_documents_df(spark, []), model).collect() == []
    assert (
        compute_unigram_scores(
            make_documents_df(spark, []), make_documents_df(spark, [])
        ).collect()
        == []
    )


def test_language_model_scores_on_sample_documents(spark, tables):
    texts = collect_sample_column(tables, "documents", "doc_id", "text")
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    rows_by_id = collect_by_id(queries.language_model_scores(spark, tables))
    for doc_id, *baseline in reference_scores(
        texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    ):
        assert rows_by_id[doc_id][1:6] == (doc_id in held_out_ids, *baseline)
    held_out_texts = [modelled_bytes(texts[doc_id].encode()) for doc_id in held_out_ids]
    bits = sum(rows_by_id[doc_id].score for doc_id in held_out_ids) / -math.log10(2)
    assert 0 < bits < 8 * len(zlib.compress(b"".join(held_out_texts), 9))

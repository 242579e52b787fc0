from __future__ import annotations

import random

import numpy as np

from basketry.llm import queries
from basketry.llm.substring_dedup import (
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)


def find_overlapping_doc_ids(words_by_id, ngram_size):
    """Return the IDs of documents that share a word n-gram with a document with a lower ID."""
    seen_ngrams, overlapping_ids = set(), set()
    for doc_id in sorted(words_by_id):
        words = words_by_id[doc_id]
        ngrams = {
            hash(tuple(words[start : start + ngram_size]))
            for start in range(len(words) - ngram_size + 1)
        }
        overlapping_ids |= {doc_id} if ngrams & seen_ngrams else set()
        seen_ngrams |= ngrams
    return overlapping_ids


def test_gear_hashes_match_rolling_hash_recurrence():
    data = np.frombuffer(random.Random(0).randbytes(300), np.uint8)
    expected = 0
    for pos, actual in enumerate(compute_gear_hashes(data)):
        expected = (
            (expected << 4) + int(compute_gear_hashes(data[pos : pos + 1])[0])
        ) % 2**32
        assert actual == expected


def test_insertion_affects_only_nearby_chunk_boundaries():
    text = make_random_text(0, 2000).encode()
    inserted = b"three new words "
    before, word_offsets = find_chunk_boundaries(text)
    after, _ = find_chunk_boundaries(inserted + text)
    assert set(before[before > 200]) == set(
        after[after > 200 + len(inserted)] - len(inserted)
    )
    assert len(set(np.diff(word_offsets))) > 5 and np.diff(word_offsets).max() <= 10


def test_keeps_repeated_51_word_passage_only_in_first_document(spark, no_broadcasts):
    rng = random.Random(0)
    passages = [make_random_text(100 + n, 51) for n in range(20)]
    passages += [" ".join(rng.choices("abcdefgh", k=51)) for _ in range(20)]
    short_passage = make_random_text(99, 27)
    parts = [
        (make_random_text(n, n % 40), passages[n % 40], f"{n}! {short_passage} {n}?")
        for n in range(200, 400)
    ]
    texts = [" ".join(doc_parts) for doc_parts in parts]
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert [rows_by_id[n].text for n in range(40)] == texts[:40]
    for doc_id in range(40, 200):
        (prefix, passage, _), text = parts[doc_id], texts[doc_id]
        [(start, end)] = rows_by_id[doc_id].removed
        assert len(prefix) - 20 <= start < end <= len(prefix) + len(passage) + 2
        assert rows_by_id[doc_id].text == text[:start] + text[end:]


def test_handles_edge_case_texts_and_scripts_without_spaces(spark):
    rng = random.Random(1)
    shared_text, unique_text = (
        "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(600)) for _ in "ab"
    )
    repeated_text = f"{make_random_text(1, 80)} {make_random_text(1, 80)}"
    texts = [
        *ODD_TEXTS,
        shared_text,
        f"{unique_text[:300]}{shared_text}{unique_text[300:]}",
        repeated_text,
        repeated_text,
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(add_dirty_data(make_documents_df(spark, texts)))
    )
    [(start, end)] = rows_by_id.pop(9).removed
    assert 300 <= start < 400 and 800 < end <= 900
    assert rows_by_id.pop(11) == (11, "", [(0, len(repeated_text))])
    assert rows_by_id == {n: (n, texts[n] or "", []) for n in (*range(9), 10)}
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_substring_deduplication_on_sample_documents(spark, tables):
    texts = collect_sample_column(tables, "documents", "doc_id", "text")
    rows_by_id = collect_by_id(queries.texts_without_repeats(spark, tables))
    changed_ids = {doc_id for doc_id, row in rows_by_id.items() if row.has_repeats}
    assert (
        set()
        < find_overlapping_doc_ids(
            {doc_id: text.split(" ") for doc_id, text in texts.items()}, 51
        )
        <= changed_ids
    )
    assert changed_ids <= find_overlapping_doc_ids(
        {doc_id: text.split() for doc_id, text in texts.items()}, 28
    )
    assert all(
        len(row.text) + row.removed_chars == len(texts[doc_id])
        for doc_id, row in rows_by_id.items()
    )

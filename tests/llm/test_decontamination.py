from __future__ import annotations

import random

import pytest

from basketry.llm import decontamination, qgram_task, queries
from basketry.llm.qgram_task import TextNormalizer, PassageIndex, to_code_points
from tests.helpers import make_df, collect_row_counts
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        row = [costs[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    costs[i] + (text_char != passage_char),
                    costs[i + 1] + 1,
                    row[-1] + 1,
                )
            )
        costs = row
    return min(costs)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "c", "c" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("q", "rate"), [(2, 0.3), (3, 0.2), (5, 0.15), (8, 0.1), (4, 0)]
)
def test_search_matches_brute_force_alignment(monkeypatch, q, rate):
    monkeypatch.setattr(qgram_task, "_HITS_AT_ONCE", 300)
    rng = random.Random(q)

    def make_random_string(n):
        return "".join(rng.choices("abé", k=n))

    passages = [make_random_string(rng.randint(12, 50)) for _ in range(9)] + ["a" * 30]
    texts = ["", "a" * 200, passages[0][:20], passages[0][20:]]
    for passage in passages * 6:
        edited = apply_random_edits(
            passage, rng.randint(0, int(rate * len(passage)) + 2), rng
        )
        texts.append(
            make_random_string(rng.choice([0, 30]))
            + edited
            + make_random_string(rng.choice([0, 30]))
        )
    expected = {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= min(rate * len(passage), len(passage) // q - 1)
    }
    matches = PassageIndex(passages, q, rate).search(
        [to_code_points(text) for text in texts]
    )
    assert (
        {(t, p): edits for t, p, edits in sorted(matches, reverse=True)}
        == expected
        != {}
    )


@pytest.mark.parametrize(
    ("q", "rate", "window"), [(2, 0.3, 14), (4, 0.15, 20), (4, 0, 9)]
)
def test_windowed_search_matches_brute_force_alignment(monkeypatch, q, rate, window):
    for name in "_HITS_AT_ONCE", "_GRAMS_AT_ONCE", "_WINDOWS_AT_ONCE":
        monkeypatch.setattr(qgram_task, name, 100)
    rng = random.Random(window)

    def make_random_string(n):
        return "".join(rng.choices("abdé", k=n))

    passages = [
        make_random_string(12),
        make_random_string(35),
        make_random_string(45),
        "a" * 30,
    ]
    texts = [passages[2][-window:], "", "a" * 50]
    for passage in passages[:3]:
        for start in range(max(1, len(passage) - window + 1)):
            edited = apply_random_edits(
                passage[start : start + window],
                rng.randint(0, int(rate * window) + 1),
                rng,
            )
            texts.append(
                make_random_string(rng.choice([0, 5]))
                + edited
                + make_random_string(rng.choice([0, 5]))
            )
    expected = {}
    for p, passage in enumerate(passages):
        size = min(window, len(passage))
        windows = {
            passage[start : start + size] for start in range(len(passage) - size + 1)
        }
        for t, text in enumerate(texts):
            edits = min(
                min_substring_edit_distance(window_text, text)
                for window_text in windows
            )
            if edits <= min(rate * size, size // q - 1):
                expected[t, p] = edits
    matches = PassageIndex(passages, q, rate, window).search(
        [to_code_points(text) for text in texts]
    )
    assert (
        {(t, p): edits for t, p, edits in sorted(matches, reverse=True)}
        == expected
        != {}
    )


def test_detects_benchmark_excerpts_at_any_offset(spark):
    # A synthetic benchmark item of random letters; its excerpts get deliberate substitutions.
    item = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=2300))
    texts, expected = [], set()
    for start in range(len(item) - 95):
        for n_edits in 0, 4, 9, 10:
            excerpt = list(item[start : start + 96])
            excerpt[7 : 7 + 9 * n_edits : 9] = "0" * n_edits
            if n_edits <= 9:
                expected.add((len(texts), 1, n_edits))
            texts.append("".join(excerpt))
    benchmark_df = make_df(spark, [(1, item)], "item_id long, text string")
    matches_df = decontamination.find_benchmark_matches(
        make_documents_df(spark, texts), benchmark_df
    )
    assert collect_row_counts(matches_df).keys() == expected


def test_normalizes_case_punctuation_and_whitespace():
    assert TextNormalizer().text("  ÉCOLE,\n  l'été… 𝔞1\x00x! ") == "école l été 𝔞1 x"


@pytest.mark.parametrize("block_chars", [10**6, 1000])
def test_detects_fuzzy_and_partial_matches(spark, block_chars):
    short_text = make_random_text(1, 14)
    long_text = make_random_text(2, 200)
    items = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, "one two"),
        (4, None),
        (5, ""),
        (None, short_text),
    ]
    excerpts = [
        short_text.upper().replace(" ", ",\n"),
        f"{short_text[:20]}9{short_text[21:50]}{short_text[51:]}",
        long_text[500:630],
        long_text[500:560],
    ]
    texts = [
        f"{make_random_text(n, 30 + 9000 * n)} {excerpt} {make_random_text(9, n)}"
        for n, excerpt in enumerate(excerpts, 3)
    ]
    benchmark_df = make_df(spark, items, "item_id long, text string")
    documents_df = add_dirty_data(make_documents_df(spark, [*texts, *ODD_TEXTS]))
    matches_df = decontamination.find_benchmark_matches(
        documents_df, benchmark_df, block_chars=block_chars
    )
    assert collect_row_counts(matches_df).keys() == {
        (0, 1, 0),
        (0, None, 0),
        (1, 1, 2),
        (1, None, 2),
        (2, 2, 0),
    }


def test_handles_empty_tables(spark):
    documents_df = add_dirty_data(make_documents_df(spark, ODD_TEXTS))
    benchmark_df = make_df(
        spark, [(1, make_random_text(1, 30))], "item_id long, text string"
    )
    actual = collect_by_id(
        decontamination.flag_contamination(documents_df, benchmark_df.limit(0))
    )
    assert actual == {n: (n, False, 0, None) for n in range(len(ODD_TEXTS))}
    assert (
        decontamination.drop_contaminated(documents_df.limit(0), benchmark_df).collect()
        == []
    )


def test_detects_contamination_in_sample_documents(spark, tables):
    items = collect_sample_column(tables, "benchmark", "item_id", "text").values()
    texts = collect_sample_column(tables, "documents", "doc_id", "text")
    expected = {
        doc_id: sum(item.upper() in texts[doc_id].upper() for item in items)
        for doc_id in texts
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, tables))
    assert any(expected.values())
    assert {doc_id: row.n_items for doc_id, row in actual.items()} == expected

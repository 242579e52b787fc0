from __future__ import annotations

import zlib

import pytest

from basketry.llm import quality, queries
from tests.helpers import make_df, collect_as_dict
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def texts():
    """Return 100 clean texts followed by 60 with one of three kinds of synthetic corruption."""
    clean_texts = [make_random_text(n, 40 + 3 * n) for n in range(100)]
    uppercase_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[::5]]
    repetitive_texts = [" ".join([text.split()[0]] * 80) for text in clean_texts[::5]]
    return (
        clean_texts
        + uppercase_texts
        + repetitive_texts
        + [text.replace(" ", "### ") for text in clean_texts[::5]]
    )


def test_threshold_depends_on_corpus_not_label_class_balance(spark, texts):
    labels = [(n, 1) for n in range(0, 100, 7)] + [(n, 0) for n in range(100, 160, 2)]
    labels += [(1, None), (None, 0), (999, 0), (100, 0), (100, 1)]
    documents_df = add_dirty_data(make_documents_df(spark, texts))
    filtered_df = quality.drop_low_quality(
        documents_df, make_df(spark, labels, LABELS_SCHEMA)
    )
    assert (filtered_df.columns, sorted(collect_by_id(filtered_df))) == (
        documents_df.columns,
        list(range(100)),
    )


def test_applies_reject_share_and_scores_equal_texts_identically(spark, texts):
    labels_df = make_df(spark, [(n, int(n < 100)) for n in range(160)], LABELS_SCHEMA)
    documents_df = make_documents_df(spark, [*texts, *ODD_TEXTS])
    rows_by_id = collect_by_id(
        quality.compute_quality_scores(documents_df, labels_df, reject_share=0.75)
    )
    assert sum(row.accepted for row in rows_by_id.values()) == 42
    assert all(
        0 < row.score < 1 and row.accepted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )
    assert rows_by_id[160][1:] == rows_by_id[161][1:] == rows_by_id[162][1:]
    assert (
        collect_by_id(
            quality.compute_quality_scores(documents_df.repartition(5), labels_df, 0.75)
        )
        == rows_by_id
    )


def test_ranker_learns_order_from_pairwise_preferences(spark):
    texts = [
        f"{make_random_text(n, 100 - 10 * (n % 5))} {'spam ' * 10 * (n % 5)}"
        for n in range(100)
    ]
    pairs = [(n, n + 1) for n in range(50) if n % 5 < 4] + [(0, 999), (None, 1)]
    documents_df = make_documents_df(spark, texts)
    weights = quality.fit_ranker(
        documents_df, make_df(spark, pairs, "better long, worse long")
    )
    scores = collect_as_dict(
        quality.compute_merits(documents_df, weights), "doc_id", "merit"
    )
    assert all(scores[n] > scores[n + 1] for n in range(50, 100) if n % 5 < 4)


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, labels):
    documents_df = make_documents_df(spark, ODD_TEXTS)
    labels = make_df(spark, labels, LABELS_SCHEMA)
    rows = quality.compute_quality_scores(documents_df, labels).collect()
    assert [(row.score, row.accepted) for row in rows] == [(0.5, True)] * len(ODD_TEXTS)


def test_handles_empty_input(spark):
    labels_df = make_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    assert (
        quality.compute_quality_scores(
            make_documents_df(spark, []), labels_df
        ).collect()
        == []
    )


def test_classifier_accuracy_on_held_out_sample_documents(spark, tables):
    labels = collect_sample_column(tables, "labels", "doc_id", "quality")
    rows_by_id = collect_by_id(queries.document_quality(spark, tables))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    is_correct = [
        rows_by_id[doc_id].predicted == label
        for doc_id, label in labels.items()
        if rows_by_id[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

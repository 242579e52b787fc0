"""All names, addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import pii, queries, semi_crf
from basketry.llm.pii_examples import generate_example_sentences
from basketry.llm.pii_rules import KINDS, find_rule_spans
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d << n % 2, 10)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def weights(spark):
    return pii.train_tagger(generate_example_sentences(spark))


TEXT_FRAGMENTS = [
    *"a@._+-( é٣",
    "b.c",
    "@b.c",
    "0",
    "255.",
    "256.",
    "1.2.",
    "4111111111111111",
    "+12345",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert list(find_rule_spans(text)) == list(reference_spans(text))


def test_semi_crf_inference_matches_brute_force():
    starts, ends = np.array(
        [(a, b) for a, b in combinations(range(1, 6), 2) if b - a <= 3]
    ).T
    scores = np.random.default_rng(0).normal(size=(len(starts), 2))
    segments = [
        (starts[n], ends[n], kind, scores[n, kind])
        for n, kind in np.ndindex(scores.shape)
    ]
    path_weights = {
        path: math.exp(sum(segment[3] for segment in path))
        for size in range(5)
        for path in combinations(segments, size)
        if all(a[1] <= b[0] for a, b in pairwise(path))
    }
    segment_mass = [
        sum(w for path, w in path_weights.items() if segment in path)
        for segment in segments
    ]
    marginals = semi_crf.compute_marginals(starts, ends, scores).ravel()
    assert marginals * sum(path_weights.values()) == pytest.approx(segment_mass)
    assert semi_crf.viterbi_decode(segments) == [
        s[:3] for s in max(path_weights, key=path_weights.get)
    ]


def test_tagger_precision_and_recall_on_held_out_sentences(spark, weights):
    rows = generate_example_sentences(spark, 500, seed=1).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    predicted = {
        (n, *s[:3])
        for n, row in enumerate(rows)
        for s in pii.find_pii_spans(row.text, weights)
    }
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("kind", "text", "values"),
    [
        ("phone", "Please call (212) 555-0147 after six.", ["(212) 555-0147"]),
        ("email", "Ask jo [at] example [dot] org today", ["jo [at] example [dot] org"]),
        (
            "card",
            "on 4111111111111111 5500005555555559",
            ["4111111111111111", "5500005555555559"],
        ),
        ("ssn", "Their SSN is 900-12-3456.", ["900-12-3456"]),
        ("secret", f'set token = "{"0a1b" * 10}" first', ["0a1b" * 10]),
        ("name", "we met Dr. Ada Example in town", ["Dr. Ada Example"]),
        (
            None,
            "Version 2.0 of 2021-03-14 costs $19.99 for 1,250 pages, or 12% less.",
            [],
        ),
    ],
)
def test_semi_crf_detects_pii_missed_by_rules(weights, kind, text, values):
    spans = pii.find_pii_spans(text, weights)
    actual = [
        (span_kind, text[start:end], by_rule)
        for span_kind, start, end, by_rule in spans
    ]
    assert actual == [(kind, value, False) for value in values]


def test_masking_handles_edge_case_texts(spark, weights):
    long_text = make_random_text(0, 30_000)
    texts = [
        *ODD_TEXTS,
        "1" * 70_000,
        "7, " * 3000,
        f"𝔞 {long_text} 10.0.0.1@example.org, 10.0.0.2",
    ]
    documents_df = add_dirty_data(make_documents_df(spark, texts))
    rows = sorted(pii.find_personal_data(documents_df, weights, mask=True).collect())
    assert rows.pop().text == f"𝔞 {long_text} [EMAIL], [IP]"
    assert [row[1:] for row in rows] == [
        ([], text or "") for text in [None, *texts[:-1]]
    ]
    assert pii.find_personal_data(documents_df.limit(0), weights).collect() == []


def test_only_rules_apply_without_training_examples(spark):
    untrained_weights = pii.train_tagger(generate_example_sentences(spark, 0))
    assert pii.find_pii_spans("a@example.org (212) 555-0147", untrained_weights) == [
        ("email", 0, 13, True)
    ]


def test_pii_spans_on_sample_documents(spark, tables):
    rows_by_id = collect_by_id(queries.personal_data_spans(spark, tables))
    for doc_id, text in collect_sample_column(
        tables, "documents", "doc_id", "text"
    ).items():
        spans = sorted(
            reference_spans(text), key=lambda span: (span[1], KINDS.index(span[0]))
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert rows_by_id[doc_id][1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in PATTERNS
        )
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
        assert re.search("[0-9]{2}", text) or not rows_by_id[doc_id].spans

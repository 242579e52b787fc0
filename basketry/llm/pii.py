"""Detect and mask PII using rules and a semi-Markov conditional random field (CRF).

Rules handle formats with a fixed pattern. The CRF scores each candidate segment using span-level
features, such as its pattern, checksum and preceding words, and predicts boundaries and kinds
jointly. It covers what the rules miss: national phone numbers, obfuscated email addresses, IPv6
addresses, run-together numbers, social security numbers, keys and names with titles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.llm.pii_examples import generate_example_sentences
from basketry.llm.pii_rules import KINDS, find_rule_spans
from basketry.llm.pii_segments import FEATURE_BITS, Segments, find_anchor_windows
from basketry.llm.rows import (
    cast_text_to_binary,
    bounded_sample,
    map_texts,
    select_texts,
)
from basketry.llm.semi_crf import TrainingExample, viterbi_decode, fit, score_segments

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)
_TOKENS_PER_BATCH = 2048


def train_tagger(
    labelled: DataFrame, max_texts: int = 5_000, epochs: int = 3
) -> np.ndarray:
    """Train the CRF on at most ``max_texts`` labelled ``(text, spans)`` sentences.

    ``spans`` lists ``(kind, start, end)`` in code points. Spans that match no candidate segment or
    whose kind is not in ``KINDS`` are ignored. Without examples, the CRF adds nothing to the rules.
    """
    valid_rows = labelled.select("text", "spans").where(col("text").isNotNull())
    examples = []
    for text, spans in bounded_sample(valid_rows, max_texts).collect():
        for window in find_anchor_windows(text):
            segments = Segments(text, *window)
            start_idx, end_idx, features = segments.candidates(0, len(segments))
            starts = segments.starts[start_idx]
            ends = segments.ends[end_idx - 1]
            labels = np.zeros((len(start_idx), len(KINDS)), bool)
            for span in spans or ():
                if span and span.kind in KINDS:
                    labels[:, KINDS.index(span.kind)] |= (starts == span.start) & (
                        ends == span.end
                    )
            if len(start_idx):
                examples.append(
                    TrainingExample(
                        start_idx, end_idx, features.astype(np.int32), labels
                    )
                )
    return fit(examples, 1 << FEATURE_BITS, len(KINDS), epochs)


def _prune_segments(
    segments: Segments, weights: np.ndarray
) -> Iterator[tuple[int, int, int, float]]:
    """Yield segments that outscore leaving their tokens untagged; only these can be optimal."""
    for batch_start in range(0, len(segments), _TOKENS_PER_BATCH):
        start_idx, end_idx, features = segments.candidates(
            batch_start, batch_start + _TOKENS_PER_BATCH
        )
        scores = score_segments(weights, features)
        positive = np.flatnonzero(scores.max(axis=1) > 0)
        starts = segments.starts[start_idx[positive]]
        ends = segments.ends[end_idx[positive] - 1]
        columns = (
            starts,
            ends,
            scores[positive].argmax(axis=1),
            scores[positive].max(axis=1),
        )
        yield from zip(*(column.tolist() for column in columns))


def find_pii_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, by_rule)`` spans sorted by start, then kind.

    Rule matches take precedence over overlapping CRF predictions.
    """
    windows = list(find_anchor_windows(text))
    if not windows:
        return []
    spans = [(*span, True) for span in find_rule_spans(text)]
    covered_by_rule = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        covered_by_rule[start:end] = True
    for window in windows:
        for start, end, kind in viterbi_decode(
            _prune_segments(Segments(text, *window), weights)
        ):
            if not covered_by_rule[start:end].any():
                spans.append((KINDS[kind], start, end, False))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    documents: DataFrame, weights: np.ndarray | None = None, mask: bool = False
) -> DataFrame:
    """Return ``(doc_id, spans)`` per row, with ``(kind, start, end, by_rule)`` in code points.

    If ``mask`` is set, a ``text`` column is appended with each span replaced by a tag such as
    ``[EMAIL]``; overlapping spans share the first span's tag. By default, ``weights`` are trained on
    ``generate_example_sentences``. Null and empty texts have no spans, duplicate rows are
    preserved, and empty input returns no rows. The documents are not shuffled.
    """
    spark = documents.sparkSession
    if weights is None:
        weights = train_tagger(generate_example_sentences(spark))
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def tag_text(encoded: bytes) -> tuple:
        text = encoded.decode(errors="replace")
        spans = find_pii_spans(text, broadcast_weights.value)
        return (spans, _mask_spans(text, spans)) if mask else (spans,)

    output_schema = f"{_SPANS_SCHEMA}, text string" if mask else _SPANS_SCHEMA
    return map_texts(
        cast_text_to_binary(select_texts(documents)), tag_text, output_schema
    )

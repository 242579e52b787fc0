"""Document quality classification using Bradley-Terry pairwise ranking.

A document's ranking score, ``merit``, is a linear function of its text features. Document A is
preferred to B with probability ``sigmoid(merit_a - merit_b)``. The weights are trained on
preference pairs. Documents whose merit is below a corpus-wide quantile are rejected.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, exp, explode

from basketry.llm.rows import (
    cast_text_to_binary,
    bounded_sample,
    map_texts,
    deduplicate_by_key,
    select_texts,
    exclude_ids,
)
from basketry.scaling.checkpoints import materialize
from basketry.scaling.ranking import add_global_row_number

# Byte classes whose relative frequencies are used as features.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"'\"()-",
    b"|",
    b"#$%&*+/<=>@[\\]^_`{}~",
)
_KIND_MATRIX = np.array(
    [np.isin(np.arange(256), list(kind)) for kind in _BYTE_KINDS], float
)
_N_STATISTICS = len(_BYTE_KINDS) + 8
_WORD_BUCKETS = 512
_N_FEATURES = _N_STATISTICS + _WORD_BUCKETS
# Standard deviation floor, so that standardisation does not inflate near-constant features.
_MIN_SPREAD = 0.02
_L2_PENALTY = 1e-4
_STEPS = 600


def extract_text_features(text: bytes) -> np.ndarray:
    """Return byte class frequencies, word and repetition statistics, and hashed word frequencies.

    A text with no words gets a zero vector.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(_N_FEATURES, np.float32)
    word_counts = Counter(words)
    word_freqs = np.fromiter(word_counts.values(), float) / len(words)
    word_lengths = np.fromiter(map(len, word_counts), float)
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % _WORD_BUCKETS
    lines = [line for line in text.splitlines() if line]
    n_trigrams = max(0, len(words) - 2)
    statistics = [
        math.log(len(words)),
        math.log(word_freqs @ word_lengths),
        word_freqs @ (word_lengths <= 3),
        word_freqs.max(),
        len(word_counts) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    byte_class_freqs = (
        _KIND_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    word_features = np.sqrt(np.bincount(buckets, word_freqs, _WORD_BUCKETS))
    return np.concatenate(
        [byte_class_freqs, statistics, word_features], dtype=np.float32
    )


def sample_preference_pairs(
    labels: DataFrame, max_labels: int = 8_000, pairs_per_label: int = 4
) -> DataFrame:
    """Sample ``(better, worse)`` pairs of document ids with ``quality`` 1 and 0 respectively.

    Pairs are drawn at random from at most ``max_labels`` documents, up to half from each class.
    """
    rng = np.random.default_rng(0)
    ids_by_class = []
    for quality in (1, 0):
        ids = labels.where(col("quality") == quality).select(col("doc_id").cast("long"))
        ids_by_class.append(
            bounded_sample(ids.dropna(), max_labels // 2).toArrow()["doc_id"].to_numpy()
        )
    n_pairs = (
        pairs_per_label * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    better, worse = (
        rng.permutation(np.resize(doc_ids, n_pairs)) for doc_ids in ids_by_class
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"better": better, "worse": worse})
    )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = 16_000
) -> np.ndarray:
    """Fit feature weights on at most ``max_pairs`` pairs of ``(better, worse)`` document ids.

    Pairs that reference a missing document are ignored. Returns zero weights if no pairs remain.
    """
    pairs = materialize(
        bounded_sample(preferences.select("better", "worse").dropna(), max_pairs)
    )
    training_ids = pairs.select(explode(array("better", "worse")).alias("doc_id"))
    texts = cast_text_to_binary(select_texts(documents)).join(
        broadcast(training_ids), "doc_id", "left_semi"
    )
    doc_features = map_texts(
        texts, lambda text: (extract_text_features(text).tobytes(),), "features binary"
    )
    feature_table = (
        doc_features.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    feature_table = feature_table.sort_by("doc_id")
    doc_ids = feature_table["doc_id"].to_numpy()
    id_pairs = np.array([column.to_numpy() for column in pairs.toArrow().columns])
    id_pairs = id_pairs[:, np.isin(id_pairs, doc_ids).all(axis=0)]
    if id_pairs.size == 0:
        return np.zeros(_N_FEATURES)
    features = np.frombuffer(
        b"".join(feature_table["features"].to_pylist()), np.float32
    )
    return _minimise_pair_loss(
        features.reshape(-1, _N_FEATURES), *doc_ids.searchsorted(id_pairs)
    )


def _minimise_pair_loss(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on ``features[better] - features[worse]`` by Nesterov's method."""
    scale = np.ones(_N_FEATURES, np.float32)
    scale[:_N_STATISTICS] = 1 / np.maximum(
        features[:, :_N_STATISTICS].std(axis=0), _MIN_SPREAD
    )
    # Give the statistics the same total weight as the word features, which have unit norm.
    scale[:_N_STATISTICS] /= math.sqrt(_N_STATISTICS)
    scaled_features = (features - features.mean(axis=0)) * scale
    squared_norms = np.einsum("ij,ij->i", scaled_features, scaled_features)
    # Upper bound on the curvature of the loss, so its inverse is a safe step size.
    lipschitz_bound = (
        float((squared_norms[better] + squared_norms[worse]).mean()) / 2 + _L2_PENALTY
    )
    weights = lookahead = np.zeros(_N_FEATURES, np.float32)
    for step in range(_STEPS):
        scores = scaled_features @ lookahead
        misrank_prob = 0.5 - 0.5 * np.tanh((scores[better] - scores[worse]) / 2)
        score_gradient = np.bincount(worse, misrank_prob, len(scores)) - np.bincount(
            better, misrank_prob, len(scores)
        )
        gradient = (
            score_gradient.astype(np.float32) @ scaled_features / len(better)
            + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / lipschitz_bound
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return (weights * scale).astype(float)


def compute_merits(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``(doc_id, merit)`` for each row. Given the weights, merit depends only on the text."""
    texts = cast_text_to_binary(select_texts(documents))
    return map_texts(
        texts,
        lambda text: (float(extract_text_features(text) @ weights),),
        "merit double",
    )


def merit_quantile(merits: DataFrame, quantile: float) -> float:
    """Return the given ``quantile`` of ``merit``, as the midpoint of the two adjacent rows."""
    n_below = round(quantile * merits.count())
    # Also sort by id to avoid skew: a large group of tied duplicates is spread over several tasks.
    ranked = add_global_row_number(merits.select("doc_id", "merit"), "merit", "doc_id")
    boundary_rows = ranked.where(col("position").between(n_below, n_below + 1))
    return boundary_rows.agg(avg("merit")).first()[0] or 0.0


def estimate_low_quality_fraction(merits: DataFrame, labels: DataFrame) -> float:
    """Estimate the corpus's low-quality fraction, which may differ from that of the labelled set.

    If a fraction ``p`` of the labels is 0, the cutoff is the ``p`` quantile of the labelled merits.
    """
    labelled = materialize(merits.join(labels, "doc_id"))
    negative_fraction = labelled.agg(avg(1 - col("quality"))).first()[0]
    if not negative_fraction:
        return 0.0
    is_low_quality = col("merit") < merit_quantile(labelled, negative_fraction)
    return merits.agg(avg(is_low_quality.cast("int"))).first()[0]


def compute_quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labels: int = 8_000,
) -> DataFrame:
    """Train on ``(doc_id, quality)`` and return ``(doc_id, merit, score, accepted)`` per document.

    The threshold is the ``reject_share`` quantile of all merits; by default, ``reject_share`` is
    estimated from the labels. ``score`` is the probability of being preferred to a document at the
    threshold. Documents with ``score >= 0.5`` are accepted, which includes ties with the threshold.
    The weights are fitted on at most ``max_labels`` documents.

    Null and empty texts have merit 0. Null labels and labels with no matching document are ignored,
    and conflicting labels resolve to the lower value. Every score is 0.5 unless both classes are
    present. Documents are deduplicated by id, and empty input produces an empty result.
    """
    if reject_share is not None and not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and under 1")
    texts = deduplicate_by_key(select_texts(documents))
    labels = materialize(
        labels.select("doc_id", col("quality").cast("int"))
        .where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    weights = fit_ranker(
        texts, sample_preference_pairs(labels, max_labels), 2 * max_labels
    )
    merits = materialize(compute_merits(texts, weights))
    if reject_share is None:
        reject_share = estimate_low_quality_fraction(merits, labels)
    score = 1 / (1 + exp(merit_quantile(merits, reject_share) - col("merit")))
    return merits.withColumns({"score": score, "accepted": score >= 0.5})


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Return the documents accepted by ``compute_quality_scores``, preserving all columns."""
    scores = compute_quality_scores(documents, labels, reject_share)
    return exclude_ids(deduplicate_by_key(documents), scores.where(~col("accepted")))

"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) over hashed features.

A labelling splits the tokens into typed segments and single outside tokens. Its score is the sum
of its segments' feature weights for their types; an outside token scores 0.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class TrainingExample:
    """Candidate segments of one token sequence. ``truth`` marks each gold segment's type."""

    first: np.ndarray
    end: np.ndarray
    features: np.ndarray
    truth: np.ndarray


def compute_marginals(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each segment and type using forward-backward."""
    starts, ends = starts - starts.min(), ends - starts.min()
    n_tokens = int(ends.max())
    log_potentials = np.logaddexp.reduce(scores, axis=1)
    forward = _forward_log_sums(ends, ends - starts, log_potentials, n_tokens)
    backward = _forward_log_sums(
        n_tokens - starts, ends - starts, log_potentials, n_tokens
    )[::-1]
    return np.exp(scores + (forward[starts] + backward[ends] - forward[-1])[:, None])


def _forward_log_sums(
    ends: np.ndarray, lengths: np.ndarray, scores: np.ndarray, n_tokens: int
) -> np.ndarray:
    """Compute the log partition function of each prefix of the token sequence."""
    max_length = int(lengths.max())
    scores_by_end = np.full((n_tokens + 1, max_length), -np.inf)
    scores_by_end[ends, max_length - lengths] = scores
    scores_by_end[:, -1] = np.logaddexp(scores_by_end[:, -1], 0)
    alpha = np.full(max_length + n_tokens + 1, -np.inf)
    alpha[max_length] = 0
    for i in range(1, n_tokens + 1):
        alpha[max_length + i] = np.logaddexp.reduce(
            alpha[i : i + max_length] + scores_by_end[i]
        )
    return alpha[max_length:]


def fit(
    examples: Sequence[TrainingExample], n_features: int, n_types: int, epochs: int
) -> np.ndarray:
    """Fit an ``(n_features, n_types)`` weight matrix by maximizing log-likelihood with AdaGrad."""
    weights = np.zeros((n_features, n_types), np.float32)
    grad_sq_sum = np.full_like(weights, 0.1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for idx in rng.permutation(len(examples)):
            example = examples[idx]
            scores = score_segments(weights, example.features)
            errors = example.truth - compute_marginals(
                example.first, example.end, scores
            )
            has_error = np.abs(errors).max(axis=1) > 1e-3
            feature_ids, inverse = np.unique(
                example.features[has_error], return_inverse=True
            )
            gradient = np.zeros((len(feature_ids), n_types))
            np.add.at(
                gradient,
                inverse.reshape(-1, example.features.shape[1]),
                errors[has_error, None],
            )
            grad_sq_sum[feature_ids] += gradient**2
            weights[feature_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[feature_ids])
            )
    return weights


def score_segments(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the score of each segment for each type."""
    return weights.take(features.T, axis=0).sum(axis=0)


def viterbi_decode(
    segments: Iterable[tuple[int, int, int, float]],
) -> list[tuple[int, int, int]]:
    """Return the non-overlapping ``(start, end, type)`` segments with the highest total score.

    Candidates are ``(start, end, type, score)`` tuples. The semi-Markov Viterbi recursion is
    evaluated only at segment end positions.
    """
    ends, best = [0], [(0.0, None, 0)]
    for start, end, label, score in sorted(segments, key=lambda segment: segment[1]):
        prev_idx = bisect_right(ends, start) - 1
        if best[prev_idx][0] + score > best[-1][0]:
            ends.append(end)
            best.append((best[prev_idx][0] + score, (start, end, label), prev_idx))
    path, (_, segment, prev_idx) = [], best[-1]
    while segment:
        path.append(segment)
        _, segment, prev_idx = best[prev_idx]
    return path[::-1]

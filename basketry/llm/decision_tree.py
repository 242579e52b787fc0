"""A binary decision tree (CART), small enough to be serialized with every task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. A tree is either a ``Split`` or a leaf, which is just a boolean label."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def predict(tree: Split | bool, features: Sequence[float]) -> bool:
    """Predict the label for a single feature vector."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Split | bool:
    """Fit a tree by minimizing Gini impurity. Tied and empty leaves predict ``True``."""
    n_rows, n_pos = len(labels), int(labels.sum())
    best_split = None
    best_impurity = n_pos * (n_rows - n_pos) / max(n_rows, 1)
    if max_depth > 0 and best_impurity > 0:
        for feature, column in enumerate(features.T):
            values, value_indices = np.unique(column, return_inverse=True)
            n_low = np.cumsum(np.bincount(value_indices))[:-1]
            n_pos_low = np.cumsum(np.bincount(value_indices, labels))[:-1]
            n_high = n_rows - n_low
            n_pos_high = n_pos - n_pos_low
            impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
                1 - n_pos_high / n_high
            )
            impurity[np.minimum(n_low, n_high) < min_leaf] = np.inf
            if impurity.min(initial=np.inf) < best_impurity:
                index = impurity.argmin()
                best_split = (feature, float(values[index : index + 2].mean()))
                best_impurity = impurity[index]
    if best_split is None:
        return 2 * n_pos >= n_rows
    is_low = features[:, best_split[0]] <= best_split[1]
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1, min_leaf)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1, min_leaf)
    return low if low == high else Split(*best_split, low, high)

"""Brute-force reference implementations of the tree algorithms, used to test the optimized versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def grow_tree(
    features, targets, weights, max_depth: int | None, min_leaf: int
) -> dict[int, tuple]:
    """Fit a tree by exhaustive split search. Return node id -> (depth, rows, feature, threshold, value_1d, value_5d, gain).

    ``features`` has shape (rows, features) and ``targets`` (rows, horizons). Node n has children 2n and 2n + 1.
    """
    features, nodes = np.asarray(features, np.float32).astype(float), {}

    def weighted_mean(rows):
        return np.average(targets[rows], axis=0, weights=weights[rows])

    def squared_error(rows):
        return (weights[rows, None] * (targets[rows] - weighted_mean(rows)) ** 2).sum()

    def build_node(node_id, depth, rows):
        splits, parent_error = [], squared_error(rows)
        for feature in range(features.shape[1] if depth != max_depth else 0):
            values = np.unique(features[rows, feature])
            for threshold in (values[:-1] + values[1:]) / 2:
                left = rows[features[rows, feature] <= threshold]
                right = rows[features[rows, feature] > threshold]
                if min(len(left), len(right)) >= min_leaf:
                    splits.append(
                        (
                            parent_error - squared_error(left) - squared_error(right),
                            feature,
                            threshold,
                            left,
                            right,
                        )
                    )
        best_gain = max((split[0] for split in splits), default=0)
        if best_gain <= 1e-12:
            nodes[node_id] = (depth, len(rows), None, None, *weighted_mean(rows), 0.0)
            return
        gain, feature, threshold, left, right = next(
            split for split in splits if split[0] >= best_gain * (1 - 1e-9)
        )
        nodes[node_id] = (
            depth,
            len(rows),
            feature,
            threshold,
            *weighted_mean(rows),
            gain,
        )
        build_node(2 * node_id, depth + 1, left)
        build_node(2 * node_id + 1, depth + 1, right)

    build_node(1, 0, np.flatnonzero(weights))
    return nodes


def predict(trees: Sequence[Mapping], features: Sequence[float]) -> tuple[float, float]:
    """Predict a single row by averaging the leaf values of the stored trees."""
    leaf_values = []
    for tree in trees:
        node = 0
        while tree["feature"][node] >= 0:
            goes_left = (
                float(np.float32(features[tree["feature"][node]]))
                <= tree["threshold"][node]
            )
            node = tree["left_child" if goes_left else "right_child"][node]
        leaf_values.append((tree["value_1d"][node], tree["value_5d"][node]))
    return tuple(np.mean(leaf_values, axis=0))

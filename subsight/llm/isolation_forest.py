"""Isolation forest anomaly detection: rows isolated by few random splits are anomalous.

See Liu, Ting and Zhou, "Isolation Forest" (2008). Each tree is stored as a complete binary tree,
in which node i has children 2i and 2i + 1, so that traversal can be vectorized across rows.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest, stored as arrays indexed by tree and node.

    ``feature`` and ``split`` hold split features and thresholds; ``path`` holds leaf path lengths.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    height: int
    typical_path: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
    ) -> Self:
        """Fit each tree on an independent random subsample of ``sample``."""
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        height = max(subsample_size - 1, 1).bit_length()
        shape = (num_trees, 2 << height)
        feature = np.zeros(shape, np.int8)
        split = np.full(shape, np.inf)
        path = np.zeros(shape)

        for tree in range(num_trees):
            stack = [
                (1, 0, sample[rng.choice(len(sample), subsample_size, replace=False)])
            ]
            while stack:
                node, depth, rows = stack.pop()
                splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
                if depth == height or not len(splittable_features):
                    # Rows always go left below an unsplit node, so write to its leftmost leaf.
                    path[tree, node << (height - depth)] = depth + expected_path_length(
                        len(rows)
                    )
                    continue
                feature[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                values = rows[:, feature[tree, node]]
                split[tree, node] = rng.uniform(values.min(), values.max())
                right_mask = values > split[tree, node]
                stack.append((2 * node, depth + 1, rows[~right_mask]))
                stack.append((2 * node + 1, depth + 1, rows[right_mask]))
        return cls(feature, split, path, height, expected_path_length(subsample_size))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score from 0 to 1, or 0.5 if fitted on fewer than two rows."""
        if not self.typical_path:
            return np.full(len(rows), 0.5)
        row_idx = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for feature, split, path in zip(
            self.feature, self.split, self.path, strict=True
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.height):
                node = 2 * node + (rows[row_idx, feature[node]] > split[node])
            total_path_length += path[node]
        return 2 ** (-total_path_length / len(self.path) / self.typical_path)


def expected_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
